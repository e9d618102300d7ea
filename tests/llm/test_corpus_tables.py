"""Operators on whole tables: mixing, sharding, packing, resampling and
similar vectors, on small made-up rows with nulls, ties and repeats."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starlens.llm import importance, mixing, packing, sharding
from starlens.llm.similar_vectors import similar_vectors

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int"


def made_up_docs(spark, n=600):
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{rng.randrange(500)}" for _ in range(rng.randint(1, 80))), "en",
             rng.choice(["a", "a", "a", "b", "c", None]), 0, i) for i in range(n)]
    rows += [(n, None, None, None, None, None), (n + 1, "", "en", "a", 0, 0), rows[0], rows[0],
             (n + 2, "x " * 9000, "de", "d", 0, 0)]
    return spark.createDataFrame(rows, DOCS)


def shared_targets(sizes, weights, most):
    """Targets by resharing the excess until no source is above its limit."""
    left, target, open_ = float(sum(sizes)), {}, dict(enumerate(weights))
    while open_:
        level = left / sum(open_.values())
        above = [i for i, w in open_.items() if level * w > most * sizes[i]]
        if not above:
            return [target.get(i, level * open_.get(i, 0)) for i in range(len(sizes))]
        for i in above:
            target[i] = most * sizes[i]
            left -= target[i]
            del open_[i]
    return [target[i] for i in range(len(sizes))]


def test_targets_stop_at_the_limit(spark):
    sizes = [10, 500, 0, 30, 900, 5]
    df = spark.createDataFrame([(i == 5, "" if i == 5 else "sABCDE"[i], s) for i, s in enumerate(sizes)],
                               "no_source boolean, source_name string, source_size long")
    got = {(r.no_source, r.source_name): r.target for r in mixing.source_targets(df).collect()}
    # Code-point order puts A..E before s; the null source is last.
    order = [1, 2, 3, 4, 0, 5]
    want = shared_targets([sizes[i] for i in order], [1, 2, 3, 1, 2, 3], 3)
    for i, t in zip(order, want):
        assert got[i == 5, "" if i == 5 else "sABCDE"[i]] == pytest.approx(t)


def test_mix_takes_whole_documents_near_the_target(spark):
    docs = made_up_docs(spark)
    plan = mixing.plan_mix(docs).toPandas()
    assert len(plan) == docs.count() and plan["copies"].between(0, 3).all()
    taken = (plan["copies"] * plan["size"]).groupby(plan["source_size"]).sum()
    target = plan.groupby("source_size")["target"].first()
    assert (abs(taken - target) <= np.maximum(0.05 * target, 100))[target.index < 9000].all()
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan["copies"].sum()
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_sources_with_a_very_long_document_meet_their_targets(spark):
    rng = random.Random(9)
    rows = [(100 * k + i, "w " * (rng.randint(5, 200) if i else 4000), "en", source, 0, 0)
            for k, source in enumerate("abcdef") for i in range(100)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, DOCS)).toPandas()
    assert plan["copies"].between(0, 3).all()
    plan["source"] = [r["source"] for r in plan["row"]]
    for _, own in plan.groupby("source"):
        assert (own["copies"] * own["size"]).sum() == pytest.approx(own["target"].iloc[0], rel=0.02)


def test_appended_shard_takes_rows_only_into_itself(spark):
    docs = made_up_docs(spark, 3000)
    got = sharding.assign_shards(docs, 7).toPandas()
    assert len(got) == docs.count() and got["shard"].between(0, 6).all()
    moved = got[got["shard"] != got["grown_shard"]]
    assert (moved["grown_shard"] == 7).all() and 0.08 < len(moved) / len(got) < 0.17
    for _, own in got.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own))) and 330 < len(own) < 530
    again = sharding.assign_shards(docs.repartition(5), 8).toPandas()
    keys = lambda pdf, col: dict(zip((r["doc_id"] for r in pdf["row"]), pdf[col]))
    assert keys(got, "grown_shard") == keys(again, "shard")


def test_stored_places_of_documents(spark, tmp_path):
    docs = made_up_docs(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    raw = lambda text: (text or "").encode()
    rows = sharding.shard_documents_job(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (r.doc_id, len(raw(r.text)) + 8, zlib.crc32(raw(r.text))) for r in docs.collect())
    slots, places = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        places[r.doc_id].add((r.shard, r.grown_shard))
        assert r.law == "key" and 0 <= r.shard < 24 and r.grown_shard in (r.shard, 24)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert all(len(own) == 1 for own in places.values())


def test_stored_mix_counts_words(spark, tmp_path):
    docs = made_up_docs(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    given = docs.collect()
    of_source = Counter()
    for r in given:
        of_source[r.source] += words(r.text)
    rows = mixing.mix_plan_job(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.size, r.source_size) for r in rows) == Counter(
        (r.doc_id, words(r.text), of_source[r.source]) for r in given)
    names = sorted(s for s in of_source if s is not None) + [None]
    targets = dict(zip(names, shared_targets([of_source[s] for s in names], [1, 2, 3, 1, 2][:len(names)], 3)))
    source = {r.doc_id: r.source for r in given}
    for r in rows:
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        assert 0 <= r.taken <= 3 * r.size and (r.taken == 0 or r.taken % r.size == 0)


def test_written_shards_hold_all_rows(spark, tmp_path):
    docs = made_up_docs(spark)
    sharding.write_shards(docs, str(tmp_path / "out"), 3)
    assert spark.read.parquet(str(tmp_path / "out")).drop("_shard").exceptAll(docs).count() == 0
    assert len([d for d in os.listdir(tmp_path / "out") if d.startswith("_shard=")]) == 3


@pytest.mark.parametrize("capacity", [packing.Capacity(64, 64, 64 * 64), packing.Capacity(64, 3, 2200)])
def test_plan_respects_every_capacity(capacity):
    rng = random.Random(8)
    histogram = {n: rng.randint(1, 90) for n in rng.sample(range(1, 47), 30)}
    bins: dict[int, list[tuple[int, int]]] = {}
    placed = {n: set() for n in histogram}
    for r in packing.plan_sequences(histogram, capacity).itertuples():
        for k in range(r.n):
            bins.setdefault(r.first_sequence + k, []).append((r.offset, r.length))
            placed[r.length].add(r.first_rank + k)
    assert all(placed[n] == set(range(c)) for n, c in histogram.items())
    for own in bins.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= capacity.tokens and len(own) <= capacity.documents
        assert sum(n * n for _, n in own) <= capacity.attention
    if capacity.documents == 64:
        room = []
        for n in sorted((n for n, c in histogram.items() for _ in range(c)), reverse=True):
            fits = [r for r in room if r >= n]
            if fits:
                room.remove(min(fits))
            room.append((min(fits) if fits else 64) - n)
        assert len(bins) <= 1.01 * len(room)


def test_ids_are_those_of_the_tokenizer(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, packing.TOKENIZER))
    tokenizer.encode_special_tokens = True
    # Made-up texts: a special token's name, and more blanks than any real text has.
    texts = ["a <|endoftext|> b", "x" + " " * 1_100_000 + "y", "It's  1,000 Été\n\n 漢字 \U0001f600"]
    encode = packing._encoder(*packing._read_files(folder))
    for text in texts:
        assert encode(text) == tokenizer.encode(text).ids
    assert 50256 not in encode(texts[0])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes = {r.doc_id: r.n for r in packing.cut_pieces(docs, folder).groupBy("doc_id")
             .agg(F.sum("length").alias("n")).collect()}
    assert sizes == {i: len(tokenizer.encode(t).ids) + 1 for i, t in enumerate(texts)}


def test_packed_pieces_cover_each_document(spark):
    docs = made_up_docs(spark)
    got = packing.pack_documents(docs).toPandas()
    for (_, _), own in got.groupby(["doc_id", "piece"]):
        assert own["length"].nunique() == 1
    long = got[got["doc_id"] == 602].sort_values("piece")
    assert (long["length"].iloc[1:] == 1024).all() and (long["start"].diff().iloc[1:] == long["length"].shift().iloc[1:]).all()
    assert got.loc[got["doc_id"] == 600, "length"].tolist() == [1] and (got["doc_id"] == 0).sum() == 3
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= 1024
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_resampling_prefers_target_text(spark):
    rng = random.Random(4)
    text = lambda words: " ".join(rng.choice(words) for _ in range(60))
    good, bad = [f"g{i}" for i in range(50)], [f"b{i}" for i in range(50)]
    rows = [(i, text(good if i % 4 else bad), "en", "s", 0, 0) for i in range(800)] + [(900, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    target = spark.createDataFrame([(i, i % 4 != 0) for i in range(0, 800, 3)], "doc_id long, is_target boolean")
    got = importance.resample(docs, target).toPandas()
    assert len(got) == 801 and abs(got["kept"].sum() - 0.75 * 801) <= 3
    kept = set(got.loc[got["kept"], "doc_id"]) - {900}
    assert sum(i % 4 == 0 for i in kept) <= 2


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows, i = [], 0
    for label in (1, 2, None):
        for _ in range(15):
            base = rng.normal(size=9)
            for _ in range(rng.integers(1, 6)):
                rows.append((i, [float(x) for x in base + rng.normal(size=9) * rng.choice([0, .1, .3])], label))
                i += 1
    rows += [(i, None, 1), (i + 1, [0.0] * 9, 1), (i + 2, [None] + [1.0] * 8, 1), (i + 3, [float("nan")] * 9, 1),
             (i + 4, [1.0, 2.0], 1), (i + 5, [2.0, 4.0], 1), (i + 6, [], 1), (i + 7, [float("inf")] * 9, 2)]
    usable = lambda v: bool(v) and None not in v and np.isfinite(v).all() and np.any(v)
    links = {a: set() for a, _, _ in rows}
    for a, x, la in rows:
        for b, y, lb in rows:
            if a != b and la is not None and la == lb and usable(x) and usable(y) and len(x) == len(y):
                if np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                    links[a].add(b)
    component = {a: a for a in links}
    for _ in rows:
        component = {a: min([component[a], *(component[b] for b in own)]) for a, own in links.items()}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(df).collect()}
    assert got == {a: (len(links[a]), component[a], component[a] == a) for a in links}
    assert similar_vectors(df.limit(0)).count() == 0


def test_pipeline_stages_keep_the_columns(spark, tiny_dir):
    docs = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet"))
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = spark.createDataFrame(stage(spark, left, tiny_dir).toPandas(), docs.schema)
        assert left.columns == docs.columns and 0 < left.count()
    assert corpus_pipeline.run(spark, tiny_dir).count() > 0
