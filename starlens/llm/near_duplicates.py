"""Near-duplicate documents by SetSketch registers over word shingles.

One pass over the texts turns each document into a fingerprint of its
shingle set and a few band keys of its SetSketch registers. Documents with
equal sets are folded into one representative. Representatives that share a
band key form small neighbourhoods; inside a neighbourhood, pairs whose
similarity is plausible by the registers' joint likelihood are checked on
their full shingle sets, and confirmed links are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm import shingles
from starlens.llm.batches import bound_text_batches, map_frames
from starlens.llm.components import connected_components
from starlens.session import cut_lineage
from starlens.sources.tables import table_path

# Two sets of similarity 0.8 agree on five registers with chance 0.33, so at
# least one of 30 bands matches but for one pair in 150,000.
BANDS = 30
BAND_ROWS = 5

# A neighbourhood beyond these sizes is split, and its parts are compared
# two by two, so that a task holds a bounded number of texts.
PART_DOCS = 2048
PART_SHINGLES = 4_000_000

# Estimates this many standard errors below the threshold rule a pair out.
MARGIN = 6.0


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def _band_keys(levels: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of registers."""
    rows = levels.astype(np.uint64).reshape(BANDS, BAND_ROWS)
    total = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        total = shingles._mix(total + rows[:, k])
    return _signed(total)


def _sketches(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            size, low, high, bands = [], [], [], []
            for own in shingles.shingle_sets(pdf["text"], width):
                size.append(len(own))
                low.append(own.sum(dtype=np.uint64))
                high.append(np.bitwise_xor.reduce(shingles._mix(own), initial=np.uint64(0)))
                bands.append(_band_keys(shingles.registers(own, BANDS * BAND_ROWS))
                             if len(own) else None)
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "n_shingles": size,
                                "set_a": _signed(np.array(low, dtype=np.uint64)),
                                "set_b": _signed(np.array(high, dtype=np.uint64)),
                                "bands": bands})
    return run


def joint_estimate(above: np.ndarray, below: np.ndarray, size_a, size_b,
                   count: int) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of two sets of known sizes, from
    how many registers of the first are above and below the second's."""
    u = size_a / (size_a + size_b)
    v = 1.0 - u
    same = count - above - below
    b = same * (u * u + v * v) + above * v * v + below * u * u
    root = np.sqrt(np.maximum(b * b - 4 * (u * v) ** 2 * count * same, 0.0))
    return (b - root) / (2 * u * v * count)


def _plausible(levels: np.ndarray, sizes: np.ndarray, part: np.ndarray,
               similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that may reach ``similarity``, most similar first. Where
    the rows come from two parts, pairs inside a part are left out."""
    count = levels.shape[1]
    floor = similarity - MARGIN * np.sqrt(similarity * (1 - similarity) / count)
    two = part.min() != part.max()
    first, second, value = [], [], []
    for i in range(len(sizes) - 1):
        rest = np.arange(i + 1, len(sizes))
        small, large = np.minimum(sizes[i], sizes[rest]), np.maximum(sizes[i], sizes[rest])
        rest = rest[(small >= similarity * large) & (~two | (part[rest] != part[i]))]
        if len(rest) == 0:
            continue
        other = levels[rest]
        est = joint_estimate((levels[i] > other).sum(axis=1), (levels[i] < other).sum(axis=1),
                             float(sizes[i]), sizes[rest].astype(float), count)
        hit = est >= floor
        first.append(np.full(int(hit.sum()), i))
        second.append(rest[hit])
        value.append(est[hit])
    if not first:
        return np.empty(0, dtype=int), np.empty(0, dtype=int)
    order = np.argsort(-np.concatenate(value), kind="stable")
    return np.concatenate(first)[order], np.concatenate(second)[order]


def _confirm(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray,
             percent: int) -> list[tuple[int, int]]:
    """Links that connect all rows whose full sets are similar enough. A pair
    already connected by earlier links needs no check of its own."""
    group = np.arange(len(sets))
    links = []
    while len(first):
        for i, j in zip(first[:1024].tolist(), second[:1024].tolist()):
            if group[i] == group[j]:
                continue
            common = shingles.intersection_size(sets[i], sets[j])
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                links.append((i, j))
                group[group == group[j]] = group[i]
        open_ = group[first[1024:]] != group[second[1024:]]
        first, second = first[1024:][open_], second[1024:][open_]
    return links


def _links_in_part(width: int, percent: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates(["doc_id", "text"]).sort_values(["doc_id", "text"])
        ids = pdf["doc_id"].to_numpy()
        sets = list(shingles.shingle_sets(pdf["text"], width))
        if len(sets) == 2:
            first, second = np.array([0]), np.array([1])
        else:
            levels = np.stack([shingles.registers(s, BANDS * BAND_ROWS) for s in sets])
            first, second = _plausible(levels, np.array([len(s) for s in sets]),
                                       pdf["part"].to_numpy(), percent / 100)
        links = _confirm(sets, first, second, percent)
        return pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]},
                            dtype="int64")
    return run


def _parts(near: DataFrame) -> DataFrame:
    """(doc_id, component, low, high, part): the comparisons each document of
    a neighbourhood takes part in."""
    sizes = near.groupBy("component").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / PART_DOCS),
                   F.ceil(F.sum("n_shingles") / PART_SHINGLES)).cast("int").alias("parts"))
    return (near.join(sizes, "component")
            .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("doc_id", "component", "part", F.least("part", "other").alias("low"),
                    F.greatest("part", "other").alias("high")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Two documents are linked when their sets of ``width``-word shingles share
    at least ``percent`` percent of their union. ``component_id`` is the least
    doc_id reachable by links and ``kept`` marks the document that stands for
    its component. Null, empty and word-free texts are linked with nothing. A
    row that is repeated under one doc_id is returned as often; if the texts
    under one doc_id differ, it is linked by each of them. A null doc_id
    is linked with nothing and kept, its component null. Columns other than
    doc_id and text are ignored.
    """
    bound_text_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    sketch = cut_lineage(map_frames(
        rows, _sketches(width),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    same_set = ["n_shingles", "set_a", "set_b"]
    usable = sketch.where("n_shingles > 0 AND doc_id IS NOT NULL")
    copies = (usable.groupBy(*same_set)
              .agg(F.min("doc_id").alias("rep"), F.max("doc_id").alias("last"))
              .where("rep < last").drop("last"))
    folded = usable.join(copies, same_set, "left").withColumn(
        "rep", F.coalesce("rep", "doc_id"))

    banded = (folded.where("doc_id = rep")
              .select("doc_id", F.explode("bands").alias("key")))
    shared = (banded.groupBy("key")
              .agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
              .where("hub < last").drop("last"))
    near = connected_components(
        banded.join(shared, "key").where("doc_id <> hub").select("doc_id", "hub").distinct())
    parts = _parts(near.withColumnRenamed("node", "doc_id")
                   .join(sketch.select("doc_id", "n_shingles").distinct(), "doc_id"))
    links = (rows.join(parts, "doc_id")
             .groupBy("component", "low", "high")
             .applyInPandas(_links_in_part(width, percent), "a long, b long"))
    found = connected_components(links).withColumnRenamed("node", "rep")

    return (sketch.join(copies, same_set, "left")
            .withColumn("rep", F.expr("if(n_shingles > 0 AND doc_id IS NOT NULL, "
                                      "coalesce(rep, doc_id), doc_id)"))
            .join(found, "rep", "left")
            .withColumn("component_id", F.coalesce("component", "rep"))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, on four-word shingles."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicates(docs, width=4)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, on
    five-word shingles."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])
