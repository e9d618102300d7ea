"""Near-duplicate components against all pairs of small, made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from starlens.llm import shingles
from starlens.llm.components import connected_components
from starlens.llm.near_duplicates import joint_estimate, near_duplicates


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    if not words:
        return frozenset()
    k = min(width, len(words))
    return frozenset(tuple(words[i:i + k]) for i in range(len(words) - k + 1))


def brute_components(docs, width, percent):
    sets = {i: shingle_set(t, width) for i, t in docs}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                u, v = find(a), find(b)
                root[max(u, v)] = min(u, v)
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_docs(seed=5):
    rng = random.Random(seed)
    vocab = [f"w{i}" for i in range(400)] + ["Été", "ÀB", "x y"]
    docs, i = [], 0
    for _ in range(12):
        base = rng.choices(vocab, k=rng.randint(30, 200))
        for _ in range(rng.randint(1, 9)):
            text = list(base)
            for _ in range(rng.randint(0, len(base) // 12)):
                text[rng.randrange(len(text))] = rng.choice(vocab)
            docs.append((i, rng.choice([" ", "\n", "\t "]).join(text)))
            i += 1
    odd = [None, "", " \t\n", "one", "ONE", "one two", "One  two", "one two three", "ÉTÉ", "été",
           "same same same same same same", "same same same same"]
    return docs + [(i + k, t) for k, t in enumerate(odd)]


@pytest.mark.parametrize("width", [4, 5])
def test_components_match_all_pairs(spark, width):
    docs = made_up_docs()
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, rep string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, width).collect()}
    assert got == brute_components(docs, width, 80)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    text = "a b c d e f g"
    rows = near_duplicates(spark.createDataFrame(
        [(3, text), (3, text), (1, text), (None, text)], schema)).collect()
    assert sorted((r.doc_id or -1, r.component_id, r.kept) for r in rows) == [
        (-1, None, True), (1, 1, True), (3, 1, False), (3, 1, False)]


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 5), (None, 3)],
                                  "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 10 for i in range(10, 61)}


def test_registers_merge_and_estimate():
    rng = np.random.default_rng(1)
    pool = np.unique(rng.integers(0, 2**63, 3000).astype(np.uint64))
    a, b = np.sort(pool[:2000]), np.sort(pool[500:2600])
    ra, rb = shingles.registers(a, 900), shingles.registers(b, 900)
    union = shingles.registers(np.union1d(a, b), 900)
    assert (union == np.maximum(ra, rb)).all()
    est = joint_estimate((ra > rb).sum(), (ra < rb).sum(), float(len(a)), float(len(b)), 900)
    assert abs(est - 1500 / 2600) < 0.08
