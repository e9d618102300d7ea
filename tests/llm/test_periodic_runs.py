"""Periodic runs against a plain comparison of every word with every other."""

from __future__ import annotations

import random

import numpy as np

from starlens.llm.periodic_runs import collapse_runs, digest_runs


def plain_runs(words, least=12):
    """All runs by trying every period at every word."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            size = end - at + period
            if end > at and size >= max(least, 2 * period):
                found.setdefault((at, size), period)
            at = end + 1
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_text(rng):
    words = []
    for _ in range(rng.randint(0, 8)):
        phrase = [rng.choice("abc") for _ in range(rng.randint(1, 70))]
        if rng.random() < 0.4:
            phrase = (phrase[:3] * 20)[:rng.randint(5, 50)]
        words += phrase * rng.randint(1, 4) + phrase[:rng.randint(0, len(phrase))]
    return words


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(5)
    texts = [made_up_text(rng) for _ in range(300)] + [["a"] * 3000, ["a", "b"] * 60 + ["b", "a"] * 60]
    docs = spark.createDataFrame([(i, "\t ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    rows = collapse_runs(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row.doc_id]
        want = plain_runs(words) if len(words) < 2000 else [(0, 3000, 1)]
        assert [tuple(r) for r in row.runs] == want
        dropped = np.zeros(len(words), dtype=bool)
        for start, length, period in want:
            dropped[start + period:start + length] = True
        assert row.collapsed == " ".join(w for w, gone in zip(words, dropped) if not gone)


def test_odd_rows_and_digests(spark):
    big = 2**53 + 1
    rows = [(None, "x " * 12, "en"), (big, None, "en"), (1, "", None), (2, " \n\t", "de"), (2, " \n\t", "de"),
            (3, "a b c " * 4 + "d d", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli)
           for r in digest_runs(collapse_runs(docs)).collect()}
    none = (0, None, None, None, None)
    assert got == {(None, 1, 0, 12, 1, 12000), (big, *none), (1, *none), (2, *none), (3, 1, 0, 12, 3, 4000)}
    assert collapse_runs(docs).count() == len(rows) and collapse_runs(docs.limit(0)).count() == 0
