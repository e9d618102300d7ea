"""Language models: every cut of a word is summed up, and held-out texts are
told apart."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlens.llm.language_id import LanguageModel, _automaton, identify_languages, learn_languages


def every_cut(word, pieces):
    """The summed probability of all ways to cut a word, one by one."""
    if not word:
        return 1.0
    return sum(pieces[word[:n]] * every_cut(word[n:], pieces)
               for n in range(1, len(word) + 1) if word[:n] in pieces)


def test_word_scores_sum_all_cuts():
    names = sorted({" ", " a", "a", "b", "ab", "ba", " ab", "bab", "aba", "Ã", "©", "Ã©"})
    weights = np.random.default_rng(2).random((len(names), 3))
    model = LanguageModel(["x", "y", "z"], np.zeros(3), names, np.log(weights))
    words = ["a", "abab", "bbaab", "é", "aéb", "b" * 30, "²"]
    got = model.word_scores(words, _automaton(names))
    for row, word in zip(got[:-1], words):
        form = (" " + word).encode().decode("latin-1")
        for k in range(3):
            assert row[k] == pytest.approx(np.log(every_cut(form, dict(zip(names, weights[:, k])))))
    assert (got[-1] == 0).all()  # no letter


def test_held_out_texts(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    learn, rest = F.col("doc_id") % 2 == 0, F.col("doc_id") % 2 == 1
    model = learn_languages(docs.where(learn), texts=100, rounds=2)
    got = identify_languages(docs.where(rest), model).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert (got["lang"] == got["lang_pred"]).mean() > 0.98 and got["score"].between(0, 1).all()


def test_odd_rows(spark):
    fields = "doc_id long, text string, lang string, score int"
    rows = [(2**53 + 1, "The cat sat", "en", 1), (None, "Der Hund lief", "de", 1), (3, None, "en", 1),
            (4, "12 ²!", "en", 1), (5, "die Katze", None, 1), (5, "die Katze", None, 1), (6, "x" * 100_000, None, 1)]
    docs = spark.createDataFrame(rows, fields)
    got = identify_languages(docs, learn_languages(docs, rounds=2)).collect()
    assert len(got) == len(rows)
    called = {r.doc_id: r.lang_pred for r in got}
    assert called[2**53 + 1] == "en" and called[None] == "de" and called[3] == called[4] == "und"
    assert {called[5], called[6]} <= {"en", "de"}
    nothing = learn_languages(docs.limit(0))
    assert {(r.lang_pred, r.score) for r in identify_languages(docs, nothing).collect()} == {("und", 0.0)}
