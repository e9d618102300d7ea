"""Text queries against plain-Python versions on rows built here, and the
sentiment report against counts done by hand."""

from __future__ import annotations

import math
import re

from starlens.functions.columns import english_stop_words
from starlens.operators import text

STOP = english_stop_words()

# Made-up review texts for the test, with odd spacing, scripts and emoji.
TEXTS = [
    ("r1", "Great food. Really great!  The café was ok?No break here\nNew line starts"),
    ("r2", "  ALL CAPS TEXT.  \n\n  Blank lines above.  "),
    ("r3", ""),
    ("r4", None),
    ("r5", "Emoji 😀 here... and don't stop!Then more. Ünïcödé wörds 123 a b"),
    ("r1", "Great food. Really great!  The café was ok?No break here\nNew line starts"),
]


def brute_sentences(t):
    parts = re.split(r"(?<=[.!?])\s+|\r\n|[\n\r\x0b\x0c\x85  ]", t)
    return [p for p in parts if p.strip()]


def frame(spark):
    return spark.createDataFrame([(i, t) for i, t in TEXTS], "review_id string, text string")


def test_tokenize_matches_python(spark):
    got = sorted(tuple(r) for r in text.tokenize_reviews(frame(spark), STOP).collect())
    want = []
    for rid, t in dict(TEXTS).items():
        if not t:
            continue
        for si, s in enumerate(brute_sentences(t)):
            for pi, tok in enumerate(re.findall(r"[\w']+|[^\s\w']", s.replace("_", "\x00"))):
                tok = tok.replace("\x00", "_")
                want.append((rid, si, pi, tok, tok.lower() in STOP))
    want = sorted(want)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert got == want


def test_top_words_matches_python(spark):
    got = [(r["token"], r["count"]) for r in text.top_words(frame(spark), STOP, k=5).collect()]
    counts = {}
    for _, t in dict(TEXTS).items():
        for w in re.findall(r"\w{2,}", (t or "").lower()):
            if w not in STOP:
                counts[w] = counts.get(w, 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert got == want


def test_classification_report_by_hand(spark):
    rows = [("a", 1, 1, True), ("b", 1, 0, True), ("c", 0, 0, True), ("d", 0, 1, True),
            ("e", 1, 1, True), ("f", None, 1, True), ("g", 1, 0, False)]
    df = spark.createDataFrame(rows, "review_id string, label int, prediction int, in_test boolean")
    rep = {r["class"]: r for r in text.classification_report(df).collect()}
    p1, r1 = 2 / 3, 2 / 3
    p0, r0 = 1 / 2, 1 / 2
    assert math.isclose(rep["1"].precision, p1) and math.isclose(rep["1"].recall, r1)
    assert math.isclose(rep["0"].f1, 2 * p0 * r0 / (p0 + r0))
    assert rep["1"].support == 3 and rep["0"].support == 2
    assert rep["macro avg"].support == 5
    assert math.isclose(rep["weighted avg"].precision, (p0 * 2 + p1 * 3) / 5)
    empty = spark.createDataFrame([("z", 1, 1, False)], df.schema)
    assert all(r.precision == 0.0 for r in text.classification_report(empty).collect())


def test_sentiment_beats_majority(spark, small_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F
    from starlens.sources.tables import load_tables
    pred = text.predict_sentiment(load_tables(spark, small_dir).reviews).cache()
    test = pred.where("in_test and label is not null")
    acc = test.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    share = pred.where("not in_test and label is not null").agg(F.avg("label")).first()[0]
    assert acc >= max(share, 1 - share) + 0.05
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        test.withColumn("label", F.col("label").cast("double")))
    assert auc > 0.7
