"""Hand-made rows on the edges of bins, fits and orders."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from starlens.functions.columns import equal_width_bin
from starlens.operators import explore, profile, recommend, timeseries
from starlens.sources.tables import Tables, load_tables


def test_count_on_a_bin_edge(spark):
    rows = [(f"r{b}-{i}", b) for b, n in (("a", 1), ("b", 18), ("c", 86)) for i in range(n)]
    df = spark.createDataFrame(rows, "review_id string, business_id string")
    got = {r.business_id: r.bin for r in explore.reviews_per_business(df).collect()}
    assert got == {"a": 1, "b": 101, "c": 500}


def test_values_lie_between_their_bins_edges(spark):
    lo, hi, bins = 1.0, 4.9, 20
    rows = [(round(1 + i / 100, 2),) for i in range(391)]
    df = spark.createDataFrame(rows, "x double").withColumn(
        "bin", equal_width_bin(F.col("x"), F.lit(lo), F.lit(hi), bins))
    width = (hi - lo) / bins
    for x, b in df.collect():
        assert lo + (b - 1) * width <= x and (x < lo + b * width or b == bins), (x, b)


def test_preview_shows_null_columns(spark, tiny_dir):
    t = load_tables(spark, tiny_dir)
    blank = Tables(t.businesses.withColumn("categories", F.lit(None).cast("string")), t.users, t.reviews)
    for r in profile.preview_rows(blank, 2).where("table = 'businesses'").collect():
        assert list(json.loads(r.row_json)) == t.businesses.columns


def test_diagnostics_are_ordered(spark):
    train = spark.createDataFrame([(i, i, 3.0) for i in range(30)], "user_code long, item_code long, stars double")
    predictions = train.withColumn("est", F.col("stars") + F.pmod(F.col("user_code") * 7, F.lit(30)) / 10)
    got = [(r.tag, r.err) for r in recommend.prediction_diagnostics(predictions, train, 5).collect()]
    assert got == sorted(got) and len(got) == 10


def test_split_takes_every_rating_or_fails(spark):
    ratings = spark.createDataFrame([(i, i % 7, 4.0) for i in range(250)], "user_code long, item_code long, stars double")
    split = recommend.split_ratings(ratings, n=None)
    assert split.count() == 250 and split.where("in_test").count() == 3
    with pytest.raises(ValueError):
        recommend.split_ratings(ratings, n=251)


def test_no_fit_gives_null_errors(spark, tiny_dir):
    t = load_tables(spark, tiny_dir)
    frame = timeseries.regression_frame(timeseries.monthly_counts(t.reviews))
    none = spark.createDataFrame([("intercept", None)], "term string, coefficient double")
    row = timeseries.evaluate_regression(frame, none).first().asDict()
    assert row["rmse"] is None


def test_repeated_year_counts_once(spark, tiny_dir):
    reviews = load_tables(spark, tiny_dir).reviews
    assert timeseries.seasonal_pivot(reviews, [2015, 2015]).count() == timeseries.seasonal_pivot(reviews, [2015]).count()
