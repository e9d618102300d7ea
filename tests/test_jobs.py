"""Whole jobs over stored tables: JSON Lines import, clean reviews, sentiment
by month, forecasts by the best model, and reports on friends."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from starlens.operators.friends import friend_agreement
from starlens.plans import forecasts, reviews
from starlens.sources.tables import SCHEMAS, SchemaMismatch, import_json_lines, load_tables

REVIEW = {"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 4.0, "useful": 0,
          "funny": 0, "cool": 0, "text": "line one\nline two", "date": "2019-03-05 18:22:07"}


@pytest.fixture
def source(tmp_path):
    """Writes the three files; the given lines become the review file."""
    def write(lines):
        folder = tmp_path / "source"
        folder.mkdir()
        for table in ("businesses", "users"):
            empty = dict.fromkeys(SCHEMAS[table].fieldNames())
            (folder / f"{table}.json").write_text(json.dumps(empty) + "\n")
        (folder / "reviews.json").write_text("".join(line + "\n" for line in lines))
        return str(folder), str(tmp_path / "stored")
    return write


def test_json_lines_keep_values_and_ignore_other_fields(spark, source):
    second = {**REVIEW, "review_id": "r2", "text": "", "date": "2019-03-05 18:22:07.25", "x": 1}
    del second["stars"]
    a, b = import_json_lines(spark, *source([json.dumps(REVIEW), json.dumps(second)])) \
        .orderBy("review_id").collect()
    assert (a.text, a.stars, a.date) == ("line one\nline two", 4.0, dt.datetime(2019, 3, 5, 18, 22, 7))
    assert (b.text, b.stars, b.date.microsecond) == ("", None, 250000)


def test_json_lines_without_a_declared_column_stop(spark, source):
    short = {k: v for k, v in REVIEW.items() if k != "useful"}
    with pytest.raises(SchemaMismatch, match="useful"):
        import_json_lines(spark, *source([json.dumps(short)]))


@pytest.mark.parametrize("line", ['{"review_id": "r2", ', "[1, 2]", "17"])  # broken on purpose
def test_lines_that_are_no_objects_stop(spark, source, line):
    with pytest.raises(SchemaMismatch, match="JSON object"):
        import_json_lines(spark, *source([json.dumps(REVIEW), line]))


@pytest.mark.parametrize("field,value", [("stars", "many"), ("useful", 1.5), ("date", "yesterday")])
def test_values_of_another_type_stop(spark, source, field, value):
    with pytest.raises(Exception, match="(?i)malformed"):
        import_json_lines(spark, *source([json.dumps({**REVIEW, field: value})]))


def test_curated_and_unmatched_reviews_are_all_reviews(spark, tiny_dir, tmp_path):
    t = load_tables(spark, tiny_dir)
    kept = reviews.curated_reviews(t.businesses, t.users, t.reviews, str(tmp_path / "out"))
    apart = spark.read.parquet(str(tmp_path / "out" / "unmatched"))
    ids = [r[0] for r in kept.select("review_id").unionByName(apart.select("review_id")).collect()]
    assert apart.columns == t.reviews.columns
    assert len(ids) == len(set(ids)) == t.reviews.select("review_id").distinct().count()


def test_sentiment_follows_the_texts(spark, small_dir, tmp_path):
    t = load_tables(spark, small_dir)
    monthly = reviews.sentiment_tracking(t.reviews, str(tmp_path / "out"))
    assert monthly.where("positive + negative <> reviews OR net <> positive - negative").isEmpty()
    stars = (t.reviews.where("text IS NOT NULL").dropDuplicates(["review_id"])
             .groupBy("business_id", F.trunc("date", "month").alias("month"))
             .agg(F.count("*").alias("n"), F.count(F.when(F.col("stars") >= 4, 1)).alias("good"),
                  F.count(F.when(F.col("stars") <= 2, 1)).alias("bad")))
    both = monthly.join(stars, ["business_id", "month"])
    assert both.count() == monthly.count() == stars.count()

    def share(rows):
        return rows.agg(F.sum("positive") / F.sum("reviews")).first()[0]
    assert share(both.where("good = n")) - share(both.where("bad = n")) > 0.5


def test_each_business_gets_its_best_model(spark, tmp_path):
    rows = []
    for name, counts in {"flat": [3] * 20, "rising": list(range(1, 21)), "new": [2, 5]}.items():
        for month, count in enumerate(counts):
            day = dt.datetime(2018 + month // 12, month % 12 + 1, 9)
            rows += [(f"{name}-{month}-{i}", name, day) for i in range(count)]
    table = spark.createDataFrame(rows, "review_id string, business_id string, date timestamp_ntz")
    out = forecasts.best_forecasts(table, str(tmp_path / "out"), h=3)
    last = {r.business_id: r for r in out.where("step = 3").collect()}
    assert out.count() == 9
    assert (last["flat"].model, last["flat"].rmse, last["flat"].forecast) == (
        "simple", pytest.approx(0), pytest.approx(3))
    assert (last["rising"].model, last["rising"].forecast) == ("holt", pytest.approx(23))
    assert (last["new"].model, last["new"].rmse) == ("simple", None)
    assert last["new"].period == dt.date(2018, 5, 1)


def test_ties_within_rounding_go_to_the_simpler_model(spark):
    errors = spark.createDataFrame([("b", "simple", 1.0 + 5e-10), ("b", "holt", 1.0),
                                    ("c", "simple", 1.1), ("c", "holt", 1.0)],
                                   "business_id string, model string, rmse double")
    assert {r.business_id: r.model for r in forecasts.best_models(errors).collect()} == {
        "b": "simple", "c": "holt"}


def test_friends_and_others_on_one_business(spark, tiny_dir):
    users = load_tables(spark, tiny_dir).users.limit(1)
    people = None
    for name, listed in (("A", "B"), ("B", "None"), ("C", "None")):
        row = users.withColumn("user_id", F.lit(name)).withColumn("friends", F.lit(listed))
        people = row if people is None else people.unionByName(row)
    rated = spark.createDataFrame([("1", "A", "b", 5.0), ("2", "B", "b", 4.0), ("3", "C", "b", 4.0),
                                   ("4", "C", "b", float("nan"))],
                                  "review_id string, user_id string, business_id string, stars double")
    out = {r.relation: tuple(r)[1:] for r in friend_agreement(people, rated).collect()}
    assert out == {"friends": (1, 0.0, 1.0), "others": (2, 0.5, 0.5)}
