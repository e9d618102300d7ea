"""Whole job that checks the three tables before any analysis.

Each rule looks at the rows of one table and names those that break it. The
offending rows are stored with the rule's name, so that they can be mended or
left out, and the report counts them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.columns import strip
from starlens.operators.social import friend_pieces
from starlens.session import output_dir
from starlens.sources.tables import Tables, load_tables


def _repeated(table: DataFrame, key: str) -> DataFrame:
    """The keys that more than one row has."""
    return table.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)


def _missing(table: DataFrame, key: str, others: DataFrame) -> DataFrame:
    """The keys of ``table`` that ``others`` lack, null among them."""
    return table.select(key).distinct().join(others.select(key), key, "left_anti")


def _with_keys(table: DataFrame, keys: DataFrame, path: str) -> DataFrame:
    """The rows of ``table`` that have one of the distinct ``keys``.

    These are stored in ``path`` first: with their size known, a few go to all
    tasks, and whole rows with their texts need not move.
    """
    keys.write.mode("errorifexists").parquet(path)
    found = keys.sparkSession.read.parquet(path)
    same = reduce(Column.__and__, [table[c].eqNullSafe(found[c]) for c in found.columns])
    return table.join(found, same, "left_semi")


def _rules(t: Tables, keys_dir: str) -> Iterator[tuple[str, DataFrame, DataFrame]]:
    """(rule, rows looked at, those that break it)."""
    members = t.users.groupBy("user_id").agg(F.min("member_since").alias("_since"))
    friends = t.users.select("user_id", F.explode(
        F.filter(friend_pieces(F.col("friends")), lambda f: ~f.isin("", "None"))).alias("friend"))
    stars, text = F.col("stars"), F.col("text")
    by_members = t.reviews.join(members, "user_id")
    early = by_members.where("date < _since").select("user_id", "date").distinct()

    for rule, table, keys in [
            ("business_key", t.businesses, _repeated(t.businesses, "business_id")),
            ("user_key", t.users, _repeated(t.users, "user_id")),
            ("review_key", t.reviews, _repeated(t.reviews, "review_id")),
            ("review_business", t.reviews, _missing(t.reviews, "business_id", t.businesses)),
            ("review_user", t.reviews, _missing(t.reviews, "user_id", members))]:
        yield rule, table, _with_keys(table, keys, f"{keys_dir}/{rule}")
    yield "friend_user", friends, friends.join(members.select(F.col("user_id").alias("friend")), "friend", "left_anti")
    yield "review_stars", t.reviews, t.reviews.where(stars.isNull() | F.isnan(stars) | (stars < 1) | (stars > 5))
    yield "review_text", t.reviews, t.reviews.where(text.isNull() | (strip(text) == ""))
    yield "review_date", by_members, _with_keys(t.reviews, early, f"{keys_dir}/review_date")


def _stored_row(rule: str) -> list[Column]:
    return [F.lit(rule).alias("rule"), F.to_json(F.struct("*")).alias("row")]


def dataset_audit(t: Tables, out_dir: str) -> DataFrame:
    """(rule, checked, broken) for every rule, also for those that nothing breaks.

    Repeated rows count each time. Stores (rule, row) of every row or friend id
    that breaks a rule as ``offending``, the row as JSON, the ``keys`` of the rules
    on ids and dates, and the ``report``.
    """
    spark = t.users.sparkSession
    rules = list(_rules(t, f"{out_dir}/keys"))
    for rule, _, broken in rules:
        broken.select(*_stored_row(rule)).write.mode("append").parquet(f"{out_dir}/offending")
    counts = spark.read.parquet(f"{out_dir}/offending").groupBy("rule").agg(F.count(F.lit(1)).alias("broken"))
    checked = reduce(DataFrame.unionByName, [
        rows.agg(F.count(F.lit(1)).alias("checked")).select(F.lit(rule).alias("rule"), "checked")
        for rule, rows, _ in rules])
    (checked.join(counts, "rule", "left").select("rule", "checked", F.coalesce("broken", F.lit(0)).alias("broken"))
     .write.mode("errorifexists").parquet(f"{out_dir}/report"))
    return spark.read.parquet(f"{out_dir}/report")


def dataset_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset_audit(load_tables(spark, data_dir), output_dir(spark, "audit"))


# ----------------------------------------------------- reference SQL (DuckDB)

DATASET_AUDIT_SQL = r"""
WITH f AS (SELECT unnest(string_split(friends, ', ')) AS friend FROM users WHERE friends NOT IN ('', 'None')),
m AS (SELECT user_id, min(member_since) AS since FROM users GROUP BY user_id)
SELECT 'business_key' AS rule, count(*) AS checked, count(*) FILTER (WHERE n > 1) AS broken
FROM (SELECT count(*) OVER (PARTITION BY business_id) AS n FROM businesses)
UNION ALL SELECT 'user_key', count(*), count(*) FILTER (WHERE n > 1)
FROM (SELECT count(*) OVER (PARTITION BY user_id) AS n FROM users)
UNION ALL SELECT 'review_key', count(*), count(*) FILTER (WHERE n > 1)
FROM (SELECT count(*) OVER (PARTITION BY review_id) AS n FROM reviews)
UNION ALL SELECT 'review_business', count(*),
  count(*) FILTER (WHERE business_id NOT IN (SELECT business_id FROM businesses)) FROM reviews
UNION ALL SELECT 'review_user', count(*), count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM m)) FROM reviews
UNION ALL SELECT 'friend_user', count(*), count(*) FILTER (WHERE friend NOT IN (SELECT user_id FROM m))
FROM f WHERE friend NOT IN ('', 'None')
UNION ALL SELECT 'review_stars', count(*),
  count(*) FILTER (WHERE stars IS NULL OR isnan(stars) OR stars < 1 OR stars > 5) FROM reviews
UNION ALL SELECT 'review_text', count(*), count(*) FILTER (WHERE text IS NULL OR NOT regexp_matches(text, '[^\s\p{Z}\x{85}]'))
FROM reviews
UNION ALL SELECT 'review_date', count(*), count(*) FILTER (WHERE date < since) FROM reviews JOIN m USING (user_id)
"""
