"""Rating preparation and neighbour recommenders.

Ratings of one city and category pattern are coded to dense integers in
order of first appearance, sampled to an exact size by a seeded hash and
split into training and test rows. Neighbour models compute similarities
only for the users (or items) that a prediction needs, never all pairs.
Users and items are compared in blocks (see ``neighbours``); only items with
more ratings than a block holds are joined to the other ratings of their raters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.columns import seeded_order, seeded_uniform
from starlens.functions.indexing import dense_index
from starlens.operators.neighbours import (
    DIGITS, ITEM_RATINGS_IN_BLOCK, USERS_AT_ONCE, best_items, nearest_rated, nearest_raters)
from starlens.operators.prep import focus_city, open_businesses
from starlens.session import cut_lineage, output_dir
from starlens.sources.tables import load_tables

DEFAULT_SAMPLE = 29158
DEFAULT_TEST_FRACTION = 0.01
DEFAULT_K = 40
DEFAULT_PATTERN = "restaurant"
PAIRS_AT_ONCE = 200_000_000  # ratings of one item by two users that one task compares


@dataclass(frozen=True)
class Interactions:
    ratings: DataFrame
    user_codes: DataFrame
    item_codes: DataFrame


def _first_appearance_codes(rows: DataFrame, key: str, code: str) -> DataFrame:
    """(key, code): 0-based codes in order of each key's first review_id."""
    firsts = rows.groupBy(key).agg(F.min("review_id").alias("_first"))
    return dense_index(firsts, ["_first"], name=code).select(key, code)


def prepare_interactions(businesses: DataFrame, reviews: DataFrame, city=None,
                         pattern: str | None = None) -> Interactions:
    """Coded (user, business, stars) ratings with both code mappings.

    In order: distinct reviews with stars of open businesses of ``city``
    whose categories match ``pattern`` (case-insensitive); codes by first
    appearance in review_id order; only businesses with two or more such
    reviews; the first review per (user, business). Codes keep the gaps the
    later steps leave. Without a city, businesses of all cities count; without
    a pattern, those of all categories and of none.
    """
    chosen = open_businesses(businesses, city)
    if pattern is not None:
        chosen = chosen.where(F.col("categories").rlike("(?iu)" + pattern))
    chosen = chosen.select("business_id")
    rows = (reviews.where(F.col("stars").isNotNull())
            .select("review_id", "user_id", "business_id", "stars")
            .join(chosen, "business_id", "left_semi")
            .dropDuplicates(["review_id"]))
    rows = cut_lineage(rows)
    users = _first_appearance_codes(rows, "user_id", "user_code")
    items = _first_appearance_codes(rows, "business_id", "item_code")
    supported = rows.groupBy("business_id").agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") > 1).select("business_id")
    kept = (rows.join(supported, "business_id", "left_semi")
            .groupBy("user_id", "business_id")
            .agg(F.min_by("stars", "review_id").alias("stars")))
    ratings = (kept.join(users, "user_id").join(items, "business_id")
               .select("user_code", "item_code", "stars", "user_id", "business_id"))
    return Interactions(ratings, users, items)


def split_ratings(ratings: DataFrame, n: int | None = DEFAULT_SAMPLE,
                  test_fraction: float = DEFAULT_TEST_FRACTION, seed: int = 42) -> DataFrame:
    """Exactly n rows drawn without replacement, ceil(test_fraction * n) of
    them marked in_test; None takes every rating.

    Rows are ordered by a seeded hash of their key (ties by key) and
    numbered with a distributed global index, so the draw is the same on
    any cluster and no task gathers the sample.
    """
    keyed = ratings.select("user_code", "item_code", "stars")
    available = keyed.count()
    n = available if n is None else n
    if available < n:
        raise ValueError(f"cannot draw {n} ratings from {available}")
    n_test = math.ceil(test_fraction * n)
    ordered = keyed.withColumn("_h", seeded_order(seed, F.col("user_code"), F.col("item_code")))
    numbered = dense_index(ordered, ["_h", "user_code", "item_code"], name="_idx")
    return (numbered.where(F.col("_idx") < n)
            .select("user_code", "item_code", "stars", (F.col("_idx") < n_test).alias("in_test")))


def training(split: DataFrame) -> DataFrame:
    return split.where(~F.col("in_test")).select("user_code", "item_code", "stars")


def test_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("in_test")).select("user_code", "item_code", "stars")


def rating_range(train: DataFrame) -> tuple[float, float, float, float]:
    """(mean, population deviation, min, max) of training stars: one row."""
    row = train.agg(F.avg("stars"), F.stddev_pop("stars"), F.min("stars"), F.max("stars")).first()
    if row[0] is None:
        raise ValueError("no training ratings")
    return float(row[0]), float(row[1]), float(row[2]), float(row[3])


def clip(est, lo: float, hi: float):
    """est limited to [lo, hi]; null stays null (greatest and least skip nulls)."""
    return F.when(est.isNotNull(), F.least(F.greatest(est, F.lit(lo)), F.lit(hi)))


def random_baseline(split: DataFrame, seed: int = 42) -> DataFrame:
    """Each test rating predicted by a normal draw with the training mean
    and population deviation (Box-Muller on two seeded hashes of the key),
    clipped to the training star range."""
    mu, sigma, lo, hi = rating_range(training(split))
    keys = (F.col("user_code"), F.col("item_code"))
    u1, u2 = seeded_uniform(seed, *keys), seeded_uniform(seed + 1, *keys)
    z = F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
    return test_rows(split).withColumn("est", clip(F.lit(mu) + F.lit(sigma) * z, lo, hi))


def _requested(train: DataFrame, users: DataFrame | Sequence[int]) -> DataFrame:
    """Distinct non-null user codes of a table or a list."""
    if not isinstance(users, DataFrame):
        users = train.sparkSession.createDataFrame([(int(u),) for u in users], "user_code bigint")
    return users.where(F.col("user_code").isNotNull()).select("user_code").distinct()


def unseen_items(train: DataFrame, users: DataFrame | Sequence[int]) -> DataFrame:
    """(user_code, item_code) for each requested user and training item the
    user has no training rating for; unknown users get every item.

    ``users`` is a table with a user_code column, of any length, or a list.
    The result has nearly users x items rows; users meet the items part by
    part, so that its rows come from as many tasks as the session shuffles to.
    """
    parts = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    items = train.select("item_code").distinct().withColumn(
        "_part", F.pmod(F.xxhash64("item_code"), F.lit(parts)).cast("int"))
    spread = _requested(train, users).select(
        "user_code", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"))
    return (spread.join(items, "_part").select("user_code", "item_code")
            .join(train.select("user_code", "item_code"), ["user_code", "item_code"], "left_anti"))


def msd_similarity(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """(a, b, sim) from co-rating rows (a, b, ra, rb): 1 / (1 + mean (ra - rb)^2)."""
    return pairs.groupBy(a, b).agg(
        (1.0 / (1.0 + F.avg(F.pow(F.col("ra") - F.col("rb"), 2)))).alias("sim"))


def item_similarities(train: DataFrame, targets: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """(item_code, other, sim) for every target item and every training item
    sharing a rater (the item itself included, with sim 1), or only those of
    ``others`` (item_code)."""
    mine = train.join(targets.select("item_code").distinct(), "item_code") \
        .select("item_code", "user_code", F.col("stars").alias("ra"))
    theirs = (train if others is None else train.join(others, "item_code", "left_semi")) \
        .select(F.col("item_code").alias("other"), "user_code", F.col("stars").alias("rb"))
    return msd_similarity(mine.join(theirs, "user_code"), "item_code", "other")


def _weighted_top_k(cands: DataFrame, k: int) -> DataFrame:
    """(user_code, item_code, _est) from neighbour rows (user_code,
    item_code, other, sim, r): the k of highest sim, ties by smaller other."""
    w = Window.partitionBy("user_code", "item_code").orderBy(F.col("sim").desc(),
                                                             F.col("other").asc())
    top = cands.where(F.col("sim") > 0).withColumn("_rank", F.row_number().over(w)) \
        .where(F.col("_rank") <= k)
    return top.groupBy("user_code", "item_code").agg(
        (F.sum(F.col("sim") * F.col("r")) / F.sum("sim")).alias("_est"))


def user_neighbour_estimates(train: DataFrame, targets: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """(user_code, item_code, _est) for target pairs that have a neighbour:
    raters of the item among the user's positive-similarity users."""
    return _weighted_top_k(nearest_raters(train, targets, k), k)


def item_neighbour_estimates(train: DataFrame, targets: DataFrame, k: int = DEFAULT_K,
                             size: int = ITEM_RATINGS_IN_BLOCK) -> DataFrame:
    """(user_code, item_code, _est): the user's ratings of the items most
    similar to the target item. Items with more than ``size`` ratings, few at
    most, are compared by joins."""
    near, busy = nearest_rated(train, targets, k, size)
    if not busy.isEmpty():
        asked = targets.select("user_code", "item_code").distinct()
        sims = item_similarities(train, asked.join(busy, "item_code", "left_semi")).unionByName(
            item_similarities(train, asked.join(busy, "item_code", "left_anti"), busy))
        own = train.select("user_code", F.col("item_code").alias("other"), F.col("stars").alias("r"))
        near = near.unionByName(asked.join(own, "user_code").join(sims, ["item_code", "other"]).select(near.columns))
    return _weighted_top_k(near, k)


def _with_fallback(targets: DataFrame, estimates: DataFrame, mu: float, lo: float,
                   hi: float) -> DataFrame:
    joined = targets.join(estimates, ["user_code", "item_code"], "left")
    return joined.select(
        "user_code", "item_code", "stars",
        F.coalesce(clip(F.col("_est"), lo, hi), F.lit(mu)).alias("est"),
        F.col("_est").isNull().alias("impossible"))


def user_knn(split: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Test predictions of the user neighbour model, with fallback flag."""
    train = cut_lineage(training(split))
    mu, _, lo, hi = rating_range(train)
    targets = test_rows(split)
    return _with_fallback(targets, user_neighbour_estimates(train, targets, k), mu, lo, hi)


def item_knn(split: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Test predictions of the item neighbour model, with fallback flag."""
    train = cut_lineage(training(split))
    mu, _, lo, hi = rating_range(train)
    targets = test_rows(split)
    return _with_fallback(targets, item_neighbour_estimates(train, targets, k), mu, lo, hi)


def holdout_rmse(predictions: dict[str, DataFrame]) -> DataFrame:
    """(model, n, rmse, impossible) per named prediction table."""
    frames = [p.select(F.lit(name).alias("model"), "stars", "est",
                       (F.col("impossible") if "impossible" in p.columns else F.lit(False))
                       .alias("impossible"))
              for name, p in predictions.items()]
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("stars") - F.col("est"), 2))).alias("rmse"),
        F.count(F.when(F.col("impossible"), 1)).alias("impossible"))


def prediction_diagnostics(predictions: DataFrame, train: DataFrame, n: int = 10) -> DataFrame:
    """The n best and n worst predictions by |stars - est|, each with the
    training rating counts of its user and item (0 when unseen)."""
    users = train.groupBy("user_code").agg(F.count(F.lit(1)).alias("user_n_rated"))
    items = train.groupBy("item_code").agg(F.count(F.lit(1)).alias("item_n_rated"))
    rows = cut_lineage(predictions.select("user_code", "item_code", "stars", "est",
                                          F.abs(F.col("stars") - F.col("est")).alias("err")))
    best = rows.orderBy(F.col("err").asc(), "user_code", "item_code").limit(n) \
        .withColumn("tag", F.lit("best"))
    worst = rows.orderBy(F.col("err").desc(), "user_code", "item_code").limit(n) \
        .withColumn("tag", F.lit("worst"))
    picked = best.unionByName(worst)
    return (picked.join(users, "user_code", "left").join(items, "item_code", "left")
            .select("tag", "user_code", "item_code", "stars", "est", "err",
                    F.coalesce("user_n_rated", F.lit(0)).alias("user_n_rated"),
                    F.coalesce("item_n_rated", F.lit(0)).alias("item_n_rated"))
            .orderBy("tag", "err", "user_code", "item_code"))


def recommend_top_n(train: DataFrame, users: DataFrame | Sequence[int], n: int = 10,
                    k: int = DEFAULT_K, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """(user_code, rank, item_code, est): each requested user's n unrated
    training items of highest user-neighbour estimate, ties by item_code.

    Users are compared with everyone who rated an item of theirs, and those of a
    popular item with all its raters. One task takes as many users as keep it
    within about ``pairs_at_once`` such comparisons.
    """
    train = cut_lineage(train)
    mu, _, lo, hi = rating_range(train)
    users = cut_lineage(_requested(train, users))
    raters = train.groupBy("item_code").agg(F.count(F.lit(1)).cast("double").alias("_n"))
    pairs = (train.join(users, "user_code", "left_semi").join(raters, "item_code").agg(F.sum("_n")).first()[0] or 0.0)
    turns = max(int(pairs // pairs_at_once), users.count() // USERS_AT_ONCE) + 1
    best, spread = best_items(train, users, n, k, mu, (lo, hi), turns)
    pair = ["user_code", "item_code"]
    others = cut_lineage(users.crossJoin(spread).join(train.select(*pair), pair, "left_anti"))
    if not others.isEmpty():
        est = F.coalesce(clip(F.col("_est"), lo, hi), F.lit(mu))
        best = best.unionByName(others.join(user_neighbour_estimates(train, others, k), pair, "left")
                                .select(*pair, F.round(est, DIGITS).alias("est")))
    w = Window.partitionBy("user_code").orderBy(F.col("est").desc(), F.col("item_code").asc())
    return (best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("user_code", F.col("rank").cast("int"), "item_code", "est"))


# ---------------------------------------------------------------- jobs

def job_interactions(spark: SparkSession, data_dir: str, store: bool = False) -> Interactions:
    """Ratings of restaurants in the city with most open businesses."""
    t = load_tables(spark, data_dir)
    inter = prepare_interactions(t.businesses, t.reviews, _focus_city_name(t.businesses),
                                 DEFAULT_PATTERN)
    if store:
        out = output_dir(spark, "interactions")
        inter.user_codes.write.mode("errorifexists").parquet(f"{out}/user_codes")
        inter.item_codes.write.mode("errorifexists").parquet(f"{out}/item_codes")
        inter.ratings.write.mode("errorifexists").parquet(f"{out}/ratings")
        return Interactions(spark.read.parquet(f"{out}/ratings"),
                            spark.read.parquet(f"{out}/user_codes"),
                            spark.read.parquet(f"{out}/item_codes"))
    return inter


def _focus_city_name(businesses: DataFrame) -> str:
    row = focus_city(businesses).first()
    if row is None:
        raise ValueError("no open business with a city")
    return row[0]


def job_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating, 1% held out."""
    ratings = cut_lineage(job_interactions(spark, data_dir).ratings)
    return cut_lineage(split_ratings(ratings, n=None, test_fraction=DEFAULT_TEST_FRACTION, seed=42))


def job_users(split: DataFrame) -> DataFrame:
    """Every user with a held-out rating, and one that training never saw."""
    unknown = split.sparkSession.range(1).select(F.lit(-1).cast("long").alias("user_code"))
    return split.where(F.col("in_test")).select("user_code").distinct().unionByName(unknown)


def prepare_interactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_interactions(spark, data_dir, store=True).ratings


def split_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_split(spark, data_dir)


def random_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return random_baseline(job_split(spark, data_dir))


def unseen_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    split = job_split(spark, data_dir)
    return unseen_items(training(split), job_users(split))


def user_knn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_knn(job_split(spark, data_dir))


def item_knn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_knn(job_split(spark, data_dir))


def knn_holdout_rmse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    split = job_split(spark, data_dir)
    return holdout_rmse({"user_knn": user_knn(split), "item_knn": item_knn(split)})


def prediction_diagnostics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    split = job_split(spark, data_dir)
    return prediction_diagnostics(user_knn(split), training(split), n=10)


def recommend_everyone(train: DataFrame, users: DataFrame, n: int = 10, k: int = DEFAULT_K,
                       pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """``recommend_top_n``, stored, for any number of users."""
    return cut_lineage(recommend_top_n(train, users, n, k, pairs_at_once))


def recommend_top_n_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations for every user with a rating, and for one that training never saw."""
    split = job_split(spark, data_dir)
    everyone = split.select("user_code").unionByName(job_users(split))
    return recommend_everyone(training(split), everyone, n=10)


# ----------------------------------------------------- reference SQL (DuckDB)

PREPARE_INTERACTIONS_SQL = """
WITH city AS (SELECT city FROM businesses WHERE is_open = 1 AND city IS NOT NULL
              GROUP BY city ORDER BY count(*) DESC, city ASC LIMIT 1),
chosen AS (SELECT business_id FROM businesses
           WHERE is_open = 1 AND city = (SELECT city FROM city)
             AND categories IS NOT NULL AND regexp_matches(categories, 'restaurant', 'i')),
rows AS (SELECT DISTINCT ON (review_id) review_id, user_id, business_id, stars FROM reviews
         WHERE stars IS NOT NULL AND business_id IN (SELECT business_id FROM chosen)),
uc AS (SELECT user_id, row_number() OVER (ORDER BY min(review_id)) - 1 AS user_code
       FROM rows GROUP BY user_id),
ic AS (SELECT business_id, row_number() OVER (ORDER BY min(review_id)) - 1 AS item_code
       FROM rows GROUP BY business_id),
supported AS (SELECT business_id FROM rows GROUP BY business_id HAVING count(*) > 1),
kept AS (SELECT user_id, business_id, arg_min(stars, review_id) AS stars FROM rows
         WHERE business_id IN (SELECT business_id FROM supported) GROUP BY user_id, business_id)
SELECT uc.user_code, ic.item_code, kept.stars, kept.user_id, kept.business_id
FROM kept JOIN uc USING (user_id) JOIN ic USING (business_id)
"""
