"""Friendship edges, per-user social scores, pair features and tie weights.

A user's current profile is the export with the largest review_count (see
``prep.latest_profiles``). Friend lists are packed ``", "``-separated
text; they become rows of (src, dst) or sorted id arrays. What two users share
is found from the one who has less: that user's friends or ratings travel to
the other's. So a user who sits in very many pairs and has very many ratings
costs as much as the ratings of the others in these pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.indexing import dense_index
from starlens.operators.prep import distinct_reviews, latest_profiles
from starlens.sources.tables import load_tables

ELITE_CAP = 5


def friend_pieces(friends: Column) -> Column:
    """The ids of a packed friend list; 'None', '' and null give none."""
    return F.when(friends.isNull() | friends.isin("None", ""), F.array().cast("array<string>")) \
        .otherwise(F.split(friends, ", "))


def listed_friends(users: DataFrame) -> DataFrame:
    """(src, dst) for each listed friend id, known or not."""
    profiles = latest_profiles(users.select("user_id", "name", "review_count", "fans",
                                            "friends"))
    return profiles.select(F.col("user_id").alias("src"),
                           F.explode(friend_pieces(F.col("friends"))).alias("dst"))


def friend_edges(users: DataFrame) -> DataFrame:
    """(src, dst) for each listed friend id that is a user_id; repeats and
    self-edges stay."""
    known = users.select(F.col("user_id").alias("dst")).distinct()
    return listed_friends(users).join(known, "dst", "left_semi").select("src", "dst")


def elite_score(elite: Column) -> Column:
    """Pieces of the elite text split on ',', capped; '' and null count one."""
    return F.least(F.size(F.split(F.coalesce(elite, F.lit("")), ",")), F.lit(ELITE_CAP)) \
        .cast("long")


def elite_years(elite: Column) -> Column:
    """Pieces of the elite text made only of digits; '' gives 0."""
    pieces = F.split(F.coalesce(elite, F.lit("")), ",")
    return F.size(F.filter(pieces, lambda p: p.rlike("^[0-9]+$"))).cast("long")


def fan_score(fans: Column) -> Column:
    return F.coalesce(fans, F.lit(0)).cast("double") / 100.0


def user_social_scores(users: DataFrame) -> DataFrame:
    """Elite score, strict elite years and fan score of each current profile."""
    p = latest_profiles(users.select("user_id", "name", "review_count", "fans", "friends",
                                     "elite"))
    return p.select("user_id", elite_score(F.col("elite")).alias("elite_score"),
                    elite_years(F.col("elite")).alias("elite_years"),
                    fan_score(F.col("fans")).alias("fan_score"))


def friend_sets(users: DataFrame) -> DataFrame:
    """(user_id, friend_set): the sorted distinct friend ids of each profile,
    with the profile's elite and fans."""
    p = latest_profiles(users.select("user_id", "name", "review_count", "fans", "friends",
                                     "elite"))
    return p.select("user_id", F.array_sort(F.array_distinct(friend_pieces(F.col("friends"))))
                    .alias("friend_set"), "elite", "fans")


def user_ratings(reviews: DataFrame) -> DataFrame:
    """(user_id, business_id, stars): per user and business the review with
    the smallest review_id among reviews with stars."""
    r = distinct_reviews(reviews, ["user_id", "business_id", "stars"]) \
        .where(F.col("stars").isNotNull())
    return (r.groupBy("user_id", "business_id")
            .agg(F.min_by("stars", "review_id").alias("stars")))


def default_pairs(users: DataFrame) -> DataFrame:
    return friend_edges(users).distinct()


def _lesser_first(pairs: DataFrame, sizes: DataFrame, how: str = "inner") -> DataFrame:
    """``pairs`` with _less and _more, the user of the smaller ``sizes``
    (user_id, size) and the other one; without a size, a user counts 0."""
    sized = (pairs.join(sizes.select(F.col("user_id").alias("src"), F.col("size").alias("_s")), "src", how)
             .join(sizes.select(F.col("user_id").alias("dst"), F.col("size").alias("_d")), "dst", how))
    first = F.coalesce("_s", F.lit(0)) <= F.coalesce("_d", F.lit(0))
    return sized.select(*pairs.columns, F.when(first, F.col("src")).otherwise(F.col("dst")).alias("_less"),
                        F.when(first, F.col("dst")).otherwise(F.col("src")).alias("_more"))


def shared_ratings(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each row of ``pairs`` (src, dst and any others) for every business that
    both users rated, with business_id and the stars of src (a) and dst (b)."""
    sizes = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("size"))
    less = ratings.select(F.col("user_id").alias("_less"), "business_id", F.col("stars").alias("_l"))
    more = ratings.select(F.col("user_id").alias("_more"), "business_id", F.col("stars").alias("_m"))
    both = _lesser_first(pairs, sizes).join(less, "_less").drop("_less").join(more, ["_more", "business_id"])
    src_more = F.col("_more") == F.col("src")
    return both.select(*pairs.columns, "business_id",
                       F.when(src_more, F.col("_m")).otherwise(F.col("_l")).alias("a"),
                       F.when(src_more, F.col("_l")).otherwise(F.col("_m")).alias("b"))


def _friendships(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(src, dst, is_friend, common_friends) of each pair from ``friend_sets``."""
    less = sets.select(F.col("user_id").alias("_less"), F.col("friend_set").alias("_l"))
    more = sets.select(F.col("user_id").alias("_more"), F.col("friend_set").alias("_m"))
    both = (_lesser_first(pairs, sets.select("user_id", F.size("friend_set").alias("size")), "left")
            .join(less, "_less", "left").drop("_less").join(more, "_more", "left"))
    own = F.when(F.col("_more") == F.col("src"), F.col("_m")).otherwise(F.col("_l"))
    return both.select("src", "dst",
                       F.coalesce(F.array_contains(own, F.col("dst")), F.lit(False)).cast("int").alias("is_friend"),
                       F.coalesce(F.size(F.array_intersect("_l", "_m")), F.lit(0)).cast("long").alias("common_friends"))


def pair_social_features(users: DataFrame, reviews: DataFrame,
                         pairs: DataFrame | None = None) -> DataFrame:
    """Friendship flag, shared friends, shared and equally rated businesses,
    and the mean rating gap of each (src, dst) pair."""
    pairs = (pairs if pairs is not None else default_pairs(users)).select("src", "dst").distinct()
    social = _friendships(pairs, friend_sets(users))
    shared = (shared_ratings(pairs, user_ratings(reviews))
              .groupBy("src", "dst")
              .agg(F.count(F.lit(1)).alias("common_businesses"),
                   F.count(F.when(F.col("a") == F.col("b"), 1)).alias("same_ratings"),
                   F.avg(F.col("a") - F.col("b")).alias("rating_gap")))
    return (social.join(shared, ["src", "dst"], "left")
            .select("src", "dst", "is_friend", "common_friends",
                    F.coalesce("common_businesses", F.lit(0)).cast("long")
                    .alias("common_businesses"),
                    F.coalesce("same_ratings", F.lit(0)).cast("long").alias("same_ratings"),
                    F.coalesce("rating_gap", F.lit(0.0)).alias("rating_gap")))


def _with_src_profile(users: DataFrame, pairs: DataFrame) -> DataFrame:
    sets = friend_sets(users).select(F.col("user_id").alias("src"), "friend_set", "elite",
                                     "fans")
    return pairs.select("src", "dst").distinct().join(sets, "src", "left")


def tie_weight(users: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """elite_score(src) + fans(src) / 100 + is_friend."""
    pairs = pairs if pairs is not None else default_pairs(users)
    p = _with_src_profile(users, pairs)
    is_friend = F.coalesce(F.array_contains("friend_set", F.col("dst")), F.lit(False)).cast("int")
    return p.select("src", "dst", (elite_score(F.col("elite")) + fan_score(F.col("fans"))
                                   + is_friend).alias("weight"))


def tie_weight_coreview(users: DataFrame, reviews: DataFrame,
                        pairs: DataFrame | None = None) -> DataFrame:
    """tie_weight plus the number of businesses both users rated."""
    pairs = pairs if pairs is not None else default_pairs(users)
    f = pair_social_features(users, reviews, pairs)
    base = tie_weight(users, pairs)
    return base.join(f.select("src", "dst", "common_businesses"), ["src", "dst"]).select(
        "src", "dst", (F.col("weight") + F.col("common_businesses")).alias("weight"))


def tie_weight_affinity(users: DataFrame, reviews: DataFrame,
                        pairs: DataFrame | None = None) -> DataFrame:
    """elite_years(src) + fans(src) / 100 + common_friends + rating_gap."""
    pairs = pairs if pairs is not None else default_pairs(users)
    f = pair_social_features(users, reviews, pairs)
    p = _with_src_profile(users, pairs)
    return p.join(f, ["src", "dst"]).select(
        "src", "dst", (elite_years(F.col("elite")) + fan_score(F.col("fans"))
                       + F.col("common_friends") + F.col("rating_gap")).alias("weight"))


def shuffled_number(k: Column, total: int, seed: int) -> Column:
    """A seeded permutation of 0..total-1, applied to ``k``.

    The number is written with two digits, and each in turn is shifted by a
    hash of the other (a Feistel network). Two digits reach a little beyond
    ``total``; a number that lands there is permuted again until it is inside.
    """
    low = math.isqrt(total - 1) + 1
    high = -(-total // low)

    def permute(x: Column) -> Column:
        a, b = F.pmod(x, F.lit(low)), F.call_function("div", x, F.lit(low))
        for turn in range(3):
            a = F.pmod(a + F.pmod(F.xxhash64(F.lit(seed), F.lit(2 * turn), b), F.lit(low)), F.lit(low))
            b = F.pmod(b + F.pmod(F.xxhash64(F.lit(seed), F.lit(2 * turn + 1), a), F.lit(high)),
                       F.lit(high))
        return (b * low + a).cast("long")

    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), permute(k),
                       lambda x, _: F.when(x < total, x).otherwise(permute(x)))


def sample_user_pairs(users: DataFrame, n: int, seed: int) -> DataFrame:
    """min(n, N(N-1)/2) distinct unordered pairs of distinct users, uniform.

    Users get dense numbers in id order and sit on a circle of N places, so a
    place and a distance of at most N/2 name each pair once. The pairs drawn
    are the images of 0..n-1 under a seeded permutation of all pair numbers:
    none repeats, and only these n rows are ever made.
    """
    spark = users.sparkSession
    ids = dense_index(users.select("user_id").distinct(), ["user_id"], "i")
    places = ids.count()
    total = places * (places - 1) // 2
    if min(n, total) <= 0:
        return spark.createDataFrame([], "src string, dst string")
    pairs = spark.range(min(n, total)).select(shuffled_number(F.col("id"), total, seed).alias("p"))
    chosen = pairs.select(
        F.pmod("p", F.lit(places)).alias("i"),
        F.pmod(F.pmod("p", F.lit(places)) + F.call_function("div", F.col("p"), F.lit(places)) + 1,
               F.lit(places)).alias("j"))
    both = (chosen.join(ids.select("i", F.col("user_id").alias("ua")), "i")
            .join(ids.select(F.col("i").alias("j"), F.col("user_id").alias("ub")), "j"))
    return both.select(F.least("ua", "ub").alias("src"), F.greatest("ua", "ub").alias("dst"))


# ---------------------------------------------------------------- jobs

def friend_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return friend_edges(load_tables(spark, data_dir).users)


def user_social_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_social_scores(load_tables(spark, data_dir).users)


def pair_social_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return pair_social_features(t.users, t.reviews)


def tie_weight_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tie_weight(load_tables(spark, data_dir).users)


def tie_weight_coreview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return tie_weight_coreview(t.users, t.reviews)


def tie_weight_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return tie_weight_affinity(t.users, t.reviews)


def sample_user_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many random pairs as there are users."""
    users = load_tables(spark, data_dir).users
    n = users.select("user_id").distinct().count()
    return sample_user_pairs(users, n=n, seed=42)


# ----------------------------------------------------- reference SQL (DuckDB)

_PROFILES_SQL = """profiles AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                   ORDER BY review_count DESC, fans DESC, friends ASC, name ASC) AS rn FROM users)
  WHERE rn = 1)"""

_EDGES_SQL = f"""{_PROFILES_SQL},
edges AS (
  SELECT src, dst FROM (
    SELECT user_id AS src, unnest(string_split(friends, ', ')) AS dst FROM profiles
    WHERE friends IS NOT NULL AND friends NOT IN ('None', ''))
  WHERE dst IN (SELECT user_id FROM users))"""

FRIEND_EDGES_SQL = f"WITH {_EDGES_SQL} SELECT src, dst FROM edges"

USER_SOCIAL_SCORES_SQL = f"""
WITH {_PROFILES_SQL}
SELECT user_id, least(len(string_split(coalesce(elite, ''), ',')), 5)::BIGINT AS elite_score,
       len(list_filter(string_split(coalesce(elite, ''), ','), lambda x: regexp_full_match(x, '[0-9]+')))::BIGINT
         AS elite_years,
       coalesce(fans, 0) / 100.0 AS fan_score
FROM profiles
"""

_PAIR_FEATURES_SQL = f"""{_EDGES_SQL},
pairs AS (SELECT DISTINCT src, dst FROM edges),
sets AS (SELECT user_id, elite, fans, CASE WHEN friends IS NULL OR friends IN ('None', '') THEN []::VARCHAR[]
                ELSE list_distinct(string_split(friends, ', ')) END AS fs FROM profiles),
ratings AS (SELECT user_id, business_id, arg_min(stars, review_id) AS stars
            FROM (SELECT DISTINCT review_id, user_id, business_id, stars FROM reviews WHERE stars IS NOT NULL)
            GROUP BY user_id, business_id),
shared AS (SELECT p.src, p.dst, count(*) AS cb, count(*) FILTER (WHERE a.stars = b.stars) AS sr,
                  avg(a.stars - b.stars) AS gap
           FROM pairs p JOIN ratings a ON a.user_id = p.src
           JOIN ratings b ON b.user_id = p.dst AND b.business_id = a.business_id GROUP BY p.src, p.dst),
feat AS (
  SELECT p.src, p.dst, coalesce(list_contains(s.fs, p.dst), false)::INT AS is_friend,
         coalesce(len(list_intersect(s.fs, d.fs)), 0)::BIGINT AS common_friends,
         coalesce(sh.cb, 0)::BIGINT AS common_businesses, coalesce(sh.sr, 0)::BIGINT AS same_ratings,
         coalesce(sh.gap, 0.0) AS rating_gap,
         least(len(string_split(coalesce(s.elite, ''), ',')), 5) AS elite_score,
         len(list_filter(string_split(coalesce(s.elite, ''), ','), lambda x: regexp_full_match(x, '[0-9]+')))
           AS elite_years,
         coalesce(s.fans, 0) / 100.0 AS fan_score
  FROM pairs p LEFT JOIN sets s ON s.user_id = p.src LEFT JOIN sets d ON d.user_id = p.dst
  LEFT JOIN shared sh ON sh.src = p.src AND sh.dst = p.dst)"""

PAIR_SOCIAL_FEATURES_SQL = f"""
WITH {_PAIR_FEATURES_SQL}
SELECT src, dst, is_friend, common_friends, common_businesses, same_ratings, rating_gap FROM feat
"""

TIE_WEIGHT_SQL = f"""
WITH {_PAIR_FEATURES_SQL}
SELECT src, dst, elite_score + fan_score + is_friend AS weight FROM feat
"""

TIE_WEIGHT_COREVIEW_SQL = f"""
WITH {_PAIR_FEATURES_SQL}
SELECT src, dst, elite_score + fan_score + is_friend + common_businesses AS weight FROM feat
"""

TIE_WEIGHT_AFFINITY_SQL = f"""
WITH {_PAIR_FEATURES_SQL}
SELECT src, dst, elite_years + fan_score + common_friends + rating_gap AS weight FROM feat
"""
