"""What friends like, whether they rate alike, and what their ratings foretell.

All reports start from one rating per user and business (see
``social.user_ratings``) and the directed friendship edges. Neither lists the
pairs of people who rated a busy business: totals over all pairs follow from
how often each star value occurs there, and only friends are joined pair by
pair, by the ratings of the one who has fewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.operators.prep import open_businesses
from starlens.operators.social import friend_edges, shared_ratings, tie_weight_coreview, user_ratings
from starlens.session import cut_lineage, output_dir
from starlens.sources.tables import load_tables

LIKED_STARS = 4
BUSY_LIKES = 500  # liked businesses beyond which a friend's list is shared, not copied per user


def _known_stars(reviews: DataFrame) -> DataFrame:
    """Reviews with NaN stars read as null."""
    return reviews.withColumn("stars", F.nanvl("stars", F.lit(None).cast("double")))


def friend_favourites(businesses: DataFrame, users: DataFrame, reviews: DataFrame,
                      n: int = 10, busy: int = BUSY_LIKES) -> DataFrame:
    """(user_id, rank, business_id, likes, reviews): for every user, the n open
    businesses that most of the user's friends rate 4 stars or more, without
    those the user has reviewed.

    Ties go to the business with more distinct reviews, then to the smaller id.
    Users whose friends like nothing new have no row.

    Friends who like more than ``busy`` businesses are a user's circle. Users
    with the same circle share one list of what it likes, best first. Of it a
    user needs what other friends like too, and the first n places beyond the
    m businesses that these friends like or the user has reviewed.
    """
    friends = friend_edges(users).where(F.col("src") != F.col("dst")).distinct()
    chosen = open_businesses(businesses).select("business_id")
    liked = cut_lineage(user_ratings(_known_stars(reviews)).where(F.col("stars") >= LIKED_STARS)
                        .join(chosen, "business_id", "left_semi")
                        .select(F.col("user_id").alias("dst"), "business_id"))
    many = liked.groupBy("dst").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > busy).select("dst")
    pair = ["user_id", "business_id"]
    others = cut_lineage(friends.join(many, "dst", "left_anti").join(liked, "dst")
                         .groupBy(F.col("src").alias("user_id"), "business_id")
                         .agg(F.count(F.lit(1)).alias("likes")))
    reviewed = reviews.select(*pair).distinct()
    volume = reviews.groupBy("business_id").agg(F.count_distinct("review_id").alias("reviews"))

    circles = cut_lineage(friends.join(many, "dst", "left_semi").groupBy(F.col("src").alias("user_id"))
                          .agg(F.array_sort(F.collect_list("dst")).alias("circle")))
    best = [F.col("likes").desc(), F.col("reviews").desc(), F.col("business_id").asc()]
    lists = cut_lineage(
        circles.select("circle").distinct().select("circle", F.explode("circle").alias("dst")).join(liked, "dst")
        .groupBy("circle", "business_id").agg(F.count(F.lit(1)).alias("likes")).join(volume, "business_id")
        .withColumn("place", F.row_number().over(Window.partitionBy("circle").orderBy(*best))))
    known = others.select(*pair).unionByName(reviewed.join(circles, "user_id", "left_semi")).distinct()
    reach = circles.join(known.groupBy("user_id").agg(F.count(F.lit(1)).alias("_m")), "user_id", "left")
    first = (reach.select("user_id", "circle", F.explode(F.sequence(
                 F.lit(1), (F.coalesce("_m", F.lit(0)) + n).cast("int"))).alias("place"))
             .join(lists, ["circle", "place"]).join(known, pair, "left_anti").select(*pair, "likes"))
    both = (others.join(circles, "user_id", "left")
            .join(lists.select("circle", "business_id", F.col("likes").alias("_more")), ["circle", "business_id"], "left")
            .select(*pair, (F.col("likes") + F.coalesce("_more", F.lit(0))).alias("likes")))
    return (both.join(reviewed, pair, "left_anti").unionByName(first).join(volume, "business_id")
            .withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(*best)))
            .where(F.col("rank") <= n)
            .select("user_id", "rank", "business_id", "likes", "reviews"))


def _all_agreement(ratings: DataFrame) -> DataFrame:
    """One row (n, same, gap) over every pair of raters of one business.

    With c raters at each star value, equal pairs are c (c - 1) / 2, and the
    gaps of value v to all smaller ones add up to c (v * count - sum) of those.
    """
    smaller = (Window.partitionBy("business_id").orderBy("stars")
               .rowsBetween(Window.unboundedPreceding, -1))
    c, v = F.col("c"), F.col("stars")
    below = F.coalesce(F.sum(c).over(smaller), F.lit(0))
    below_sum = F.coalesce(F.sum(c * v).over(smaller), F.lit(0.0))
    per_value = (ratings.groupBy("business_id", "stars").agg(F.count(F.lit(1)).alias("c"))
                 .select(F.expr("c * (c - 1) div 2").alias("same"), (c * below).alias("other"),
                         (c * (v * below - below_sum)).alias("gap")))
    return per_value.agg(F.coalesce(F.sum(F.col("same") + F.col("other")), F.lit(0)).alias("n"),
                         F.coalesce(F.sum("same"), F.lit(0)).alias("same"),
                         F.coalesce(F.sum("gap"), F.lit(0.0)).alias("gap"))


def _friend_agreement(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row (n, same, gap) over the shared businesses of the given pairs."""
    shared = shared_ratings(pairs, ratings)
    return shared.agg(F.count(F.lit(1)).alias("n"),
                      F.count(F.when(F.col("a") == F.col("b"), 1)).alias("same"),
                      F.coalesce(F.sum(F.abs(F.col("a") - F.col("b"))), F.lit(0.0)).alias("gap"))


def friend_agreement(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """(relation, co_ratings, same_share, mean_gap) for 'friends' and 'others'.

    A co-rating is a business that two people both rated. Pairs with a
    friendship in at least one direction are friends; the others' sums are
    those of all pairs less those of friends. Shares and gaps are null without
    co-ratings.
    """
    ratings = user_ratings(_known_stars(reviews))
    edges = friend_edges(users).where(F.col("src") != F.col("dst"))
    pairs = edges.select(F.least("src", "dst").alias("src"),
                         F.greatest("src", "dst").alias("dst")).distinct()
    friends = _friend_agreement(pairs, ratings)
    less = friends.select(*[(-F.col(c)).alias(c) for c in friends.columns])
    parts = (friends.withColumn("relation", F.lit("friends"))
             .unionByName(less.withColumn("relation", F.lit("others")))
             .unionByName(_all_agreement(ratings).withColumn("relation", F.lit("others"))))
    both = parts.groupBy("relation").agg(*[F.sum(c).alias(c) for c in friends.columns])
    return both.select("relation", F.col("n").alias("co_ratings"),
                       F.when(F.col("n") > 0, F.col("same") / F.col("n")).alias("same_share"),
                       F.when(F.col("n") > 0, F.col("gap") / F.col("n")).alias("mean_gap"))


def friend_predictions(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """(user_id, business_id, stars, friends, est): each rating of a user beside
    the mean rating of those friends who rated the business too, friends with
    stronger ties to the user counting more."""
    reviews = _known_stars(reviews)
    # The friend is the source of a tie: its standing decides how much it counts.
    listed = friend_edges(users).where(F.col("src") != F.col("dst")).select(
        F.col("dst").alias("src"), F.col("src").alias("dst")).distinct()
    ties = tie_weight_coreview(users, reviews, listed)
    return (shared_ratings(ties, user_ratings(reviews))
            .groupBy(F.col("dst").alias("user_id"), "business_id", F.col("b").alias("stars"))
            .agg(F.count(F.lit(1)).alias("friends"), F.avg("a").alias("mean"),
                 (F.sum(F.col("a") * F.col("weight")) / F.sum("weight")).alias("est")))


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """(estimate, rmse) of the weighted and of the plain mean of friends."""
    rmse = lambda c: F.sqrt(F.avg(F.pow(F.col("stars") - F.col(c), 2)))
    both = predictions.agg(rmse("est").alias("weighted"), rmse("mean").alias("unweighted"))
    return both.unpivot([], ["weighted", "unweighted"], "estimate", "rmse")


# ---------------------------------------------------------------- jobs

def friend_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the predictions and their errors, and returns the predictions."""
    t = load_tables(spark, data_dir)
    out = output_dir(spark, "friend-predictions")
    friend_predictions(t.users, t.reviews).write.mode("errorifexists").parquet(f"{out}/predictions")
    stored = spark.read.parquet(f"{out}/predictions")
    prediction_errors(stored).write.mode("errorifexists").parquet(f"{out}/errors")
    return stored.select("user_id", "business_id", "stars", "friends", "est")


def friend_favourites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return friend_favourites(t.businesses, t.users, t.reviews, n=10)


def friend_agreement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return friend_agreement(t.users, t.reviews)


# ----------------------------------------------------- reference SQL (DuckDB)

_FRIENDS_SQL = """
profile AS (SELECT DISTINCT ON (user_id) user_id, friends FROM users
            ORDER BY user_id, review_count DESC, fans DESC, friends ASC, name ASC),
listed AS (SELECT user_id AS src, unnest(string_split(friends, ', ')) AS dst FROM profile
           WHERE friends NOT IN ('None', '')),
edges AS (SELECT DISTINCT src, dst FROM listed
          WHERE src <> dst AND dst IN (SELECT user_id FROM users)),
rating AS (SELECT user_id, business_id, arg_min(stars, review_id) AS stars FROM reviews
           WHERE stars IS NOT NULL AND NOT isnan(stars) GROUP BY user_id, business_id)"""

FRIEND_FAVOURITES_SQL = f"""
WITH {_FRIENDS_SQL},
likes AS (SELECT src AS user_id, business_id, count(*) AS likes
          FROM edges JOIN rating ON rating.user_id = dst JOIN businesses USING (business_id)
          WHERE rating.stars >= 4 AND is_open = 1 GROUP BY src, business_id),
volume AS (SELECT business_id, count(DISTINCT review_id) AS reviews FROM reviews GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY likes DESC, reviews DESC,
                                        business_id) AS rank
           FROM likes JOIN volume USING (business_id)
           WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.user_id = likes.user_id
                             AND r.business_id = likes.business_id))
SELECT user_id, rank, business_id, likes, reviews FROM ranked WHERE rank <= 10
"""

FRIEND_AGREEMENT_SQL = f"""
WITH {_FRIENDS_SQL},
pairs AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges),
co AS (SELECT x.stars AS ra, y.stars AS rb, pairs.a IS NOT NULL AS friends
       FROM rating x JOIN rating y ON x.business_id = y.business_id AND x.user_id < y.user_id
       LEFT JOIN pairs ON pairs.a = x.user_id AND pairs.b = y.user_id)
SELECT relation, count(ra) AS co_ratings, avg((ra = rb)::INT) AS same_share,
       avg(abs(ra - rb)) AS mean_gap
FROM (VALUES ('friends', true), ('others', false)) r(relation, flag)
LEFT JOIN co ON co.friends = flag GROUP BY relation
"""

FRIEND_PREDICTIONS_SQL = f"""
WITH {_FRIENDS_SQL},
who AS (SELECT DISTINCT ON (user_id) * FROM users
        ORDER BY user_id, review_count DESC, fans DESC, friends ASC, name ASC),
tie AS (SELECT e.src AS user_id, e.dst AS friend,
               least(len(string_split(coalesce(w.elite, ''), ',')), 5) + coalesce(w.fans, 0) / 100.0
               + (list_contains(string_split(w.friends, ', '), e.src))::INT
               + (SELECT count(*) FROM rating a JOIN rating b USING (business_id)
                  WHERE a.user_id = e.src AND b.user_id = e.dst) AS weight
        FROM edges e JOIN who w ON w.user_id = e.dst)
SELECT r.user_id, r.business_id, any_value(r.stars) AS stars, count(*) AS friends,
       sum(f.stars * weight) / sum(weight) AS est
FROM rating r JOIN tie USING (user_id) JOIN rating f ON f.user_id = tie.friend AND f.business_id = r.business_id
GROUP BY r.user_id, r.business_id
"""
