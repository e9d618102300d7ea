"""Whole jobs on the review table: the clean table that other analyses start
from, and the sentiment of each business month by month.

Each job stores its tables in a folder given by the caller and returns one of
them as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.columns import month_start
from starlens.operators.prep import distinct_reviews
from starlens.operators.text import predict_sentiment
from starlens.session import output_dir
from starlens.sources.tables import load_tables


def curated_reviews(businesses: DataFrame, users: DataFrame, reviews: DataFrame,
                    out_dir: str) -> DataFrame:
    """One row per review of a known business, with the business's city, state
    of trade and categories and the author's earliest sign-up time.

    Stores these rows as ``curated`` and the reviews of unknown businesses, all
    columns kept, as ``unmatched``; every review_id is in exactly one of them.
    """
    places = businesses.select("business_id", "city", "is_open", "categories")
    authors = users.groupBy("user_id").agg(F.min("member_since").alias("member_since"))
    curated = (distinct_reviews(reviews, ["review_id", "user_id", "business_id", "stars", "date"])
               .join(places, "business_id").join(authors, "user_id", "left")
               .select("review_id", "user_id", "business_id", "stars", "date", "city", "is_open",
                       "categories", "member_since"))
    curated.write.mode("errorifexists").parquet(f"{out_dir}/curated")
    unmatched = reviews.join(places.select("business_id"), "business_id", "left_anti")
    distinct_reviews(unmatched.select(*reviews.columns)) \
        .write.mode("errorifexists").parquet(f"{out_dir}/unmatched")
    return reviews.sparkSession.read.parquet(f"{out_dir}/curated")


def sentiment_tracking(reviews: DataFrame, out_dir: str) -> DataFrame:
    """(business_id, month, reviews, positive, negative, net): what each
    month's review texts say, whatever stars they came with.

    Stores the fitted ``model``, the ``sentiment`` of every review with a text
    and the ``monthly`` series.
    """
    spark = reviews.sparkSession
    called = predict_sentiment(reviews, model_dir=f"{out_dir}/model", keep=("business_id", "date"))
    called.write.mode("errorifexists").parquet(f"{out_dir}/sentiment")
    stored = spark.read.parquet(f"{out_dir}/sentiment")
    monthly = (stored.groupBy("business_id", month_start(F.col("date")).alias("month"))
               .agg(F.count(F.lit(1)).alias("reviews"),
                    F.count(F.when(F.col("prediction") == 1, 1)).alias("positive"))
               .withColumn("negative", F.col("reviews") - F.col("positive"))
               .withColumn("net", F.col("positive") - F.col("negative")))
    monthly.write.mode("errorifexists").parquet(f"{out_dir}/monthly")
    return spark.read.parquet(f"{out_dir}/monthly")


# ---------------------------------------------------------------- jobs

def curated_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return curated_reviews(t.businesses, t.users, t.reviews, output_dir(spark, "curated-reviews"))


def sentiment_tracking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment_tracking(load_tables(spark, data_dir).reviews,
                              output_dir(spark, "sentiment-tracking"))


# ----------------------------------------------------- reference SQL (DuckDB)

CURATED_REVIEWS_SQL = """
WITH author AS (SELECT user_id, min(member_since) AS member_since FROM users GROUP BY user_id)
SELECT DISTINCT ON (r.review_id) r.review_id, r.user_id, r.business_id, r.stars, r.date, b.city,
       b.is_open, b.categories, a.member_since
FROM reviews r JOIN businesses b USING (business_id) LEFT JOIN author a ON a.user_id = r.user_id
"""
