"""Whole jobs that study cities: choosing the cities whose reviewers
disagree most, and forecasting one city's monthly review volume.

Each job stores what later analyses read (histograms, the chosen cities'
reviews, fitted forecasts and their errors) in a fresh folder under the
session's output root, and returns its summary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.explore import (
    DEFAULT_MIN_COUNT, SMALL_MIN_COUNT, city_star_histograms, describe_city_stars,
    top_variance_cities)
from starlens.operators.prep import city_reviews, focus_city
from starlens.operators.timeseries import (
    evaluate_smoothing, sentiment_series, smooth_holt, smooth_holt_winters, smooth_simple)
from starlens.session import cut_lineage, output_dir
from starlens.sources.tables import load_tables


def city_drilldown(businesses: DataFrame, reviews: DataFrame, out_dir: str,
                   min_count: int = DEFAULT_MIN_COUNT, k: int = 5) -> DataFrame:
    """The top-variance cities with their full star summary.

    Stores ``histograms`` (ten bins per chosen city) and ``reviews`` (the
    chosen cities' reviews) under ``out_dir``.
    """
    top = cut_lineage(top_variance_cities(businesses, reviews, min_count, k))
    cities = top.select("city")
    city_star_histograms(businesses, reviews, cities, bins=10) \
        .write.mode("errorifexists").parquet(f"{out_dir}/histograms")
    city_reviews(businesses, reviews, cities) \
        .write.mode("errorifexists").parquet(f"{out_dir}/reviews")
    summary = describe_city_stars(businesses, reviews, cities).withColumnRenamed("count", "n")
    return top.join(summary, "city", "left").select(
        "city", "star_var", "count", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "mean", "std", "min", "p25", "p50", "p75", "max")


def sentiment_long(businesses: DataFrame, reviews: DataFrame, city) -> DataFrame:
    """(series, period, value): all, positive and negative reviews per month."""
    s = sentiment_series(businesses, reviews, city)
    def part(name, col):
        return F.struct(F.lit(name).alias("series"), F.col(col).alias("value"))

    return s.select(F.col("month").alias("period"), F.explode(F.array(
        part("all", "reviews"), part("positive", "positive"), part("negative", "negative")))
        .alias("s")).select("s.series", "period", F.col("s.value").cast("long").alias("value"))


def city_volume_forecast(businesses: DataFrame, reviews: DataFrame, city, out_dir: str,
                         h: int = 13) -> DataFrame:
    """Monthly all/positive/negative series of one city, three smoothers'
    forecasts of the next h months, and their hold-out errors.

    Stores ``series``, ``forecasts`` and ``errors``; returns the errors
    (series, model, n, rmse, mae, mape).
    """
    series = sentiment_long(businesses, reviews, city)
    series.write.mode("errorifexists").parquet(f"{out_dir}/series")
    stored = series.sparkSession.read.parquet(f"{out_dir}/series")
    simple = smooth_simple(stored, key="series", alpha=0.9, h=h) \
        .select("series", "step", "period", "forecast", F.lit("simple").alias("model"))
    holt = smooth_holt(stored, key="series", alpha=0.9, beta=0.9, h=h) \
        .select("series", "step", "period", "forecast", F.lit("holt").alias("model"))
    hw = smooth_holt_winters(stored, key="series", h=h) \
        .select("series", "step", "period", "forecast", F.lit("holt_winters").alias("model"))
    simple.unionByName(holt).unionByName(hw) \
        .write.mode("errorifexists").parquet(f"{out_dir}/forecasts")
    evaluate_smoothing(stored, key="series", h=h) \
        .write.mode("errorifexists").parquet(f"{out_dir}/errors")
    return stored.sparkSession.read.parquet(f"{out_dir}/errors")


# ---------------------------------------------------------------- jobs

def city_drilldown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five cities among those with at least 200 reviews."""
    t = load_tables(spark, data_dir)
    return city_drilldown(t.businesses, t.reviews, output_dir(spark, "city-drilldown"),
                          min_count=SMALL_MIN_COUNT, k=5)


def city_volume_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city with most open businesses."""
    t = load_tables(spark, data_dir)
    return city_volume_forecast(t.businesses, t.reviews, focus_city(t.businesses),
                                output_dir(spark, "city-forecast"))


def load_city_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return city_reviews(t.businesses, t.reviews, focus_city(t.businesses))


def load_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from starlens.sources.tables import load_dataset
    return load_dataset(spark, data_dir, output_dir(spark, "dataset"))


def latest_user_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the users table into a new stored table, twice (the second
    merge changes nothing), and returns the stored current profiles."""
    from starlens.sources.profiles import merge_profiles
    from starlens.sources.tables import read_table
    users = read_table(spark, data_dir, "users")
    store = output_dir(spark, "user-profiles")
    merge_profiles(spark, store, users)
    current = merge_profiles(spark, store, users)
    return current.select("user_id", "name", "review_count", "member_since", "fans", "elite",
                          "friends")


CITY_DRILLDOWN_SQL = """
WITH open_reviews AS (
  SELECT DISTINCT ON (r.review_id) r.review_id, r.stars, b.city
  FROM reviews r JOIN businesses b USING (business_id)
  WHERE b.is_open = 1 AND b.city IS NOT NULL),
top AS (SELECT city, var_samp(stars) AS star_var, count(*) AS count FROM open_reviews
        GROUP BY city HAVING count(*) >= 200 AND var_samp(stars) IS NOT NULL
        ORDER BY star_var DESC, city ASC LIMIT 5)
SELECT t.city, t.star_var, t.count, count(o.stars) AS n, avg(o.stars) AS mean,
       stddev_samp(o.stars) AS std, min(o.stars) AS min, quantile_cont(o.stars, 0.25) AS p25,
       quantile_cont(o.stars, 0.5) AS p50, quantile_cont(o.stars, 0.75) AS p75,
       max(o.stars) AS max
FROM top t JOIN open_reviews o USING (city) GROUP BY t.city, t.star_var, t.count
"""

LOAD_CITY_REVIEWS_SQL = """
WITH city AS (SELECT city FROM businesses WHERE is_open = 1 AND city IS NOT NULL
              GROUP BY city ORDER BY count(*) DESC, city ASC LIMIT 1)
SELECT DISTINCT ON (review_id) review_id, user_id, business_id, stars, useful, funny, cool,
       text, date
FROM reviews
WHERE business_id IN (SELECT business_id FROM businesses
                      WHERE is_open = 1 AND city = (SELECT city FROM city))
"""

LATEST_USER_PROFILES_SQL = """
SELECT DISTINCT ON (user_id) user_id, name, review_count, member_since, fans, elite, friends
FROM users ORDER BY user_id, review_count DESC, fans DESC, friends ASC, name ASC
"""
