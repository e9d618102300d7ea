"""City and category analytics: which cities' reviewers disagree most, how
their stars spread, and what the businesses of a city offer.

Reviews are the fact table; businesses are joined on business_id after
being cut down to the few columns and rows a job needs, so Spark can
broadcast them when their measured size allows and shuffle otherwise.
Per-city aggregates combine map-side first, which keeps a city holding a
third of all reviews from landing in one task.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.columns import category_pieces, equal_width_bin, widened_bounds
from starlens.functions.stats import QUARTILES, exact_quantiles
from starlens.operators.prep import (
    FOCUS_CITY_SQL, distinct_reviews, focus_city, open_businesses, open_city_reviews,
    select_city)
from starlens.session import cut_lineage
from starlens.sources.tables import load_tables

# Smallest review count of a city to be a candidate in the variance ranking.
# The original analysis used 300,000 on the full site; jobs over smaller
# tables pass their own.
DEFAULT_MIN_COUNT = 300000
SMALL_MIN_COUNT = 200


def city_star_variance(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """(city, star_var, count) over distinct reviews of open businesses."""
    rows = open_city_reviews(businesses, reviews, ["stars"])
    return rows.groupBy("city").agg(
        F.var_samp("stars").alias("star_var"),
        F.count(F.lit(1)).alias("count"))


def top_variance_cities(businesses: DataFrame, reviews: DataFrame,
                        min_count: int = DEFAULT_MIN_COUNT, k: int = 5) -> DataFrame:
    """The k cities of highest star variance among those with at least
    min_count reviews, ties by city; a top-k, so Spark keeps k rows per task."""
    return (city_star_variance(businesses, reviews)
            .where((F.col("count") >= min_count) & F.col("star_var").isNotNull())
            .orderBy(F.col("star_var").desc(), F.col("city").asc())
            .limit(k))


def describe_city_stars(businesses: DataFrame, reviews: DataFrame, cities) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles of
    review stars for each listed city (a list or a DataFrame of cities)."""
    city_df = cities if isinstance(cities, DataFrame) else None
    if city_df is None:
        spark = businesses.sparkSession
        city_df = spark.createDataFrame([(c,) for c in cities], "city string")
    rows = open_city_reviews(businesses, reviews, ["stars"], city=city_df) \
        .where(F.col("stars").isNotNull())
    moments = rows.groupBy("city").agg(
        F.count("stars").alias("count"), F.avg("stars").alias("mean"),
        F.stddev_samp("stars").alias("std"), F.min("stars").alias("min"),
        F.max("stars").alias("max"))
    quart = exact_quantiles(rows, ["city"], "stars", QUARTILES).drop("n")
    return moments.join(quart, "city").select(
        "city", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def city_star_histograms(businesses: DataFrame, reviews: DataFrame, cities,
                         bins: int = 10) -> DataFrame:
    """Equal-width star histogram per city on its own star range; empty bins
    appear with count 0."""
    city_df = cities if isinstance(cities, DataFrame) else \
        businesses.sparkSession.createDataFrame([(c,) for c in cities], "city string")
    rows = open_city_reviews(businesses, reviews, ["stars"], city=city_df) \
        .where(F.col("stars").isNotNull())
    bounds = rows.groupBy("city").agg(F.min("stars").alias("lo"), F.max("stars").alias("hi"))
    counted = (rows.join(bounds, "city")
               .withColumn("bin", equal_width_bin(F.col("stars"), F.col("lo"), F.col("hi"), bins))
               .groupBy("city", "bin").agg(F.count(F.lit(1)).alias("count")))
    lo_w, hi_w = widened_bounds(F.col("lo"), F.col("hi"))
    grid = (bounds.select("city", lo_w.alias("lo"), hi_w.alias("hi"),
                          F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
            .withColumn("width", (F.col("hi") - F.col("lo")) / bins))
    return (grid.join(counted, ["city", "bin"], "left")
            .select("city", F.col("bin").cast("int"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def city_star_quantiles_approx(businesses: DataFrame, reviews: DataFrame,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate star quartiles per city from mergeable sketches; each
    value is a data value whose rank is within n / accuracy of exact."""
    rows = open_city_reviews(businesses, reviews, ["stars"]).where(F.col("stars").isNotNull())
    q = F.percentile_approx("stars", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("city").agg(F.count("stars").alias("n"), q.alias("_q")).select(
        "city", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"))


def count_open_cities(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Number of distinct cities with at least one reviewed open business."""
    reviewed = open_businesses(businesses).where(F.col("city").isNotNull()) \
        .select("business_id", "city") \
        .join(reviews.select("business_id").distinct(), "business_id", "left_semi")
    return reviewed.agg(F.count_distinct("city").alias("cities"))


def open_closed_counts(businesses: DataFrame, city) -> DataFrame:
    """Open and closed business counts in one city."""
    return (select_city(businesses, city).groupBy("is_open")
            .agg(F.count(F.lit(1)).alias("businesses")))


def reviewer_cohorts(businesses: DataFrame, users: DataFrame, reviews: DataFrame,
                     city) -> DataFrame:
    """Sign-up year of each distinct user who reviewed an open business of
    the city, counted once per user at its earliest member_since."""
    biz = open_businesses(businesses, city).select("business_id")
    reviewers = reviews.select("user_id", "business_id").join(biz, "business_id", "left_semi") \
        .select("user_id").distinct()
    first_seen = users.groupBy("user_id").agg(F.min("member_since").alias("since"))
    return (first_seen.join(reviewers, "user_id", "left_semi")
            .groupBy(F.year("since").alias("year"))
            .agg(F.count(F.lit(1)).alias("users")))


def reviews_per_business(reviews: DataFrame, bins: int = 500) -> DataFrame:
    """Distinct reviews per business_id and its bin in an equal-width
    histogram of those counts; all land in bin 1 when the counts are equal."""
    per = reviews.groupBy("business_id").agg(F.count_distinct("review_id").alias("reviews"))
    lo = per.select(F.min("reviews")).scalar()
    hi = per.select(F.max("reviews")).scalar()
    whole = per.select("business_id", "reviews", lo.alias("lo"), hi.alias("hi"))
    # whole numbers only, so a count on a bin's edge never slips below it
    bin_no = F.expr(f"if(hi = lo, 1, least((reviews - lo) * {bins} div (hi - lo) + 1, {bins}))")
    return whole.select("business_id", "reviews", bin_no.cast("int").alias("bin"))


def top_categories(businesses: DataFrame, city=None, k: int = 10) -> DataFrame:
    """The k most frequent category pieces over a city's businesses."""
    pieces = select_city(businesses, city).select(
        F.explode(category_pieces(F.col("categories"))).alias("category"))
    return (pieces.groupBy("category").agg(F.count(F.lit(1)).alias("businesses"))
            .orderBy(F.col("businesses").desc(), F.col("category").asc()).limit(k))


def top_categories_by_reviews(businesses: DataFrame, reviews: DataFrame, city=None,
                              k: int = 10) -> DataFrame:
    """Categories whose businesses drew the most distinct reviews. Reviews
    are counted per business before the join, so the explode runs once per
    business rather than once per review."""
    per = reviews.groupBy("business_id").agg(F.count_distinct("review_id").alias("n"))
    biz = select_city(businesses, city).where(F.col("categories").isNotNull()) \
        .select("business_id", "categories")
    return (biz.join(per, "business_id")
            .select(F.explode(category_pieces(F.col("categories"))).alias("category"), "n")
            .groupBy("category").agg(F.sum("n").alias("reviews"))
            .orderBy(F.col("reviews").desc(), F.col("category").asc()).limit(k))


def top_values(businesses: DataFrame, k: int = 10) -> DataFrame:
    """The k most common cities and unsplit category strings."""
    parts = []
    for column in ("city", "categories"):
        parts.append(
            businesses.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("businesses"))
            .orderBy(F.col("businesses").desc(), F.col("value").asc()).limit(k)
            .select(F.lit(column).alias("column"), "value", "businesses"))
    return parts[0].unionByName(parts[1])


def top_businesses(businesses: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k most reviewed business_ids, unknown ones included, with the
    stored name. Names are looked up for the k winners only."""
    top = (reviews.groupBy("business_id").agg(F.count_distinct("review_id").alias("reviews"))
           .orderBy(F.col("reviews").desc(), F.col("business_id").asc()).limit(k))
    top = cut_lineage(top)
    names = businesses.select("business_id", "name").join(
        F.broadcast(top.select("business_id")), "business_id", "left_semi")
    return top.join(names, "business_id", "left").select(
        "business_id", "name", "reviews")


def _number(col: str) -> Column:
    return F.when(~F.isnan(col), F.col(col))


def city_category_star_variance(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """(city, category, star_var, count) over distinct reviews of open
    businesses; a review counts once for each category of its business."""
    lines = (open_businesses(businesses).where("city IS NOT NULL AND categories IS NOT NULL")
             .select("business_id", "city",
                     F.explode(F.array_distinct(category_pieces(F.col("categories")))).alias("category")))
    rows = distinct_reviews(reviews, ["business_id", "stars"]).select("business_id", _number("stars").alias("stars"))
    return rows.join(lines, "business_id").groupBy("city", "category").agg(
        F.var_samp("stars").alias("star_var"), F.count(F.lit(1)).alias("count"))


def user_star_drift(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean stars of each user per year since sign-up, and the change from
    the user's previous year with reviews."""
    since = users.groupBy("user_id").agg(F.year(F.min("member_since")).alias("signup_year"))
    rated = (distinct_reviews(reviews, ["user_id", "date", "stars"]).where(_number("stars").isNotNull())
             .groupBy("user_id", F.year("date").alias("year"))
             .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars")))
    before = F.lag("mean_stars").over(Window.partitionBy("user_id").orderBy("year_no"))
    return (rated.join(since, "user_id").withColumn("year_no", F.col("year") - F.col("signup_year"))
            .select("user_id", "signup_year", "year_no", "reviews", "mean_stars",
                    (F.col("mean_stars") - before).alias("change")))


# ---------------------------------------------------------------- jobs

def city_category_star_variance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return city_category_star_variance(t.businesses, t.reviews)


def user_star_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return user_star_drift(t.users, t.reviews)


def city_star_variance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return city_star_variance(t.businesses, t.reviews)


def top_variance_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five variance cities among those with at least 200 reviews."""
    t = load_tables(spark, data_dir)
    return top_variance_cities(t.businesses, t.reviews, min_count=SMALL_MIN_COUNT, k=5)


def describe_city_stars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star summary of the five top-variance cities."""
    t = load_tables(spark, data_dir)
    cities = top_variance_cities(t.businesses, t.reviews, SMALL_MIN_COUNT, 5).select("city")
    return describe_city_stars(t.businesses, t.reviews, cities)


def city_star_histograms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    cities = top_variance_cities(t.businesses, t.reviews, SMALL_MIN_COUNT, 5).select("city")
    return city_star_histograms(t.businesses, t.reviews, cities, bins=10)


def city_star_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return city_star_quantiles_approx(t.businesses, t.reviews)


def count_open_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return count_open_cities(t.businesses, t.reviews)


def open_closed_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and closed counts in the city with most open businesses."""
    t = load_tables(spark, data_dir)
    return open_closed_counts(t.businesses, focus_city(t.businesses))


def reviewer_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reviewer_cohorts(t.businesses, t.users, t.reviews, focus_city(t.businesses))


def reviews_per_business_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reviews_per_business(t.reviews)


def top_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return top_categories(t.businesses, focus_city(t.businesses), k=10)


def top_categories_by_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return top_categories_by_reviews(t.businesses, t.reviews, focus_city(t.businesses), k=10)


def top_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return top_values(t.businesses, k=10)


def top_businesses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return top_businesses(t.businesses, t.reviews, k=10)


def filter_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses whose categories mention sandwiches."""
    from starlens.operators.prep import filter_category
    t = load_tables(spark, data_dir)
    return filter_category(t.businesses, "sandwich")


def business_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from starlens.operators.prep import business_categories
    t = load_tables(spark, data_dir)
    return business_categories(t.businesses)


# ----------------------------------------------------- reference SQL (DuckDB)

_OPEN_CITY_REVIEWS_SQL = """
open_reviews AS (
  SELECT DISTINCT r.review_id, r.stars, b.city
  FROM reviews r JOIN businesses b ON r.business_id = b.business_id
  WHERE b.is_open = 1 AND b.city IS NOT NULL
)"""

CITY_STAR_VARIANCE_SQL = f"""
WITH {_OPEN_CITY_REVIEWS_SQL}
SELECT city, var_samp(stars) AS star_var, count(*) AS count
FROM open_reviews GROUP BY city
"""

TOP_VARIANCE_CITIES_SQL = f"""
WITH {_OPEN_CITY_REVIEWS_SQL}
SELECT city, var_samp(stars) AS star_var, count(*) AS count
FROM open_reviews GROUP BY city
HAVING count(*) >= {SMALL_MIN_COUNT} AND var_samp(stars) IS NOT NULL
ORDER BY star_var DESC, city ASC LIMIT 5
"""

_TOP_CITIES_SQL = f"""
top_cities AS (
  SELECT city FROM open_reviews GROUP BY city
  HAVING count(*) >= {SMALL_MIN_COUNT} AND var_samp(stars) IS NOT NULL
  ORDER BY var_samp(stars) DESC, city ASC LIMIT 5
)"""

DESCRIBE_CITY_STARS_SQL = f"""
WITH {_OPEN_CITY_REVIEWS_SQL}, {_TOP_CITIES_SQL}
SELECT city, count(stars) AS count, avg(stars) AS mean, stddev_samp(stars) AS std,
       min(stars) AS min, quantile_cont(stars, 0.25) AS p25,
       quantile_cont(stars, 0.5) AS p50, quantile_cont(stars, 0.75) AS p75,
       max(stars) AS max
FROM open_reviews WHERE stars IS NOT NULL AND city IN (SELECT city FROM top_cities)
GROUP BY city
"""

CITY_STAR_HISTOGRAMS_SQL = f"""
WITH {_OPEN_CITY_REVIEWS_SQL}, {_TOP_CITIES_SQL},
rows AS (SELECT * FROM open_reviews
         WHERE stars IS NOT NULL AND city IN (SELECT city FROM top_cities)),
b AS (SELECT city, min(stars) AS lo0, max(stars) AS hi0 FROM rows GROUP BY city),
w AS (SELECT city, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b),
binned AS (
  SELECT r.city, len(list_filter(range(10), lambda i: w.lo + i * ((w.hi - w.lo) / 10) <= r.stars))::INT AS bin
  FROM rows r JOIN w USING (city)),
counts AS (SELECT city, bin, count(*) AS c FROM binned GROUP BY city, bin),
grid AS (SELECT city, lo, hi, unnest(range(1, 11))::INT AS bin FROM w)
SELECT g.city, g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 10) AS lower,
       g.lo + g.bin * ((g.hi - g.lo) / 10) AS upper, coalesce(c.c, 0)::BIGINT AS count
FROM grid g LEFT JOIN counts c USING (city, bin)
"""

COUNT_OPEN_CITIES_SQL = """
SELECT count(DISTINCT city) AS cities FROM businesses b
WHERE is_open = 1 AND city IS NOT NULL
  AND EXISTS (SELECT 1 FROM reviews r WHERE r.business_id = b.business_id)
"""

OPEN_CLOSED_COUNTS_SQL = f"""
SELECT is_open, count(*) AS businesses FROM businesses
WHERE city = ({FOCUS_CITY_SQL}) GROUP BY is_open
"""

REVIEWER_COHORTS_SQL = f"""
WITH reviewers AS (
  SELECT DISTINCT r.user_id FROM reviews r JOIN businesses b USING (business_id)
  WHERE b.is_open = 1 AND b.city = ({FOCUS_CITY_SQL})),
firsts AS (SELECT user_id, min(member_since) AS since FROM users GROUP BY user_id)
SELECT year(since)::INT AS year, count(*) AS users
FROM firsts WHERE user_id IN (SELECT user_id FROM reviewers) GROUP BY 1
"""

REVIEWS_PER_BUSINESS_SQL = """
WITH per AS (SELECT business_id, count(DISTINCT review_id) AS reviews
             FROM reviews GROUP BY business_id),
lim AS (SELECT min(reviews) AS lo, max(reviews) AS hi FROM per)
SELECT business_id, reviews,
       CASE WHEN hi = lo THEN 1
            ELSE least((reviews - lo) * 500 // (hi - lo) + 1, 500) END::INT AS bin
FROM per, lim
"""

_PIECES_SQL = "list_transform(string_split(categories, ','), lambda x: regexp_replace(x, '^[\\s\\x0B\\x1C-\\x1F\\x85\\pZ]+|[\\s\\x0B\\x1C-\\x1F\\x85\\pZ]+$', '', 'g'))"

CITY_CATEGORY_STAR_VARIANCE_SQL = f"""
WITH lines AS (
  SELECT business_id, city, unnest(list_distinct({_PIECES_SQL})) AS category FROM businesses
  WHERE is_open = 1 AND city IS NOT NULL AND categories IS NOT NULL),
r AS (SELECT DISTINCT review_id, business_id, stars FROM reviews)
SELECT city, category, var_samp(stars) AS star_var, count(*) AS count
FROM r JOIN lines USING (business_id) GROUP BY city, category
"""

USER_STAR_DRIFT_SQL = """
WITH since AS (SELECT user_id, year(min(member_since))::INT AS signup_year FROM users GROUP BY user_id),
r AS (SELECT DISTINCT review_id, user_id, date, stars FROM reviews WHERE stars IS NOT NULL),
y AS (SELECT user_id, signup_year, (year(date) - signup_year)::INT AS year_no,
             count(*) AS reviews, avg(stars) AS mean_stars
      FROM r JOIN since USING (user_id) GROUP BY ALL)
SELECT *, mean_stars - lag(mean_stars) OVER (PARTITION BY user_id ORDER BY year_no) AS change FROM y
"""

TOP_CATEGORIES_SQL = f"""
WITH pieces AS (
  SELECT unnest({_PIECES_SQL}) AS category FROM businesses
  WHERE categories IS NOT NULL AND city = ({FOCUS_CITY_SQL}))
SELECT category, count(*) AS businesses FROM pieces GROUP BY category
ORDER BY businesses DESC, category ASC LIMIT 10
"""

TOP_CATEGORIES_BY_REVIEWS_SQL = f"""
WITH per AS (SELECT business_id, count(DISTINCT review_id) AS n FROM reviews GROUP BY business_id),
pieces AS (
  SELECT unnest({_PIECES_SQL}) AS category, per.n FROM businesses b JOIN per USING (business_id)
  WHERE categories IS NOT NULL AND city = ({FOCUS_CITY_SQL}))
SELECT category, sum(n)::BIGINT AS reviews FROM pieces GROUP BY category
ORDER BY reviews DESC, category ASC LIMIT 10
"""

TOP_VALUES_SQL = """
(SELECT 'city' AS "column", city AS value, count(*) AS businesses FROM businesses
 WHERE city IS NOT NULL GROUP BY city ORDER BY businesses DESC, value ASC LIMIT 10)
UNION ALL
(SELECT 'categories', categories, count(*) AS businesses FROM businesses
 WHERE categories IS NOT NULL GROUP BY categories ORDER BY businesses DESC, categories ASC LIMIT 10)
"""

TOP_BUSINESSES_SQL = """
WITH top AS (SELECT business_id, count(DISTINCT review_id) AS reviews FROM reviews
             GROUP BY business_id ORDER BY reviews DESC, business_id ASC LIMIT 10)
SELECT t.business_id, b.name, t.reviews FROM top t LEFT JOIN businesses b USING (business_id)
"""

FILTER_CATEGORY_SQL = """
SELECT business_id, name, city, categories FROM businesses
WHERE categories IS NOT NULL AND regexp_matches(categories, 'sandwich', 'i')
"""

BUSINESS_CATEGORIES_SQL = f"""
SELECT business_id, (generate_subscripts(p, 1))::INT AS position, unnest(p) AS category
FROM (SELECT business_id, {_PIECES_SQL} AS p FROM businesses WHERE categories IS NOT NULL)
"""
