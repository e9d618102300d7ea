"""Row selection shared by the analyses: one row per review, open
businesses of a city, the current profile of a repeated user, category
filters and pieces.

Replayed reviews are exact copies sharing a review_id, so keeping any one
of them is deterministic. Filters and joins run before deduplication where
they can, so the dedup shuffle carries only the rows a job needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import category_pieces


def distinct_reviews(reviews: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per review_id, with the given columns (all by default)."""
    cols = list(columns) if columns else reviews.columns
    if "review_id" not in cols:
        cols = ["review_id", *cols]
    return reviews.select(*cols).dropDuplicates(["review_id"])


def select_city(businesses: DataFrame, city) -> DataFrame:
    """Businesses of a city matched exactly; ``city`` is a string, a
    one-column DataFrame of cities (semi-joined), or None for all."""
    if city is None:
        return businesses
    if isinstance(city, DataFrame):
        return businesses.join(city.select("city").distinct(), "city", "left_semi")
    return businesses.where(F.col("city") == F.lit(city))


def open_businesses(businesses: DataFrame, city=None) -> DataFrame:
    """Open businesses (is_open = 1), optionally of one city or city list."""
    return select_city(businesses.where(F.col("is_open") == 1), city)


def open_city_reviews(businesses: DataFrame, reviews: DataFrame,
                      review_cols: Sequence[str] = ("stars",), city=None) -> DataFrame:
    """Distinct reviews of open businesses with a non-null city, carrying the
    business's city. Reviews of unknown businesses drop out in the join."""
    b = open_businesses(businesses, city).where(F.col("city").isNotNull()) \
        .select("business_id", "city")
    r = reviews.select("review_id", "business_id", *[c for c in review_cols
                                                      if c not in ("review_id", "business_id")])
    return r.join(b, "business_id").dropDuplicates(["review_id"])


def focus_city(businesses: DataFrame) -> DataFrame:
    """One-row DataFrame: the city with most open businesses, ties by city.

    Whole jobs that study one city use it when no city is given.
    """
    return (businesses.where((F.col("is_open") == 1) & F.col("city").isNotNull())
            .groupBy("city").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col("city").asc())
            .limit(1).select("city"))


FOCUS_CITY_SQL = """
SELECT city FROM businesses
WHERE is_open = 1 AND city IS NOT NULL
GROUP BY city ORDER BY count(*) DESC, city ASC LIMIT 1
"""


def profile_order() -> list[Column]:
    """Order that picks a user's current profile among repeated exports."""
    return [F.col("review_count").desc(), F.col("fans").desc(),
            F.col("friends").asc(), F.col("name").asc()]


def latest_profiles(users: DataFrame) -> DataFrame:
    """One row per user_id: the row with the largest review_count, ties by
    larger fans, then smaller friends text, then smaller name.

    Rows still tied are ordered by their remaining columns, so the pick never
    depends on row order. A grouped min_by keeps this a hash aggregate with
    map-side combining.
    """
    cols = users.columns
    rest = [F.col(c) for c in cols
            if c not in ("user_id", "review_count", "fans", "friends", "name")]
    key = F.struct(-F.col("review_count"), -F.col("fans"), F.col("friends"), F.col("name"),
                   *rest)
    picked = users.groupBy("user_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols if c != "user_id"]), key).alias("_p"))
    return picked.select("user_id", *[F.col(f"_p.{c}").alias(c) for c in cols if c != "user_id"])


def filter_category(businesses: DataFrame, pattern: str) -> DataFrame:
    """Businesses whose whole categories string matches a regular expression,
    ignoring case with Unicode folding; null categories never match."""
    return (businesses.where(F.col("categories").isNotNull()
                             & F.col("categories").rlike("(?iu)" + pattern))
            .select("business_id", "name", "city", "categories"))


def business_categories(businesses: DataFrame) -> DataFrame:
    """One row per trimmed piece of each packed category list, numbered from 1;
    empty pieces and repeats stay, case is kept."""
    return (businesses.select("business_id",
                              F.posexplode(category_pieces(F.col("categories"))))
            .select("business_id", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("col").alias("category")))


def city_reviews(businesses: DataFrame, reviews: DataFrame, city) -> DataFrame:
    """The nine review columns of distinct reviews of the open businesses of
    a city (a string matched exactly, or a DataFrame of cities); nulls stay."""
    chosen = open_businesses(businesses, city).select("business_id")
    return (reviews.join(chosen, "business_id", "left_semi")
            .dropDuplicates(["review_id"])
            .select("review_id", "user_id", "business_id", "stars", "useful", "funny", "cool",
                    "text", "date"))
