"""Data profiling: per-column summaries, distributions, densities,
correlations and joint histograms of the three tables.

Every summary is one or two passes over a table. Wide tables are turned
long (table, column, value) with ``unpivot`` so one grouped aggregate
serves all columns. Exact quartiles go through value counts (see
``starlens.functions.stats``), so memory grows with distinct values, not
rows. Densities are evaluated from (value, count) pairs, so a grid of 200
points costs 200 rows per distinct value, however many rows share it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.columns import (
    epoch_micros, equal_width_bin, from_epoch_micros, month_start, widened_bounds)
from starlens.functions.stats import QUARTILES, quantiles_from_ranked, ranked_counts, value_counts
from starlens.operators.prep import distinct_reviews
from starlens.session import cut_lineage
from starlens.sources.tables import NUMERIC_COLUMNS, SCHEMAS, Tables, load_tables

# Columns correlated and binned in pairs, per table.
PAIR_COLUMNS = {
    "businesses": ["latitude", "longitude", "stars", "review_count"],
    "reviews": ["stars", "useful", "funny", "cool"],
    "users": [c for c in NUMERIC_COLUMNS["users"]] + ["since_year"],
}


def _profiled(t: Tables, table: str, dedup_reviews: bool = False) -> DataFrame:
    """The table a profile reads; users gain since_year, reviews may be deduplicated."""
    if table == "businesses":
        return t.businesses
    if table == "users":
        return t.users.withColumn("since_year", F.year("member_since"))
    return distinct_reviews(t.reviews) if dedup_reviews else t.reviews


def long_numeric(df: DataFrame, table: str, columns: Sequence[str],
                 ids: Sequence[str] = ()) -> DataFrame:
    """(ids..., table, column, value) with value as DOUBLE; null values dropped."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return (cast.unpivot(list(ids), list(columns), "column", "value")
            .where(F.col("value").isNotNull())
            .withColumn("table", F.lit(table)))


# ------------------------------------------------------------ simple profiles

def geo_grid(businesses: DataFrame, cell: float = 0.1) -> DataFrame:
    """Businesses, mean stars, review volume and open share per grid cell."""
    return (businesses.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .groupBy(F.floor(F.col("latitude") / cell).cast("long").alias("lat_cell"),
                     F.floor(F.col("longitude") / cell).cast("long").alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("businesses"),
                 F.avg("stars").alias("mean_stars"),
                 F.sum("review_count").cast("long").alias("review_volume"),
                 F.avg((F.col("is_open") == 1).cast("double")).alias("open_share")))


def mean_stars_by_date_part(reviews: DataFrame) -> DataFrame:
    """Mean stars per month of year and per day of month with a normal 95%
    interval; both parts come from one scan and one aggregate."""
    rows = distinct_reviews(reviews, ["stars", "date"]).where(F.col("stars").isNotNull())
    parts = F.array(
        F.struct(F.lit("month").alias("part"), F.month("date").alias("value")),
        F.struct(F.lit("day").alias("part"), F.dayofmonth("date").alias("value")))
    agg = (rows.select(F.inline(parts), "stars").groupBy("part", "value")
           .agg(F.count(F.lit(1)).alias("n"), F.avg("stars").alias("mean"),
                F.stddev_samp("stars").alias("s")))
    half = 1.96 * F.col("s") / F.sqrt(F.col("n"))
    ok = F.col("n") >= 2
    return agg.select("part", F.col("value").cast("int"), "n", "mean",
                      F.when(ok, F.col("mean") - half).alias("lower"),
                      F.when(ok, F.col("mean") + half).alias("upper"))


def count_by_date_part(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews per year and hour of posting, users per sign-up year."""
    r = distinct_reviews(reviews, ["date"])
    parts = F.array(
        F.struct(F.lit("review_year").alias("series"), F.year("date").alias("value")),
        F.struct(F.lit("review_hour").alias("series"), F.hour("date").alias("value")))
    review_counts = r.select(F.inline(parts)).groupBy("series", "value").count()
    user_counts = (users.groupBy("user_id").agg(F.min("member_since").alias("since"))
                   .groupBy(F.lit("user_year").alias("series"), F.year("since").alias("value"))
                   .count())
    return review_counts.unionByName(user_counts).select(
        "series", F.col("value").cast("int"), F.col("count").cast("long"))


def rating_scale(reviews: DataFrame) -> DataFrame:
    """Smallest and largest non-null review stars."""
    return reviews.agg(F.min("stars").alias("min_stars"), F.max("stars").alias("max_stars"))


def review_text_length(reviews: DataFrame) -> DataFrame:
    """Code-point length of each review's text and the mean over all reviews.

    The mean is a scalar subquery, so no window gathers all rows in one task.
    """
    r = distinct_reviews(reviews.select(
        "review_id", F.char_length("text").cast("long").alias("length")), ["length"])
    mean = r.select(F.avg("length")).scalar()
    return r.select("review_id", "length", mean.alias("mean_length"))


def state_mean_stars(businesses: DataFrame) -> DataFrame:
    """Mean site rating per state, highest first, ties by state."""
    return (businesses.where(F.col("state").isNotNull() & F.col("stars").isNotNull())
            .groupBy("state").agg(F.avg("stars").alias("mean_stars"),
                                  F.count(F.lit(1)).alias("businesses"))
            .orderBy(F.col("mean_stars").desc(), F.col("state").asc()))


def null_profile(t: Tables) -> DataFrame:
    """Type, non-null and null counts of every column; one aggregate per table."""
    parts = []
    for table in ("businesses", "users", "reviews"):
        df = getattr(t, table)
        fields = df.schema.fields
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
        rows = F.array(*[F.struct(F.lit(f.name).alias("column"),
                                  F.lit(f.dataType.simpleString()).alias("type"),
                                  F.col(f"_nn{i}").alias("non_null"))
                         for i, f in enumerate(fields)])
        parts.append(agg.select(F.lit(table).alias("table"), "_rows", F.inline(rows)).select(
            "table", "column", "type", "non_null",
            (F.col("_rows") - F.col("non_null")).alias("nulls")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _all_numeric_long(t: Tables, dedup_reviews: bool) -> DataFrame:
    parts = [long_numeric(_profiled(t, table, dedup_reviews), table, NUMERIC_COLUMNS[table])
             for table in ("businesses", "users", "reviews")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _numeric_catalog(spark: SparkSession) -> DataFrame:
    rows = [(table, c) for table in ("businesses", "users", "reviews")
            for c in NUMERIC_COLUMNS[table]]
    return spark.createDataFrame(rows, "table string, column string")


def describe_columns(t: Tables) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of every
    numeric column, every stored row counted. A column with no values still
    appears, with count 0."""
    long = _all_numeric_long(t, dedup_reviews=False)
    keys = ["table", "column"]
    counts = value_counts(long, keys, "value")
    ranked = ranked_counts(counts, keys)
    q = quantiles_from_ranked(ranked, keys, QUARTILES, extra_aggs=[
        F.min("_v").alias("min"), F.max("_v").alias("max")])
    moments = long.groupBy(*keys).agg(F.avg("value").alias("mean"),
                                      F.stddev_samp("value").alias("std"))
    catalog = _numeric_catalog(t.businesses.sparkSession)
    return (catalog.join(q.join(moments, keys), keys, "left")
            .select("table", "column", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("count"),
                    "mean", "std", "min", "p25", "p50", "p75", "max"))


def value_counts_job_frame(t: Tables) -> DataFrame:
    """Frequency and share of review stars, business city and user elite."""
    stars = distinct_reviews(t.reviews, ["stars"]).select(
        F.lit("stars").alias("column"), F.col("stars").cast("string").alias("value"))
    city = t.businesses.select(F.lit("city").alias("column"), F.col("city").alias("value"))
    elite = t.users.select(F.lit("elite").alias("column"), F.col("elite").alias("value"))
    counted = (stars.unionByName(city).unionByName(elite).where(F.col("value").isNotNull())
               .groupBy("column", "value").agg(F.count(F.lit(1)).alias("count")))
    totals = counted.groupBy("column").agg(F.sum("count").alias("total"))
    return counted.join(F.broadcast(totals), "column").select(
        "column", "value", "count", (F.col("count") / F.col("total")).alias("share"))


def _histogram(long: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Equal-width histogram per key of ``value``, empty bins with 0."""
    keys = list(keys)
    bounds = long.groupBy(*keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    counted = (long.join(F.broadcast(bounds), keys)
               .groupBy(*keys, equal_width_bin(F.col("value"), F.col("lo"), F.col("hi"), bins)
                        .alias("bin"))
               .agg(F.count(F.lit(1)).alias("count")))
    lo_w, hi_w = widened_bounds(F.col("lo"), F.col("hi"))
    grid = (bounds.select(*keys, lo_w.alias("lo"), hi_w.alias("hi"),
                          F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
            .withColumn("width", (F.col("hi") - F.col("lo")) / bins))
    return (grid.join(counted, [*keys, "bin"], "left")
            .select(*keys, F.col("bin").cast("int"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def histogram_columns(t: Tables, bins: int = 20) -> DataFrame:
    """Equal-width histogram of every numeric column, every row counted.

    Bin counts are combined map-side, so the shuffle carries at most
    columns x bins rows per task.
    """
    if bins not in (5, 20, 30, 50):
        raise ValueError("bins must be 5, 20, 30 or 50")
    return _histogram(_all_numeric_long(t, dedup_reviews=False), ["table", "column"], bins)


def time_histogram(users: DataFrame, reviews: DataFrame, bins_reviews: int = 50,
                   bins_users: int = 50) -> DataFrame:
    """Equal time bins of review posting and user sign-up times; edges are
    truncated to whole microseconds."""
    r = distinct_reviews(reviews, ["date"]).select(
        F.lit("review_date").alias("series"), epoch_micros(F.col("date")).alias("t"))
    u = users.select(F.lit("user_since").alias("series"),
                     epoch_micros(F.col("member_since")).alias("t"))
    rows = r.unionByName(u).where(F.col("t").isNotNull())
    bin_count = F.when(F.col("series") == "review_date", F.lit(bins_reviews)).otherwise(
        F.lit(bins_users))
    bounds = rows.groupBy("series").agg(F.min("t").alias("lo"), F.max("t").alias("hi")) \
        .withColumn("nb", bin_count)
    width = (F.col("hi") - F.col("lo")).cast("double") / F.col("nb")
    raw = F.floor((F.col("t") - F.col("lo")).cast("double") / width) + 1
    bin_no = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.greatest(raw, F.lit(1)), F.col("nb"))).cast("int")
    counted = (rows.join(F.broadcast(bounds), "series")
               .groupBy("series", bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.select("series", "lo", "hi", "nb",
                         F.explode(F.sequence(F.lit(1), F.col("nb"))).alias("bin"))

    def edge(i: Column) -> Column:
        return from_epoch_micros(F.floor(F.col("lo") + i * width))

    return (grid.join(counted, ["series", "bin"], "left")
            .select("series", F.col("bin").cast("int"),
                    edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def kde_from_counts(counts: DataFrame, keys: Sequence[str], points: int) -> DataFrame:
    """Gaussian kernel density per key from (keys, _v, _c) value counts.

    Bandwidth h = s * n^(-1/5) (Scott's rule on the sample deviation); the
    grid has ``points`` points from the minimum to the maximum. Each
    distinct value adds its weighted kernel to every grid point, and the
    sum is a grouped aggregate by (keys, point). Keys with s = 0 or fewer
    than two values give no rows.
    """
    keys = list(keys)
    stats = (counts.groupBy(*keys)
             .agg(F.sum("_c").alias("n"), F.sum(F.col("_c") * F.col("_v")).alias("s1"),
                  F.sum(F.col("_c") * F.col("_v") * F.col("_v")).alias("s2"),
                  F.min("_v").alias("lo"), F.max("_v").alias("hi")))
    # sample variance from centred sums: exact enough for counts and stars
    centred = counts.join(F.broadcast(stats.select(*keys, (F.col("s1") / F.col("n")).alias("mu"))),
                          keys)
    var = (centred.groupBy(*keys)
           .agg(F.sum(F.col("_c") * (F.col("_v") - F.col("mu")) ** 2).alias("ss")))
    stats = stats.join(var, keys).where(F.col("n") >= 2).withColumn(
        "s", F.sqrt(F.col("ss") / (F.col("n") - 1))).where(F.col("s") > 0).withColumn(
        "h", F.col("s") * F.pow(F.col("n"), -0.2))
    grid = stats.select(*keys, "n", "h", "lo", "hi",
                        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    step = (F.col("hi") - F.col("lo")) / (points - 1) if points > 1 else F.lit(0.0)
    grid = grid.withColumn("x", F.when(F.col("point") == points, F.col("hi")).otherwise(
        F.col("lo") + (F.col("point") - 1) * step))
    z = (F.col("x") - F.col("_v")) / F.col("h")
    contrib = F.col("_c") * F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    # the grid has a fixed number of points per key, the counts grow with the data
    return (counts.join(F.broadcast(grid), keys)
            .groupBy(*keys, "point", "x", "n", "h")
            .agg((F.sum(contrib) / (F.col("n") * F.col("h"))).alias("density"))
            .withColumn("point", F.col("point").cast("int")))


def star_density(businesses: DataFrame, reviews: DataFrame, points: int = 200) -> DataFrame:
    """Kernel density of review stars (one per review) and business stars."""
    r = distinct_reviews(reviews, ["stars"]).select(
        F.lit("review_stars").alias("series"), F.col("stars").alias("value"))
    b = businesses.select(F.lit("business_stars").alias("series"), F.col("stars").alias("value"))
    counts = value_counts(r.unionByName(b), ["series"], "value")
    return kde_from_counts(counts, ["series"], points).select("series", "point", "x", "density")


def top_business_cities(businesses: DataFrame, k: int = 10) -> DataFrame:
    """The k cities with most businesses, ties by city."""
    return (businesses.where(F.col("city").isNotNull()).groupBy("city").count()
            .orderBy(F.col("count").desc(), F.col("city").asc()).limit(k).select("city"))


def box_stats(t: Tables) -> DataFrame:
    """Quartiles, Tukey whiskers and outlier counts, overall and by group."""
    keys = ["table", "column", "group_by", "group_value"]

    def tag(df: DataFrame, by: str, value: Column) -> DataFrame:
        return df.withColumn("group_by", F.lit(by)).withColumn("group_value", value)

    overall = tag(_all_numeric_long(t, dedup_reviews=True), "all", F.lit("all"))
    biz = long_numeric(t.businesses, "businesses", ["stars", "review_count"], ids=["is_open"])
    by_open = tag(biz, "is_open", F.col("is_open").cast("string")).drop("is_open")
    cities = top_business_cities(t.businesses, 10)
    city_biz = t.businesses.select("business_id", "city").join(F.broadcast(cities), "city")
    rev = distinct_reviews(t.reviews, ["business_id", "stars"]).join(city_biz, "business_id")
    by_city = tag(long_numeric(rev, "reviews", ["stars"], ids=["city"]), "city",
                  F.col("city")).drop("city")
    usr = t.users.withColumn("since_year", F.year("member_since"))
    by_year = tag(long_numeric(usr, "users", ["review_count"], ids=["since_year"]),
                  "since_year", F.col("since_year").cast("string")).drop("since_year")
    long = overall.unionByName(by_open).unionByName(by_city).unionByName(by_year)

    ranked = cut_lineage(ranked_counts(value_counts(long, keys, "value"), keys))
    q = quantiles_from_ranked(ranked, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = q.select(*keys, "n", "q1", "median", "q3",
                      (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lf"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hf"))
    inside = (F.col("_v") >= F.col("_lf")) & (F.col("_v") <= F.col("_hf"))
    whiskers = (ranked.join(fences, keys).groupBy(*keys)
                .agg(F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
                     F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"),
                     F.sum(F.when(~inside, F.col("_c")).otherwise(0)).alias("outliers")))
    return fences.join(whiskers, keys).select(
        *keys, F.col("n").cast("long"), "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.col("outliers").cast("long"))


def review_count_spread_by_open(businesses: DataFrame, points: int = 200) -> DataFrame:
    """Density and quartiles of business review_count, open against closed."""
    rows = businesses.select("is_open", "review_count")
    counts = value_counts(rows, ["is_open"], "review_count")
    q = quantiles_from_ranked(ranked_counts(counts, ["is_open"]), ["is_open"],
                              {"q1": 0.25, "median": 0.5, "q3": 0.75})
    dens = kde_from_counts(counts, ["is_open"], points).drop("n", "h")
    return dens.join(q, "is_open").select(
        F.col("is_open").cast("int"), "point", "x", "density", F.col("n").cast("long"),
        "q1", "median", "q3")


def _pair_table(t: Tables, table: str) -> tuple[DataFrame, list[str]]:
    """A table's pair columns as doubles, and their names in order."""
    cols = sorted(PAIR_COLUMNS[table])
    return _profiled(t, table, dedup_reviews=True).select(*[F.col(c).cast("double").alias(c) for c in cols]), cols


def _columns(batch: pa.RecordBatch) -> np.ndarray:
    """A row for each column; missing values are NaN."""
    return np.stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns])


def pair_sums(rows: DataFrame) -> DataFrame:
    """(a, b, n, low, high, x, xx, xy) of each ordered pair of columns, by
    position: rows where both are non-null, and over those the extremes, sum
    and square sum of column a and the sum of products.

    Sums are taken from the columns' means, so that large values keep their
    digits. Every task sends one row a pair, whatever the number of its rows.
    """
    width = len(rows.columns)
    means = np.array([m or 0.0 for m in rows.agg(*[F.avg(c) for c in rows.columns]).first()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, x, xx, xy = np.zeros((4, width, width))
        low, high = np.full((width, width), np.inf), np.full((width, width), -np.inf)
        for batch in batches:
            values = _columns(batch)
            known = ~np.isnan(values)
            centred, mask = np.where(known, values - means[:, None], 0.0), known.astype(np.float64)
            n += mask @ mask.T
            x += centred @ mask.T
            xx += centred ** 2 @ mask.T
            xy += centred @ centred.T
            for b in range(width):
                own = values[:, known[b]]
                low[:, b] = np.fmin(low[:, b], np.fmin.reduce(own, axis=1, initial=np.inf))
                high[:, b] = np.fmax(high[:, b], np.fmax.reduce(own, axis=1, initial=-np.inf))
        at = np.indices((width, width), dtype=np.int32).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (*at, n.ravel().astype(np.int64), *(m.ravel() for m in (low, high, x, xx, xy)))],
            ["a", "b", "n", "low", "high", "x", "xx", "xy"])
    parts = rows.mapInArrow(run, "a int, b int, n long, low double, high double, x double, xx double, xy double")
    return parts.where("a <> b").groupBy("a", "b").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"),
        *[F.sum(c).alias(c) for c in ("x", "xx", "xy")])


def correlation_matrix(t: Tables) -> DataFrame:
    """Pearson r of each ordered pair of numeric columns per table, over rows
    where both are non-null."""
    parts = []
    for table in PAIR_COLUMNS:
        rows, cols = _pair_table(t, table)
        every = rows.sparkSession.createDataFrame(list(permutations(range(len(cols)), 2)), "a int, b int")
        sums = every.join(pair_sums(rows), ["a", "b"], "left")
        other = sums.select(F.col("a").alias("b"), F.col("b").alias("a"), F.col("x").alias("y"),
                            F.col("xx").alias("yy"), (F.col("high") > F.col("low")).alias("varies"))
        spread = (F.col("n") * F.col("xx") - F.col("x") ** 2) * (F.col("n") * F.col("yy") - F.col("y") ** 2)
        r = (F.col("n") * F.col("xy") - F.col("x") * F.col("y")) / F.sqrt(spread)
        ok = (F.col("n") >= 2) & (F.col("high") > F.col("low")) & F.col("varies") & (spread > 0)
        name = lambda at: F.element_at(F.array(*map(F.lit, cols)), F.col(at) + 1)
        parts.append(sums.join(other, ["a", "b"]).select(
            F.lit(table).alias("table"), name("a").alias("column_a"), name("b").alias("column_b"),
            F.coalesce("n", F.lit(0)).alias("n"),
            F.when(ok, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("r")))
    return reduce(DataFrame.unionByName, parts)


def stars_review_count_trend(businesses: DataFrame) -> DataFrame:
    """OLS line of stars on review_count per is_open."""
    rows = businesses.where(F.col("stars").isNotNull() & F.col("review_count").isNotNull())
    agg = rows.groupBy("is_open").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(F.col("review_count").cast("double"), "stars").alias("cxy"),
        F.var_samp(F.col("review_count").cast("double")).alias("vx"),
        F.avg("review_count").alias("mx"), F.avg("stars").alias("my"))
    fit = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.col("cxy") / F.col("vx")
    return agg.select(F.col("is_open").cast("int"), "n",
                      F.when(fit, slope).alias("slope"),
                      F.when(fit, F.col("my") - slope * F.col("mx")).alias("intercept"))


def _bins(x: np.ndarray, low: float, high: float, bins: int) -> np.ndarray:
    """``equal_width_bin`` for arrays, counted from 0."""
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins
    near = np.floor((x - low) / width) + 1
    raw = near - (x < low + (near - 1) * width) + (x >= low + near * width)
    return np.clip(raw, 1, bins).astype(np.int64) - 1


def pair_bins(t: Tables, bins: int = 20) -> DataFrame:
    """Joint histogram of each unordered pair of columns per table.

    The bounds of every pair come first, a few numbers each. Then each task
    counts the cells of all pairs and sends those in use.
    """
    parts = []
    for table in PAIR_COLUMNS:
        rows, cols = _pair_table(t, table)
        found = pair_sums(rows).where("n > 0").collect()
        bounds = {(r.a, r.b): (r.low, r.high) for r in found}
        pairs = sorted(p for p in bounds if p[0] < p[1])

        def run(batches: Iterator[pa.RecordBatch], bounds=bounds, pairs=pairs) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((len(pairs), bins * bins), dtype=np.int64)
            for batch in batches:
                values = _columns(batch)
                known = ~np.isnan(values)
                placed = {}
                for own, (a, b) in zip(counts, pairs):
                    both = known[a] & known[b]
                    cell = 0
                    for column, (low, high) in ((a, bounds[a, b]), (b, bounds[b, a])):
                        if (column, low, high) not in placed:
                            with np.errstate(invalid="ignore"):
                                at = _bins(np.where(known[column], values[column], low), low, high, bins)
                            placed[column, low, high] = at
                        cell = cell * bins + placed[column, low, high][both]
                    own += np.bincount(cell, minlength=bins * bins)
            pair, cell = np.nonzero(counts)
            names = np.array(pairs, dtype=np.int32).reshape(-1, 2)[pair]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (names[:, 0], names[:, 1], (cell // bins + 1).astype(np.int32),
                                       (cell % bins + 1).astype(np.int32), counts[pair, cell])],
                ["a", "b", "bin_a", "bin_b", "n"])
        name = lambda at: F.element_at(F.array(*map(F.lit, cols)), F.col(at) + 1)
        parts.append(rows.mapInArrow(run, "a int, b int, bin_a int, bin_b int, n long")
                     .groupBy("a", "b", "bin_a", "bin_b").agg(F.sum("n").alias("count"))
                     .select(F.lit(table).alias("table"), name("a").alias("column_a"), name("b").alias("column_b"),
                             "bin_a", "bin_b", "count"))
    return reduce(DataFrame.unionByName, parts)


def preview_rows(t: Tables, n: int = 5) -> DataFrame:
    """The first n rows of each table by id, then by the other columns' text,
    as JSON objects. A top-n: each task keeps n rows before the merge."""
    parts = []
    for table in ("businesses", "users", "reviews"):
        df = getattr(t, table)
        first, *rest = df.columns
        top = (df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_json"),
                         F.col(first).alias("_k"),
                         *[F.col(c).cast("string").alias(f"_t{i}") for i, c in enumerate(rest)])
               .orderBy("_k", *[f"_t{i}" for i in range(len(rest))], "row_json").limit(n))
        ranked = top.withColumn("rank", F.row_number().over(
            Window.orderBy("_k", *[f"_t{i}" for i in range(len(rest))], "row_json")))
        parts.append(ranked.select(F.lit(table).alias("table"), F.col("rank").cast("int"),
                                   "row_json"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def review_date_parts(reviews: DataFrame) -> DataFrame:
    """Calendar parts, month label and month start of each review."""
    d = F.col("date")
    return distinct_reviews(reviews, ["date"]).select(
        "review_id", F.year(d).alias("year"), F.quarter(d).alias("quarter"),
        F.month(d).alias("month"), F.dayofmonth(d).alias("day"), F.hour(d).alias("hour"),
        F.minute(d).alias("minute"), F.second(d).cast("int").alias("second"),
        F.date_format(d, "yyyy-MM").alias("month_label"), month_start(d).alias("month_start"))


# ---------------------------------------------------------------- jobs

def geo_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo_grid(load_tables(spark, data_dir).businesses)


def mean_stars_by_date_part_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_stars_by_date_part(load_tables(spark, data_dir).reviews)


def count_by_date_part_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return count_by_date_part(t.users, t.reviews)


def rating_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_scale(load_tables(spark, data_dir).reviews)


def review_text_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_text_length(load_tables(spark, data_dir).reviews)


def state_mean_stars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_mean_stars(load_tables(spark, data_dir).businesses)


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(load_tables(spark, data_dir))


def describe_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_columns(load_tables(spark, data_dir))


def value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts_job_frame(load_tables(spark, data_dir))


def histogram_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram_columns(load_tables(spark, data_dir), bins=20)


def time_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return time_histogram(t.users, t.reviews)


def star_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return star_density(t.businesses, t.reviews)


def box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_stats(load_tables(spark, data_dir))


def review_count_spread_by_open_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_count_spread_by_open(load_tables(spark, data_dir).businesses)


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_matrix(load_tables(spark, data_dir))


def stars_review_count_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stars_review_count_trend(load_tables(spark, data_dir).businesses)


def pair_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_bins(load_tables(spark, data_dir), bins=20)


def preview_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_rows(load_tables(spark, data_dir), n=5)


def review_date_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_date_parts(load_tables(spark, data_dir).reviews)


# ----------------------------------------------------- reference SQL (DuckDB)

def _sql_long(dedup_reviews: bool, tables=("businesses", "users", "reviews")) -> str:
    """UNION ALL of (table, column, value) over the numeric columns."""
    parts = []
    for table in tables:
        src = "(SELECT DISTINCT * FROM reviews)" if (table == "reviews" and dedup_reviews) \
            else table
        for c in NUMERIC_COLUMNS[table]:
            parts.append(f"SELECT '{table}' AS \"table\", '{c}' AS \"column\", "
                         f"{c}::DOUBLE AS value FROM {src} WHERE {c} IS NOT NULL")
    return "\nUNION ALL ".join(parts)


GEO_GRID_SQL = """
SELECT floor(latitude / 0.1)::BIGINT AS lat_cell, floor(longitude / 0.1)::BIGINT AS lon_cell,
       count(*) AS businesses, avg(stars) AS mean_stars, sum(review_count)::BIGINT AS review_volume,
       avg(CASE WHEN is_open = 1 THEN 1.0 ELSE 0.0 END) AS open_share
FROM businesses WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
"""

MEAN_STARS_BY_DATE_PART_SQL = """
WITH r AS (SELECT DISTINCT review_id, stars, date FROM reviews WHERE stars IS NOT NULL),
p AS (SELECT 'month' AS part, month(date) AS value, stars FROM r
      UNION ALL SELECT 'day', day(date), stars FROM r)
SELECT part, value::INT AS value, count(*) AS n, avg(stars) AS mean,
       CASE WHEN count(*) >= 2 THEN avg(stars) - 1.96 * stddev_samp(stars) / sqrt(count(*)) END AS lower,
       CASE WHEN count(*) >= 2 THEN avg(stars) + 1.96 * stddev_samp(stars) / sqrt(count(*)) END AS upper
FROM p GROUP BY part, value
"""

COUNT_BY_DATE_PART_SQL = """
WITH r AS (SELECT DISTINCT review_id, date FROM reviews),
u AS (SELECT user_id, min(member_since) AS since FROM users GROUP BY user_id)
SELECT 'review_year' AS series, year(date)::INT AS value, count(*) AS count FROM r GROUP BY 2
UNION ALL SELECT 'review_hour', hour(date)::INT, count(*) FROM r GROUP BY 2
UNION ALL SELECT 'user_year', year(since)::INT, count(*) FROM u GROUP BY 2
"""

RATING_SCALE_SQL = "SELECT min(stars) AS min_stars, max(stars) AS max_stars FROM reviews"

REVIEW_TEXT_LENGTH_SQL = """
WITH r AS (SELECT DISTINCT review_id, text FROM reviews)
SELECT review_id, length(text)::BIGINT AS length, avg(length(text)) OVER () AS mean_length FROM r
"""

STATE_MEAN_STARS_SQL = """
SELECT state, avg(stars) AS mean_stars, count(*) AS businesses FROM businesses
WHERE state IS NOT NULL AND stars IS NOT NULL GROUP BY state ORDER BY mean_stars DESC, state
"""

NULL_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS \"table\", '{f.name}' AS \"column\", "
    f"'{f.dataType.simpleString()}' AS type, count({f.name}) AS non_null, "
    f"count(*) - count({f.name}) AS nulls FROM {table}"
    for table in ("businesses", "users", "reviews") for f in SCHEMAS[table].fields)

DESCRIBE_COLUMNS_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS \"table\", '{c}' AS \"column\", count({c}) AS count, "
    f"avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max FROM {table}"
    for table in ("businesses", "users", "reviews") for c in NUMERIC_COLUMNS[table])

VALUE_COUNTS_SQL = """
WITH v AS (
  SELECT 'stars' AS "column", stars::VARCHAR AS value FROM (SELECT DISTINCT review_id, stars FROM reviews)
  UNION ALL SELECT 'city', city FROM businesses
  UNION ALL SELECT 'elite', elite FROM users),
c AS (SELECT "column", value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT "column", value, count, count / sum(count) OVER (PARTITION BY "column") AS share FROM c
"""


def _sql_histogram(long_sql: str, keys: str, bins: int) -> str:
    return f"""
WITH long AS ({long_sql}),
b AS (SELECT {keys}, min(value) AS lo0, max(value) AS hi0 FROM long GROUP BY {keys}),
w AS (SELECT {keys}, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b),
binned AS (SELECT {keys}, len(list_filter(range({bins}), lambda i: lo + i * ((hi - lo) / {bins}) <= value))::INT AS bin
           FROM long JOIN w USING ({keys})),
counts AS (SELECT {keys}, bin, count(*) AS c FROM binned GROUP BY ALL),
grid AS (SELECT {keys}, lo, hi, unnest(range(1, {bins + 1}))::INT AS bin FROM w)
SELECT {keys}, bin, lo + (bin - 1) * ((hi - lo) / {bins}) AS lower, lo + bin * ((hi - lo) / {bins}) AS upper,
       coalesce(c, 0)::BIGINT AS count
FROM grid LEFT JOIN counts USING ({keys}, bin)
"""


HISTOGRAM_COLUMNS_SQL = _sql_histogram(_sql_long(False), '"table", "column"', 20)

TIME_HISTOGRAM_SQL = """
WITH t AS (
  SELECT 'review_date' AS series, epoch_us(date) AS t FROM (SELECT DISTINCT review_id, date FROM reviews)
  UNION ALL SELECT 'user_since', epoch_us(member_since) FROM users),
b AS (SELECT series, min(t) AS lo, max(t) AS hi, 50 AS nb FROM t WHERE t IS NOT NULL GROUP BY series),
binned AS (
  SELECT series, CASE WHEN hi = lo THEN 1 ELSE least(greatest(
           floor((t - lo)::DOUBLE / ((hi - lo)::DOUBLE / nb)) + 1, 1), nb) END::INT AS bin
  FROM t JOIN b USING (series) WHERE t IS NOT NULL),
counts AS (SELECT series, bin, count(*) AS c FROM binned GROUP BY ALL),
grid AS (SELECT series, lo, hi, nb, unnest(range(1, nb + 1))::INT AS bin FROM b)
SELECT series, bin,
       make_timestamp(floor(lo + (bin - 1) * ((hi - lo)::DOUBLE / nb))::BIGINT) AS lower,
       make_timestamp(floor(lo + bin * ((hi - lo)::DOUBLE / nb))::BIGINT) AS upper,
       coalesce(c, 0)::BIGINT AS count
FROM grid LEFT JOIN counts USING (series, bin)
"""


def _sql_kde(values_sql: str, keys: str, points: int) -> str:
    return f"""
WITH v AS ({values_sql}),
s AS (SELECT {keys}, count(*) AS n, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi
      FROM v GROUP BY {keys} HAVING count(*) >= 2 AND stddev_samp(value) > 0),
g AS (SELECT {keys}, n, sd * pow(n, -0.2) AS h, unnest(range(1, {points + 1}))::INT AS point, lo, hi FROM s),
x AS (SELECT {keys}, n, h, point,
             CASE WHEN point = {points} THEN hi ELSE lo + (point - 1) * ((hi - lo) / {points - 1}) END AS x
      FROM g)
SELECT {keys}, point, x,
       sum(exp(-0.5 * ((x - value) / h) * ((x - value) / h)) / sqrt(2 * pi())) / (n * h) AS density
FROM x JOIN v USING ({keys}) GROUP BY {keys}, point, x, n, h
"""


STAR_DENSITY_SQL = _sql_kde(
    "SELECT 'review_stars' AS series, stars AS value FROM (SELECT DISTINCT review_id, stars FROM reviews) "
    "WHERE stars IS NOT NULL UNION ALL SELECT 'business_stars', stars FROM businesses WHERE stars IS NOT NULL",
    "series", 200)

REVIEW_COUNT_SPREAD_BY_OPEN_SQL = f"""
WITH d AS ({_sql_kde("SELECT is_open, review_count::DOUBLE AS value FROM businesses "
                     "WHERE review_count IS NOT NULL", "is_open", 200)}),
q AS (SELECT is_open, count(review_count) AS n, quantile_cont(review_count::DOUBLE, 0.25) AS q1,
             quantile_cont(review_count::DOUBLE, 0.5) AS median,
             quantile_cont(review_count::DOUBLE, 0.75) AS q3
      FROM businesses WHERE review_count IS NOT NULL GROUP BY is_open)
SELECT is_open::INT AS is_open, point, x, density, n, q1, median, q3 FROM d JOIN q USING (is_open)
"""

BOX_STATS_SQL = f"""
WITH top_cities AS (SELECT city FROM businesses WHERE city IS NOT NULL GROUP BY city
                    ORDER BY count(*) DESC, city LIMIT 10),
long AS (
  SELECT *, 'all' AS group_by, 'all' AS group_value FROM ({_sql_long(True)})
  UNION ALL SELECT 'businesses', 'stars', stars::DOUBLE, 'is_open', is_open::VARCHAR FROM businesses
    WHERE stars IS NOT NULL
  UNION ALL SELECT 'businesses', 'review_count', review_count::DOUBLE, 'is_open', is_open::VARCHAR
    FROM businesses WHERE review_count IS NOT NULL
  UNION ALL SELECT 'reviews', 'stars', r.stars, 'city', b.city
    FROM (SELECT DISTINCT review_id, business_id, stars FROM reviews) r
    JOIN businesses b USING (business_id) WHERE b.city IN (SELECT city FROM top_cities)
    AND r.stars IS NOT NULL
  UNION ALL SELECT 'users', 'review_count', review_count::DOUBLE, 'since_year',
    year(member_since)::VARCHAR FROM users WHERE review_count IS NOT NULL),
q AS (SELECT "table", "column", group_by, group_value, count(*) AS n,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM long GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT "table", "column", group_by, group_value, f.n, q1, median, q3,
       min(value) FILTER (WHERE value >= lf AND value <= hf) AS lower_whisker,
       max(value) FILTER (WHERE value >= lf AND value <= hf) AS upper_whisker,
       count(*) FILTER (WHERE value < lf OR value > hf) AS outliers
FROM long JOIN f USING ("table", "column", group_by, group_value)
GROUP BY "table", "column", group_by, group_value, f.n, q1, median, q3
"""


def _sql_pair_source(table: str) -> str:
    if table == "reviews":
        return "(SELECT DISTINCT * FROM reviews)"
    if table == "users":
        return "(SELECT *, year(member_since) AS since_year FROM users)"
    return table


CORRELATION_MATRIX_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS \"table\", '{x}' AS column_a, '{y}' AS column_b, "
    f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND var_samp({a}::DOUBLE) FILTER (WHERE {b} IS NOT NULL) > 0 "
    f"AND var_samp({b}::DOUBLE) FILTER (WHERE {a} IS NOT NULL) > 0 "
    f"THEN corr({a}::DOUBLE, {b}::DOUBLE) END AS r FROM {_sql_pair_source(table)}"
    for table, cols in PAIR_COLUMNS.items() for a, b in combinations(cols, 2)
    for x, y in ((a, b), (b, a)))

STARS_REVIEW_COUNT_TREND_SQL = """
SELECT is_open::INT AS is_open, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(review_count) > 0 THEN regr_slope(stars, review_count) END AS slope,
       CASE WHEN count(*) >= 2 AND var_samp(review_count) > 0 THEN regr_intercept(stars, review_count) END AS intercept
FROM businesses WHERE stars IS NOT NULL AND review_count IS NOT NULL GROUP BY is_open
"""


def _sql_pair_bins(bins: int) -> str:
    parts = []
    for table, cols in PAIR_COLUMNS.items():
        for a, b in (tuple(sorted(p)) for p in combinations(cols, 2)):
            src = _sql_pair_source(table)
            binned = []
            for c in (a, b):
                binned.append(
                    f"len(list_filter(range({bins}), lambda i: lo_{c} + i * ((hi_{c} - lo_{c}) / {bins}) <= {c}))::INT")
            bounds = ", ".join(
                f"CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c}) END::DOUBLE AS lo_{c}, "
                f"CASE WHEN min({c}) = max({c}) THEN max({c}) + 0.5 ELSE max({c}) END::DOUBLE AS hi_{c}"
                for c in (a, b))
            parts.append(f"""
(WITH p AS (SELECT {a}::DOUBLE AS {a}, {b}::DOUBLE AS {b} FROM {src}
            WHERE {a} IS NOT NULL AND {b} IS NOT NULL),
bb AS (SELECT {bounds} FROM p)
SELECT '{table}' AS "table", '{a}' AS column_a, '{b}' AS column_b, {binned[0]} AS bin_a,
       {binned[1]} AS bin_b, count(*) AS count FROM p, bb GROUP BY ALL)""")
    return "\nUNION ALL ".join(parts)


PAIR_BINS_SQL = _sql_pair_bins(20)

REVIEW_DATE_PARTS_SQL = """
SELECT review_id, year(date)::INT AS year, quarter(date)::INT AS quarter, month(date)::INT AS month,
       day(date)::INT AS day, hour(date)::INT AS hour, minute(date)::INT AS minute,
       second(date)::INT AS second, strftime(date, '%Y-%m') AS month_label,
       date_trunc('month', date)::DATE AS month_start
FROM (SELECT DISTINCT review_id, date FROM reviews)
"""
