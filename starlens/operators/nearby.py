"""Businesses and their competitors in the neighbourhood.

The globe is cut into bands of latitude and each band into cells, all at least
as wide as the radius. A business stays in its own cell and looks for others in
the few cells that its circle touches, so a pair meets in one cell only,
however many categories it shares. Totals combine within each task; pairs never
move, and adaptive execution splits the cell of a busy town centre.

Pairs in a cell still grow with the square of its businesses, so a pair must be
cheap to judge: by the straight line between two points of a globe of radius 1,
and by one bit for each frequent category. Only pairs very close to the limit,
or with nothing but rare categories in common, need more.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.columns import category_pieces
from starlens.operators.prep import open_businesses
from starlens.sources.tables import load_tables

EARTH_KM = 6371.0
OWN_BITS = 63  # the most frequent categories; the others share one more bit


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cells_in_band(band: Column, height: float) -> Column:
    """Number of cells around the globe in a band ``height`` degrees high."""
    edge = F.greatest(F.abs(band * height - 90), F.abs((band + 1) * height - 90))
    return F.greatest(F.floor(360 / height * F.cos(F.radians(F.least(edge, F.lit(90.0))))), F.lit(1))


def _kind_bits(placed: DataFrame) -> Column:
    """The categories in ``kinds`` as the bits of one number."""
    common = (placed.select(F.explode("kinds").alias("kind")).groupBy("kind").agg(F.count(F.lit(1)).alias("_n"))
              .orderBy(F.col("_n").desc(), "kind").limit(OWN_BITS).collect())
    known, one = F.array(*[F.lit(row.kind) for row in common]).cast("array<string>"), F.lit(1).cast("long")
    place = lambda kind: F.coalesce(F.nullif(F.array_position(known, kind), F.lit(0)) - 1, F.lit(OWN_BITS)).cast("int")
    return F.aggregate("kinds", F.lit(0).cast("long"),
                       lambda bits, kind: bits.bitwiseOR(F.call_function("shiftleft", one, place(kind))))


def nearby_competitors(businesses: DataFrame, radius: float = 5.0) -> DataFrame:
    """(business_id, competitors, better, mean_stars) of every open business.

    Competitors are other open businesses at most ``radius`` km away that share
    a category; ``better`` are those with more stars. Businesses without
    categories or with coordinates that are no numbers have none.
    """
    opened = open_businesses(businesses)
    kinds = F.array_distinct(F.filter(category_pieces(F.col("categories")), lambda c: c != ""))
    placed = (opened.select("business_id", "stars", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                            kinds.alias("kinds"))
              .where((F.size("kinds") > 0) & ~F.isnan("lat") & ~F.isnan("lon")))
    height = math.degrees(radius / EARTH_KM) * 1.001
    lat, lon = F.col("lat"), F.col("lon")
    flat = F.cos(F.radians(lat))
    placed = placed.select("*", _kind_bits(placed).alias("bits"), (flat * F.cos(F.radians(lon))).alias("x"),
                           (flat * F.sin(F.radians(lon))).alias("y"), F.sin(F.radians(lat)).alias("z"))
    band = F.floor((lat + 90) / height)
    cell = lambda lon, cells: F.floor((lon + 180) / 360 * cells)
    homes = (placed.withColumn("band", band).withColumn("_cells", _cells_in_band(F.col("band"), height))
             .select("band", F.pmod(cell(lon, F.col("_cells")), F.col("_cells")).alias("cell"),
                     *[F.col(c).alias(f"_{c}") for c in placed.columns]))
    # Half the width in degrees of the circle around a place; near a pole it may hold all.
    reach = F.when(F.abs(lat) + height < 90, F.degrees(F.asin(F.least(
        F.lit(math.sin(math.radians(height))) / F.cos(F.radians(lat)), F.lit(1.0))))).otherwise(180.0)
    first = cell(lon - reach, F.col("_cells"))
    last = F.least(cell(lon + reach, F.col("_cells")), first + F.col("_cells") - 1)
    seekers = (placed.withColumn("band", F.explode(F.sequence(band - 1, band + 1)))
               .withColumn("_cells", _cells_in_band(F.col("band"), height))
               .withColumn("cell", F.explode(F.sequence(first, last)))
               .withColumn("cell", F.pmod("cell", F.col("_cells"))).drop("_cells"))
    line = sum((F.col(c) - F.col(f"_{c}")) * (F.col(c) - F.col(f"_{c}")) for c in "xyz")
    longest = 2 * math.sin(min(radius / EARTH_KM, math.pi) / 2)
    unsure = longest * 1e-14  # far more than the rounding of ``line``
    near = (line < longest ** 2 - unsure) | (
        (line <= longest ** 2 + unsure) & (distance_km(lat, lon, F.col("_lat"), F.col("_lon")) <= radius))
    both = F.col("bits").bitwiseAND(F.col("_bits"))
    alike = (both.bitwiseAND(F.lit((1 << OWN_BITS) - 1)) != 0) | ((both != 0) & F.arrays_overlap("kinds", "_kinds"))
    found = (seekers.join(homes, ["band", "cell"]).where(near & alike & (F.col("business_id") != F.col("_business_id")))
             .groupBy("business_id").agg(F.count(F.lit(1)).alias("competitors"),
                                         F.count(F.when(F.col("_stars") > F.col("stars"), 1)).alias("better"),
                                         F.avg("_stars").alias("mean_stars")))
    return opened.select("business_id").join(found, "business_id", "left").select(
        "business_id", F.coalesce("competitors", F.lit(0)).alias("competitors"),
        F.coalesce("better", F.lit(0)).alias("better"), "mean_stars")


def nearby_competitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearby_competitors(load_tables(spark, data_dir).businesses)


# ----------------------------------------------------- reference SQL (DuckDB)

NEARBY_COMPETITORS_SQL = """
WITH b AS (SELECT business_id, stars, latitude AS lat, longitude AS lon,
                  list_filter(list_transform(string_split(categories, ','), lambda x: trim(x)), lambda x: x <> '') AS kinds
           FROM businesses WHERE is_open = 1),
near AS (SELECT x.business_id, y.stars, y.stars > x.stars AS better FROM b x JOIN b y
         ON x.business_id <> y.business_id AND list_has_any(x.kinds, y.kinds)
         AND NOT isnan(x.lat) AND NOT isnan(y.lat) AND NOT isnan(x.lon) AND NOT isnan(y.lon)
         AND 12742.0 * asin(sqrt(least(1.0, pow(sin(radians(y.lat - x.lat) / 2), 2)
             + cos(radians(x.lat)) * cos(radians(y.lat)) * pow(sin(radians(y.lon - x.lon) / 2), 2)))) <= 5)
SELECT b.business_id, count(n.business_id) AS competitors, count(*) FILTER (WHERE n.better) AS better,
       avg(n.stars) AS mean_stars
FROM b LEFT JOIN near n USING (business_id) GROUP BY b.business_id
"""
