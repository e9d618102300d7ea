"""Declared schemas of the three source tables, and checked readers.

A reader compares the stored schema with the declared one and stops on a
missing column or a wrong type instead of silently producing nulls. Column
selection happens right after the scan, so Parquet reads only what a job
uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUSINESS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("categories", T.StringType()),
    T.StructField("hours", T.MapType(T.StringType(), T.StringType())),
])

USER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("member_since", T.TimestampNTZType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("elite", T.StringType()),
        T.StructField("friends", T.StringType()),
        T.StructField("fans", T.LongType()),
        T.StructField("average_stars", T.DoubleType()),
    ]
    + [T.StructField(f"compliment_{kind}", T.LongType()) for kind in (
        "hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny",
        "writer", "photos")]
)

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
])

SCHEMAS = {"businesses": BUSINESS_SCHEMA, "users": USER_SCHEMA, "reviews": REVIEW_SCHEMA}

# Numeric columns profiled per table (describe, histograms, box plots).
NUMERIC_COLUMNS = {
    "businesses": ["latitude", "longitude", "stars", "review_count", "is_open"],
    "reviews": ["stars", "useful", "funny", "cool"],
    "users": ["review_count", "useful", "funny", "cool", "fans", "average_stars"]
    + [f"compliment_{kind}" for kind in (
        "hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny",
        "writer", "photos")],
}


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, table: str) -> None:
    stored = {f.name: f.dataType for f in actual.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{table}: required column {field.name!r} is missing")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{table}: column {field.name!r} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """One Parquet table with its declared columns, in declared order."""
    declared = SCHEMAS[table]
    df = spark.read.parquet(table_path(base_dir, table))
    check_schema(df.schema, declared, table)
    return df.select(*declared.fieldNames())


def check_json_lines(lines: DataFrame, declared: T.StructType, table: str) -> None:
    """Stops unless every line is a JSON object and every declared column
    occurs in at least one of them. ``lines`` has one text column, ``value``."""
    keys = F.json_object_keys("value")
    names = declared.fieldNames()
    found = lines.select(keys.alias("keys")).agg(
        F.count(F.lit(1)).alias("_lines"), F.count("keys").alias("_objects"),
        *[F.max(F.array_contains("keys", name)).alias(name) for name in names]).first()
    if found["_objects"] < found["_lines"]:
        raise SchemaMismatch(f"{table}: {found['_lines'] - found['_objects']} lines are no "
                             "JSON object")
    missing = [name for name in names if not found[name]]
    if missing:
        raise SchemaMismatch(f"{table}: required column {missing[0]!r} is missing")


def read_jsonl(spark: SparkSession, path: str, table: str) -> DataFrame:
    """JSON Lines with the declared columns and types; other fields are ignored.

    Timestamps are text such as ``2019-03-05 18:22:07``, with up to six digits
    of a second's fraction. A field missing from single records is null there.
    A column missing from all records, or a line that is no object, stops the
    read at once; a value of another type stops the job that uses the rows.
    """
    declared = SCHEMAS[table]
    check_json_lines(spark.read.text(path), declared, table)
    return (spark.read.schema(declared)
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .json(path))


@dataclass(frozen=True)
class Tables:
    businesses: DataFrame
    users: DataFrame
    reviews: DataFrame


def load_tables(spark: SparkSession, base_dir: str) -> Tables:
    """The three source tables under ``base_dir`` as lazy, checked scans."""
    return Tables(
        businesses=read_table(spark, base_dir, "businesses"),
        users=read_table(spark, base_dir, "users"),
        reviews=read_table(spark, base_dir, "reviews"),
    )


def store_tables(frames: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Stores each table under ``out_dir/<table>`` exactly as read and returns
    (table, rows, columns) counted from the stored copies."""
    spark = next(iter(frames.values())).sparkSession
    counts = []
    for name, df in frames.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        stored = spark.read.parquet(path)
        check_schema(stored.schema, SCHEMAS[name], name)
        counts.append((name, stored.count(), len(stored.columns)))
    return spark.createDataFrame(counts, "table string, rows bigint, columns int")


def load_dataset(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Reads the three Parquet tables with their declared schemas and stores
    them (see ``store_tables``).

    Rows are kept as read: repeats, nulls and dirty text stay. A missing
    column or a wrong type stops the job before anything is written.
    """
    return store_tables({name: read_table(spark, base_dir, name) for name in SCHEMAS}, out_dir)


def import_json_lines(spark: SparkSession, source_dir: str, out_dir: str,
                      table: str = "reviews") -> DataFrame:
    """Reads ``<table>.json`` of all three tables from ``source_dir``, stores
    them typed (see ``store_tables``) and returns the stored ``table``.

    All files are checked for broken lines and missing columns before the
    first table is written.
    """
    store_tables({name: read_jsonl(spark, f"{source_dir.rstrip('/')}/{name}.json", name)
                  for name in SCHEMAS}, out_dir)
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{table}")
