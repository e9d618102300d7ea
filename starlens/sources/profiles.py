"""A stored user table kept current as new profile exports arrive.

The store is a Parquet folder with one sub-folder per version
(``version=N``). Merging an export reads the newest version, unions the
export, keeps each user's winning row by the current-profile rule, and
writes the result as the next version; older versions stay, so a failed
merge never damages the table a reader sees. Because the rule picks one
row per user whatever the order of the rows, merging the same export twice
gives the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.prep import latest_profiles
from starlens.sources.tables import SCHEMAS, check_schema

VERSION = "version"


def current_version(spark: SparkSession, store: str) -> int | None:
    """Newest version number in the store, or None for an empty store."""
    try:
        versions = spark.read.parquet(store).select(VERSION).distinct()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    top = versions.agg(F.max(VERSION)).first()[0]
    return None if top is None else int(top)


def read_profiles(spark: SparkSession, store: str) -> DataFrame | None:
    """The newest stored user table with its 22 columns, or None."""
    version = current_version(spark, store)
    if version is None:
        return None
    rows = spark.read.parquet(store).where(F.col(VERSION) == version).drop(VERSION)
    check_schema(rows.schema, SCHEMAS["users"], "users")
    return rows.select(*SCHEMAS["users"].fieldNames())


def merge_profiles(spark: SparkSession, store: str, export: DataFrame) -> DataFrame:
    """Upserts an export into the store and returns the new current table.

    A stored row is replaced only by a row that wins the current-profile
    rule; users absent from the export keep their stored row.
    """
    check_schema(export.schema, SCHEMAS["users"], "users")
    cols = SCHEMAS["users"].fieldNames()
    stored = read_profiles(spark, store)
    rows = export.select(*cols)
    if stored is not None:
        rows = stored.unionByName(rows)
    version = (current_version(spark, store) or 0) + 1
    merged = latest_profiles(rows).withColumn(VERSION, F.lit(version))
    merged.write.mode("append").partitionBy(VERSION).parquet(store)
    return read_profiles(spark, store)
