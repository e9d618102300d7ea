"""Dense, ordered row numbers without funnelling rows through one task.

Rows are range-partitioned and sorted by the order columns, each
partition numbers its rows in order, and per-partition counts (one number
per partition) become offsets added back with a broadcast join. The
numbered rows are checkpointed first, so the offsets and the numbers come
from the same stored partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.session import cut_lineage


def dense_index(df: DataFrame, order_by: Sequence[str], name: str = "idx",
                partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 0-based position of each row in the order of ``order_by``
    (which should be unique, or ties get an arbitrary but stable order)."""
    order = list(order_by)
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id()))
    schema = T.StructType(ranged.schema.fields + [T.StructField("_local", T.LongType())])

    def number(batches):
        seen = 0
        for pdf in batches:
            pdf = pdf.copy()
            pdf["_local"] = pd.RangeIndex(seen, seen + len(pdf)).to_numpy(dtype="int64")
            seen += len(pdf)
            yield pdf

    numbered = cut_lineage(ranged.mapInPandas(number, schema))
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")
                                                       .rowsBetween(Window.unboundedPreceding, -1)))
                            .alias("_off"))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local"))
            .drop("_pid", "_local", "_off"))
