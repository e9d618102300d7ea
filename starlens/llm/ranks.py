"""Positions of rows within groups of any size, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_ranks(rows: DataFrame, group: Sequence[str], block: Sequence[str],
                order: Sequence[str], name: str = "rank") -> DataFrame:
    """Adds ``name``, the 0-based position of each row in its group by
    (block, order).

    The block columns cut a group into pieces that tasks rank on their own;
    the sizes of earlier pieces are then added. None of the group and block
    values may be null, and they alone decide the pieces, so that every
    cluster gives the same positions when ``order`` is unique.
    """
    keys = [*group, *block]
    earlier = (Window.partitionBy(*group).orderBy(*block)
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
              .select(*keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (rows.join(starts, keys)
            .withColumn(name, (F.col("_start") + within - 1).cast("long")).drop("_start"))
