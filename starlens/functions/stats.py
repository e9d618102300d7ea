"""Distributed exact statistics that Spark lacks as one aggregate.

Exact quantiles work on value counts: values are counted per group (a
map-side combined aggregate), the distinct values are split into ranges that
tasks rank on their own, the sums of earlier ranges are added, and a final
grouped aggregate picks the values at the needed ranks. So a column with as
many distinct values as rows is still ranked by all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import cut_lineage


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """(groups..., _v, _c): non-null values of ``value_col`` and their counts."""
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols, F.col(value_col).cast("double").alias("_v"))
            .agg(F.count(F.lit(1)).alias("_c")))


def ranked_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Adds _lo (0-based rank of a value's first copy) and _n (group size).

    The ranges are stored first, so that their sums and their rows agree even
    when a lost executor's work is redone.
    """
    group = list(group_cols)
    ranges = cut_lineage(counts.repartitionByRange(*group, "_v")
                         .withColumn("_range", F.spark_partition_id()))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy(*group, "_range").agg(F.sum("_c").alias("_sum"))
              .select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
                      F.col("_range").alias("_at"),
                      F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"),
                      F.sum("_sum").over(whole).alias("_n")))
    same = F.col("_range") == F.col("_at")
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    within = F.sum("_c").over(Window.partitionBy(*group, "_range").orderBy("_v")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranges.withColumn("_within", within).join(starts, same)
            .withColumn("_hi", F.col("_start") + F.col("_within"))
            .withColumn("_lo", F.col("_hi") - F.col("_c"))
            .select(*counts.columns, "_hi", "_lo", "_n"))


def quantiles_from_ranked(ranked: DataFrame, group_cols: Sequence[str],
                          probs: dict[str, float], extra_aggs: Sequence = ()) -> DataFrame:
    """Linear-interpolation quantiles (1, 2, 4, 5 give 1.75, 3, 4.25 at
    0.25, 0.5, 0.75), one column per entry of ``probs``, plus ``n``."""
    aggs = [F.max("_n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        aggs.append(F.max(F.when(F.col("_lo") <= F.floor(pos), F.col("_v"))).alias(f"_{name}_a"))
        aggs.append(F.max(F.when(F.col("_lo") <= F.ceil(pos), F.col("_v"))).alias(f"_{name}_b"))
        aggs.append(F.max(pos - F.floor(pos)).alias(f"_{name}_f"))
    out = ranked.groupBy(*group_cols).agg(*aggs, *extra_aggs)
    for name in probs:
        a, b, f = F.col(f"_{name}_a"), F.col(f"_{name}_b"), F.col(f"_{name}_f")
        out = out.withColumn(name, a + f * (b - a))
    return out.drop(*[f"_{name}_{s}" for name in probs for s in "abf"])


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: dict[str, float]) -> DataFrame:
    """(groups..., n, <quantile columns>) over non-null values of value_col."""
    ranked = ranked_counts(value_counts(df, group_cols, value_col), group_cols)
    return quantiles_from_ranked(ranked, group_cols, probs)


QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
