"""Mixing sources of a corpus to target weights by systematic sampling.

Each source gets a target number of words. Its documents share one expected
number of copies; these are summed up in a fixed order of the documents, one
random offset is added per source, and a document is emitted once for every
whole number that the running sum crosses. As the order follows the documents'
sizes, the words taken miss the target by less than the longest document. What
the long documents miss is then left to the others, whose expected number of
copies moves a little.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.session import cut_lineage
from starlens.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
SEED = 20_11

# Expected copies are counted in units of 2**-24, so sums are exact.
UNITS = 1 << 24

# Documents of one source and size are ranked in this many pieces.
PIECES = 16

# Shares of a source's target from which on a document counts as long; the last
# one leaves no document long.
LONG = (0.002, 0.005, 0.01, 0.02, 0.04, 0.08, 0.16, 1e9)
# How far the expected copies of the other documents may move for that.
MOST_OFF = 0.5

SOURCE = ["no_source", "source_name"]


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """(no_source, source_name, source_size, target) from (no_source,
    source_name, source_size).

    Sources in code-point order, the null source last, take the weights in
    turn and share the total size by them. No target exceeds ``most_copies``
    times its source's size; what is cut off goes to the other sources by
    weight. One row per source is all that this step ever holds.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy("no_source", "source_name")
    ratio = Window.orderBy("ratio", "no_source", "source_name")
    earlier = ratio.rowsBetween(Window.unboundedPreceding, -1)
    taking_turns = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    ranked = (sizes.withColumn("weight", taking_turns)
              .withColumn("most", F.col("source_size") * most_copies)
              .withColumn("ratio", F.col("most") / F.col("weight"))
              .withColumn("rest", F.sum("source_size").over(everything)
                          - F.coalesce(F.sum("most").over(earlier), F.lit(0)))
              .withColumn("open_weight", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
              .withColumn("level", F.col("rest") / F.col("open_weight")))
    level = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(everything)
    return ranked.select("no_source", "source_name", "source_size",
                         F.least(F.col("most").cast("double"),
                                 F.coalesce(level["level"], F.lit(0.0)) * F.col("weight"))
                         .alias("target"))


def _crossed(first: str, last: str, step: str) -> Column:
    """Whole numbers that the running sum crosses from document ``first`` up
    to, but not including, document ``last`` of a source."""
    return F.expr(f"(({last}) * {step} + offset) div {UNITS} - (({first}) * {step} + offset) div {UNITS}")


def _units(copies: Column) -> Column:
    return F.round(copies * UNITS).cast("long")


def _short_steps(blocks: DataFrame, most_copies: int) -> DataFrame:
    """(source, long, short_step): documents above ``long`` words keep the
    source's common step; the others take ``short_step``, which makes up for
    what the long ones miss of the target.

    ``long`` is the least of :data:`LONG` times the target for which that step
    stays close to the common one; at the last of them no document is long.
    """
    above = F.col("size") > F.col("long")
    taken = F.col("size") * _crossed("start", "start + n", "step")
    shares = (blocks.withColumn("long", F.explode(F.array(*[F.col("target") * x for x in LONG])))
              .groupBy(*SOURCE, "long", "step", "target")
              .agg(F.coalesce(F.bool_or(above), F.lit(False)).alias("any_long"),
                   F.sum(F.when(above, taken).otherwise(0)).alias("fixed"),
                   F.sum(F.when(above, 0).otherwise(F.col("size") * F.col("n"))).alias("rest"))
              .withColumn("short_step", F.when(~F.col("any_long"), F.col("step")).when(
                  F.col("rest") > 0, _units((F.col("target") - F.col("fixed")) / F.col("rest")))))
    close = (F.abs(F.col("short_step") - F.col("step")) <= MOST_OFF * UNITS) \
        & F.col("short_step").between(0, most_copies * UNITS)
    return (shares.where(~F.col("any_long") | close).groupBy(*SOURCE)
            .agg(F.min(F.struct("long", "short_step")).alias("_b")).select(*SOURCE, "_b.*"))


def _blocks(counts: DataFrame, weights: Sequence[float], most_copies: int, seed: int) -> DataFrame:
    """``counts`` (source, size, piece, n) with the position ``start`` of each
    block in its source, the source's size, target and offset, and the step
    that the block's documents take."""
    targets = source_targets(
        counts.groupBy(*SOURCE).agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
        weights, most_copies)
    common = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    earlier = (Window.partitionBy(*SOURCE).orderBy("size", "piece")
               .rowsBetween(Window.unboundedPreceding, -1))
    blocks = (counts.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .join(targets, SOURCE).withColumn("step", _units(common))
              .withColumn("offset", F.pmod(F.xxhash64(F.lit(seed + 2), *SOURCE), F.lit(UNITS))))
    return blocks.join(_short_steps(blocks, most_copies), SOURCE).withColumn(
        "step", F.when(F.col("size") > F.col("long"), F.col("step")).otherwise(F.col("short_step")))


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
             most_copies: int = MOST_COPIES, seed: int = SEED,
             columns: Sequence[str] | None = None) -> DataFrame:
    """Every row of ``docs`` as ``row``, with size, source_size, target and
    copies, the number of times that the mix takes it. ``row`` holds the given
    columns, or all; a plan without the texts moves little data.

    A null source is a source of its own; a null text has size 0. Rows may
    repeat; each is a document of its own. An empty table gives an empty plan.
    """
    source = F.col("source").cast("string")
    rows = docs.select(
        F.struct(*(columns or ["*"])).alias("row"), word_count(F.col("text").cast("string")).alias("size"),
        source.isNull().alias("no_source"), F.coalesce(source, F.lit("")).alias("source_name"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(PIECES)).alias("piece"),
        F.xxhash64(F.lit(seed + 1), "doc_id").alias("shuffled"))
    keys = [*SOURCE, "size", "piece"]
    counts = cut_lineage(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy("shuffled"))
    ranked = (rows.join(_blocks(counts, weights, most_copies, seed), keys)
              .withColumn("rank", F.col("start") + within - 1))
    return ranked.select("row", "size", "source_size", "target",
                         _crossed("rank", "rank + 1", "step").alias("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                most_copies: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each row as often as taken."""
    plan = plan_mix(docs, weights, most_copies, seed).where("copies > 0")
    return (plan.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .select("row.*"))


def mix_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return plan_mix(docs, columns=["doc_id"]).select("row.doc_id", "size", "source_size", "target",
                                 (F.col("copies") * F.col("size")).alias("taken"))


def mix_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` mixed to the default weights; a document taken twice is there
    twice."""
    return mix_sources(docs)
