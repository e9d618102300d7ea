"""Stable shards for documents by jump consistent hashing.

A key's shard depends on the key and the number of shards alone. When one
shard is appended, the rows that move all go to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.ranks import group_ranks
from starlens.sources.tables import table_path

SHARDS = 24
PIECES = 64

# A key's jumps grow with the logarithm of the number of shards: 14 on
# average for a million shards, so 200 steps are never used up.
MOST_JUMPS = 200


def jump_shard(key: str, shards: int) -> Column:
    """Shard 0..shards-1 of the column ``key``; null keys share a shard.

    From shard ``b`` a key jumps to ``floor((b + 1) / r)``, where r is its own
    uniform draw at ``b``, as long as that shard exists.
    """
    draw = f"(shiftrightunsigned(xxhash64(`{key}`, at.b), 11) + 1) / 9007199254740992D"
    return F.expr(
        f"aggregate(sequence(1, {min(shards, MOST_JUMPS)}), "
        f"named_struct('b', -1L, 'next', 0L), "
        f"(s, i) -> if(s.next >= {shards}, s, transform(array(named_struct('b', s.next)), "
        f"at -> named_struct('b', at.b, 'next', "
        f"cast(floor(least((at.b + 1) / ({draw}), 1e15D)) as bigint)))[0]), "
        f"s -> cast(s.b as int))")


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every row of ``docs`` as ``row``, with its shard, its slot (0, 1, ...
    within the shard) and grown_shard, its shard when one more is appended.

    Rows with equal doc_id share a shard; a null doc_id has one like any key.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("key"))
    rows = (rows.withColumn("shard", jump_shard("key", shards))
            .withColumn("grown_shard", jump_shard("key", shards + 1))
            .withColumn("mixed", F.xxhash64(F.lit(7), "key"))
            .withColumn("piece", F.pmod("mixed", F.lit(PIECES))))
    return (group_ranks(rows, ["shard"], ["piece"], ["mixed", "key"], "slot")
            .select("row", "shard", "slot", "grown_shard"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Writes ``docs`` to the new folder ``path``, one subfolder per shard."""
    placed = assign_shards(docs, shards).select("row.*", F.col("shard").alias("_shard"))
    placed.write.partitionBy("_shard").mode("errorifexists").parquet(path)


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard, slot and checksum of every document; null texts count as empty."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(facts).select("row.*", F.lit("key").alias("law"), "shard", "slot",
                                       "grown_shard")
