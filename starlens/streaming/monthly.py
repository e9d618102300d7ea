"""Review counts per business and month, kept current from a stream of
reviews that arrive in any order, with replays and late rows.

Replays are dropped by streaming deduplication on review_id; the grouped
counts keep every (business, month) in state, so a late row still updates
its month however old it is. Each micro-batch's changed groups are written
to a log folder keyed by batch id, overwriting that batch's folder if the
batch is retried, so a restart from the checkpoint never counts twice. The
current table is the newest logged row of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlens.functions.columns import month_start
from starlens.session import output_dir
from starlens.sources.tables import REVIEW_SCHEMA, table_path

BATCH = "batch_id"

# State grows with the reviews seen, so it is kept on disk, not in memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def review_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Reviews read as a stream of Parquet files with the declared schema.

    ``path`` is a folder that receives new files, or one Parquet file (read
    as a one-file stream through a glob on its name).
    """
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if path.endswith(".parquet"):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def monthly_counts_stream(reviews: DataFrame) -> DataFrame:
    """Streaming (business_id, month, reviews, stars_sum, stars_n) over
    distinct review_ids."""
    once = reviews.select("review_id", "business_id", "stars", "date").dropDuplicates(["review_id"])
    return once.groupBy("business_id", month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("stars").alias("stars_sum"),
        F.count("stars").alias("stars_n"))


def start_monthly_counts(reviews: DataFrame, out_dir: str, available_now: bool = True,
                         query_name: str | None = None) -> StreamingQuery:
    """Runs the streaming counts into ``out_dir/log`` with progress kept in
    ``out_dir/checkpoint``; calling it again with the same folder resumes."""
    log = f"{out_dir.rstrip('/')}/log"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(log))

    writer = (monthly_counts_stream(reviews).writeStream.outputMode("update")
              .option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
              .foreachBatch(write_batch))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    # A query keeps the settings of its start; other streams keep their own.
    settings = reviews.sparkSession.conf
    before = settings.get(STATE_STORE)
    settings.set(STATE_STORE, ON_DISK)
    try:
        return writer.start()
    finally:
        settings.set(STATE_STORE, before)


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The running result: the newest logged row of each (business, month)."""
    log = spark.read.parquet(f"{out_dir.rstrip('/')}/log")
    latest = log.groupBy("business_id", "month").agg(
        F.max_by(F.struct("reviews", "stars_sum", "stars_n"), F.col(BATCH)).alias("_r"))
    return latest.select("business_id", "month", "_r.reviews", "_r.stars_sum", "_r.stars_n")


def batch_monthly_counts(reviews: DataFrame) -> DataFrame:
    """The same result computed as one batch job."""
    once = reviews.select("review_id", "business_id", "stars", "date").dropDuplicates(["review_id"])
    return once.groupBy("business_id", month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("stars_sum"),
        F.count("stars").alias("stars_n"))


def stream_monthly_review_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the reviews table to the end and returns the stored result."""
    out = output_dir(spark, "stream-monthly")
    query = start_monthly_counts(review_stream(spark, table_path(data_dir, "reviews")), out)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return current_counts(spark, out)


STREAM_MONTHLY_REVIEW_COUNTS_SQL = """
SELECT business_id, date_trunc('month', date)::DATE AS month, count(*) AS reviews,
       sum(stars) AS stars_sum, count(stars) AS stars_n
FROM (SELECT DISTINCT ON (review_id) * FROM reviews)
GROUP BY 1, 2
"""
