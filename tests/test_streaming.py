"""Streaming monthly counts: rows arrive over several files in shuffled
order with replays and late rows; the query is stopped and resumed, and
the result must equal the batch answer."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from starlens.streaming import monthly as M


def _rows(result):
    return sorted((r.business_id, r.month, r.reviews, r.stars_sum, r.stars_n)
                  for r in result.collect())


def test_stream_resumes_and_matches_batch(spark, small_dir):
    reviews = spark.read.parquet(os.path.join(small_dir, "reviews.parquet"))
    work = tempfile.mkdtemp(prefix="stream-test-")
    inbox, out = f"{work}/inbox", f"{work}/out"
    # newest rows first, so later files carry rows older than those already seen
    parts = reviews.withColumn("_p", F.when(F.year("date") >= 2019, 0)
                               .when(F.year("date") >= 2014, 1).otherwise(2))
    replay = reviews.orderBy("review_id").limit(50)
    for p in (0, 1):
        parts.where(F.col("_p") == p).drop("_p").write.parquet(f"{inbox}/part{p}")
    first = M.start_monthly_counts(M.review_stream(spark, f"{inbox}/*"), out)
    first.awaitTermination()
    partial = M.current_counts(spark, out).count()
    parts.where(F.col("_p") == 2).drop("_p").write.parquet(f"{inbox}/part2")
    replay.write.parquet(f"{inbox}/part3")
    second = M.start_monthly_counts(M.review_stream(spark, f"{inbox}/*"), out)
    second.awaitTermination()
    got = M.current_counts(spark, out)
    assert got.count() >= partial
    assert _rows(got) == _rows(M.batch_monthly_counts(reviews))
