"""Importance resampling of documents towards a target text.

Two generative models of hashed one- and two-word features are counted, one
from the target text and one from all raw text. A document's weight is the
ratio of its probabilities under both; adding Gumbel noise to the log weights
and keeping the top k draws k documents without replacement in proportion to
their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.columns import seeded_uniform
from starlens.llm import shingles
from starlens.llm.batches import bound_text_batches, map_frames
from starlens.llm.ranks import group_ranks
from starlens.session import cut_lineage
from starlens.sources.tables import table_path

BUCKETS = 1 << 18
# Expected target features that are added to both sides of a bucket's ratio,
# so that rare features say little.
PRIOR = 50.0
# The target model is counted on at most this many labelled documents, the
# first ones in a fixed random order; their ids are sent to every task.
TARGET_DOCS = 100_000
SEED = 41


def features(words: np.ndarray) -> np.ndarray:
    """Bucket of each word and each pair of neighbouring words."""
    pairs = shingles.combine(words, 2) if len(words) > 1 else words[:0]
    return (np.concatenate((words, pairs)) % np.uint64(BUCKETS)).astype(np.int64)


def count_features(docs: DataFrame, target_ids: np.ndarray) -> DataFrame:
    """(bucket, raw, target): features of all ``docs``, and of those whose
    doc_id is in the sorted ``target_ids``."""
    ids = docs.sparkSession.sparkContext.broadcast(target_ids)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        raw, target = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
        for pdf in batches:
            for words, wanted in zip(shingles.word_runs(pdf["text"]), pdf["doc_id"].isin(ids.value)):
                own = features(words)
                np.add.at(raw, own, 1)
                if wanted:
                    np.add.at(target, own, 1)
        used = np.flatnonzero(raw)
        yield pd.DataFrame({"bucket": used.astype(np.int32), "raw": raw[used], "target": target[used]})
    return (docs.select("doc_id", "text").mapInPandas(run, "bucket int, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")))


def log_ratios(counts: pd.DataFrame, prior: float = PRIOR) -> np.ndarray:
    """Log probability ratio of target to raw per bucket, less its mean over
    target text, so that a target document scores about 0 at any length."""
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"]], target[counts["bucket"]] = counts["raw"], counts["target"]
    if target.sum() == 0:
        return np.zeros(BUCKETS)
    expected = raw * (target.sum() / raw.sum())
    ratio = np.log((target + prior) / (expected + prior))
    return ratio - (ratio * target).sum() / target.sum()


def resample(docs: DataFrame, target: DataFrame, share: float | None = None,
             seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, log_weight, kept) for every row of ``docs``.

    ``target`` holds the doc_id and is_target of labelled documents. The k
    documents kept are ``share`` of all, by default the share of targets among
    the labelled. Null and empty texts have no features and weight 1. Ties are
    broken by doc_id. Only the model, one number per bucket, and the bounded
    list of target ids pass through Spark's driver.
    """
    bound_text_batches(docs.sparkSession)
    labelled = (target.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
                .agg(F.min("is_target").alias("is_target")))
    if share is None:
        share = labelled.agg(F.avg(F.col("is_target").cast("int"))).first()[0] or 1.0
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    wanted = (labelled.where("is_target AND doc_id IS NOT NULL")
              .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(TARGET_DOCS))
    counts = count_features(rows, np.sort(wanted.toPandas()["doc_id"].to_numpy(dtype=np.int64)))
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(counts.toPandas()).astype(np.float32))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            own = [features(words) for words in shingles.word_runs(pdf["text"])]
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "n_features": [len(x) for x in own],
                                "log_weight": [float(ratios.value[x].sum(dtype=np.float64)) for x in own]})
    scored = cut_lineage(map_frames(rows, run, "doc_id long, n_features long, log_weight double"))
    most = int(round(share * scored.count()))
    noisy = (scored.withColumn("noisy", F.col("log_weight") - F.log(-F.log(seeded_uniform(seed, F.col("doc_id")))))
             .withColumn("all", F.lit(0))
             # Long texts have large weights, so pieces widen with the weight.
             .withColumn("piece", -F.round(F.signum("noisy") * F.log1p(F.abs("noisy")) * 200))
             .withColumn("order", -F.col("noisy")))
    return (group_ranks(noisy, ["all"], ["piece"], ["order", "doc_id"])
            .select("doc_id", "n_features", "log_weight", (F.col("rank") < most).alias("kept")))


def resample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, drawn towards those labelled as good and not toxic."""
    read = lambda name: spark.read.parquet(table_path(data_dir, name))
    target = read("labels").where("quality IS NOT NULL AND toxic IS NOT NULL").select(
        "doc_id", F.expr("quality = 1 AND toxic = 0").alias("is_target"))
    return resample(read("documents"), target)
