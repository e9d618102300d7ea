"""What reviews are about: topics over their most frequent words.

Each topic weighs the words, and each review mixes the topics. Both are found
by expectation maximisation: in every step each task fits the shares of its
reviews to the topics so far, and sends back one small matrix of how often
each topic used each word. The sum of these makes the next topics, so a step's
cost grows with the reviews while its memory does not.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.columns import english_stop_words, words
from starlens.operators.prep import distinct_reviews
from starlens.operators.text import top_words
from starlens.session import cut_lineage, output_dir
from starlens.sources.tables import load_tables

VOCABULARY = 100
STEPS = 25
# A review's shares start from those of all reviews, which count as much as
# this many words of its own.
PRIOR_WORDS = 25
SHARE_STEPS = 8


def _word_counts(found: pd.Series, size: int) -> np.ndarray:
    """One row per review: how often it has each word of the vocabulary."""
    lengths = found.map(len).to_numpy()
    flat = np.concatenate([np.empty(0, np.int64), *found.to_numpy()]).astype(np.int64)
    at = np.repeat(np.arange(len(found)), lengths) * size + flat
    return np.bincount(at, minlength=len(found) * size).reshape(len(found), size).astype(float)


def topic_shares(counts: np.ndarray, topics: np.ndarray, overall: np.ndarray) -> np.ndarray:
    """The shares of ``topics`` in each row of word counts."""
    shares = np.tile(overall, (len(counts), 1))
    total = counts.sum(axis=1, keepdims=True) + PRIOR_WORDS
    for _ in range(SHARE_STEPS):
        used = shares * ((counts / (shares @ topics)) @ topics.T)
        shares = (used + PRIOR_WORDS * overall) / total
    return shares


def _topic_use(topics: np.ndarray, overall: np.ndarray):
    """(topic, used): how often each topic used each word in a task's rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        used = np.zeros_like(topics)
        for pdf in batches:
            counts = _word_counts(pdf["found"], topics.shape[1])
            shares = topic_shares(counts, topics, overall)
            used += topics * (shares.T @ (counts / (shares @ topics)))
        yield pd.DataFrame({"topic": range(len(used)), "used": list(used)})
    return run


def _share_rows(topics: np.ndarray, overall: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            counts = _word_counts(pdf["found"], topics.shape[1])
            yield pd.DataFrame({"review_id": pdf["review_id"],
                                "shares": list(topic_shares(counts, topics, overall))})
    return run


def fit_topics(found: DataFrame, size: int, topics: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The word weights of each topic, and its share in all reviews. ``found``
    holds the places of each review's words in a vocabulary of ``size``."""
    weights = np.random.default_rng(seed).gamma(1.0, size=(topics, size)) + 0.1
    weights /= weights.sum(axis=1, keepdims=True)
    overall = np.full(topics, 1.0 / topics)
    for _ in range(STEPS):
        # One row per task and topic; they are added up by Spark, word by word.
        parts = found.select("found").mapInPandas(_topic_use(weights, overall), "topic int, used array<double>")
        sums = parts.groupBy("topic").agg(*[F.sum(F.col("used")[at]).alias(f"w{at}") for at in range(size)])
        used = np.array([row[1:] for row in sorted(sums.collect())], dtype=float) + 0.01
        overall = used.sum(axis=1) / used.sum()
        weights = used / used.sum(axis=1, keepdims=True)
    return weights, overall


def review_topics(reviews: DataFrame, stop_words: Sequence[str], shares_dir: str,
                  topics: int = 5, seed: int = 42) -> DataFrame:
    """(topic, word, weight): how likely each topic uses each of the most
    frequent words. The weights of a topic sum to 1.

    (review_id, shares) of every review goes to ``shares_dir``: one share for
    each topic, in order. A review without any of the words, or without text,
    has the shares of all reviews together. Where no review has a word, there
    are no topics and the shares are empty.
    """
    spark = reviews.sparkSession
    vocabulary = [row.token for row in top_words(reviews, stop_words, VOCABULARY).collect()]
    texts = distinct_reviews(reviews, ["text"])
    if not vocabulary:
        (texts.select("review_id", F.array().cast("array<double>").alias("shares"))
         .write.mode("errorifexists").parquet(shares_dir))
        return spark.createDataFrame([], "topic int, word string, weight double")

    known = F.array(*[F.lit(word) for word in vocabulary])
    places = F.transform(words(F.coalesce("text", F.lit(""))), lambda word: F.array_position(known, word).cast("int") - 1)
    # Small tables are spread over all cores too, as steps compute more than they read.
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = cut_lineage(texts.select("review_id", F.filter(places, lambda at: at >= 0).alias("found"))
                        .repartition(tasks, "review_id"))
    weights, overall = fit_topics(found, len(vocabulary), topics, seed)
    (found.mapInPandas(_share_rows(weights, overall), "review_id string, shares array<double>")
     .write.mode("errorifexists").parquet(shares_dir))
    return spark.createDataFrame(
        [(topic, word, float(weights[topic, at])) for topic in range(topics) for at, word in enumerate(vocabulary)],
        "topic int, word string, weight double")


def review_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five topics of all reviews; stores the topic shares of each review."""
    return review_topics(load_tables(spark, data_dir).reviews, english_stop_words(),
                         f"{output_dir(spark, 'topics')}/shares")
