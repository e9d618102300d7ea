"""Influence in the friendship graph: members matter whom influential members
are closely tied to.

A member passes its influence on to the friends it lists, in proportion to the
ties. What members without friends hold is spread over everyone, which changes
all influences by one factor only, so it is left out of the rounds and made up
for at the end by scaling the sum to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.social import friend_edges, tie_weight_coreview
from starlens.session import cut_lineage
from starlens.sources.tables import load_tables

PASSED_ON = 0.85
ROUNDS_PER_JOB = 5  # rounds between two checkpoints
CLOSE = 1e-5  # largest relative change in a job once influences have settled
MOST_JOBS = 100


def user_influence(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """(user_id, influence) of every distinct user; influences sum to one.

    The weight of a tie is that of ``tie_weight_coreview``. Friends listed twice
    and users listing themselves count for nothing more.
    """
    links = friend_edges(users).where("src <> dst").distinct()
    ties = tie_weight_coreview(users, reviews, links)
    total = ties.groupBy("src").agg(F.sum("weight").alias("_total"))
    shares = cut_lineage(ties.join(total, "src").select("src", "dst", (F.col("weight") / F.col("_total")).alias("share")))
    state = cut_lineage(users.select(F.col("user_id").alias("node"), F.lit(1.0).alias("x"), F.lit(1.0).alias("was"))
                        .distinct())
    everyone = state.select("node", F.lit(1.0).alias("part"))
    for _ in range(MOST_JOBS):
        before = state.select("node", F.col("x").alias("was"))
        for _ in range(ROUNDS_PER_JOB):
            passed = shares.join(state, F.col("src") == F.col("node")).select(
                F.col("dst").alias("node"), (PASSED_ON * F.col("x") * F.col("share")).alias("part"))
            state = passed.unionByName(everyone).groupBy("node").agg(F.sum("part").alias("x"))
        state = cut_lineage(state.join(before, "node"))
        change = state.agg(F.max(F.abs(F.col("x") - F.col("was")) / F.col("x"))).first()[0]
        if change is None or change < CLOSE:
            break
    else:
        raise RuntimeError("influences did not settle")
    whole = state.agg(F.sum("x")).first()[0] or 1.0
    return state.select(F.col("node").alias("user_id"), (F.col("x") / whole).alias("influence"))


def user_influence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return user_influence(t.users, t.reviews)
