"""Connected components of a table of links, by alternating star steps.

Each step replaces a node's links by links to its least neighbour, so long
chains shrink quickly and nothing but link rows is ever held. Steps are
checkpointed to the shared folder; a lost executor repeats one step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.session import cut_lineage


def _point_to_least(rows: DataFrame) -> DataFrame:
    """(u, v, m): each row with the least v of its u."""
    return rows.join(rows.groupBy("u").agg(F.min("v").alias("m")), "u")


def _step(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links with u > v."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    outer = (_point_to_least(both).where("v > u")
             .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
    near = _point_to_least(outer)
    return (near.select("u", F.col("m").alias("v"))
            .unionByName(near.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct())


def _signature(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of a link between two different ids.

    ``links`` holds the ids in its first two columns; nulls and self-links
    count for nothing. The component is the least id that can be reached.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    state = cut_lineage(links.where(a != b)
                        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = _signature(state)
    while True:
        state = cut_lineage(_step(state))
        after = _signature(state)
        if after == before:
            break
        before = after
    roots = state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
