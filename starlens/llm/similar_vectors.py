"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors with cosine c lie at squared distance 2 - 2c. After a fixed
rotation the coordinates are cut into blocks; a pair within that distance is
within the block's proportional share of it in at least one block. Each block
is joined on its own: vectors are dealt to cells along the block's first
coordinate, wide enough that close pairs lie in the same or the next cell.
The union of the blocks' candidates is then checked on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.components import connected_components
from starlens.session import cut_lineage
from starlens.sources.tables import table_path

BLOCKS = 4
SEED = 17

# A cell beyond this many vectors is split into parts, which are compared two
# by two; within a comparison, distances are computed for so many at a time.
PART_ROWS = 8192
TILE_ROWS = 1024


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of ``size`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _budget(similarity: float) -> float:
    """Squared distance at the threshold, with room for rounding."""
    return (2.0 - 2.0 * similarity) * (1 + 1e-9) + 1e-12


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cells(similarity: float):
    """Rows (vec_id, label, size, vector, block, cell) of usable vectors."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for size, own in pdf.groupby(pdf["vector"].map(len)):
                rotated = _unit(np.stack(own["vector"].to_numpy()).astype(np.float64)) @ rotation(size)
                edges = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
                for block, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    width = np.sqrt(_budget(similarity) * (b - a) / size)
                    yield own.assign(size=size, block=block, cell=np.floor(rotated[:, a] / width).astype(int))
    return run


def _join_parts(similarity: float):
    """Links between the rows of one comparison: how many each vector has,
    and enough of them to connect what is connected."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        ids, copies = pdf["vec_id"].to_numpy(), pdf["copies"].to_numpy()
        vectors = _unit(np.stack(pdf["vector"].to_numpy()).astype(np.float64))
        size, block = vectors.shape[1], int(pdf["block"].iloc[0])
        rotated = vectors @ rotation(size)
        edges = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
        part = (pdf["cell"] * (1 << 20) + pdf["part"]).to_numpy()
        two = part.min() != part.max()
        count, group = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        left = np.flatnonzero(part == part.min())
        right = np.flatnonzero(part == part.max())
        within = [_budget(similarity) * (b - a) / size for a, b in zip(edges[:-1], edges[1:])]

        def close(k: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
            a, b = rotated[x, edges[k]:edges[k + 1]], rotated[y, edges[k]:edges[k + 1]]
            far = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * (a @ b.T)
            return far <= within[k] + 1e-9
        for i in range(0, len(left), TILE_ROWS):
            for j in range(0 if two else i, len(right), TILE_ROWS):
                x, y = left[i:i + TILE_ROWS], right[j:j + TILE_ROWS]
                hit = close(block, x, y)
                if not two and i == j:
                    hit = np.triu(hit, 1)
                p, q = np.nonzero(hit)
                p, q = x[p], y[q]
                for at in range(0, len(p), 1 << 16):
                    a, b = p[at:at + (1 << 16)], q[at:at + (1 << 16)]
                    linked = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= similarity
                    a, b = a[linked], b[linked]
                    # A pair found by an earlier block counts there.
                    for k in range(block):
                        d = rotated[a, edges[k]:edges[k + 1]] - rotated[b, edges[k]:edges[k + 1]]
                        new = (d * d).sum(axis=1) > within[k]
                        a, b = a[new], b[new]
                    np.add.at(count, a, copies[b])
                    np.add.at(count, b, copies[a])
                    group = _merge(group, a, b)
        used = count > 0
        return pd.DataFrame({"vec_id": ids[used], "links": count[used], "other": ids[group[used]]})
    return run


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups of rows, each named by its lowest row, after linking a with b."""
    while True:
        x, y = group[a], group[b]
        if (x == y).all():
            return group
        low = np.minimum(x, y)
        np.minimum.at(group, x, low)
        np.minimum.at(group, y, low)
        while (group[group] != group).any():
            group = group[group]


def similar_vectors(vectors: DataFrame, similarity: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Two vectors are linked when their labels are equal and not null, they have
    equally many components and their cosine is at least ``similarity``.
    Vectors that are null, empty, zero or hold a null or non-finite component
    are linked with nothing. ``component_id`` is the least vec_id reachable by
    links, ``kept`` marks it. Exact copies are folded and counted; a row that
    repeats a vec_id counts as one more copy.
    """
    clean = F.expr("vector IS NOT NULL AND label IS NOT NULL AND vec_id IS NOT NULL AND exists(vector, x -> x <> 0) "
                   "AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").alias("vector"))
            .withColumn("code", F.when(clean, F.sha2(F.to_json(F.struct("label", "vector")), 256))))
    folded = cut_lineage(rows.where("code IS NOT NULL").groupBy("code").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"),
        F.first("label").alias("label"), F.first("vector").alias("vector")))

    schema = folded.drop("code").schema.add("size", "integer").add("block", "integer").add("cell", "long")
    placed = folded.drop("code").mapInPandas(_cells(similarity), schema)
    keys = ["label", "size", "block"]
    cells = (placed.groupBy(*keys, "cell").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts")))
    near = (cells.select(*keys, F.explode(F.array(*[F.col("cell") + k for k in (-1, 0, 1)])).alias("cell"),
                         F.struct(F.col("cell").alias("cell"), "parts").alias("next"))
            .groupBy(*keys, "cell").agg(F.collect_list("next").alias("next"))
            .join(cells, [*keys, "cell"]))
    # A comparison is named by its two (cell, part) places, the lower one first.
    dealt = (placed.join(near, [*keys, "cell"])
             .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.expr(
                 "flatten(transform(next, n -> transform(sequence(0, n.parts - 1), "
                 "p -> named_struct('cell', n.cell, 'part', p))))")))
             .withColumn("own", F.struct("cell", "part"))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    found = cut_lineage(dealt.select("vec_id", "copies", "vector", *keys, "cell", "part", "low", "high")
                        .groupBy(*keys, "low", "high")
                        .applyInPandas(_join_parts(similarity), "vec_id long, links long, other long"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("vec_id", "other")).withColumnRenamed("node", "rep")

    reps = (folded.select("code", "copies", F.col("vec_id").alias("rep"))
            .join(links.withColumnRenamed("vec_id", "rep"), "rep", "left").join(groups, "rep", "left")
            .select("code", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "rep").alias("component_id")))
    return (rows.select("vec_id", "code").join(reps, "code", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def similar_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all stored embeddings."""
    return similar_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
