"""Clusters of embeddings around centroids, in exact whole-number arithmetic.

Components are scaled to whole numbers, so distances, sums and means are exact
and every cluster gives the same centroids, however Spark deals the rows. Each
round builds a vantage-point tree over the centroids and ships it with the
tasks. A vector looks through the tree best first: it opens the part with the
least possible distance next, and stops when no open part can hold a centroid
as near as the nearest one found. Batches of vectors take these steps together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.session import cut_lineage
from starlens.sources.tables import table_path

SCALE = 1024
LEAF = 2
STEP_ROWS = 4096

# Squared distances of vectors within this limit fit a long.
LIMIT = 1 << 31


@dataclass
class VantageTree:
    """A vantage-point tree over centroids, its parts in arrays.

    Part i holds the centroids ``members[i]``. Unless it is a leaf, the first
    member is its vantage point and ``parts[i]`` names the parts of the others,
    with their least and greatest distance from that point.
    """

    centroids: np.ndarray
    members: list[np.ndarray]
    parts: list[list[tuple[int, float, float]]]

    @classmethod
    def build(cls, centroids: np.ndarray) -> VantageTree:
        tree = cls(centroids, [np.arange(len(centroids))], [[]])
        at = 0
        while at < len(tree.members):
            own = tree.members[at]
            if len(own) > LEAF:
                far = np.sqrt(squared_distances(centroids[own[1:]], centroids[own[:1]])[:, 0])
                order = np.argsort(far, kind="stable")
                for half in np.array_split(order, 2):
                    if len(half):
                        tree.parts[at].append((len(tree.members), far[half[0]], far[half[-1]]))
                        tree.members.append(own[1:][half])
                        tree.parts.append([])
            at += 1
        return tree

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the centroid nearest to each vector;
        of equally near ones, the smallest number."""
        rows = np.arange(len(vectors))
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        cluster = np.full(len(vectors), len(self.centroids))
        # Least possible distance to each part: infinite while closed and once done.
        least = np.full((len(vectors), len(self.members)), np.inf)
        least[:, 0] = 0.0
        while len(rows):
            part = least[rows].argmin(axis=1)
            bound = least[rows, part]
            # A part whose bound equals the best distance may hold a tie, so it
            # is opened too; the margin covers the rounding of square roots.
            open_ = bound <= np.sqrt(best[rows].astype(np.float64)) * (1 + 1e-12)
            rows, part, bound = rows[open_], part[open_], bound[open_]
            for i in np.unique(part[np.isfinite(bound)]):
                own = rows[part == i]
                members = self.members[i] if not self.parts[i] else self.members[i][:1]
                far = squared_distances(vectors[own], self.centroids[members])
                for column, number in enumerate(members):
                    d = far[:, column]
                    closer = (d < best[own]) | ((d == best[own]) & (number < cluster[own]))
                    best[own[closer]], cluster[own[closer]] = d[closer], number
                root = np.sqrt(far[:, 0].astype(np.float64))
                for child, low, high in self.parts[i]:
                    margin = (root + high) * 1e-12
                    least[own, child] = np.maximum(
                        least[own, i], np.maximum(low - root, root - high) - margin)
                least[own, i] = np.inf
            rows = rows[np.isfinite(bound)]
        return cluster, best


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of each row of ``a`` from each row of ``b``."""
    return np.stack([((a - row) ** 2).sum(axis=1) for row in b], axis=1)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, -1)


def whole_vectors(vectors: DataFrame, size: int, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) of the usable rows, with components floor(scale * x).

    Usable are vectors of exactly ``size`` components, none of them null or
    non-finite, or so large that a squared distance would not fit a long.
    """
    most = int((LIMIT ** 2 / size) ** 0.5 / 2)
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    return (vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") == size))
            .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                            & (F.abs(x.cast("double")) < most / scale)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector")))


def first_centroids(whole: DataFrame, count: int, seed: int) -> np.ndarray:
    """The ``count`` vectors whose seeded id hashes are smallest, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r.vector for r in whole.orderBy(order, "vector").limit(count).collect()], dtype=np.int64)


def move_centroids(whole: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of its vectors' mean; one without
    vectors stays. Tasks send one row of sums per centroid."""
    tree = VantageTree.build(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros_like(centroids)
        for batch in batches:
            matrix = _matrix(batch)
            for at in range(0, len(matrix), STEP_ROWS):
                own = matrix[at:at + STEP_ROWS]
                cluster, _ = tree.nearest(own)
                rows += np.bincount(cluster, minlength=len(centroids))
                np.add.at(sums, cluster, own)
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(rows[used]),
                                          pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         ["cluster", "n", "sums"])
    parts = whole.select("vector").mapInArrow(run, "cluster long, n long, sums array<long>")
    totals = (parts.select("cluster", "n", F.posexplode("sums").alias("at", "part"))
              .groupBy("cluster", "at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"),
                                            F.sum("n").alias("n")))
    moved = centroids.copy()
    for r in totals.collect():
        moved[r.cluster, r.at] = int(r.total) // r.n
    return moved


def assign_clusters(whole: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance): the nearest centroid of every vector and
    its squared distance."""
    tree = VantageTree.build(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch)
            found = [tree.nearest(matrix[at:at + STEP_ROWS]) for at in range(0, len(matrix), STEP_ROWS)]
            cluster, distance = (np.concatenate([f[k] for f in found]) for k in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"])
    return whole.mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, count: int = 8, rounds: int = 10, size: int = 64,
                    seed: int = 3) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)
    of every usable row of ``vectors`` (see ``whole_vectors``); others are left out.

    Distances are squared and refer to the scaled vectors; the inertias sum
    them over a vector's cluster and over all. ``centroid_sha256`` names the
    final centroid by a checksum of its components. With fewer vectors than
    ``count`` each starts a centroid; without any the result is empty. Repeated
    rows count each, and a null vec_id is hashed as an empty one.
    """
    whole = cut_lineage(whole_vectors(vectors, size))
    centroids = first_centroids(whole, count, seed)
    if len(centroids) == 0:
        centroids = np.zeros((1, size), dtype=np.int64)
    for _ in range(rounds):
        moved = move_centroids(whole, centroids)
        if (moved == centroids).all():
            break
        centroids = moved
    assigned = cut_lineage(assign_clusters(whole, centroids))
    inertia = (assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
               .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy())))
    named = whole.sparkSession.createDataFrame(
        [(i, ",".join(map(str, row.tolist()))) for i, row in enumerate(centroids)], "cluster int, components string")
    # One row per centroid, so this table is as small as the tree.
    summary = inertia.join(named, "cluster").select(
        "cluster", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all stored embeddings."""
    return cluster_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
