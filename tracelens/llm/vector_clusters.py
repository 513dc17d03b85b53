"""Cluster vectors around centroids that a vantage-point tree finds."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.texts import saved

LEAF = 4
#: Components this large in size could overflow a 64-bit squared distance.
LARGEST = 1 << 26
BATCH = 20_000


def squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


class VantageTree:
    """Centroids in nested balls; nearest ones are found exactly, ties going to the smaller number.

    An inner node holds one centroid and, for the nearer and the farther half of the
    others, the least and greatest distance from it. A leaf holds up to ``LEAF``.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.nodes: list[tuple] = []
        if len(centroids):
            self._add(np.arange(len(centroids)))

    def _add(self, members: np.ndarray) -> int:
        at = len(self.nodes)
        self.nodes.append((members, ()))
        if len(members) > LEAF:
            far = np.sqrt(squared(self.centroids[members[1:]], self.centroids[members[0]]))
            order = np.argsort(far, kind="stable")
            halves = []
            for half in np.array_split(order, 2):
                halves.append((self._add(members[1:][half]), far[half[0]], far[half[-1]]))
            self.nodes[at] = (members[:1], tuple(halves))
        return at

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid.

        Every vector visits its own open node with the least possible distance next,
        and stops when that lies beyond its best one; an equal distance is visited.
        """
        count = len(vectors)
        label, best = np.full(count, len(self.centroids)), np.full(count, np.iinfo(np.int64).max)
        least = np.full((count, len(self.nodes)), np.inf)
        least[:, 0] = 0
        active = np.arange(count)
        while len(active):
            following = least[active].argmin(axis=1)
            bound = least[active, following]
            # Distances are rounded square roots, so the pruning radius gets some slack.
            is_open = bound <= np.sqrt(best[active].astype(float)) * (1 + 1e-9) + 1e-6
            active, following = active[is_open], following[is_open]
            for node in np.unique(following):
                rows = active[following == node]
                members, halves = self.nodes[node]
                own = vectors[rows]
                for member in members:
                    far = squared(own, self.centroids[member])
                    wins = (far < best[rows]) | ((far == best[rows]) & (member < label[rows]))
                    best[rows[wins]], label[rows[wins]] = far[wins], member
                for child, low, high in halves:
                    away = np.sqrt(far.astype(float))
                    least[rows, child] = np.maximum(least[rows, node], np.maximum(low - away, away - high))
                least[rows, node] = np.inf
        return label, best


def _matrices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            part = batch.slice(start, BATCH)
            flat = part.column("_vector").flatten().to_numpy(zero_copy_only=False)
            yield part.column("vec_id"), flat.astype(np.int64).reshape(-1, length)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floored mean of its nearest vectors; empty ones stay."""
    count, length = centroids.shape
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, length + 1), np.int64)
        for _, matrix in _matrices(batches, length):
            label, _ = tree.value.nearest(matrix)
            order = np.argsort(label, kind="stable")
            found, starts = np.unique(label[order], return_index=True)
            totals[found, :length] += np.add.reduceat(matrix[order], starts)
            totals[found, length] += np.diff(np.append(starts, len(label)))
        cluster, position = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(position), pa.array(totals[cluster, position])],
            ["cluster", "position", "total"])

    sums = vectors.mapInArrow(add_up, "cluster long, position long, total long")
    totals = [[0] * (length + 1) for _ in range(count)]
    for cluster, position, total in sums.groupBy("cluster", "position").agg(
            F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        totals[cluster][position] = int(total)
    return np.array([[total // row[-1] for total in row[:-1]] if row[-1] else old
                     for row, old in zip(totals, centroids.tolist())], np.int64)


def cluster_vectors(vectors: DataFrame, count: int = 40, rounds: int = 5, length: int = 64,
                    scale: int = 256, salt: str = "2") -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 per vector.

    ``embedding`` components x become the integers floor(scale * x), so that every
    distance is exact. Centroids start as the ``count`` vectors (all, if fewer) whose
    ids have the least hashes under ``salt``; each round assigns all vectors and moves
    the centroids. Distances are squared; ties go to the smaller cluster number.
    The driver only holds ``count`` centroids and their sums.

    Null vectors, other lengths, and null, non-finite or huge components (scaled to
    2^26 or more, where distances leave 64 bits) give no row. Repeated rows each count.
    Rows without a vec_id take part, but start a centroid only if ids run out.
    """
    x = F.col("embedding")
    fit = (F.size(x) == length) & F.forall(
        x, lambda v: F.coalesce(F.abs(v.cast("double") * scale) < LARGEST, F.lit(False)))
    kept = saved(vectors.where(fit).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int")).alias("_vector")), "vectors")
    first = kept.orderBy(F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(),
                         "_vector").limit(count).select("_vector").collect()
    centroids = np.array([row[0] for row in first], np.int64).reshape(-1, length)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(kept, centroids)
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _matrices(batches, length):
            label, far = tree.value.nearest(matrix)
            yield pa.RecordBatch.from_arrays([ids, pa.array(label, pa.int32()), pa.array(far)],
                                             ["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    assigned = saved(kept.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [(cluster, total, sum(inertia.values()), sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest())
            for cluster, total in inertia.items()]
    clusters = vectors.sparkSession.createDataFrame(
        rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its cluster, distance and the cluster's final centroid."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
