"""K-means in exact integer arithmetic that rereads only vectors whose cluster is in doubt.

A vector stays in its cluster as long as its margin, the distance to the
second nearest centroid less the distance to its own, is larger than what the
centroids' moves since then can have taken from it. That loss is the same for
all vectors of a cluster: the drift of its own centroid, plus the most that
another one can have come closer to any point of the sphere around the
cluster. Plane geometry shows the latter to be less than the full drift.

So every vector is stored once with its cluster and ``key``: its margin plus
the loss of its cluster up to then. It is in doubt when the loss reaches the
key. Each round reads only those vectors, by a filter that Parquet can use,
compares them with all centroids and appends them to the table anew. Older
copies need no deletion: their key lies below the loss that a reader asks for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabscope.llm.common import load, stored

CLUSTERS = 8
ROUNDS = 10
COMPONENTS = 64
SCALE = 1024
SEED = "3"
# Rounding errors of margins and losses, relative to the distances, lie far below this.
SLACK = 1e-9
LARGEST = 1 << 26


def whole_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Vectors of ``components`` finite numbers, each scaled and rounded down to a whole number in ``v``; others are left out."""
    values = F.col("embedding")
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))  # NaN is larger
    return vectors.filter((F.size(values) == components) & finite).select(
        "vec_id", F.transform(values, lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: str = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; a missing id is hashed as an empty one."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r["v"] for r in vectors.orderBy(order, "v").limit(clusters).collect()], np.int64)


def closest_approach(centroids: np.ndarray, moved: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """[a, j]: the most that centroid j, by its move, can have come closer to a vector of cluster a.

    No vector of a is farther than ``radius[a]`` from its centroid, or nearer
    to that of j. Seen from j, the vectors therefore lie in a cone around the
    direction of a, and j comes closer only by the part of its move that
    points into the cone.
    """
    apart = centroids[:, None, :].astype(float) - centroids[None, :, :]  # from j to a
    distance = np.sqrt((apart ** 2).sum(axis=2))
    step = (moved - centroids).astype(float)
    drift = np.sqrt((step ** 2).sum(axis=1))
    with np.errstate(divide="ignore", invalid="ignore"):
        to_cluster = np.arccos(np.clip((apart * step[None, :, :]).sum(axis=2) / (distance * drift), -1, 1))
        reach = radius[:, None] / distance
        cone = np.where(reach <= 0.5 ** 0.5, np.arcsin(np.minimum(reach, 1)), np.arccos(np.minimum(0.5 / reach, 1)))
        part = np.cos(np.maximum(to_cluster - cone, 0))
    return np.where(drift == 0, 0.0, np.where(distance == 0, drift, drift * np.nan_to_num(part, nan=1.0)))


def losses(centroids: np.ndarray, moved: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, what this move of the centroids can take from the margin of its vectors."""
    drift = np.sqrt(((moved - centroids).astype(float) ** 2).sum(axis=1))
    others = closest_approach(centroids, moved, radius)
    np.fill_diagonal(others, 0.0)
    return (drift + np.maximum(others.max(axis=1), 0)) * (1 + SLACK)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    vectors = batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1)
    if np.abs(vectors).max(initial=0) > LARGEST:
        raise OverflowError(f"components beyond {LARGEST} after scaling have no exact distance in 64 bits")
    return vectors


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    return np.stack([np.einsum("ij,ij->i", d, d) for d in (vectors - c for c in centroids)], axis=1)


def _compared(rows: DataFrame, centroids: np.ndarray, loss: np.ndarray) -> DataFrame:
    """The rows with their nearest centroid, the cluster they were in before, their key and the distance, rounded up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            squares = _distances(_matrix(b), centroids)
            cluster = squares.argmin(axis=1)  # the smaller number among equals
            two = np.partition(squares, 1, axis=1)[:, :2] if len(centroids) > 1 else squares[:, [0, 0]]
            own, second = np.sqrt(two.astype(float)).T
            key = np.where(len(centroids) > 1, second - own + loss[cluster] - SLACK * (own + second + loss[cluster] + 1), np.inf)
            yield pa.RecordBatch.from_arrays(
                [b.column("vec_id"), b.column("v"), b.column("cluster"), pa.array(cluster.astype(np.int32)), pa.array(key), pa.array(own * (1 + SLACK))],
                ["vec_id", "v", "before", "cluster", "key", "distance"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.select("vec_id", "v", "cluster").mapInArrow(run, f"vec_id {kind}, v array<bigint>, before int, cluster int, key double, distance double")


def _by_cluster(loss: np.ndarray, test: str) -> Column:
    """``key <test> loss`` with the loss of the row's cluster, in a form that is pushed down to Parquet."""
    key = F.col("key")
    parts = [(F.col("cluster") == c) & (key > float(x) if test == ">" else key <= float(x)) for c, x in enumerate(loss)]
    return reduce(lambda a, b: a | b, parts)


class Clustering:
    """Vectors with their clusters, kept up to date while the centroids move."""

    def __init__(self, vectors: DataFrame, centroids: np.ndarray):
        """``vectors`` has ``vec_id`` and ``v``, whole numbers as made by ``whole_vectors``."""
        self.centroids = centroids
        clusters, components = centroids.shape
        self.loss, self.radius = np.zeros(clusters), np.zeros(clusters)
        self.sums, self.counts = np.zeros((clusters, components), object), np.zeros(clusters, object)
        self.older: list[DataFrame] = []
        self.newest = self._compare(vectors.withColumn("cluster", F.lit(None).cast("int")))

    def assigned(self) -> DataFrame:
        """One row per vector: vec_id, v, cluster and key."""
        return reduce(DataFrame.unionAll, [t.filter(_by_cluster(self.loss, ">")) for t in self.older], self.newest)

    def _compare(self, doubtful: DataFrame) -> DataFrame:
        """Compare these vectors with all centroids, store the outcome and add it to the totals of the clusters."""
        # sorted, so that a later filter on cluster and key skips most pages
        rows = stored(_compared(doubtful, self.centroids, self.loss).sortWithinPartitions("cluster", "key"), "clustered-vectors")
        totals = [F.sum(F.col("v")[i]) for i in range(self.centroids.shape[1])]
        compared, farthest = np.zeros(len(self.radius), object), np.zeros(len(self.radius))
        # one row per pair of clusters, however many vectors move between them
        for before, cluster, n, far, *values in rows.groupBy("before", "cluster").agg(F.count("*"), F.max("distance"), *totals).collect():
            compared[cluster] += n
            farthest[cluster] = max(farthest[cluster], far)
            for c, sign in ((cluster, 1), (before, -1)):
                if c is not None:
                    self.sums[c] += sign * np.array(values, object)
                    self.counts[c] += sign * n
        # the distances of a cluster whose every vector was compared are known anew
        whole = compared == self.counts
        self.radius = np.where(whole, farthest, np.maximum(self.radius, farthest))
        if whole.all():
            self.older = []
        return rows.select("vec_id", "v", "cluster", "key")

    def move_centroids(self) -> None:
        """Put every centroid at the mean of its vectors, rounded down, and reassign the vectors in doubt."""
        moved = np.array([s // n if n else c for s, n, c in zip(self.sums, self.counts, self.centroids)]).astype(np.int64)
        if (moved == self.centroids).all():
            return
        before = self.assigned()
        drift = np.sqrt(((moved - self.centroids).astype(float) ** 2).sum(axis=1))
        self.loss = self.loss + losses(self.centroids, moved, self.radius)
        self.radius = (self.radius + drift) * (1 + SLACK)
        self.centroids = moved
        self.older.append(self.newest)
        self.newest = self._compare(before.filter(_by_cluster(self.loss, "<=")))

    def distances(self) -> DataFrame:
        """(vec_id, cluster, distance): the squared distance of every vector to its centroid."""
        centroids = self.centroids

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                if b.num_rows:
                    apart = _matrix(b) - centroids[b.column("cluster").to_numpy()]
                    square = pa.array(np.einsum("ij,ij->i", apart, apart))
                    yield pa.RecordBatch.from_arrays([b.column("vec_id"), b.column("cluster"), square], ["vec_id", "cluster", "distance"])

        rows = self.assigned().select("vec_id", "v", "cluster")
        return rows.mapInArrow(run, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, cluster int, distance bigint")


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS,
                    scale: int = SCALE, seed: str = SEED) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every vector after ``rounds`` rounds, and the centroids.

    Vectors of another length and those with a null or non-finite component
    are left out. Repeated rows count each time, whatever their ids. With fewer vectors than
    ``clusters`` there is a centroid for each. A centroid that no vector is nearest to stays where it is.
    """
    whole = whole_vectors(vectors, components, scale)
    centroids = first_centroids(whole, clusters, seed)
    if not len(centroids):
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    state = Clustering(whole, centroids)
    for _ in range(rounds):
        state.move_centroids()
    return state.distances(), state.centroids


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster the embeddings: each vector's cluster and distance, and the inertia and centroid of the cluster."""
    rows, centroids = cluster_vectors(load(spark, base_dir, "embeddings"))
    rows = stored(rows, "vector-distances")
    digests = [(c, hashlib.sha256(",".join(map(str, v)).encode()).hexdigest()) for c, v in enumerate(centroids.tolist())]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    # one row per cluster
    return rows.join(F.broadcast(inertia.join(named, "cluster").crossJoin(whole)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
