"""Clustering vectors around centroids, exactly, without measuring every distance in every round.

Vectors are whole numbers, so distances, sums and centroids are exact. Every vector keeps
its squared distance to each centroid and the round in which that was measured. With the
history of all centroids, such a distance is still a bound: it can have changed by no more
than the centroid has moved since, as the crow flies. That is less than the sum of its
moves, so bounds stay tight while centroids wander to and fro. Only vectors whose bounds
leave the choice open are measured again, and only against the centroids in question.

A round reads one table and writes the next; the one before is removed. Only the sums of
vectors that changed their cluster are added up, so the driver sees k vectors a round.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwatch.llm.common import remove_folder
from pitwatch.session import run_dir

CENTROIDS, ROUNDS, COMPONENTS, SEED = 8, 10, 64, 3
#: Vectors are multiplied by this before they are rounded down to whole numbers.
SCALE = 1024
#: Larger whole numbers are cut to this size, so that a squared distance always fits 64 bits.
MOST = 1 << 27
#: Bounds are floating-point numbers; they count as apart only if they differ by this share.
SLACK = 1e-9


def whole_vectors(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """vec_id and ``vector``, the whole numbers of ``embedding``; rows with missing, infinite or too few components are left out."""
    x = F.col("embedding")
    bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    whole = lambda v: F.floor(F.greatest(F.lit(float(-MOST)), F.least(F.lit(float(MOST)), v.cast("double") * SCALE))).cast("int")
    return rows.where((F.size(x) == components) & ~F.exists(x, bad)).select("vec_id", F.transform(x, whole).alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the lowest hashes, or all if there are fewer; ties go to the lower vector."""
    mark = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    return np.array([r.vector for r in vectors.select(mark.alias("mark"), "vector").orderBy("mark", "vector").limit(k).collect()], dtype=np.int64)


def _matrix(column: pa.Array, n: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(n, -1).astype(np.int64)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    flat = pa.array(values.ravel(), kind)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), flat)


class Measures:
    """Squared distances from a batch of vectors to all centroids, each with the round in which it was measured."""

    def __init__(self, vectors: np.ndarray, history: np.ndarray, squares: np.ndarray, seen: np.ndarray):
        self.vectors, self.history, self.squares, self.seen = vectors, history, squares, seen
        self.now = len(history) - 1
        moves = (history - history[-1]).astype(float)
        self.moved = np.sqrt((moves * moves).sum(axis=2))

    def measure(self, rows: np.ndarray, j: int) -> None:
        """Measure the vectors at ``rows`` against centroid ``j``, unless they have been this round."""
        rows = rows[self.seen[rows, j] != self.now]
        apart = self.vectors[rows] - self.history[-1, j]
        self.squares[rows, j] = np.einsum("ij,ij->i", apart, apart)
        self.seen[rows, j] = self.now

    def bounds(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest distance that each vector at ``rows`` can have to each centroid."""
        known = np.sqrt(self.squares[rows].astype(float))
        moved = self.moved[self.seen[rows], np.arange(self.history.shape[1])]
        return (known - moved) * (1 - SLACK), (known + moved) * (1 + SLACK)

    def nearest(self, cluster: np.ndarray) -> np.ndarray:
        """The nearest centroid of every vector, of several the first; ``cluster`` has that of the round before."""
        everyone, centroids = np.arange(len(cluster)), range(self.history.shape[1])
        low, high = self.bounds(everyone)
        reach = high[everyone, cluster][:, None]
        unsure = everyone[((low <= reach) & (np.array(centroids) != cluster[:, None])).any(axis=1)]
        for j in centroids:
            self.measure(unsure[cluster[unsure] == j], j)
        low, high = self.bounds(unsure)
        open_ = low <= high[np.arange(len(unsure)), cluster[unsure]][:, None]
        for j in centroids:
            self.measure(unsure[open_[:, j]], j)
        exact = np.where(open_, self.squares[unsure], np.iinfo(np.int64).max)
        cluster = cluster.copy()
        cluster[unsure] = exact.argmin(axis=1)
        return cluster


def _assign(history: np.ndarray, last: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign every vector to the nearest of the newest centroids; in the ``last`` round its distance is measured too."""
    k = history.shape[1]
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        vectors = _matrix(batch.column("vector"), n)
        if len(history) == 1:
            was, measures = np.full(n, -1), Measures(vectors, history, np.zeros((n, k), np.int64), np.full((n, k), -1))
            for j in range(k):
                measures.measure(np.arange(n), j)
            cluster = measures.squares.argmin(axis=1)
        else:
            was = batch.column("cluster").to_numpy().astype(np.int64)
            measures = Measures(vectors, history, _matrix(batch.column("squares"), n), _matrix(batch.column("seen"), n))
            cluster = measures.nearest(was)
        if last:
            for j in range(k):
                measures.measure(np.flatnonzero(cluster == j), j)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("vector"), pa.array(was, pa.int32()), pa.array(cluster, pa.int32()),
             _lists(measures.squares, pa.int64()), _lists(measures.seen, pa.int32())],
            names=["vec_id", "vector", "was", "cluster", "squares", "seen"])


def _changes(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """By cluster and component: what a task's vectors add to the sums of clusters they enter and take from those they leave.

    The component after the last one counts the vectors.
    """
    total = None
    for batch in batches:
        if len(batch):
            vectors = np.pad(_matrix(batch.column("vector"), len(batch)), ((0, 0), (0, 1)), constant_values=1)
            total = np.zeros((k, vectors.shape[1]), np.int64) if total is None else total
            for sign, name in ((1, "cluster"), (-1, "was")):
                cluster = batch.column(name).to_numpy()
                for j in range(k):
                    total[j] += sign * vectors[cluster == j].sum(axis=0)
    if total is not None:
        cluster, component = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(cluster.ravel(), pa.int32()), pa.array(component.ravel(), pa.int32()), pa.array(total.ravel())],
                                         names=["cluster", "component", "total"])


def cluster_vectors(rows: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, components: int = COMPONENTS,
                    seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """vec_id, vector, cluster and squared ``distance`` of all usable ``rows`` (vec_id, embedding), and the final centroids.

    Each round assigns every vector to its nearest centroid (of several the first) and moves
    every centroid that has vectors to their mean, rounded down; then all are assigned once
    more. Repeated rows count again. Without usable rows both results are empty.
    """
    spark, kind = rows.sparkSession, rows.schema["vec_id"].dataType.simpleString()
    state = whole_vectors(rows, components)
    centroids = first_centroids(state, k, seed)
    if not len(centroids):
        return state.select("vec_id", "vector", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    k, history, folder = len(centroids), centroids[None], run_dir(spark, "clusters")
    schema = f"vec_id {kind}, vector array<int>, was int, cluster int, squares array<bigint>, seen array<int>"
    sums = np.zeros((k, components + 1), dtype=object)
    for step in range(rounds + 1):
        state.mapInArrow(partial(_assign, history, step == rounds), schema).write.parquet(f"{folder}/{step}")
        state = spark.read.schema(schema).parquet(f"{folder}/{step}")
        if step:
            remove_folder(spark, f"{folder}/{step - 1}")
        if step < rounds:
            changes = state.where("cluster <> was").select("vector", "was", "cluster").mapInArrow(partial(_changes, k), "cluster int, component int, total long")
            for r in changes.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
                sums[r.cluster, r.component] += int(r.total)
            centroids = np.array([[int(x // s[-1]) for x in s[:-1]] if s[-1] else c for s, c in zip(sums, centroids)], dtype=np.int64)
            history = np.concatenate([history, centroids[None]])
    return state.select("vec_id", "vector", "cluster", F.get("squares", F.col("cluster")).alias("distance")), centroids


def _of_cluster(values: list, kind: str) -> Column:
    """The value of a row's cluster."""
    return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every usable embedding, its squared distance, and the totals and centroid of the cluster."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    return assigned.select("vec_id", "cluster", "distance", _of_cluster([inertia.get(j, 0) for j in range(len(centroids))], "bigint").alias("cluster_inertia"),
                           F.lit(sum(inertia.values())).cast("long").alias("inertia"), _of_cluster(digests, "string").alias("centroid_sha256"))
