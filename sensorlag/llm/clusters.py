"""Exact k-means over a table of vectors, with bounds that skip most distances.

Vectors and centroids are whole numbers, ``floor(256 * x)`` per component, so every
distance, sum and mean is exact and a run can be repeated to the last digit.

Every vector remembers its distance to each centroid, rounded down, and the round in which
it was measured.  All past centroids are kept (a small table: rounds x centroids x
components).  A remembered distance, less the length of the *straight line* from where the
centroid was then to where it is now, is a lower bound of today's distance; adding up the
way it went round by round would loosen the bound more.  Only centroids whose bound does not
exceed the distance to the vector's own centroid are measured anew.

Each round writes the vectors with their bounds as Parquet and sums them per centroid in
Spark; only the centroids come to the driver.

Defined cases: a vector that is null, of another length, or with a null or non-finite
component takes no part; repeated rows count as often as they occur; a row without an id is
grouped too, and seeds a centroid only if there are too few others; with fewer vectors than
``k`` there are fewer centroids; a centroid without vectors stays where it is; equal
distances go to the smaller number; an empty table gives no rows.  Components must stay
below a million, so that squared distances fit 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlag.plans.common import write_table

SCALE = 256
# More than the rounding error of any bound, less than the difference of two distances.
SLACK = 1e-3
PIECE_ROWS = 8192


def whole_vectors(vectors: DataFrame, vec_id: str, embedding: str, dimensions: int) -> DataFrame:
    """``(id, vector)`` of the usable rows, as whole numbers."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    picked = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).cast("array<double>").alias("vector"))
    return picked.filter((F.size("vector") == dimensions) & finite).select(
        "id", F.transform("vector", lambda x: F.floor(x * SCALE)).alias("vector"))


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    difference = a - b
    return np.einsum("ij,ij->i", difference, difference)


def nearest(vectors: np.ndarray, history: list[np.ndarray], cluster: np.ndarray | None = None,
            bounds: np.ndarray | None = None, seen: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """``(cluster, squared distance, bounds, seen)`` of each vector for the last centroids of ``history``.

    ``bounds`` are the distances, rounded down, that were measured in the rounds ``seen``;
    without them every distance is measured.
    """
    now, centroids = len(history) - 1, history[-1]
    rows, k = np.arange(len(vectors)), len(centroids)
    found = np.full((len(vectors), k), np.iinfo(np.int64).max)
    if cluster is None:
        bounds, seen = np.zeros(found.shape, np.int64), np.zeros(found.shape, np.int64)
        wanted = np.ones(found.shape, bool)
    else:
        moved = np.array([np.sqrt(_squared(centroids, then)) for then in history])
        found[rows, cluster] = own = _squared(vectors, centroids[cluster])
        wanted = bounds - moved[seen, np.arange(k)] <= np.sqrt(own)[:, None] + SLACK
        wanted[rows, cluster] = False
    for j in range(k):
        some = np.flatnonzero(wanted[:, j])
        found[some, j] = _squared(vectors[some], centroids[j])
    measured = found < np.iinfo(np.int64).max
    cluster = found.argmin(axis=1)
    return (cluster, found[rows, cluster], np.where(measured, np.floor(np.sqrt(found)).astype(np.int64), bounds),
            np.where(measured, now, seen))


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), kind))


def _assigned(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """Every vector with its nearest centroid; ``state`` is the round before, or bare vectors."""
    first = len(history) == 1

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PIECE_ROWS):
                piece = batch.slice(start, PIECE_ROWS)
                vectors = matrix(piece["vector"])
                known = () if first else (piece["cluster"].to_numpy(), matrix(piece["bounds"]), matrix(piece["seen"]))
                cluster, distance, bounds, seen = nearest(vectors, history, *known)
                yield pa.RecordBatch.from_arrays(
                    [piece["id"], piece["vector"], pa.array(cluster, pa.int32()), pa.array(distance, pa.int64()),
                     _lists(bounds, pa.int32()), _lists(seen, pa.int16())],
                    ["id", "vector", "cluster", "distance", "bounds", "seen"])

    kind = state.schema["id"].dataType.simpleString()
    return state.mapInArrow(assign, f"id {kind}, vector array<long>, cluster int, distance long, bounds array<int>, seen array<short>")


def _means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of every centroid's vectors, rounded down; a centroid without vectors stays."""
    sums = [F.sum(F.col("vector")[c]).alias(f"s{c}") for c in range(centroids.shape[1])]
    moved = centroids.copy()
    for row in assigned.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        moved[row["cluster"]] = [row[f"s{c}"] // row["n"] for c in range(centroids.shape[1])]
    return moved


def cluster_vectors(vectors: DataFrame, *, vec_id: str = "vec_id", embedding: str = "embedding", k: int = 40,
                    rounds: int = 5, dimensions: int = 64, seed: int = 2) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid, centroid_sha256)`` per vector.

    The centroids start as the ``k`` vectors whose ids have the smallest SHA-256 digests after
    ``<seed>:`` and move ``rounds`` times.  ``distance`` is squared; the inertias are its sums over
    the cluster and over all vectors.
    """
    spark = vectors.sparkSession
    state = write_table(spark, whole_vectors(vectors, vec_id, embedding, dimensions), "cluster_vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    seeds = state.orderBy(digest.asc_nulls_last(), "vector").limit(k).collect()
    history = [np.array([r["vector"] for r in seeds], np.int64).reshape(len(seeds), dimensions)]
    if seeds:
        for _ in range(rounds):
            state = write_table(spark, _assigned(state, history), "cluster_round")
            history.append(_means(state, history[-1]))
        state = write_table(spark, _assigned(state, history).select("id", "cluster", "distance"), "clusters")
        sizes = {r["cluster"]: r["inertia"] for r in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    else:
        state = state.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        sizes = {}
    total = sum(sizes.values())
    found = [(j, inertia, total, history[-1][j].tolist(), hashlib.sha256(",".join(map(str, history[-1][j])).encode()).hexdigest())
             for j, inertia in sizes.items()]
    centroids = spark.createDataFrame(
        found, "cluster int, cluster_inertia long, inertia long, centroid array<long>, centroid_sha256 string")
    return state.join(F.broadcast(centroids), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid", "centroid_sha256")
