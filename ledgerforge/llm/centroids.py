"""Exact k-means over integer vectors, with distance bounds that remember where the centroids were."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.tables import written

_SUMS = "cluster int, rows long, sums array<long>"


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


def _distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def reassign(
    vectors: np.ndarray, cluster: np.ndarray, bounds: np.ndarray, seen: np.ndarray, history: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest of the newest centroids and squared distance of each vector; how many distances that took.

    ``history`` holds the centroids of every round, ``bounds`` the distance of
    each vector to each centroid as last measured, and ``seen`` in which round
    that was.  Since then a centroid can have come nearer by no more than the
    way from its place of that round to its place of now, however it wandered
    in between.  Only centroids that this doesn't rule out are measured again;
    ``bounds`` and ``seen`` are brought up to date in place.
    """
    now = len(history) - 1
    moved = np.sqrt(((history[now] - history).astype(float) ** 2).sum(2))
    distance = np.empty(len(vectors), np.int64)
    for k in np.unique(cluster):
        mine = np.flatnonzero(cluster == k)
        distance[mine] = _distances(vectors[mine], history[now, k])
        bounds[mine, k], seen[mine, k] = np.sqrt(distance[mine]), now
    measured, own, nearest = len(vectors), cluster.copy(), cluster.copy()
    reach = np.sqrt(distance)
    for k in range(history.shape[1]):
        away = moved[seen[:, k], k]
        # The slack covers rounding, so that ties are always measured.
        close = (bounds[:, k] - away <= reach + 1e-9 * (1 + bounds[:, k] + away)) & (own != k)
        rows = np.flatnonzero(close)
        found = _distances(vectors[rows], history[now, k])
        bounds[rows, k], seen[rows, k] = np.sqrt(found), now
        better = (found < distance[rows]) | ((found == distance[rows]) & (k < nearest[rows]))
        distance[rows[better]], nearest[rows[better]] = found[better], k
        measured += len(rows)
    return nearest, distance, measured


def _assigned(state: DataFrame, history: np.ndarray) -> DataFrame:
    """Each vector with its nearest centroid, and its bounds for the rounds to come."""
    first = "cluster" not in state.columns
    count = history.shape[1]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if not len(part):
                continue
            vectors = _matrix(part.column("vector"), np.int64)
            if first:  # a bound of 0 rules nothing out
                cluster = np.zeros(len(part), np.int32)
                bounds, seen = np.zeros((len(part), count)), np.zeros((len(part), count), np.int32)
            else:
                cluster = part.column("cluster").to_numpy()
                bounds, seen = _matrix(part.column("bounds"), float), _matrix(part.column("seen"), np.int32)
            cluster, distance, _ = reassign(vectors, cluster, bounds, seen, history)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), part.column("vector"), pa.array(cluster), pa.array(distance), _lists(bounds), _lists(seen)],
                ["vec_id", "vector", "cluster", "distance", "bounds", "seen"],
            )

    kind = state.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, vector array<long>, cluster int, distance long, bounds array<double>, seen array<int>"
    return written(state.mapInArrow(batches, schema), "centroids")


def _cluster_sums(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        if len(part):
            cluster, vectors = part.column("cluster").to_numpy(), _matrix(part.column("vector"), np.int64)
            found, rows = np.unique(cluster, return_counts=True)
            sums = np.stack([vectors[cluster == k].sum(0) for k in found])
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(rows), _lists(sums)], ["cluster", "rows", "sums"])


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The means of the clusters, rounded down; a centroid without vectors stays where it is."""
    sums = state.select("cluster", "vector").mapInArrow(_cluster_sums, _SUMS)
    sums = sums.select("cluster", "rows", F.posexplode("sums").alias("place", "value")).groupBy("cluster", "place")
    found = sums.agg(F.sum("rows").alias("rows"), F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    centroids = centroids.copy()
    for row in found.collect():  # a number for each component of each centroid
        centroids[row.cluster, row.place] = int(row.value) // row.rows
    return centroids


def nearest_centroids(vectors: DataFrame, size: int, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Clusters of integer vectors around ``clusters`` centroids that move ``rounds`` times.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers.  Rows whose
    vector is NULL, holds a NULL or hasn't ``size`` components, and those with a
    NULL id, take no part; other columns are left out, and repeated rows count
    each time.  Centroids start as the vectors whose ids have the smallest
    SHA-256 under ``seed``; with fewer vectors there are fewer centroids.  Each
    vector goes to the nearest one, ties to the smaller number, and all are
    assigned once more after the last move.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all), centroid.  Components so
    large that a squared distance might not fit 64 bits raise ``OverflowError``.
    """
    whole = vectors.select("vec_id", F.col("vector").cast("array<long>")).dropna()
    whole = whole.filter((F.size("vector") == size) & ~F.exists("vector", lambda x: x.isNull()))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    starts = [row.vector for row in whole.orderBy(name, "vector").limit(clusters).collect()]
    largest = whole.agg(F.max(F.greatest(F.array_max("vector"), -(F.array_min("vector") + 1)))).first()[0]
    if starts and 4 * (largest + 1) ** 2 * size >= 2**63:
        raise OverflowError("squared distances don't fit a 64-bit integer")
    history = np.array(starts, np.int64).reshape(1, len(starts), size)
    state = _assigned(whole, history)
    for _ in range(rounds if starts else 0):
        history = np.concatenate([history, _moved(state, history[-1])[None]])
        state = _assigned(state, history)
    inertia = {row.cluster: row.inertia for row in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    known = [(k, value, sum(inertia.values()), history[-1, k].tolist()) for k, value in inertia.items()]
    known = state.sparkSession.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
