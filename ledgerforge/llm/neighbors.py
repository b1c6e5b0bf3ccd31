"""Exact search for the largest inner products, by buckets of similar vector length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors of a bucket; vectors and queries that meet in one task.
BUCKET, VECTORS, QUERIES = 1024, 50_000, 4096
# From this cosine on, single coordinates rule out more vectors than lengths do.
STEEP = 0.7


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _merge(best: tuple, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple:
    """The k highest scores of each row, ties to smaller ids."""
    rows, ids, scores = (np.concatenate(pair) for pair in zip(best, (rows, ids, scores)))
    order = np.lexsort((ids, -scores, rows))
    rows = rows[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    order = order[place < k]
    return rows[place < k], ids[order], scores[order]


def top_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple:
    """Row of the query, id and score of the k largest inner products of each query.

    Buckets go from long to short vectors.  From a query's k-th score so far
    follows the least cosine that a bucket's vectors need.  Above 1 the bucket
    is skipped; where it is high, vectors go by their coordinate in the query's
    main direction, else by length.  What is left is multiplied.
    """
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest >= 2**63:
        raise OverflowError("inner products don't fit a 64-bit integer")
    kind = np.float64 if largest < 2**53 else np.int64  # both exact
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    reach = np.sqrt((queries.astype(float) ** 2).sum(1))
    main = np.abs(queries).argmax(1)
    along = queries[np.arange(len(queries)), main] / np.maximum(reach, 1e-300)
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    for start in range(0, len(vectors), BUCKET):
        part, part_ids, long = (each[start : start + BUCKET] for each in (vectors, ids, lengths))
        needed = np.full(len(queries), -np.inf)
        full = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) == k)
        needed[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        cosine = needed / np.maximum(reach * long[0], 1e-300) - 1e-9
        by_length = np.flatnonzero(cosine <= STEEP)
        if len(by_length):
            least = needed[by_length] / np.maximum(reach[by_length], 1e-300) * (1 - 1e-9)
            some = len(long) - np.searchsorted(long[::-1], np.where(needed[by_length] > 0, least, 0))
            some = int(some.max())
            scores = queries[by_length] @ part[:some].T
            row, at = np.nonzero((scores >= needed[by_length][:, None]) & (part_ids[:some] != query_ids[by_length][:, None]))
            best = _merge(best, by_length[row], part_ids[at], scores[row, at].astype(np.int64), k)
        by_place = np.flatnonzero((cosine > STEEP) & (cosine <= 1))
        for i in range(0, len(by_place), 256):
            some = by_place[i : i + 256]
            there = part[:, main[some]].T / np.maximum(long, 1e-300)
            bound = along[some][:, None] * there + np.sqrt(
                np.maximum(0, 1 - along[some][:, None] ** 2) * np.maximum(0, 1 - there**2)
            )
            row, at = np.nonzero((bound >= cosine[some][:, None]) & (part_ids != query_ids[some][:, None]))
            scores = np.einsum("ij,ij->i", queries[some[row]], part[at])
            good = scores >= needed[some[row]]
            best = _merge(best, some[row[good]], part_ids[at[good]], scores[good].astype(np.int64), k)
    return best


def largest_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner products, but for those with its own id.

    Both tables have ``vec_id`` and ``vector``, an array of integers without
    NULLs.  Blocks of queries meet blocks of vectors, each in a task of its own.
    Returns query_id, rank (from 1), vec_id, score; ties go to smaller ids, and
    queries that meet fewer vectors have fewer rows.  Only vectors of equal
    dimension meet.  Rows without id or vector take no part, repeated queries
    count once, repeated vectors each time; other columns are left out.
    """
    def rows(table: DataFrame) -> DataFrame:
        whole = table.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).dropna()
        return whole.withColumn("size", F.size("vector")).filter("size > 0")

    def dealt(table: DataFrame, mine: str, groups: int, other: str, others: int) -> DataFrame:
        return table.withColumn(mine, (F.monotonically_increasing_id() % groups).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    asked, held = rows(queries).distinct(), rows(vectors)
    query_blocks, vector_blocks = asked.count() // QUERIES + 1, held.count() // VECTORS + 1
    key = ["size", "query_block", "vector_block"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        row, ids, scores = (np.zeros(0, np.int64),) * 3
        query_ids = left.column("vec_id").to_numpy()
        if len(left) and len(right):
            row, ids, scores = top_of_block(
                _matrix(left.column("vector")), query_ids, _matrix(right.column("vector")), right.column("vec_id").to_numpy(), k
            )
        return pa.table(
            {"query_id": query_ids[row], "vector": left.column("vector").take(pa.array(row)), "vec_id": ids, "score": scores}
        )

    found = (
        dealt(asked, "query_block", query_blocks, "vector_block", vector_blocks).groupBy(key)
        .cogroup(dealt(held, "vector_block", vector_blocks, "query_block", query_blocks).groupBy(key))
        .applyInArrow(search, "query_id long, vector array<long>, vec_id long, score long")
    )
    best = Window.partitionBy("query_id", "vector").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
