"""Exact top-k search by inner product, aggregated from sorted lists without random access.

Vectors become whole numbers, ``floor(256 * x)`` per component.  The candidates are cut
into blocks, one task each; a block keeps one sorted list per component, whose entries name
a candidate, its value and its vector's length.  Queries stream past every block in groups.

A query reads all lists side by side, each from the end that favours it, to growing depths.  A
group of queries does so together: what is read of a block is a matrix with gaps.
Of a candidate met so far it knows part of the score.  The rest lies between two bounds: an
unread value is at most the last one read from its list, and what is left of the query and
of the candidate bounds their product by their lengths.  A candidate not met yet can reach
the last values read, at most.  Reading stops when only a few candidates can still reach the
k-th best lower bound; their scores are then resolved exactly.  Lists read to their ends need
no resolving: all parts of the scores are known.  Each block returns its k best per query, and
the best of these are the answer.

Queries and candidates both grow with the table, so the work grows with their product;
every task holds one block and one group of queries only.

Defined cases: a vector that is null or holds a null or non-finite component takes no
part; shorter vectors count as ending in zeros; of rows with the same id the one with the
smallest vector counts; rows without an id take no part; equal scores go to the smaller id;
with fewer than k candidates, all are returned.  Scores are exact while they stay below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlag.llm.streams import sorted_groups

BLOCK_ROWS = 8192
QUERY_ROWS = 512
DEPTHS = (3 / 4, 7 / 8)
SCALE = 256


def _matrix(table: pa.Table, column: str, width: int = 0) -> np.ndarray:
    vectors = table[column].combine_chunks()
    lengths = np.asarray(vectors.value_lengths())
    out = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))))
    rows = np.repeat(np.arange(len(lengths)), lengths)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[rows, places] = np.floor(np.asarray(vectors.flatten()).astype(np.float64) * SCALE)
    return out


class Block:
    """Candidates with one sorted list per component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.entries = np.argsort(self.vectors, axis=0, kind="stable")
        self.lengths = (self.vectors**2).sum(axis=1)

    def bounds(self, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of all scores after ``depth`` entries of every list."""
        met = np.zeros((2, *self.vectors.shape))  # from the largest value down, and from the smallest up
        np.put_along_axis(met[0], self.entries[-depth:], 1, axis=0)
        np.put_along_axis(met[1], self.entries[:depth], 1, axis=0)
        columns = np.arange(self.vectors.shape[1])
        last = np.concatenate([self.vectors[self.entries[-depth], columns], self.vectors[self.entries[depth - 1], columns]])
        values, met = np.hstack(met * self.vectors).T, np.hstack(met).T
        sides = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        known, met_query = sides @ values, sides**2 @ met
        rest = np.sqrt(np.maximum((queries**2).sum(axis=1)[:, None] - met_query, 0)
                       * np.maximum(self.lengths - (sides != 0).astype(float) @ values**2, 0))
        reach = sides @ last
        upper = known + np.minimum(rest, reach[:, None] - (sides * last) @ met)
        return np.where(met_query > 0, known - rest, -np.inf), np.where(met_query > 0, upper, reach[:, None])

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, float]]:
        """Per query its place in ``ids``, then positions and scores of candidates that hold its ``k`` best, and
        the part of the lists that was read."""
        n, open_ = len(self.ids), np.arange(len(ids))
        few = max(4 * k, n // 64)
        for share in DEPTHS if n > few else ():
            if not len(open_):
                return
            lower, upper = self.bounds(queries[open_], int(n * share))
            own = self.ids == ids[open_][:, None]
            lower[own] = upper[own] = -np.inf
            # Scores are whole numbers, so half a point covers the rounding of the bounds.
            possible = upper >= np.partition(lower, -k)[:, -k:][:, :1] - 0.5
            closed = possible.sum(axis=1) <= few
            for row in np.flatnonzero(closed):
                at = np.flatnonzero(possible[row] & ~own[row])
                yield open_[row], at, self.vectors[at] @ queries[open_[row]], share
            open_ = open_[~closed]
        for query, scores in zip(open_, queries[open_] @ self.vectors.T):  # read to the end: every part is known
            at = np.flatnonzero(self.ids != ids[query])
            yield query, at, scores[at], 1.0

    def best(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """``(query id, candidate id, score)`` of each query's k best, itself excluded."""
        for query, at, scores, _ in self.search(ids, queries, k):
            if len(scores) > k:
                enough = scores >= np.partition(scores, -k)[-k]
                at, scores = at[enough], scores[enough]
            for i in np.lexsort((self.ids[at], -scores))[:k]:
                yield int(ids[query]), int(self.ids[at[i]]), int(scores[i])


def top_k(vectors: DataFrame, is_query: Column, *, vec_id: str = "vec_id", embedding: str = "embedding", k: int = 5,
          block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every row that is a query, the ``k`` rows of
    the whole table, itself excluded, with the largest inner products."""
    usable = F.col("vector").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector"),
                           is_query.alias("is_query"))
            .filter(F.col("id").isNotNull() & usable)
            .groupBy("id").agg(F.min("vector").alias("vector"), F.bool_or("is_query").alias("is_query")))
    counts = rows.agg(F.count("*").alias("n"), F.count_if("is_query").alias("q")).first()
    blocks, groups = max(1, -(-counts["n"] // block_rows)), max(1, -(-counts["q"] // query_rows))
    place = F.xxhash64("id")
    candidates = rows.select(F.pmod(place, F.lit(blocks)).alias("block"), F.lit(0).cast("long").alias("group"), "id", "vector")
    queries = rows.filter("is_query").select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        (F.pmod(place, F.lit(groups)) + 1).alias("group"), "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, at = None, None
        for table in sorted_groups(batches, 2):
            ids = table["id"].to_numpy()
            if table["group"][0].as_py() == 0:
                at, block = table["block"][0].as_py(), Block(ids, _matrix(table, "vector"))
                continue
            if block is None or at != table["block"][0].as_py():
                continue  # a block that no candidate fell into
            queries_here = _matrix(table, "vector", block.vectors.shape[1])
            if queries_here.shape[1] > block.vectors.shape[1]:
                block = Block(block.ids, np.pad(block.vectors, ((0, 0), (0, queries_here.shape[1] - block.vectors.shape[1]))))
            found = np.array(list(block.best(ids, queries_here, k)), np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, c]) for c in range(3)], ["query_id", "vec_id", "score"])

    found = (candidates.unionAll(queries).repartitionById(blocks, F.col("block").cast("int")).sortWithinPartitions("block", "group")
             .mapInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
