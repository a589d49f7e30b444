"""Nearest neighbours by a block matrix join over quantised vectors.

Queries and data are cut into blocks, and every block of queries meets
every block of data once. Within such a pair, vectors are rounded to 8-bit
codes with a scale of their own. Matrix products of the codes then give all
distances at once, each off by no more than the two rounding errors, which
are known exactly. Only pairs that these bounds leave open are computed
again from the original vectors, so the result is exact. Each query keeps
its best pairs in a heap.
"""

from __future__ import annotations

from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import corpus_table
from eventide.llm.vectors import (QUERY_ROWS, TILE_DATA, TILE_QUERIES, best_of_each, block_of, blocks,
                                  data_blocks, every_block, matrix, usable_vectors)

# Components multiplied at a time: their products of codes add up exactly in a 32-bit float.
_EXACT_COMPONENTS = 1024


class Quantised:
    """8-bit codes of some vectors, with the length of what rounding took away."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.maximum(np.abs(vectors).max(axis=1), np.finfo(np.float64).tiny) / 127
        self.codes = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        rounded = self.codes * self.scale[:, None]
        self.square = np.square(rounded).sum(axis=1)
        self.error = np.sqrt(np.square(vectors - rounded).sum(axis=1))

    def distances(self, other: Quantised, mine: slice, theirs: slice) -> tuple[np.ndarray, np.ndarray]:
        """Distances between the rounded vectors, and how far off they may be."""
        a, b = self.codes[mine], other.codes[theirs]
        product = sum(a[:, at:at + _EXACT_COMPONENTS].astype(np.float32)
                      @ b[:, at:at + _EXACT_COMPONENTS].astype(np.float32).T.astype(np.float32)
                      for at in range(0, a.shape[1], _EXACT_COMPONENTS)).astype(np.float64)
        product *= self.scale[mine, None] * other.scale[theirs]
        total = self.square[mine, None] + other.square[theirs]
        # Rounding of the sums themselves is far below 1e-12 of the terms, 1e-6 of them after the root.
        return (np.sqrt(np.maximum(total - 2 * product, 0)),
                self.error[mine, None] + other.error[theirs] + 1e-6 * np.sqrt(total))


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, data_ids: np.ndarray, data: np.ndarray,
                     k: int) -> list[tuple[int, int, float]]:
    """(query id, data id, distance) of each query's ``k`` nearest in one block of data."""
    coarse_queries, coarse_data = Quantised(queries), Quantised(data)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    worst = np.full(len(query_ids), np.inf)
    for q in range(0, len(queries), TILE_QUERIES):
        for d in range(0, len(data), TILE_DATA):
            mine, theirs = slice(q, q + TILE_QUERIES), slice(d, d + TILE_DATA)
            about, off = coarse_queries.distances(coarse_data, mine, theirs)
            about[query_ids[mine, None] == data_ids[theirs]] = np.inf
            limit = worst[mine]
            if about.shape[1] > k:
                limit = np.minimum(limit, np.partition(about + off, k - 1, axis=1)[:, k - 1])
            rows, columns = np.nonzero((about - off <= limit[:, None]) & (about < np.inf))
            for at in range(0, len(rows), TILE_DATA):
                a, b = rows[at:at + TILE_DATA] + q, columns[at:at + TILE_DATA] + d
                # Summed component by component, so that equal vectors get equal distances.
                exact = np.sqrt(np.add.reduce(np.ascontiguousarray(np.square(queries[a] - data[b]).T), axis=0))
                for row, found in zip(a.tolist(), zip((-exact).tolist(), (-data_ids[b]).tolist())):
                    if len(heaps[row]) < k:
                        heappush(heaps[row], found)
                    elif found > heaps[row][0]:
                        heappushpop(heaps[row], found)
            for row in np.unique(rows) + q:
                if len(heaps[row]) == k:
                    worst[row] = -heaps[row][0][0]
    return [(int(i), -other, -distance) for i, heap in zip(query_ids, heaps) for distance, other in heap]


def nearest(embeddings: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of each query, by Euclidean distance.

    ``embeddings`` has ``vec_id`` and ``embedding``; ``is_query`` is a
    condition on ``vec_id``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the distance in double precision. A query
    isn't its own neighbour; ties go to the smaller ``vec_id``; fewer than
    ``k`` other vectors are all returned.

    Vectors that are null, empty or zero or hold a null or non-finite
    component take no part. Vectors are compared with those of as many
    components. Rows that repeat an id count once. Other columns are
    ignored, and an empty table gives no rows.
    """
    vectors = usable_vectors(embeddings).where(F.exists("vector", lambda x: x != 0)) \
        .withColumn("width", F.size("vector")).checkpoint()
    rows, asked = vectors.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    across, down = data_blocks(vectors, rows), blocks(asked, QUERY_ROWS)
    queries = vectors.where(is_query).select("*", block_of("vec_id", down).alias("down"),
                                             every_block(across).alias("across"))
    data = vectors.select("*", block_of("vec_id", across).alias("across"), every_block(down).alias("down"))

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        found = nearest_in_block(left["vec_id"].to_numpy(), matrix(left["vector"]),
                                 right["vec_id"].to_numpy(), matrix(right["vector"]), k) \
            if left.num_rows and right.num_rows else []
        query_id, vec_id, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    keys = ("width", "down", "across")
    found = queries.groupBy(*keys).cogroup(data.groupBy(*keys)) \
        .applyInArrow(solve, "query_id long, vec_id long, score double")
    return best_of_each(found, k, F.col("score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector of ``embeddings``, among all its vectors."""
    return nearest(corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
