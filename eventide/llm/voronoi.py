"""Exact top-k search by inner product as a Voronoi nearest-neighbour join.

Vectors hold integers. One more component, chosen so that all data vectors
get the same length, turns the largest inner product into the smallest
Euclidean distance, where the triangle inequality holds.

Pivots cut the space into cells. Short summaries of the cells (the distance
of the farthest query, and those of the nearest data vectors) bound how far
away any query of a cell can find its k nearest. A data vector goes only to
the groups of queries whose bound it can meet, and each group is solved
where its data arrive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.common import corpus_table, hashed_sample
from eventide.llm.vectors import (QUERY_ROWS, TILE_DATA, TILE_QUERIES, best_of_each, block_of, blocks,
                                  data_blocks, every_block, matrix, usable_vectors)

# About how many vectors the space is cut by. They and the summaries of their cells are all that the driver gets.
PIVOTS = 128
LEVELS = 256


class Cells:
    """Pivots in the lengthened space."""

    def __init__(self, pivots: np.ndarray, longest: float):
        self.longest = longest
        self.pivots = self.lengthened(pivots)

    def lengthened(self, data: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest - np.square(data).sum(axis=1), 0))
        return np.column_stack((data, rest))

    def distances(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Distance of each vector to each pivot; queries get zero as their last component."""
        points = np.column_stack((vectors, np.zeros(len(vectors)))) if queries else self.lengthened(vectors)
        squares = np.square(points).sum(axis=1)[:, None] + np.square(self.pivots).sum(axis=1)
        return np.sqrt(np.maximum(squares - 2 * points @ self.pivots.T, 0))


def query_limits(cells: Cells, radius: dict[int, float], nearest: list[tuple[int, float]], k: int) -> dict[int, float]:
    """For each cell with queries, a distance within which each of them has ``k`` others.

    ``radius``: distance from a cell's pivot to its farthest query;
    ``nearest``: cell and distance to its pivot of the data vectors nearest to each pivot.
    """
    between = np.sqrt(np.maximum(np.square(cells.pivots[:, None] - cells.pivots[None]).sum(axis=2), 0))
    where = np.array([cell for cell, _ in nearest], int)
    away = np.array([distance for _, distance in nearest], float)
    # One more than k, as one of them may be the query itself.
    return {cell: far + float(np.sort(between[cell, where] + away)[k]) if len(away) > k else np.inf
            for cell, far in radius.items()}


def query_groups(counts: dict[int, int]) -> dict[int, tuple[int, int]]:
    """First group and number of groups of each cell's queries, so that no group is large.

    Small cells share a group; a cell of many queries is spread over several.
    """
    groups, group, room = {}, 0, 0
    for cell, count in sorted(counts.items()):
        if count > room:
            group, room = group + 1, QUERY_ROWS
        parts = blocks(count, QUERY_ROWS)
        groups[cell] = (group, parts)
        group, room = group + parts - 1, 0 if parts > 1 else room - count
    return groups


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, data_ids: np.ndarray, data: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, data ids and scores of the ``k`` largest inner products of each query."""
    order = np.argsort(data_ids, kind="stable")
    data_ids, data = data_ids[order], data[order]
    # Sums below 2^53 are exact in floating point, which multiplies faster than whole numbers.
    exact = np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * data.shape[1] < 2.0**53
    if not exact:
        queries, data = queries.astype(np.int64), data.astype(np.int64)
    out = []
    for q in range(0, len(queries), TILE_QUERIES):
        best = None
        for d in range(0, len(data), TILE_DATA):
            scores = queries[q:q + TILE_QUERIES] @ data[d:d + TILE_DATA].T
            ids = np.broadcast_to(data_ids[d:d + TILE_DATA], scores.shape)
            other = ids != query_ids[q:q + TILE_QUERIES, None]
            if best:
                scores, ids, other = (np.concatenate(x, axis=1) for x in zip(best, (scores, ids, other)))
            # Earlier columns have smaller ids, and a stable order keeps them first among equal scores.
            first = np.lexsort((-scores, ~other), axis=1)[:, :k]
            best = tuple(np.take_along_axis(x, first, axis=1) for x in (scores, ids, other))
        scores, ids, other = best
        asked = np.broadcast_to(query_ids[q:q + TILE_QUERIES, None], ids.shape)
        out.append((asked[other], ids[other], scores[other]))
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*out))


def largest_products(embeddings: DataFrame, is_query: Column, k: int = 5, levels: int = LEVELS,
                     pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, exactly.

    Each component x counts as floor(``levels`` * x). Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the whole
    inner product. A query isn't its own answer; ties go to the smaller
    ``vec_id``; fewer than ``k`` other vectors are all returned.

    Vectors that are null or empty or hold a null or non-finite component
    take no part. Vectors are compared with those of as many components.
    Rows that repeat an id count once. Other columns are ignored, and an
    empty table gives no rows. Components and scores must fit 64 bits.
    """
    vectors = usable_vectors(embeddings).where(F.size("vector") > 0).select(
        "vec_id", F.transform("vector", lambda x: F.floor(x.cast("double") * levels).cast("double")).alias("vector"),
        F.size("vector").alias("width")).checkpoint()
    widths = [row.width for row in vectors.select("width").distinct().collect()]
    found = [_by_cells(vectors.where(F.col("width") == width), is_query, k, pivots) for width in widths]
    if not found:
        return vectors.selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "vec_id AS score")
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return best_of_each(found[0], k, F.col("score").desc())


def _by_cells(vectors: DataFrame, is_query: Column, k: int, pivots: int) -> DataFrame:
    """Candidates of each query among vectors of one length."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows, longest = vectors.agg(F.count(F.lit(1)), F.max(square)).first()
    chosen = hashed_sample(vectors, "vec_id", pivots, rows).select("vector").collect() or vectors.select("vector").take(1)
    cells = Cells(np.unique(np.array([row.vector for row in chosen]), axis=0), longest)

    def placed(queries: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    away = cells.distances(matrix(pa.chunked_array([batch["vector"]])), queries)
                    yield pa.RecordBatch.from_arrays(
                        [batch["vec_id"], pa.array(away.argmin(axis=1).astype(np.int32)),
                         pa.array(away.min(axis=1))], ["vec_id", "cell", "away"])
        return run

    schema = "vec_id long, cell int, away double"
    asked = vectors.where(is_query).mapInArrow(placed(True), schema).groupBy("cell") \
        .agg(F.max("away"), F.count(F.lit(1))).collect()
    from_pivot = Window.partitionBy("cell").orderBy("away")
    near = vectors.mapInArrow(placed(False), schema) \
        .withColumn("place", F.row_number().over(from_pivot)).where(F.col("place") <= k + 1) \
        .select("cell", "away").collect()
    limits = query_limits(cells, {cell: far for cell, far, _ in asked}, [tuple(row) for row in near], k)
    groups = query_groups({cell: count for cell, _, count in asked})
    across = data_blocks(vectors, rows)
    reach = {cell: limit + far for (cell, far, _), limit in zip(asked, limits.values())}

    def dealt(queries: bool):
        """Each vector with the groups of queries that it belongs to, or may matter to."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                away = cells.distances(matrix(pa.chunked_array([batch["vector"]])), queries)
                ids = batch["vec_id"].to_numpy()
                home = away.argmin(axis=1)
                pairs = set()
                for cell, (first, parts) in groups.items():
                    if queries:
                        pairs |= {(row, first + int(ids[row]) % parts) for row in np.flatnonzero(home == cell).tolist()}
                    else:
                        # A little over the bound, for rounding.
                        needed = np.flatnonzero(away[:, cell] <= reach[cell] * (1 + 1e-9) + 1e-6).tolist()
                        pairs |= {(row, first + part) for row in needed for part in range(parts)}
                at = pa.array([row for row, _ in pairs], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(at), batch["vector"].take(at), pa.array([g for _, g in pairs], pa.int32())],
                    ["vec_id", "vector", "group"])
        return run

    schema = "vec_id long, vector array<double>, group int"
    queries = vectors.where(is_query).mapInArrow(dealt(True), schema).select("*", every_block(across).alias("across"))
    data = vectors.mapInArrow(dealt(False), schema).select("*", block_of("vec_id", across).alias("across"))

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        found = best_in_block(left["vec_id"].to_numpy(), matrix(left["vector"]), right["vec_id"].to_numpy(),
                              matrix(right["vector"]), k) if left.num_rows and right.num_rows else [[], [], []]
        return pa.table({name: pa.array(values, pa.int64())
                         for name, values in zip(("query_id", "vec_id", "score"), found)})

    return queries.groupBy("group", "across").cogroup(data.groupBy("group", "across")) \
        .applyInArrow(solve, "query_id long, vec_id long, score long")


def largest_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five largest inner products of every fiftieth vector of ``embeddings``, over all its vectors."""
    return largest_products(corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
