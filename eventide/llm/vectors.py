"""Pieces shared by the two nearest-vector searches."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Most vectors of either side in one block of work.
QUERY_ROWS, DATA_ROWS = 8192, 32768
# Rows of a block that are multiplied at a time.
TILE_QUERIES, TILE_DATA = 512, 4096


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose components are all finite numbers.

    Rows that repeat an id count once, with the smallest of their vectors.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.select(F.col("vec_id").cast("long"), F.col("embedding"))
            .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .groupBy("vec_id").agg(F.min("embedding").alias("vector")))


def blocks(rows: int, most: int) -> int:
    return max(1, math.ceil(rows / most))


def data_blocks(vectors: DataFrame, rows: int) -> int:
    """Blocks for ``rows`` data vectors: bounded ones, and enough to keep every task busy."""
    return max(blocks(rows, DATA_ROWS), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def block_of(key: str, count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")


def every_block(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a float64 matrix."""
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def best_of_each(found: DataFrame, k: int, order: Column) -> DataFrame:
    """Ranks ``order`` within each ``query_id`` and keeps the first ``k``; ties go to the smaller ``vec_id``."""
    by_query = Window.partitionBy("query_id").orderBy(order, "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
