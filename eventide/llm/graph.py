"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(links: DataFrame) -> tuple[int, int]:
    """Number of links and a sum over their hashes; equal for equal link sets."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) of every linked node.

    ``links`` has long columns ``a`` and ``b``. Alternating star
    contraction: each node's larger neighbours are tied to its smallest
    one, then its smaller neighbours are. The number of steps grows with
    the logarithm of the longest path. A node of many links meets them in
    a join, which Spark can split, after a partial minimum. Each step is
    checkpointed, so that plans stay short and a lost executor costs
    one step at most.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .distinct().checkpoint()
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        links = large.join(low, "a") \
            .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                    F.col("low").alias("b")).distinct().checkpoint()
        now = _state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
