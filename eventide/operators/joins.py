"""Interval join: equi-join with an event-time band."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                  left_ts: str, right_ts: str, lower_s: int, upper_s: int,
                  bucket_s: int | None = None) -> DataFrame:
    """Inner join on ``keys`` where
    ``left_ts + lower_s <= right_ts <= left_ts + upper_s`` (both inclusive).

    Both time columns are epoch seconds. The band is turned into an
    equi-join key: the left side is cut into time buckets of
    ``bucket_s`` seconds (default: the band width) and each right row is
    copied to the few buckets its band overlaps (two when the bucket is as
    wide as the band), so the smaller side belongs on the right. Each pair is found in exactly one bucket, and a key
    with many rows over a long time span is spread over many join
    partitions instead of one. Columns other than ``keys`` must have
    distinct names on the two sides.
    """
    width = bucket_s or max(upper_s - lower_s, 1)
    w = F.lit(width)
    l = left.withColumn("_jb", F.floor(F.col(left_ts) / w))
    rcol = F.col(right_ts)
    r = right.withColumn("_jb", F.explode(F.sequence(
        F.floor((rcol - F.lit(upper_s)) / w), F.floor((rcol - F.lit(lower_s)) / w))))
    cond = (F.col(right_ts) >= F.col(left_ts) + F.lit(lower_s)) & \
           (F.col(right_ts) <= F.col(left_ts) + F.lit(upper_s))
    return l.join(r, on=[*keys, "_jb"], how="inner").filter(cond).drop("_jb")
