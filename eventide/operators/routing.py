"""Routing: tag rows into named branches, select branches, side outputs,
two-input maps and n-ary unions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.sinks.files import write_and_read


def tag_by_threshold(value: Column, threshold: float, above: str = "high",
                     other: str = "low") -> Column:
    """``above`` when ``value > threshold``, else ``other`` (the threshold
    itself is ``other``)."""
    return F.when(value > F.lit(threshold), F.lit(above)).otherwise(F.lit(other))


def select_branches(tagged: DataFrame, tags: Sequence[str], tag_col: str = "tag") -> DataFrame:
    """Rows whose tag is one of ``tags``."""
    return tagged.filter(F.col(tag_col).isin(list(tags)))


def union_all(*frames: DataFrame) -> DataFrame:
    """N-ary union by column name, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def write_branches(tagged: DataFrame, tag_col: str, output_dir: str) -> DataFrame:
    """Write every branch of a tagged frame in one pass, one folder per
    tag (``<tag_col>=<tag>``), and return the written rows."""
    return write_and_read(tagged, output_dir, by=tag_col)
