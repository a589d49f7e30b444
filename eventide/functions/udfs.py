"""Registered functions: a parameterised scalar hash, a splitting table
function and a per-task setup/teardown map.

The scalar function is a SQL function over a native expression, so both
the DataFrame and the SQL form stay inside whole-stage code generation.
The table function is a Python UDTF for SQL ``LATERAL`` use; its
DataFrame twin is ``posexplode`` over a native split.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Java's String.hashCode over UTF-16 code units, then h * factor - 10000,
# both wrapping at 32 bits. Each code unit is four hex digits of the
# UTF-16BE encoding; the running value is kept in [0, 2^32) and mapped to
# a signed 32-bit value at the end.
_UNITS_HASH = """
  CASE WHEN length({s}) = 0 THEN CAST(0 AS BIGINT) ELSE
    aggregate(regexp_extract_all(hex(encode({s}, 'UTF-16BE')), '[0-9A-F]{{4}}', 0), CAST(0 AS BIGINT),
              (acc, unit) -> pmod(acc * 31 + CAST(conv(unit, 16, 10) AS BIGINT), 4294967296))
  END
"""

_SIGNED = "(CASE WHEN ({x}) >= 2147483648 THEN ({x}) - 4294967296 ELSE ({x}) END)"


def hash_code_sql(arg: str, factor: str) -> str:
    """SQL text of the hash of string ``arg`` scaled by ``factor``."""
    h = _SIGNED.format(x=_UNITS_HASH.format(s=arg))
    scaled = f"pmod({h} * CAST({factor} AS BIGINT) - 10000, 4294967296)"
    return f"CAST({_SIGNED.format(x=scaled)} AS INT)"


def hash_code(col: str, factor: int = 23) -> Column:
    """Column form of the scaled 32-bit string hash."""
    return F.expr(hash_code_sql(f"`{col}`", str(int(factor))))


def register_hash_code(spark: SparkSession, name: str = "sensor_hash_code") -> str:
    """Register ``name(s STRING, factor INT) -> INT`` for SQL use."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, factor INT) RETURNS INT "
              f"RETURN {hash_code_sql('s', 'factor')}")
    return name


class SplitWithLength:
    """Table function: split a string at a literal separator and yield
    ``(pos, word, length)`` per part, dropping trailing empty parts and
    counting length in UTF-16 code units."""

    def eval(self, text: str, sep: str):
        if text is None:
            return
        parts = text.split(sep)
        while parts and parts[-1] == "" and len(parts) > 1:
            parts.pop()
        if text != "" and all(p == "" for p in parts):
            return
        for i, part in enumerate(parts, start=1):
            yield i, part, len(part.encode("utf-16-le")) // 2


def register_split_udtf(spark: SparkSession, name: str = "split_id") -> str:
    """Register the splitting table function for ``LATERAL`` SQL use."""
    from pyspark.sql.functions import udtf

    fn = udtf(SplitWithLength, returnType="pos: int, word: string, length: int")
    spark.udtf.register(name, fn)
    return name


def rich_map(batches: Iterator[pd.DataFrame], suffix: str, lifecycle: list | None = None
             ) -> Iterator[pd.DataFrame]:
    """Per-task map with setup before the first batch and teardown after
    the last, however many rows the task has (none included)."""
    state = {"suffix": suffix, "open": True}
    if lifecycle is not None:
        lifecycle.append("open")
    try:
        for pdf in batches:
            yield pd.DataFrame({"seq": pdf["seq"], "value": pdf["id"] + state["suffix"]})
    finally:
        state["open"] = False
        if lifecycle is not None:
            lifecycle.append("close")
