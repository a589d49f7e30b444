"""Event patterns per key: "followed by" with a time limit, its timeouts, and
runs of successive events. Keys are cut into chunks of event time, so no task
holds a whole key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventide.operators.scan import TS_CHUNK_SECONDS, running


def first_later(df: DataFrame, keys: list[str], is_start: Column, is_end: Column,
                payload: dict[str, Column], ts: str = "ts", seq: str = "seq",
                bucket_s: int = TS_CHUNK_SECONDS) -> DataFrame:
    """For each start row, the first end row after it in ``(ts, seq)`` order.

    A suffix minimum of ``struct(ts, seq, payload)`` over strictly later
    end rows of the key, run as a chunked scan. Returns the start rows
    with a ``_next`` struct (fields ``ts``, ``seq`` and the payload; null
    when no end row follows).
    """
    packed = F.when(is_end, F.struct(F.col(ts).alias("ts"), F.col(seq).alias("seq"),
                                      *[v.alias(k) for k, v in payload.items()]))
    scanned = running(df, keys, [ts, seq], F.floor(F.col(ts) / F.lit(bucket_s)),
                      {"_next": ("min", packed)}, exclusive=True, reverse=True)
    return scanned.filter(is_start)


def with_recent(df: DataFrame, keys: list[str], span_s: int, ts: str = "ts", seq: str = "seq",
                chunk_s: int = TS_CHUNK_SECONDS) -> tuple[DataFrame, WindowSpec]:
    """Chunks of event time that begin with the last ``span_s`` seconds before them.

    For patterns that span less than that, a row's predecessors are then all
    in its own chunk: one shuffle gives them, without totals carried between
    chunks. Returns the rows and the window over a chunk in ``(ts, seq)``
    order. Rows copied from an earlier chunk have ``_recent`` true; drop them
    after looking back.
    """
    width = F.lit(max(chunk_s, span_s))
    own = F.floor(F.col(ts) / width)
    chunks = df.select("*", own.alias("_own"), F.explode(
        F.sequence(own, F.floor((F.col(ts) + F.lit(span_s)) / width))).alias("_chunk"))
    rows = chunks.withColumn("_recent", F.col("_chunk") != F.col("_own")).drop("_own")
    return rows, Window.partitionBy(*keys, "_chunk").orderBy(ts, seq)
