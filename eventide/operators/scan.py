"""Ordered scans per key that never put a whole key into one task.

Running aggregates, row numbers and "previous / next row" lookups are
order-dependent. A plain ``Window.partitionBy(key).orderBy(...)`` sends
every row of a key to one task, so one hot key (a third of all rows, say)
becomes one huge sorted partition. These helpers run the classic two-level
parallel prefix scan instead:

1. Rows are cut into chunks by a ``bucket`` expression that must be
   non-decreasing along the order within a key (``seq div S`` for arrival
   order, ``ts div T`` for event order). Each ``(key, bucket)`` is one
   window partition, so a task holds at most one chunk of one key.
2. A per-``(key, bucket)`` total is computed with a partial/final hash
   aggregate (map-side combine), and an exclusive prefix over the bucket
   totals of a key gives each chunk its carry-in. The carry table has one
   row per non-empty chunk, far fewer than the rows.
3. The carry is joined back on ``(key, bucket)``; the big side is already
   hash-partitioned on exactly those columns by step 1, so only the small
   carry table moves again.

Only associative, commutative aggregates are supported (sum, min, max),
which covers counts, row numbers, running minima and arg-min by struct
ordering. Previous and next rows need no carry: only the rows at the edges
of chunks are compared across chunks.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Default chunk widths. Arrival order: 2^20 offsets per chunk bounds the
# rows of one key in one task by about a million. Event order: one minute
# per chunk bounds them by the key's rate times 60 s.
SEQ_CHUNK = 1 << 20
TS_CHUNK_SECONDS = 60

_AGG = {"sum": F.sum, "min": F.min, "max": F.max}
_BUCKET = "_scan_bucket"


def seq_bucket(seq: str = "seq", width: int = SEQ_CHUNK) -> Column:
    return F.floor(F.col(seq) / F.lit(width))


def ts_bucket(ts: str = "ts", width: int = TS_CHUNK_SECONDS) -> Column:
    return F.floor(F.col(ts) / F.lit(width))


def _cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
            bucket: Column, aggs: Mapping[str, tuple[str, Column]], *,
            exclusive: bool = False, reverse: bool = False) -> DataFrame:
    """Add one running-aggregate column per entry of ``aggs``.

    ``aggs`` maps an output name to ``(kind, expression)`` with kind
    ``sum``, ``min`` or ``max``. The frame runs from the key's first row
    to the current row (``reverse``: from the current row to the key's
    last row); ``exclusive`` leaves the current row out. Keys must be
    non-null. Sums over an empty frame are 0, minima and maxima null.
    """
    keys = list(keys)
    order_cols = _cols(order)
    base = df.withColumn(_BUCKET, bucket)
    if reverse:
        lo, hi = (1 if exclusive else Window.currentRow), Window.unboundedFollowing
        carry_frame = (1, Window.unboundedFollowing)
    else:
        lo, hi = Window.unboundedPreceding, (-1 if exclusive else Window.currentRow)
        carry_frame = (Window.unboundedPreceding, -1)

    w_local = Window.partitionBy(*keys, _BUCKET).orderBy(*order_cols).rowsBetween(lo, hi)
    local = base.select("*", *[
        _AGG[kind](expr).over(w_local).alias(f"_l_{name}")
        for name, (kind, expr) in aggs.items()])

    totals = base.groupBy(*keys, _BUCKET).agg(*[
        _AGG[kind](expr).alias(f"_t_{name}") for name, (kind, expr) in aggs.items()])
    w_carry = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(*carry_frame)
    carry = totals.select(*keys, _BUCKET, *[
        _AGG[kind](F.col(f"_t_{name}")).over(w_carry).alias(f"_c_{name}")
        for name, (kind, _) in aggs.items()])
    carry = carry.filter(reduce(operator.or_, [F.col(f"_c_{n}").isNotNull() for n in aggs]))

    joined = local.join(carry, on=[*keys, _BUCKET], how="left")
    out = []
    for name, (kind, _) in aggs.items():
        l_col, c_col = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if kind == "sum":
            val = F.coalesce(l_col, F.lit(0)) + F.coalesce(c_col, F.lit(0))
        elif kind == "min":
            val = F.least(l_col, c_col)
        else:
            val = F.greatest(l_col, c_col)
        out.append(val.alias(name))
    return joined.select(*df.columns, *out)


def nearby_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                payload: Mapping[str, Column], names: Sequence[str], *,
                following: bool = False) -> DataFrame:
    """Attach one struct of ``payload`` for each of the nearest rows before
    (or after) a row of the same key; null where there is no such row.

    ``names`` gives the columns, nearest row first. Rows are looked up
    within their chunk. Only the rows next to a chunk's edge can have
    neighbours elsewhere, and those are at an edge too, so the edges alone
    are looked up again across the whole key. Both parts read the same
    shuffled rows. ``order`` must be a total order within a key.
    """
    count, step = len(names), F.lead if following else F.lag
    packed = F.struct(*[expr.alias(name) for name, expr in payload.items()])
    in_chunk = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    in_key = Window.partitionBy(*keys).orderBy(*order)

    def looked_up(rows: DataFrame, window: WindowSpec, *more: Column) -> DataFrame:
        return rows.select("*", *[step("_packed", n).over(window).alias(name)
                                  for n, name in enumerate(names, 1)], *more)

    local = looked_up(df.withColumn(_BUCKET, bucket).withColumn("_packed", packed), in_chunk,
                      F.lag(F.lit(1), count).over(in_chunk).isNull().alias("_first"),
                      F.lead(F.lit(1), count).over(in_chunk).isNull().alias("_last"))
    open_end = F.col("_last" if following else "_first")
    edges = local.filter("_first OR _last").drop(*names)
    columns = [*df.columns, *names]
    return local.filter(~open_end).select(*columns).unionByName(
        looked_up(edges, in_key).filter(open_end).select(*columns))


def neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              bucket: Column, payload: Mapping[str, Column], *,
              following: bool = False, prefix: str = "prev_") -> DataFrame:
    """Attach fields of the previous (or next) row of the same key.

    ``payload`` names the fields to carry; they appear as ``prefix + name``
    (null for the first / last row).
    """
    found = nearby_rows(df, keys, order, bucket, payload, ["_nb"], following=following)
    return found.select(*df.columns, *[
        F.col("_nb")[name].alias(prefix + name) for name in payload])


def row_number(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
               name: str = "rn") -> DataFrame:
    """1-based position of each row within its key along ``order``."""
    return running(df, keys, order, bucket, {name: ("sum", F.lit(1))})
