"""Event-time windows: tumbling, sliding (pane-based), session and count.

Event time is epoch seconds (BIGINT) or a timestamp column. Windows are
half-open ``[start, end)``, aligned to the epoch, labelled by their end, and
only windows with rows exist.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import to_epoch_seconds


def window_end_of(ts: Column, size_s: int) -> Column:
    """End (exclusive) of the tumbling window holding ``ts`` (epoch s)."""
    return (F.floor(ts / F.lit(size_s)) + 1) * F.lit(size_s)


def tumbling(df: DataFrame, ts: str, size_s: int, keys: Sequence[str],
             aggs: Sequence[Column], end_name: str = "window_end") -> DataFrame:
    """Aggregate per key and tumbling window.

    ``ts`` may be epoch seconds or a timestamp. The window end is computed
    arithmetically so the aggregate is a single hash aggregate with a
    partial (map-side) step.
    """
    sec = to_epoch_seconds(F.col(ts), df.schema[ts].dataType)
    end = F.timestamp_seconds(window_end_of(sec, size_s)).alias(end_name)
    return df.groupBy(end, *keys).agg(*aggs)


def _levels(changes: DataFrame, within: Sequence[str], count: str) -> DataFrame:
    """Stretches of windows in which a number that ``_change`` raises and lowers stays the same, if above 0.

    ``changes`` take effect at window ``_at``; a stretch goes from ``_first`` to ``_last``.
    """
    w = Window.partitionBy(*within).orderBy("_at")
    so_far = F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return changes.select(*within, F.col("_at").alias("_first"), (F.lead("_at").over(w) - 1).alias("_last"),
                          so_far.alias(count)).filter((F.col(count) > 0) & (F.col("_last") >= F.col("_first")))


def _up_and_down(first: Column, last: Column, by: Column) -> Column:
    """Changes of a number that is higher by ``by`` in the windows from ``first`` to ``last``."""
    return F.inline(F.array(F.struct(first.alias("_at"), by.alias("_change")),
                            F.struct((last + 1).alias("_at"), (-by).alias("_change"))))


def window_stretches(panes: DataFrame, keys: Sequence[str], first: Column, last: Column) -> DataFrame:
    """Sliding counts of each key as stretches of windows with the same count.

    ``panes`` has counts ``_n`` that lie in all windows from ``first`` to
    ``last``, which belong to the block ``_block``. The result has ``_block``,
    ``keys``, ``_first``, ``_last`` and ``_n``. A row matters to many windows
    but changes their count only twice, so this sorts two rows for each pane,
    however many windows overlap.
    """
    # A pane is small but becomes many rows, so small partitions aren't merged, as they are without a number.
    tasks = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = panes.repartition(tasks, "_block", *keys)
    return _levels(placed.select("_block", *keys, _up_and_down(first, last, F.col("_n"))), ["_block", *keys], "_n")


def each_window(stretches: DataFrame, keys: Sequence[str], slide_s: int, count_name: str,
                end_name: str = "window_end") -> DataFrame:
    """One row for each window of the stretches, which number windows by their end in slides."""
    return stretches.select(F.explode(F.sequence("_first", "_last")).alias("_k"), *keys, F.col("_n").alias(count_name)) \
        .select(F.timestamp_seconds(F.col("_k") * F.lit(slide_s)).alias(end_name), *keys, count_name)


def may_lead(stretches: DataFrame, n: int) -> DataFrame:
    """The stretches that can hold one of the ``n`` largest counts of a window.

    For each window, the ``n``-th largest count is found from how many keys
    have each count. What lies below the least of them in its block can't be
    among the first ``n`` of any window and needs no ranking.
    """
    alike = stretches.select("_block", F.col("_n").alias("_level"), _up_and_down(F.col("_first"), F.col("_last"), F.lit(1))) \
        .groupBy("_block", "_level", "_at").agg(F.sum("_change").alias("_change"))
    per_window = _levels(alike, ["_block", "_level"], "_keys") \
        .select("_block", "_level", "_keys", F.explode(F.sequence("_first", "_last")).alias("_k"))
    downwards = Window.partitionBy("_block", "_k").orderBy(F.col("_level").desc())
    least = per_window.withColumn("_above", F.sum("_keys").over(downwards)) \
        .groupBy("_block", "_k").agg(F.max(F.when(F.col("_above") >= n, F.col("_level"))).alias("_nth")) \
        .groupBy("_block").agg(F.min(F.coalesce("_nth", F.lit(0))).alias("_least"))
    # One row for each block of time.
    return stretches.join(F.broadcast(least), "_block").filter("_n >= _least").drop("_least")


def _stretches_of_rows(df: DataFrame, ts: str, size_s: int, slide_s: int, keys: Sequence[str]) -> DataFrame:
    """``window_stretches`` of a table whose windows are a multiple of the slide.

    Rows are first counted per slide-long pane. Windows are cut into blocks
    as long as a window, so that a key that is always busy is divided among
    tasks; a pane matters to two blocks at most.
    """
    n = size_s // slide_s
    sec = to_epoch_seconds(F.col(ts), df.schema[ts].dataType)
    panes = (df.select(F.floor(sec / F.lit(slide_s)).alias("_pane"), *keys)
             .groupBy("_pane", *keys).agg(F.count(F.lit(1)).alias("_n")))
    first, last = F.col("_pane") + 1, F.col("_pane") + n
    blocks = panes.select(F.explode(F.sequence(F.floor(first / n), F.floor(last / n))).alias("_block"), "_pane", *keys, "_n")
    start = F.col("_block") * n
    return window_stretches(blocks, keys, F.greatest(first, start), F.least(last, start + n - 1))


def sliding_counts(df: DataFrame, ts: str, size_s: int, slide_s: int,
                   keys: Sequence[str], count_name: str,
                   end_name: str = "window_end") -> DataFrame:
    """Row counts per key and sliding window.

    When the size is a multiple of the slide, windows are written out from
    stretches with the same count, so nothing is shuffled or summed for each
    window. Otherwise Spark's ``window`` expansion is used.
    """
    if size_s % slide_s == 0:
        return each_window(_stretches_of_rows(df, ts, size_s, slide_s, keys), keys, slide_s, count_name, end_name)
    sec = to_epoch_seconds(F.col(ts), df.schema[ts].dataType)
    w = F.window(F.timestamp_seconds(sec), f"{size_s} seconds", f"{slide_s} seconds")
    return (df.groupBy(w.alias("_w"), *keys).agg(F.count(F.lit(1)).alias(count_name))
            .select(F.col("_w.end").alias(end_name), *keys, count_name))


def sliding_leaders(df: DataFrame, ts: str, size_s: int, slide_s: int, key: str, count_name: str, n: int) -> DataFrame:
    """The ``n`` keys with the most rows in each sliding window, with their ``rank``; ties go to the smaller key."""
    if size_s % slide_s == 0:
        leading = may_lead(_stretches_of_rows(df, ts, size_s, slide_s, [key]), n)
        counts = each_window(leading, [key], slide_s, count_name)
    else:
        counts = sliding_counts(df, ts, size_s, slide_s, [key], count_name)
    ranked = per_window_rank(counts, ["window_end"], [F.col(count_name).desc(), F.col(key).asc()], n)
    return ranked.select("window_end", F.col("rank").cast("int"), key, count_name)


def sessionize(df: DataFrame, keys: Sequence[str], ts: str, seq: str, gap_s: int,
               bucket_s: int | None = None) -> DataFrame:
    """Number the sessions of each key (gaps and islands).

    Rows are taken in ``(ts, seq)`` order; a row opens a new session when
    it is more than ``gap_s`` seconds after the previous row of its key.
    Adds ``session_no``, a running count of openings. Both steps are
    chunked scans, so a hot key is processed in bounded pieces.
    """
    from eventide.operators.scan import TS_CHUNK_SECONDS, neighbour, running

    bucket = F.floor(F.col(ts) / F.lit(bucket_s or TS_CHUNK_SECONDS))
    with_prev = neighbour(df, keys, [ts, seq], bucket, {"ts": F.col(ts)}, prefix="_prev_")
    opened = with_prev.withColumn(
        "_open", F.when(F.col("_prev_ts").isNull()
                        | (F.col(ts) - F.col("_prev_ts") > F.lit(gap_s)), 1).otherwise(0))
    numbered = running(opened, keys, [ts, seq], bucket, {"session_no": ("sum", F.col("_open"))})
    return numbered.drop("_prev_ts", "_open")


def per_window_rank(df: DataFrame, window_keys: Sequence[str], order: Sequence[Column],
                    n: int, rank_name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each window by ``order``.

    ``row_number() <= n`` is planned as a partial window-group limit before
    the shuffle, so each map task sends at most ``n`` rows per window.
    """
    w = Window.partitionBy(*window_keys).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
            .filter(F.col(rank_name) <= n))
