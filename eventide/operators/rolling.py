"""Keyed, order-dependent operators built from chunked scans: retract
changelogs, row-count frames, count windows and rising-value timers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import event_time
from eventide.operators.scan import nearby_rows, neighbour, row_number, running

DAY_SECONDS = 86_400


def count_changes(n: Column) -> Column:
    """What a running count that reaches ``n`` changes: ``n - 1`` is retracted, unless ``n`` is 1, and ``n`` added."""
    added = F.struct(F.lit("add").alias("op"), n.cast("bigint").alias("cnt"))
    retracted = F.struct(F.lit("retract").alias("op"), (n - 1).cast("bigint").alias("cnt"))
    return F.when(n == 1, F.array(added)).otherwise(F.array(retracted, added))


def retract_changelog(df: DataFrame, keys: Sequence[str], seq: str, bucket: Column) -> DataFrame:
    """Retract-style changelog of the running row count per key.

    The first row of a key emits ``('add', 1)``; each later row emits
    ``('retract', n - 1)`` then ``('add', n)``.
    """
    n = row_number(df, keys, [seq], bucket, "_n")
    return n.select(*keys, seq, F.inline(count_changes(F.col("_n"))))


def over_last_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                   value: str, rows: int = 2) -> DataFrame:
    """Count and mean of ``value`` over each row and up to ``rows`` rows
    before it (a ``ROWS BETWEEN rows PRECEDING AND CURRENT ROW`` frame).

    Nulls do not count toward the mean.
    """
    before = [f"_before_{n}" for n in range(1, rows + 1)]
    near = nearby_rows(df, keys, order, bucket, {"v": F.col(value)}, before)
    frame = F.filter(F.array(F.struct(F.col(value).alias("v")), *before), lambda row: row.isNotNull())
    known = F.filter(F.transform(frame, lambda row: row["v"]), lambda v: v.isNotNull())
    total = F.aggregate(known, F.lit(0.0), lambda acc, v: acc + v)
    return near.select(*df.columns, F.size(frame).cast("bigint").alias("cnt"),
                       F.when(F.size(known) > 0, total / F.size(known)).alias("avg_temperature"))


def groups_of(numbered: DataFrame, keys: Sequence[str], size: int, *more: Column) -> DataFrame:
    """Groups of ``size`` successive rows of a key, numbered from 1, by the rows' position ``_n``.

    Each has ``min_temperature``, ``last_ts`` (of its last row) and ``more``
    aggregates. A key's last group may be short.
    """
    window_no = (F.floor((F.col("_n") - 1) / F.lit(size)) + 1).cast("bigint").alias("window_no")
    return numbered.groupBy(*keys, window_no).agg(
        F.min("temperature").alias("min_temperature"), F.max_by("ts", "_n").alias("last_ts"), *more)


def count_windows(df: DataFrame, keys: Sequence[str], seq: str, bucket: Column, size: int
                  ) -> DataFrame:
    """One row per full group of ``size`` successive rows of a key in
    ``seq`` order: minimum temperature and the ts of the group's last row.
    An incomplete last group emits nothing."""
    groups = groups_of(row_number(df, keys, [seq], bucket, "_n"), keys, size, F.count(F.lit(1)).alias("_c"))
    return groups.filter(F.col("_c") == size).select(
        *keys, "window_no", "min_temperature", event_time("last_ts").alias("last_ts"))


def rising_alerts(df: DataFrame, keys: Sequence[str], interval_s: int, bucket: Column,
                  value: str = "temperature") -> DataFrame:
    """Timers armed by rises and cancelled by falls, in (ts, seq) order.

    A reading above its predecessor arms a timer at ``ts + interval_s``
    unless one is armed; a reading below it cancels; an equal one does
    nothing; the first reading never arms. Readings at or before a
    deadline are handled before it fires, so a fall at the deadline
    cancels. Fired timers clear, and a later rise can arm again.

    Falls cut a key's readings into runs. Inside a run only the chain of
    arming rises matters, each the first after the previous deadline; every
    timer of it but the last has fired, and the last fires only if the run's
    closing fall comes after it.

    A run may be as long as the table, so its chain is followed day by day.
    What a day does depends only on how far the last deadline reaches into
    it, which has ``interval_s + 1`` cases. Each day is folded for every
    case, the short list of a run's days gives the case that holds, and the
    day's own chain follows from it.
    """
    prev = neighbour(df, keys, ["ts", "seq"], bucket, {"v": F.col(value)}, prefix="_prev_")
    marked = prev.select(*keys, "ts", "seq",
                         (F.col(value) > F.col("_prev_v")).alias("_rise"),
                         F.when(F.col(value) < F.col("_prev_v"), 1).otherwise(0).alias("_fall"))
    runs = running(marked, keys, ["ts", "seq"], bucket, {"_run": ("sum", F.col("_fall"))})
    closes = runs.filter(F.col("_fall") == 1).select(
        *keys, (F.col("_run") - 1).alias("_run"), F.col("ts").alias("_close_ts"))
    # At most one rise a second can arm, so a day's list is bounded.
    days = (runs.filter(F.col("_rise")).groupBy(*keys, "_run", "ts").agg(F.min("seq").alias("seq"))
            .groupBy(*keys, "_run", F.floor(F.col("ts") / DAY_SECONDS).alias("_day"))
            .agg(F.array_sort(F.collect_list(F.struct("ts", "seq"))).alias("_rises")))
    before_day = F.col("_day") * DAY_SECONDS - 1

    def later_deadline(deadline: Column, rise: Column) -> Column:
        return F.when(rise["ts"] > deadline, rise["ts"] + interval_s).otherwise(deadline)

    cases = F.transform(F.sequence(F.lit(0), F.lit(interval_s)),
                        lambda case: F.aggregate("_rises", before_day + case, later_deadline))
    none = F.array().cast("array<struct<_day:bigint,deadline:bigint>>")
    start = F.struct(F.lit(-(1 << 62)).alias("deadline"), none.alias("days"))

    def next_day(acc: Column, day: Column) -> Column:
        entry = F.greatest(acc["deadline"], day["before"])
        return F.struct(F.get(day["cases"], (entry - day["before"]).cast("int")).alias("deadline"),
                        F.array_append(acc["days"], F.struct(day["_day"].alias("_day"), entry.alias("deadline")))
                        .alias("days"))

    entries = (days.select(*keys, "_run", F.struct("_day", before_day.alias("before"), cases.alias("cases")).alias("_of"))
               .groupBy(*keys, "_run").agg(F.array_sort(F.collect_list("_of")).alias("_days"))
               .select(*keys, "_run", F.inline(F.aggregate("_days", start, next_day)["days"])))

    none = F.array().cast("array<struct<ts:bigint,seq:bigint>>")

    def arm(acc: Column, rise: Column) -> Column:
        return F.when(rise["ts"] > acc["deadline"],
                      F.struct((rise["ts"] + interval_s).alias("deadline"),
                               F.array_append(acc["armed"], rise).alias("armed"))).otherwise(acc)

    chains = days.join(entries, [*keys, "_run", "_day"]).select(
        *keys, "_run", F.explode(F.aggregate("_rises", F.struct("deadline", none.alias("armed")), arm)["armed"])
        .alias("_x"))
    armed = chains.join(closes, [*keys, "_run"], "left")
    fired = armed.filter(F.col("_close_ts").isNull()
                         | (F.col("_x.ts") + F.lit(interval_s) < F.col("_close_ts")))
    return fired.select(*keys, F.col("_x.seq").alias("armed_seq"),
                        event_time(F.col("_x.ts")).alias("armed_ts"),
                        event_time(F.col("_x.ts") + F.lit(interval_s)).alias("alert_ts"))
