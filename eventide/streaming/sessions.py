"""Sessions over a stream: runs of one key's events without a long pause.

Spark keeps the open sessions of a key as state and joins two of them when a
late event closes the gap between them. A session is appended once, when the
watermark has passed its end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventide.sources.replay import rows_where, with_event_time
from eventide.sources.tables import read_table
from eventide.streaming.runner import StreamWorkspace, run_replayed


def sessions_job(events: DataFrame, folder: str, keys: Sequence[str], gap_s: int, aggregates: Sequence[Column],
                 delay: str, distinct: str | None = None) -> DataStreamWriter:
    """Append closed sessions to ``folder``: ``keys``, ``first_ts``, ``last_ts`` and ``aggregates``.

    An event belongs to a session if it comes at most ``gap_s`` seconds after
    the one before it, by ``ts``. Events equal in ``distinct`` are copies and
    count once.
    """
    rows = with_event_time(events, delay)
    if distinct:
        # Copies share their event time, which lets Spark forget them in time.
        rows = rows.dropDuplicates([distinct, "event_ts"])
    # Spark also joins windows that only touch, so an event right at the end of the pause belongs to the session.
    session = F.session_window("event_ts", f"{gap_s} seconds")
    found = rows.groupBy(*keys, session).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), *aggregates)
    return found.drop("session_window").writeStream.outputMode("append").format("parquet").option("path", folder)


def user_visits_job(behavior: DataFrame, folder: str, gap_s: int = 1800, delay: str = "4 hours") -> DataStreamWriter:
    """Shop visits: a user's actions until a pause of more than ``gap_s`` seconds."""
    viewed = F.collect_set(F.when(F.col("behavior") == "pv", F.col("item_id")))
    return sessions_job(behavior, folder, ["user_id"], gap_s, [
        F.count(F.lit(1)).alias("events"), F.size(viewed).cast("long").alias("items"),
        F.count(F.when(F.col("behavior") == "buy", 1)).alias("purchases")], delay, distinct="seq")


def user_visits_stream(spark: SparkSession, data_dir: str, gap_s: int = 1800, delay: str = "4 hours") -> DataFrame:
    """Shop visits from the behaviour table in arrival order."""
    ws = StreamWorkspace(spark, "user-visits")
    out = ws.output("visits")
    table = read_table(spark, data_dir, "user_behavior").drop("category_id")
    run_replayed(spark, table, ws, lambda rows: user_visits_job(rows, out, gap_s, delay))
    return spark.read.parquet(out).select(
        "user_id", F.timestamp_seconds("first_ts").alias("visit_start"), F.timestamp_seconds("last_ts").alias("visit_end"),
        "events", "items", "purchases")


def sensor_sessions_job(readings: DataFrame, folder: str, gap_s: int = 10, delay: str = "15 minutes") -> DataStreamWriter:
    """Activity sessions of sensors, from their known readings."""
    known = rows_where(readings, F.col("temperature").isNotNull())
    return sessions_job(known, folder, ["id"], gap_s, [F.count(F.lit(1)).alias("cnt"), F.min("temperature").alias("min_temperature")], delay)


# Independent SQL statement of the visits (DuckDB dialect).
USER_VISITS_SQL = """
WITH e AS (SELECT DISTINCT user_id, item_id, behavior, ts, seq FROM user_behavior),
     g AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) > 1800 AS opens FROM e),
     s AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit FROM g)
SELECT user_id, to_timestamp(min(ts))::TIMESTAMP AS visit_start, to_timestamp(max(ts))::TIMESTAMP AS visit_end,
       count(*) AS events, count(DISTINCT item_id) FILTER (behavior = 'pv') AS items, count(*) FILTER (behavior = 'buy') AS purchases
FROM s GROUP BY user_id, visit
"""
