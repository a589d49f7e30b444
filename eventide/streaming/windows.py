"""Streaming windowed analyses: closed windows appended once, or window
aggregates kept current in an upsert table.

Each ``..._job`` takes a stream of its table's rows (a topic, a growing
folder, a replay) and returns the writer to start; the caller adds the
checkpoint and the trigger. The ``..._stream`` functions run these jobs over
a stored table in arrival order and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from eventide.operators.windows import each_window, may_lead, per_window_rank, window_stretches
from eventide.sinks.upsert import UpsertTable
from eventide.sources.parsing import quarantined, tag_access_log
from eventide.sources.replay import rows_where, with_event_time, without_marker
from eventide.sources.tables import read_table
from eventide.streaming.runner import StreamWorkspace, run_replayed

HOUR = 3600

PAGE_VIEWS = T.StructType([T.StructField("window_end", T.TimestampType()), T.StructField("pv", T.LongType())])
VISITORS = T.StructType([T.StructField("window_end", T.TimestampType()), T.StructField("uv", T.LongType())])


def pane_counts(events: DataFrame, size_s: int, slide_s: int, keys: Sequence[str],
                block_s: int | None = None) -> DataFrame:
    """Row counts per key and slide-long pane, grouped in blocks of sliding windows.

    A sliding window of ten minutes every five seconds would put each row
    into 120 windows of state. Here a block covers all windows that end
    within ``block_s`` seconds (by default the window's size), and state holds
    one count per key and pane in each of the two blocks that need it. A
    block is emitted once the watermark passes its end, so results come up to
    ``block_s`` after their window closed; a shorter block brings them earlier
    and keeps more copies. ``stretches_from_panes`` builds the windows.
    """
    block_s = block_s or size_s
    if size_s % slide_s or block_s % slide_s:
        raise ValueError("the window's size and its block must be multiples of the slide")
    block = F.window("event_ts", f"{size_s + block_s} seconds", f"{block_s} seconds")
    pane = F.floor(F.unix_seconds("event_ts") / F.lit(slide_s)) * F.lit(slide_s)
    return events.groupBy(block.alias("_block"), pane.alias("_pane"), *keys).agg(F.count(F.lit(1)).alias("_n")) \
        .select(F.unix_seconds("_block.start").alias("_start"), "_pane", *keys, "_n")


def stretches_from_panes(panes: DataFrame, size_s: int, slide_s: int, keys: Sequence[str],
                         block_s: int | None = None) -> DataFrame:
    """Stretches of sliding windows with the same count, of the blocks in one micro-batch of ``pane_counts``."""
    pane, start = F.col("_pane"), F.col("_block")
    first = F.greatest(pane, start + F.lit(size_s)) + F.lit(slide_s)
    last = F.least(pane, start + F.lit(block_s or size_s)) + F.lit(size_s)
    panes = panes.withColumnRenamed("_start", "_block").filter(first <= last)
    return window_stretches(panes, keys, F.floor(first / slide_s), F.floor(last / slide_s))


def _top_windows_job(events: DataFrame, folder: str, key: str, value: str, n: int, size_s: int, slide_s: int,
                     block_s: int | None) -> DataStreamWriter:
    """Append the ``n`` largest keys of every closed window to ``folder``.

    All panes of a block arrive in the micro-batch in which the watermark
    passes its end, so ranking a batch's windows is exact. Each batch
    overwrites its own folder, so a replayed batch writes the same rows again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        leading = may_lead(stretches_from_panes(batch, size_s, slide_s, [key], block_s), n)
        ranked = per_window_rank(each_window(leading, [key], slide_s, value), ["window_end"],
                                 [F.col(value).desc(), F.col(key).asc()], n)
        ranked.select("window_end", F.col("rank").cast("int"), key, value) \
            .write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
        batch.unpersist()

    return pane_counts(events, size_s, slide_s, [key], block_s).writeStream.outputMode("append").foreachBatch(write)


def hot_items_job(behavior: DataFrame, folder: str, n: int = 3, size_s: int = HOUR, slide_s: int = 300,
                  delay: str = "4 hours", block_s: int | None = None) -> DataStreamWriter:
    """Top viewed items per sliding window from a stream of user behaviour."""
    views = with_event_time(rows_where(behavior, F.col("behavior") == "pv"), delay)
    return _top_windows_job(views, folder, "item_id", "clicks", n, size_s, slide_s, block_s)


def hot_items_stream(spark: SparkSession, data_dir: str, n: int = 3, size_s: int = HOUR,
                     slide_s: int = 300, delay: str = "4 hours") -> DataFrame:
    """Top items per sliding window, each window appended once after it closes."""
    ws = StreamWorkspace(spark, "hot-items-stream")
    table = read_table(spark, data_dir, "user_behavior").select("item_id", "behavior", "ts", "seq")
    out = ws.output("top")
    run_replayed(spark, table, ws, lambda rows: hot_items_job(rows, out, n, size_s, slide_s, delay))
    return spark.read.parquet(out).select("window_end", "rank", "item_id", "clicks")


def ad_click_counts_job(clicks: DataFrame, folder: str, size_s: int = 600, slide_s: int = 5,
                        delay: str = "2 hours", block_s: int | None = None) -> DataStreamWriter:
    """Sliding click counts per user and ad from a stream of clicks."""
    keys = ["user_id", "ad_id"]

    def write(batch: DataFrame, batch_id: int) -> None:
        each_window(stretches_from_panes(batch, size_s, slide_s, keys, block_s), keys, slide_s, "clicks") \
            .write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    panes = pane_counts(with_event_time(clicks, delay), size_s, slide_s, keys, block_s)
    return panes.writeStream.outputMode("append").foreachBatch(write)


def ad_click_counts_stream(spark: SparkSession, data_dir: str, size_s: int = 600,
                           slide_s: int = 5, delay: str = "2 hours") -> DataFrame:
    """Sliding click counts per user and ad, appended after windows close."""
    ws = StreamWorkspace(spark, "ad-click-counts-stream")
    table = read_table(spark, data_dir, "ad_clicks").select("user_id", "ad_id", "ts", "seq")
    out = ws.output("counts")
    run_replayed(spark, table, ws, lambda rows: ad_click_counts_job(rows, out, size_s, slide_s, delay))
    return spark.read.parquet(out).select("window_end", "user_id", "ad_id", "clicks")


def hot_pages_job(log: DataFrame, folder: str, n: int = 3, size_s: int = 600, slide_s: int = 5,
                  delay: str = "15 minutes", block_s: int | None = None) -> DataStreamWriter:
    """Top URLs per sliding window from a stream of raw access-log lines."""
    good = rows_where(tag_access_log(log), F.col("reason").isNull())
    views = with_event_time(good, delay, F.col("ts"))
    return _top_windows_job(views, folder, "url", "views", n, size_s, slide_s, block_s)


def access_log_quarantine_job(log: DataFrame, folder: str) -> DataStreamWriter:
    """Append the lines of a raw access log that do not parse, with a reason."""
    return quarantined(tag_access_log(without_marker(log))).writeStream.format("parquet").option("path", folder)


def hot_pages_stream(spark: SparkSession, data_dir: str, n: int = 3, size_s: int = 600,
                     slide_s: int = 5, delay: str = "15 minutes") -> DataFrame:
    """Top URLs per sliding window from the raw log as a stream.

    Two jobs share the log: one appends unparsable lines to a quarantine,
    the other appends each closed window's top URLs.
    """
    ws = StreamWorkspace(spark, "hot-pages-stream")
    out, bad = ws.output("top"), ws.output("quarantine")
    run_replayed(spark, read_table(spark, data_dir, "access_log"), ws,
                 lambda log: hot_pages_job(log, out, n, size_s, slide_s, delay),
                 lambda log: access_log_quarantine_job(log, bad))
    return spark.read.parquet(out).select("window_end", "rank", "url", "views")


def page_views_job(behavior: DataFrame, target: UpsertTable, size_s: int = HOUR,
                   delay: str = "4 hours") -> DataStreamWriter:
    """Keep page views per window current in ``target`` (schema ``PAGE_VIEWS``)."""
    views = with_event_time(rows_where(behavior, F.col("behavior") == "pv"), delay)
    counts = views.groupBy(F.window("event_ts", f"{size_s} seconds").alias("w")) \
        .agg(F.count(F.lit(1)).alias("pv")).select(F.col("w.end").alias("window_end"), "pv")
    return counts.writeStream.outputMode("update").foreachBatch(target.write_batch)


def page_views_stream_upsert(spark: SparkSession, data_dir: str, size_s: int = HOUR,
                             delay: str = "4 hours") -> DataFrame:
    """Hourly page views kept as one document per window in an upsert
    table; every micro-batch replaces the windows it changed."""
    ws = StreamWorkspace(spark, "page-views-upsert")
    table = read_table(spark, data_dir, "user_behavior").select("behavior", "ts", "seq")
    target = UpsertTable(ws.output("docs"), ["window_end"], PAGE_VIEWS)
    run_replayed(spark, table, ws, lambda rows: page_views_job(rows, target, size_s, delay))
    return target.current(spark)


def unique_visitors_job(behavior: DataFrame, target: UpsertTable, size_s: int = HOUR,
                        delay: str = "4 hours") -> DataStreamWriter:
    """Keep exact distinct visitors per window current in ``target`` (schema ``VISITORS``).

    A user's first page view in a window passes a streaming de-duplication
    on the window and the user, which is remembered until the window closes.
    Each micro-batch counts the new users per window and adds them to the
    window's previous value as of the batches before it, so a replayed
    batch recomputes the same rows.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("window_end").agg(F.count(F.lit(1)).alias("_new"))
        before = target.current(batch.sparkSession, before_batch=batch_id)
        rows = new.join(before, "window_end", "left").select(
            "window_end", (F.coalesce(F.col("uv"), F.lit(0)) + F.col("_new")).alias("uv"))
        target.write_batch(rows, batch_id)

    views = with_event_time(rows_where(behavior, F.col("behavior") == "pv"), delay)
    firsts = views.withColumn("w", F.window("event_ts", f"{size_s} seconds")) \
        .dropDuplicates(["w", "user_id"]).select(F.col("w.end").alias("window_end"), "user_id")
    return firsts.writeStream.outputMode("append").foreachBatch(add)


def unique_visitors_stream(spark: SparkSession, data_dir: str, size_s: int = HOUR,
                           delay: str = "4 hours") -> DataFrame:
    """Exact hourly distinct visitors kept current in an upsert table."""
    ws = StreamWorkspace(spark, "unique-visitors-upsert")
    table = read_table(spark, data_dir, "user_behavior").select("user_id", "behavior", "ts", "seq")
    target = UpsertTable(ws.output("uv"), ["window_end"], VISITORS)
    run_replayed(spark, table, ws, lambda rows: unique_visitors_job(rows, target, size_s, delay))
    return target.current(spark)
