"""Streaming sensor windows: arrival-time windows, and event-time window
minima with allowed lateness plus a side output of too-late rows.

Each ``..._job`` takes a stream of readings and returns the writer to start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from eventide.operators.lateness import classify_lateness, source_of
from eventide.sinks.upsert import UpsertTable
from eventide.sources.replay import without_marker
from eventide.sources.tables import read_table
from eventide.streaming.runner import StreamWorkspace, run_replayed

MINIMA = T.StructType([T.StructField("id", T.StringType()),
                       T.StructField("window_end", T.TimestampType()),
                       T.StructField("min_temperature", T.DoubleType())])


def _keep_minima(rows: DataFrame, time: str, size_s: int, target: UpsertTable) -> DataStreamWriter:
    mins = rows.groupBy("id", F.window(time, f"{size_s} seconds").alias("w")) \
        .agg(F.min("temperature").alias("min_temperature")) \
        .select("id", F.col("w.end").alias("window_end"), "min_temperature")
    return mins.writeStream.outputMode("update").foreachBatch(target.write_batch)


def arrival_minima_job(readings: DataFrame, target: UpsertTable, size_s: int = 15) -> DataStreamWriter:
    """Minimum temperature per sensor in windows of arrival (wall-clock)
    time: each row is stamped when its micro-batch runs, so the result
    depends on when data arrives, not on its event time. Arrival times only
    grow, so a watermark without delay frees every window that has passed."""
    rows = without_marker(readings).filter(F.col("temperature").isNotNull()) \
        .withColumn("arrival", F.current_timestamp()).withWatermark("arrival", "0 seconds")
    return _keep_minima(rows, "arrival", size_s, target)


def sensor_processing_time_window(spark: SparkSession, data_dir: str, size_s: int = 15
                                  ) -> DataFrame:
    """Minima per sensor and arrival-time window, from the readings in arrival order."""
    ws = StreamWorkspace(spark, "processing-time-window")
    target = UpsertTable(ws.output("minima"), ["id", "window_end"], MINIMA)
    run_replayed(spark, read_table(spark, data_dir, "sensor_readings"), ws,
                 lambda rows: arrival_minima_job(rows, target, size_s))
    return target.current(spark)


def late_data_job(readings: DataFrame, target: UpsertTable, folder: str, size_s: int = 15, delay_s: int = 3,
                  lateness_s: int = 60) -> DataStreamWriter:
    """Window minima that accept late readings for ``lateness_s``, and the readings that come later still.

    Each micro-batch is classified once. Readings that are in time update the
    minima in ``target`` (schema ``MINIMA``); the others are appended to
    ``folder/too_late``. Every known reading thus goes to one of the two. The
    largest event time seen of each source partition is carried on.
    """
    clock = UpsertTable(f"{folder}/clock", ["source"], T.StructType.fromDDL("source LONG, seen LONG"))

    def split(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        before = clock.current(spark, before_batch=batch_id)
        rows = classify_lateness(batch, delay_s, size_s, lateness_s, before=before).persist()
        rows.filter("class = 'too_late'").select("seq", "id", "temperature", "ts") \
            .write.mode("overwrite").parquet(f"{folder}/too_late/batch={batch_id}")
        fresh = rows.filter("class != 'too_late'").groupBy("id", "window_end").agg(F.min("temperature").alias("_new"))
        # Windows that are over aren't read again.
        first = rows.agg(F.min("window_end")).first()[0]
        held = target.current(spark, before_batch=batch_id).filter(F.col("window_end") >= F.lit(first))
        target.write_batch(fresh.join(held, ["id", "window_end"], "left").select(
            "id", "window_end", F.least("min_temperature", "_new").alias("min_temperature")), batch_id)
        latest = batch.groupBy(source_of().alias("source")).agg(F.max("ts").alias("_new")).join(before, "source", "left")
        clock.write_batch(latest.select("source", F.greatest("seen", "_new").alias("seen")), batch_id)
        rows.unpersist()
        batch.unpersist()

    known = without_marker(readings).filter(F.col("temperature").isNotNull())
    return known.select("id", "ts", "temperature", "seq").writeStream.foreachBatch(split)


def sensor_late_data_stream(spark: SparkSession, data_dir: str, size_s: int = 15, delay_s: int = 3, lateness_s: int = 60,
                            folder: str | None = None) -> DataFrame:
    """Window minima with allowed lateness from the readings in arrival
    order. Those that come too late are below ``folder``, or a new one."""
    ws = StreamWorkspace(spark, "late-data-stream")
    out = folder or ws.output("late")
    target = UpsertTable(ws.output("minima"), ["id", "window_end"], MINIMA)
    run_replayed(spark, read_table(spark, data_dir, "sensor_readings"), ws,
                 lambda rows: late_data_job(rows, target, out, size_s, delay_s, lateness_s))
    return target.current(spark)
