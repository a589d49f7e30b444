"""Running results over a stream: each row's result depends on all earlier
rows of its key.

A micro-batch is computed like a table, by the chunked scans of
``eventide.operators``, so a hot key is divided among tasks. From earlier
batches it only needs a short row for each key, which an upsert table
carries. Results and carried rows of a batch overwrite their own folders, so
a batch that runs again after a restart changes nothing.

Rows are taken micro-batch by micro-batch, and by ``seq`` within one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from eventide.functions.time import event_time
from eventide.operators.rolling import count_changes, groups_of
from eventide.operators.scan import neighbour, row_number, seq_bucket
from eventide.plans.words import tokens
from eventide.sinks.upsert import UpsertTable
from eventide.sources.replay import without_marker
from eventide.sources.tables import read_table
from eventide.streaming.runner import StreamWorkspace, run_replayed

# Takes a micro-batch and the carried rows; gives its results and the new carried rows.
Step = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]
_NEW, _ORDER = "_new", ["_new", "seq"]


def carried_job(rows: DataFrame, folder: str, keys: list[str], carried: str, step: Step, by: Sequence[str] = ()
                ) -> DataStreamWriter:
    """Append the results of ``step`` below ``folder``, where ``results`` reads them.

    ``carried`` is the schema of what is kept for each of ``keys``. Results
    have a folder for each value of ``by``.
    """
    table = UpsertTable(f"{folder}/carried", keys, T.StructType.fromDDL(carried))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        found, kept = step(batch, table.current(batch.sparkSession, before_batch=batch_id))
        found.write.mode("overwrite").partitionBy(*by).parquet(f"{folder}/results/batch={batch_id}")
        table.write_batch(kept, batch_id)
        batch.unpersist()

    return rows.writeStream.foreachBatch(write)


def results(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/results").drop("batch")


def in_event_order(rows: DataFrame, keys: Sequence[str], every: str = "1 minute") -> DataFrame:
    """Hold rows back until the watermark on ``event_ts`` has passed their minute.

    No micro-batch then has a row that belongs before one of an earlier
    micro-batch. State holds one list for each key and minute.
    """
    others = [c for c in rows.columns if c not in keys and c != "event_ts"]
    held = rows.groupBy(F.window("event_ts", every), *keys).agg(F.collect_list(F.struct(*others)).alias("_rows"))
    return held.select(*keys, F.inline("_rows"))


def numbered(rows: DataFrame, keys: list[str], order: list[str], bucket: Column, before: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``n``, the position of each row among all of its key so far, and the new totals.

    ``before`` has the totals ``n`` of earlier batches; ``bucket`` cuts a key
    into chunks along ``order``.
    """
    earlier = F.coalesce("_before", F.lit(0))
    before = before.withColumnRenamed("n", "_before")
    places = row_number(rows, keys, order, bucket, "_n").join(before, keys, "left")
    totals = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).join(before, keys, "left")
    return (places.select(*rows.columns, (F.col("_n") + earlier).alias("n")),
            totals.select(*keys, (F.col("_n") + earlier).alias("n")))


def running_words_job(lines: DataFrame, folder: str, skip_empty: bool = False) -> DataStreamWriter:
    """For every word of a stream of lines, how often it has occurred so far."""
    words = tokens(without_marker(lines))
    if skip_empty:
        words = words.filter("word != ''")

    def count(batch: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
        places, totals = numbered(batch, ["word"], ["seq", "pos"], seq_bucket(), before)
        return places.select("seq", "pos", "word", F.col("n").alias("cnt")), totals

    return carried_job(words, folder, ["word"], "word STRING, n LONG", count)


def word_count_running(spark: SparkSession, data_dir: str, skip_empty: bool = False) -> DataFrame:
    """Running word counts of the lines, read as a stream in order of arrival."""
    ws = StreamWorkspace(spark, "running-words")
    out = ws.output("words")
    run_replayed(spark, read_table(spark, data_dir, "word_lines"), ws, lambda lines: running_words_job(lines, out, skip_empty))
    return results(spark, out)


def word_count_running_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts with empty words left out; positions stay as they are."""
    return word_count_running(spark, data_dir, skip_empty=True)


def count_changelog_job(readings: DataFrame, folder: str) -> DataStreamWriter:
    """Retract-style changes of the running count of readings per sensor."""
    def change(batch: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
        places, totals = numbered(batch, ["id"], ["seq"], seq_bucket(), before)
        return places.select("id", "seq", F.inline(count_changes(F.col("n")))), totals

    return carried_job(without_marker(readings).select("id", "seq"), folder, ["id"], "id STRING, n LONG", change)


def sensor_retract_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the running counts, from the readings in arrival order."""
    ws = StreamWorkspace(spark, "changelog-stream")
    out = ws.output("changes")
    table = read_table(spark, data_dir, "sensor_readings").select("id", "seq")
    run_replayed(spark, table, ws, lambda rows: count_changelog_job(rows, out))
    return results(spark, out)


def _known(readings: DataFrame) -> DataFrame:
    return without_marker(readings).filter("temperature IS NOT NULL")


def _after(batch: DataFrame, carried: DataFrame) -> DataFrame:
    """The carried rows, then those of the batch."""
    return carried.withColumn(_NEW, F.lit(0)).unionByName(batch.withColumn(_NEW, F.lit(1)))


def _chunk() -> Column:
    """Chunks for scans in the order of ``_after``; the few carried rows of a key are one."""
    return F.when(F.col(_NEW) == 0, -1).otherwise(seq_bucket())


def jump_alert_job(readings: DataFrame, folder: str, threshold: float = 10.0) -> DataStreamWriter:
    """Readings more than ``threshold`` away from the one before; each sensor's last reading is carried."""
    def jumps(batch: DataFrame, last: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = neighbour(_after(batch, last), ["id"], _ORDER, _chunk(), {"temperature": F.col("temperature")}, prefix="previous_")
        found = rows.filter((F.col(_NEW) == 1) & (F.abs(F.col("temperature") - F.col("previous_temperature")) > threshold))
        kept = batch.groupBy("id").agg(F.max("seq").alias("seq"), F.max_by("temperature", "seq").alias("temperature"))
        return found.select("id", "seq", "previous_temperature", "temperature"), kept

    return carried_job(_known(readings).select("id", "seq", "temperature"), folder, ["id"],
                       "id STRING, seq LONG, temperature DOUBLE", jumps)


def sensor_jump_alert_resumable(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Jump alerts from the readings in arrival order; the job stops and
    resumes after every slice."""
    ws = StreamWorkspace(spark, "jump-alert-stream")
    out = ws.output("alerts")
    run_replayed(spark, read_table(spark, data_dir, "sensor_readings"), ws, lambda rows: jump_alert_job(rows, out, threshold))
    return results(spark, out)


def count_window_job(readings: DataFrame, folder: str, size: int = 10) -> DataStreamWriter:
    """One row for every ``size`` known readings of a sensor, in order of arrival.

    A sensor's last group is carried with the number of groups before it.
    """
    reading = "STRUCT<seq: LONG, ts: LONG, temperature: DOUBLE>"

    def windows(batch: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
        full = F.size("last") == size
        done = before.select("id", (F.col("done") + full.cast("long")).alias("done"))
        carried = before.filter(~full).select("id", F.inline("last"))
        # Sensors without a new reading have nothing to add.
        carried = carried.join(batch.select("id").distinct(), "id", "left_semi")
        groups = groups_of(row_number(_after(batch, carried), ["id"], _ORDER, _chunk(), "_n"), ["id"], size, F.collect_list(F.struct("seq", "ts", "temperature")).alias("rows")) \
            .join(done, "id", "left").withColumn("window_no", F.col("window_no") + F.coalesce("done", F.lit(0)))
        last = groups.groupBy("id").agg(F.max("window_no").alias("no"), F.max_by("rows", "window_no").alias("last"))
        return (groups.filter(F.size("rows") == size).select("id", "window_no", "min_temperature", "last_ts"),
                last.select("id", (F.col("no") - 1).alias("done"), "last"))

    return carried_job(_known(readings).select("id", "seq", "ts", "temperature"), folder, ["id"],
                       f"id STRING, done LONG, last ARRAY<{reading}>", windows)


def sensor_count_window_stream(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Count windows per sensor, from the readings in arrival order."""
    ws = StreamWorkspace(spark, "count-window-stream")
    out = ws.output("windows")
    run_replayed(spark, read_table(spark, data_dir, "sensor_readings"), ws, lambda rows: count_window_job(rows, out, size))
    return results(spark, out).select("id", "window_no", "min_temperature", event_time("last_ts").alias("last_ts"))
