"""Streaming keyed alerts, patterns and statuses built on stateful processors.

Each ``..._job`` takes a stream of its table's rows and returns the writer to
start; the caller adds the checkpoint and the trigger. The other functions run
these jobs over a stored table in arrival order and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor

from eventide.functions.time import event_time, local_day
from eventide.operators.scan import ts_bucket
from eventide.plans.orders import payment_status
from eventide.sinks.upsert import UpsertTable
from eventide.sources.replay import rows_where, seconds_or_end, with_event_time
from eventide.sources.tables import read_table
from eventide.streaming.folds import carried_job, in_event_order, numbered, results
from eventide.streaming.processors import FailedLoginPairs, FailureRuns, LastRows, RisingTimer
from eventide.streaming.runner import StreamWorkspace, run_replayed

ORDER_STATUS = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("status", T.StringType()),
                             T.StructField("create_ts", T.LongType()), T.StructField("pay_ts", T.LongType())])


def _appended(rows: DataFrame, keys: list[str], processor: StatefulProcessor, schema: str, folder: str,
              by: str | None = None) -> DataStreamWriter:
    """Append a processor's output to ``folder``, a folder for each value of ``by`` if given."""
    found = rows.groupBy(*keys).transformWithStateInPandas(processor, schema, "append", "EventTime")
    writer = found.writeStream.format("parquet").option("path", folder)
    return writer.partitionBy(by) if by else writer


def _failures(logins: DataFrame, delay: str) -> DataFrame:
    fails = with_event_time(rows_where(logins, F.col("event_type") == "fail"), delay)
    return fails.select("user_id", "ts", "seq", "event_ts")


def login_fail_alert_job(logins: DataFrame, folder: str, within_s: int = 2, delay: str = "2 minutes"
                         ) -> DataStreamWriter:
    """Failed-login pair alerts; each user's failures are paired in
    (ts, seq) order once the watermark has passed them."""
    return _appended(_failures(logins, delay), ["user_id"], FailedLoginPairs(within_s),
                     "user_id LONG, first_ts LONG, second_ts LONG, first_seq LONG, second_seq LONG", folder)


def login_fail_alert_stream(spark: SparkSession, data_dir: str, within_s: int = 2,
                            delay: str = "2 minutes") -> DataFrame:
    """Failed-login pair alerts from the login table in arrival order."""
    ws = StreamWorkspace(spark, "login-fail-stream")
    table = read_table(spark, data_dir, "logins").select("user_id", "event_type", "ts", "seq")
    out = ws.output("alerts")
    run_replayed(spark, table, ws, lambda rows: login_fail_alert_job(rows, out, within_s, delay))
    return spark.read.parquet(out).select(
        "user_id", event_time("first_ts").alias("first_ts"), event_time("second_ts").alias("second_ts"),
        "first_seq", "second_seq")


def login_fail_pattern_job(logins: DataFrame, folder: str, within_s: int = 3, delay: str = "2 minutes"
                           ) -> DataStreamWriter:
    """Runs of two or three successive failures within ``within_s`` seconds."""
    return _appended(_failures(logins, delay), ["user_id"], FailureRuns(within_s),
                     "user_id LONG, first_seq LONG, length INT, first_ts_s LONG, last_ts_s LONG, seqs ARRAY<LONG>",
                     folder)


def login_fail_pattern_stream(spark: SparkSession, data_dir: str, within_s: int = 3,
                              delay: str = "2 minutes") -> DataFrame:
    """Runs of successive failures from the login table in arrival order."""
    ws = StreamWorkspace(spark, "login-pattern-stream")
    table = read_table(spark, data_dir, "logins").select("user_id", "event_type", "ts", "seq")
    out = ws.output("matches")
    run_replayed(spark, table, ws, lambda rows: login_fail_pattern_job(rows, out, within_s, delay))
    return spark.read.parquet(out).select(
        "user_id", "first_seq", "length", event_time("first_ts_s").alias("first_ts"),
        event_time("last_ts_s").alias("last_ts"), "seqs")


def order_pay_pattern_job(orders: DataFrame, folder: str, within_s: int = 900, delay: str = "2 hours",
                          block_s: int = 3600) -> DataStreamWriter:
    """Creates matched with their payment, and creates that timed out, each
    appended below ``folder`` to the output named by its ``status``.

    Creates are decided in blocks of ``block_s`` seconds, once the watermark
    is ``within_s`` past a block's end: by then every payment that can match
    one is there. Only payments of those last seconds stand in two blocks.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("order_id", "_start", F.inline("_events"))
        later = Window.partitionBy("order_id", "_start").orderBy("ts", "seq").rowsBetween(1, Window.unboundedFollowing)
        pay = F.first(F.when(F.col("event_type") == "pay", F.struct("ts", "seq", "tx_id")), ignorenulls=True).over(later)
        creates = rows.withColumn("_pay", pay).filter((F.col("event_type") == "create") & (F.col("ts") < F.col("_start") + block_s))
        in_time = F.col("_pay.ts") - F.col("ts") < within_s
        found = creates.withColumn("_pay", F.when(in_time, F.col("_pay"))).select(
            "order_id", F.when(F.col("_pay").isNull(), "timeout").otherwise("matched").alias("status"),
            F.col("ts").alias("create_ts_s"), F.col("seq").alias("create_seq"),
            F.col("_pay.ts").alias("pay_ts_s"), F.col("_pay.seq").alias("pay_seq"), F.col("_pay.tx_id").alias("tx_id"))
        found.write.mode("overwrite").partitionBy("status").parquet(f"{folder}/batch={batch_id}")

    events = with_event_time(rows_where(orders, F.col("event_type").isin("create", "pay")), delay) \
        .withColumn("_block", F.window("event_ts", f"{block_s + within_s} seconds", f"{block_s} seconds"))
    in_block = F.col("ts") < F.unix_seconds("_block.start") + block_s
    held = events.filter(in_block | (F.col("event_type") == "pay")).groupBy("_block", "order_id") \
        .agg(F.collect_list(F.struct("ts", "seq", "event_type", "tx_id")).alias("_events"))
    return held.select("order_id", F.unix_seconds("_block.start").alias("_start"), "_events") \
        .writeStream.outputMode("append").foreachBatch(write)


def order_pay_pattern_stream(spark: SparkSession, data_dir: str, within_s: int = 900,
                             delay: str = "2 hours") -> DataFrame:
    """Matched and timed-out creates from the order table in arrival order."""
    ws = StreamWorkspace(spark, "order-pay-stream")
    table = read_table(spark, data_dir, "order_events").select("order_id", "event_type", "tx_id", "ts", "seq")
    out = ws.output("creates")
    run_replayed(spark, table, ws, lambda rows: order_pay_pattern_job(rows, out, within_s, delay))
    return spark.read.parquet(out).select(
        "order_id", "status", event_time("create_ts_s").alias("create_ts"), "create_seq",
        event_time("pay_ts_s").alias("pay_ts"), "pay_seq", "tx_id")


def click_cap_job(clicks: DataFrame, folder: str, cap: int = 100, delay: str = "2 hours",
                  zone: str = "UTC") -> DataStreamWriter:
    """Daily click cap: passed clicks and alerts, each appended below
    ``folder`` to the output named by its ``kind``.

    Clicks are numbered in order of time once the watermark has passed them.
    Only a count for each user, ad and day is carried on.
    """
    keys = ["user_id", "ad_id", "day"]

    def number(batch: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
        # Counts of days that are over aren't read again.
        first = batch.agg(F.min("day")).first()[0]
        places, totals = numbered(batch, keys, ["ts", "seq"], ts_bucket(), before.filter(F.col("day") >= F.lit(first)))
        kind = F.when(F.col("n") <= cap, "passed").otherwise("alert")
        found = places.filter(F.col("n") <= cap + 1).withColumn("click_no", F.col("n").cast("int")).withColumn("kind", kind)
        return found.drop("n"), totals

    rows = with_event_time(clicks.withColumn("day", local_day(F.col("ts"), zone)), delay)
    rows = rows.select(*keys, "province", "city", "ts", "seq", "event_ts")
    return carried_job(in_event_order(rows, keys), folder, keys, "user_id LONG, ad_id LONG, day DATE, n LONG", number, by=["kind"])


def _capped(spark: SparkSession, data_dir: str, kind: str, cap: int, delay: str, zone: str) -> DataFrame:
    ws = StreamWorkspace(spark, "click-cap-stream")
    out = ws.output("clicks")
    run_replayed(spark, read_table(spark, data_dir, "ad_clicks"), ws,
                 lambda rows: click_cap_job(rows, out, cap, delay, zone))
    return results(spark, out).filter(F.col("kind") == kind)


def click_blacklist_stream(spark: SparkSession, data_dir: str, cap: int = 100,
                           delay: str = "2 hours", zone: str = "UTC") -> DataFrame:
    """Alerts of the daily click cap from the click table in arrival order."""
    return _capped(spark, data_dir, "alert", cap, delay, zone).select(
        "user_id", "ad_id", "day", event_time("ts").alias("alert_ts"), F.col("seq").alias("alert_seq"))


def capped_clicks_stream(spark: SparkSession, data_dir: str, cap: int = 100,
                         delay: str = "2 hours", zone: str = "UTC") -> DataFrame:
    """Clicks that pass the daily cap, from the click table in arrival order."""
    return _capped(spark, data_dir, "passed", cap, delay, zone).select(
        "user_id", "ad_id", "province", "city", "ts", "seq", "day", "click_no")


def rising_alert_job(readings: DataFrame, folder: str, interval_s: int = 10, delay: str = "15 minutes"
                     ) -> DataStreamWriter:
    """Rising-temperature timers per sensor with event-time timers."""
    rows = with_event_time(rows_where(readings, F.col("temperature").isNotNull()), delay)
    return _appended(rows.select("id", "ts", "seq", "temperature", "event_ts"), ["id"], RisingTimer(interval_s),
                     "id STRING, armed_seq LONG, armed_ts_s LONG", folder)


def sensor_rising_alert_stream(spark: SparkSession, data_dir: str, interval_s: int = 10,
                               delay: str = "15 minutes") -> DataFrame:
    """Rising-temperature alerts from the readings in arrival order."""
    ws = StreamWorkspace(spark, "rising-alert-stream")
    out = ws.output("alerts")
    run_replayed(spark, read_table(spark, data_dir, "sensor_readings"), ws,
                 lambda rows: rising_alert_job(rows, out, interval_s, delay))
    return spark.read.parquet(out).select(
        "id", "armed_seq", event_time("armed_ts_s").alias("armed_ts"),
        event_time(F.col("armed_ts_s") + F.lit(interval_s)).alias("alert_ts"))


def over_rows_job(readings: DataFrame, folder: str, rows: int = 2, delay: str = "15 minutes"
                  ) -> DataStreamWriter:
    """Count and mean temperature over each reading and the ``rows`` before it."""
    events = with_event_time(readings, delay).select("id", "ts", "seq", "temperature", "event_ts")
    return _appended(events, ["id"], LastRows(rows),
                     "id STRING, seq LONG, ts_s LONG, cnt LONG, avg_temperature DOUBLE", folder)


def sensor_over_rows_stream(spark: SparkSession, data_dir: str, rows: int = 2,
                            delay: str = "15 minutes") -> DataFrame:
    """Frames of the last readings per sensor, from the readings in arrival order."""
    ws = StreamWorkspace(spark, "over-rows-stream")
    out = ws.output("frames")
    run_replayed(spark, read_table(spark, data_dir, "sensor_readings"), ws,
                 lambda readings: over_rows_job(readings, out, rows, delay))
    return spark.read.parquet(out).select("id", "seq", event_time("ts_s").alias("ts"), "cnt", "avg_temperature")


def order_timeout_job(orders: DataFrame, target: UpsertTable, timeout_s: int = 900, delay: str = "2 hours",
                      horizon_s: int = 86400) -> DataStreamWriter:
    """Keep each order's latest status current in ``target`` (schema ``ORDER_STATUS``).

    An order gets its status when its create and its payment are both known,
    or when the watermark, ``delay`` before the latest event, reaches the
    order's deadline, ``timeout_s`` after its first event. Later events
    supersede that. Each order's earliest times are carried from one
    micro-batch to the next, and forgotten ``horizon_s`` after the deadline.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        progress = UpsertTable(f"{target.path}/_watermark", [], T.StructType.fromDDL("passed LONG"))
        before = progress.current(spark, batch_id).agg(F.coalesce(F.max("passed"), F.lit(-2**60))).first()[0]
        behind = F.timestamp_seconds(F.max(seconds_or_end(batch))) - F.expr(f"INTERVAL {delay}")
        passed = batch.agg(F.greatest(F.unix_seconds(behind), F.lit(before))).first()[0]
        progress.write_batch(spark.range(1).select(F.lit(passed).alias("passed")), batch_id)

        deadline = F.least("create_ts", "pay_ts") + timeout_s
        schema = T.StructType.fromDDL("order_id LONG, create_ts LONG, pay_ts LONG, decided BOOLEAN")
        carried = UpsertTable(f"{target.path}/_carried", ["order_id"], schema,
                              keep=~F.col("decided") | (deadline + horizon_s > before))
        known = carried.current(spark, batch_id).select(
            "*", F.col("create_ts").alias("_create"), F.col("pay_ts").alias("_pay"), F.col("decided").alias("_decided"))
        events = batch.select("order_id", *[F.when(F.col("event_type") == kind, F.col("ts")).alias(f"{kind}_ts")
                                            for kind in ("create", "pay")]).where("create_ts IS NOT NULL OR pay_ts IS NOT NULL")
        merged = events.unionByName(known.drop("decided"), allowMissingColumns=True).groupBy("order_id").agg(
            *[F.min(c).alias(c) for c in ("create_ts", "pay_ts", "_create", "_pay")], F.bool_or("_decided").alias("_decided"))
        decided = (F.col("create_ts") + F.col("pay_ts")).isNotNull() | (deadline <= passed)
        changed = merged.withColumn("decided", decided).where(
            "NOT (create_ts <=> _create AND pay_ts <=> _pay AND decided <=> _decided)").persist()
        carried.write_batch(changed, batch_id)
        target.write_batch(changed.where("decided").withColumn("status", payment_status("create_ts", "pay_ts", timeout_s)), batch_id)
        changed.unpersist()

    return orders.writeStream.foreachBatch(write)


def order_timeout_stream(spark: SparkSession, data_dir: str, timeout_s: int = 900,
                         delay: str = "2 hours", horizon_s: int = 86400) -> DataFrame:
    """Latest status per order, from the order table in arrival order."""
    ws = StreamWorkspace(spark, "order-timeout-stream")
    table = read_table(spark, data_dir, "order_events").select("order_id", "event_type", "ts", "seq")
    target = UpsertTable(ws.output("status"), ["order_id"], ORDER_STATUS)
    run_replayed(spark, table, ws, lambda rows: order_timeout_job(rows, target, timeout_s, delay, horizon_s))
    return target.current(spark).select("order_id", "status", event_time("create_ts").alias("create_ts"),
                                        event_time("pay_ts").alias("pay_ts"))
