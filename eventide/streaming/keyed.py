"""Streaming keyed counts kept current in upsert targets, and the
payment-to-receipt stream-stream interval join.

Each ``..._job`` takes streams of its tables' rows and returns the writer to
start; the caller adds the checkpoint and the trigger. The other functions run
these jobs over stored tables in arrival order and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from eventide.functions.strings import split_dropping_trailing_empty
from eventide.sinks.upsert import UpsertTable
from eventide.sources.replay import ArrivalReplay, rows_where, with_event_time, without_marker
from eventide.sources.tables import read_table
from eventide.streaming.runner import StreamWorkspace, run_available, run_replayed

WORD_TOTALS = T.StructType([T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())])
COUNT_DOCUMENTS = T.StructType([T.StructField("doc_id", T.StringType()), T.StructField("id", T.StringType()),
                                T.StructField("count", T.LongType()), T.StructField("body", T.StringType())])


def word_count_job(lines: DataFrame, target: UpsertTable) -> DataStreamWriter:
    """Keep word totals of a stream of lines current in ``target`` (schema ``WORD_TOTALS``).

    The streaming aggregate runs in update mode, so each micro-batch hands
    over only the words it changed, with their new totals; the target
    replaces those rows. State lives in the checkpoint, so a restart
    neither loses nor double counts lines.
    """
    words = without_marker(lines).select(
        F.explode(split_dropping_trailing_empty(F.col("line"), " ")).alias("word"))
    counts = words.filter(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.writeStream.outputMode("update").foreachBatch(target.write_batch)


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word totals in an upsert target keyed by word."""
    ws = StreamWorkspace(spark, "word-count-stream")
    target = UpsertTable(ws.output("counts"), ["word"], WORD_TOTALS)
    run_replayed(spark, read_table(spark, data_dir, "word_lines"), ws, lambda lines: word_count_job(lines, target))
    return target.current(spark)


def sensor_count_job(readings: DataFrame, target: UpsertTable) -> DataStreamWriter:
    """Keep one document per sensor with its reading count in ``target``
    (schema ``COUNT_DOCUMENTS``): its id is the sensor id, its body
    ``{"id", "count"}`` JSON. Each micro-batch replaces those it changed."""
    counts = without_marker(readings).groupBy("id").agg(F.count(F.lit(1)).alias("count"))
    docs = counts.select(F.col("id").alias("doc_id"), "id", "count", F.to_json(F.struct("id", "count")).alias("body"))
    return docs.writeStream.outputMode("update").foreachBatch(target.write_batch)


def sensor_count_document_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final count documents of the readings, as rows."""
    ws = StreamWorkspace(spark, "sensor-count-docs")
    table = read_table(spark, data_dir, "sensor_readings").select("id", "seq")
    target = UpsertTable(ws.output("docs"), ["doc_id"], COUNT_DOCUMENTS)
    run_replayed(spark, table, ws, lambda rows: sensor_count_job(rows, target))
    return target.current(spark).select("id", "count")


def payment_reconciliation_job(orders: DataFrame, receipts: DataFrame, folder: str, lower_s: int = -300,
                               upper_s: int = 300, delay: str = "2 hours") -> DataStreamWriter:
    """Append payments joined with receipts of the same transaction within
    the band, as a stream-stream inner join with watermarks on both sides.

    The band on event time lets Spark drop buffered rows once the other
    side's watermark has moved past their reach; every pair is appended once.
    """
    paid = (F.col("event_type") == "pay") & (F.col("tx_id") != "")
    pays = with_event_time(rows_where(orders, paid), delay, name="pay_ts").select(
        "order_id", F.col("tx_id").alias("pay_tx"), "pay_ts", F.col("seq").alias("pay_seq"))
    recs = with_event_time(rows_where(receipts, F.col("tx_id") != ""), delay, name="receipt_ts").select(
        "pay_channel", F.col("tx_id").alias("receipt_tx"), "receipt_ts", F.col("seq").alias("receipt_seq"))
    in_band = ((F.col("pay_tx") == F.col("receipt_tx"))
               & (F.col("receipt_ts") >= F.col("pay_ts") + F.expr(f"INTERVAL {lower_s} SECONDS"))
               & (F.col("receipt_ts") <= F.col("pay_ts") + F.expr(f"INTERVAL {upper_s} SECONDS")))
    pairs = pays.join(recs, in_band, "inner").select(
        F.col("pay_tx").alias("tx_id"), "order_id", "pay_ts", "receipt_ts", "pay_channel", "pay_seq", "receipt_seq")
    return pairs.writeStream.format("parquet").option("path", folder)


def payment_reconciliation_stream(spark: SparkSession, data_dir: str, lower_s: int = -300,
                                  upper_s: int = 300, delay: str = "2 hours") -> DataFrame:
    """Matched payments and receipts, from both tables in arrival order."""
    ws = StreamWorkspace(spark, "payment-reconciliation-stream")
    orders = ArrivalReplay(spark, read_table(spark, data_dir, "order_events"), f"{ws.input}/orders")
    receipts = ArrivalReplay(spark, read_table(spark, data_dir, "receipts"), f"{ws.input}/receipts")
    out = ws.output("pairs")
    steps = [lambda k=k: (orders.stage(k), receipts.stage(k)) for k in range(orders.slices)]
    steps.append(lambda: (orders.stage_end(), receipts.stage_end()))
    for stage in steps:
        stage()
        job = payment_reconciliation_job(orders.stream(), receipts.stream(), out, lower_s, upper_s, delay)
        run_available(job, ws.checkpoint)
    return spark.read.parquet(out)


# Independent SQL statement of each result (DuckDB dialect): the final documents equal the per-id row
# counts of the readings.
SENSOR_COUNT_DOCUMENTS_SQL = "SELECT id, count(*) AS count FROM sensor_readings GROUP BY id"
