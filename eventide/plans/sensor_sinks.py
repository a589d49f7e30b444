"""Sensor readings written to sinks: text and CSV files, and the payloads
of the relational, key-value and document writers.

File sinks write to a fresh folder under the session's checkpoint root
and return what they wrote. Store sinks return the rows the store ends up
holding; ``eventide.sinks.stores`` writes them with a caller's client.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.strings import shortest_double_text
from eventide.plans.sensors import known_readings, reading_text
from eventide.session import new_folder
from eventide.sinks.files import write_csv, write_text_lines
from eventide.sinks.stores import bulk_index
from eventide.sources.tables import read_table, table_path


def sensor_text_sink(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """``SensorReading(id,ts,temperature)`` lines appended to part files."""
    lines = known_readings(spark, data_dir).select("seq", reading_text().alias("line"))
    folder = folder or new_folder(spark, "sensor-text")
    write_text_lines(lines, "line", folder, inputs=(table_path(data_dir, "sensor_readings"),))
    return lines


def sensor_csv_sink(spark: SparkSession, data_dir: str, sensor: str = "sensor_1", sep: str = ",",
                    folder: str | None = None) -> DataFrame:
    """One sensor's (id, temperature) as headerless CSV, read back typed."""
    table = read_table(spark, data_dir, "sensor_readings").select(
        F.col("id"), F.col("ts").alias("timestamp"), F.col("temperature").alias("temp"))
    chosen = table.filter(F.col("id") == sensor).select("id", "temp")
    folder = folder or new_folder(spark, "sensor-csv")
    write_csv(chosen, folder, sep, inputs=(table_path(data_dir, "sensor_readings"),))
    return spark.read.schema("id STRING, temperature DOUBLE").option("sep", sep) \
        .option("header", "false").csv(folder)


def latest_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest non-null temperature per id by arrival (largest seq).

    Reducing to one row per key before any store write makes the writes
    order-free and replay-safe.
    """
    return known_readings(spark, data_dir).groupBy("id").agg(
        F.max_by("temperature", "seq").alias("temp"))


def sensor_jdbc_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final rows of the relational ``sensor_temp(id, temp)`` table."""
    return latest_temperature(spark, data_dir)


def sensor_kv_hash_sink(spark: SparkSession, data_dir: str, hash_key: str = "sensor_temp"
                        ) -> DataFrame:
    """Final entries of the key-value hash: field = id, value = text."""
    latest = latest_temperature(spark, data_dir)
    return latest.select(F.lit(hash_key).alias("hash_key"), F.col("id").alias("field"),
                         shortest_double_text(F.col("temp")).alias("value"))


def sensor_document_index(spark: SparkSession, data_dir: str, client: Callable[[], object] | None = None,
                          index: str = "sensor") -> DataFrame:
    """One document per reading, with text fields id, temperature and ts.

    With a ``client`` (see ``bulk_index``) they are appended to ``index``. The
    returned rows also have the readings' ``seq``.
    """
    documents = known_readings(spark, data_dir).select(
        "seq", "id", shortest_double_text(F.col("temperature")).alias("temperature"),
        F.col("ts").cast("string").alias("ts"))
    if client:
        bulk_index(documents.drop("seq"), client, index)
    return documents
