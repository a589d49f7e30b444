"""Typed readers for the event tables.

Each table is declared with a fixed schema, as the jobs expect; nothing is
inferred from data. Tables are stored as ``<data_dir>/<name>.parquet``.
Reading with the declared schema lets the Parquet scan prune columns and
push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "access_log": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "ad_clicks": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "logins": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "order_events": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "receipts": T.StructType([
        T.StructField("tx_id", T.StringType()),
        T.StructField("pay_channel", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "sensor_readings": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("seq", T.LongType()),
    ]),
    "sensor_lines": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "word_lines": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
}

# A source partition is named by seq div this value; within one, seq gives
# the arrival order.
SOURCE_PARTITION_SPAN = 10**12


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one event table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
