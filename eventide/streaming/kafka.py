"""Kafka topics of CSV sensor messages: relay and filter jobs.

The jobs are payload transforms over ``(seq, value)`` frames: ``seq`` is
the source offset and ``value`` the message text. They work on a batch
frame or on the stream that ``kafka_messages`` returns; ``write_messages``
produces the results to a topic. Offsets are tracked by the streaming
checkpoint, so a restarted job resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.strings import shortest_double_text

# The last two fields are numbers; all before them is the id, exactly as written.
_SENSOR_MESSAGE = r"(?s)^(.*),([^,]*),([^,]*)\z"


def kafka_messages(spark: SparkSession, servers: str, topic: str, group_id: str,
                   starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to ``topic``; values as strings, offsets as ``seq``.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("kafka.group.id", group_id)
           .option("startingOffsets", starting_offsets).load())
    return raw.select(F.col("offset").alias("seq"), F.col("value").cast("string").alias("value"))


def write_messages(df: DataFrame, servers: str, topic: str, checkpoint: str):
    """Produce each row's ``value`` to ``topic`` without a key."""
    return (df.select(F.col("value").cast("string").alias("value")).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def parse_sensor_messages(messages: DataFrame) -> DataFrame:
    """Typed readings from ``id,ts,temperature`` message values."""
    def field(n: int) -> Column:
        return F.when(F.col("value").rlike(_SENSOR_MESSAGE), F.regexp_extract("value", _SENSOR_MESSAGE, n))

    return messages.select("seq", field(1).alias("id"), field(2).try_cast("bigint").alias("timestamp"),
                           field(3).try_cast("double").alias("temperature"))


def relay_sensor_messages(messages: DataFrame) -> DataFrame:
    """One ``SensorReading(id,ts,temperature)`` message per input message."""
    r = parse_sensor_messages(messages)
    value = F.concat(F.lit("SensorReading("), F.col("id"), F.lit(","),
                     F.col("timestamp").cast("string"), F.lit(","),
                     shortest_double_text(F.col("temperature")), F.lit(")"))
    return r.select("seq", value.alias("value"))


def filter_sensor_topic(messages: DataFrame, sensor: str = "sensor_1") -> DataFrame:
    """Messages of one sensor re-encoded as ``id,temperature`` CSV."""
    r = parse_sensor_messages(messages).filter(F.col("id") == sensor)
    value = F.concat(F.col("id"), F.lit(","), shortest_double_text(F.col("temperature")))
    return r.select("seq", value.alias("value"))
