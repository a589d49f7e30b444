"""Replay a stored table as a file stream, in arrival order.

A bounded table becomes a stream by staging it into a folder slice by
slice: slice ``k`` holds the rows whose offset inside their source
partition (``seq mod 10^12``) falls in the k-th range, so all source
partitions are delivered side by side and in step, as they arrive in
production. Each slice is picked up by one run of the streaming query,
which stops and later resumes from its checkpoint.

The end of input is marked the way a bounded stream ends: one marker row
(``_eos`` true, event time far in the future) that moves the watermark
past every window and timer. Queries drop the marker right after the
watermark, so it never reaches an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.sources.tables import SOURCE_PARTITION_SPAN

# Event time of the end-of-input marker: close to the last second that a timestamp can hold,
# so that even times stored in a finer unit by mistake lie before it.
END_OF_INPUT_SECONDS = 9_000_000_000_000
EOS = "_eos"


class ArrivalReplay:
    """Stages ``table`` under ``folder`` in ``slices`` arrival-ordered parts."""

    def __init__(self, spark: SparkSession, table: DataFrame, folder: str, slices: int = 4,
                 seq: str = "seq"):
        self.spark, self.table, self.folder, self.slices, self.seq = spark, table, folder, slices, seq
        bounds = table.select(F.max(F.col(seq) % F.lit(SOURCE_PARTITION_SPAN)).alias("hi")).first()
        self.width = (int(bounds["hi"] or 0) // slices) + 1
        self.schema = T.StructType(table.schema.fields + [T.StructField(EOS, T.BooleanType())])

    def stage(self, k: int) -> None:
        """Write slice ``k`` as a new set of files."""
        offset = F.col(self.seq) % F.lit(SOURCE_PARTITION_SPAN)
        part = self.table.filter(F.floor(offset / F.lit(self.width)) == k) \
            .withColumn(EOS, F.lit(False))
        part.write.mode("append").parquet(f"{self.folder}/slice-{k:05d}")

    def stage_end(self) -> None:
        """Write the end-of-input marker."""
        row = [tuple(None for _ in self.table.schema.fields) + (True,)]
        self.spark.createDataFrame(row, self.schema).coalesce(1) \
            .write.mode("append").parquet(f"{self.folder}/slice-end")

    def stream(self) -> DataFrame:
        return (self.spark.readStream.schema(self.schema)
                .option("recursiveFileLookup", "true").parquet(self.folder))


def rows_where(stream: DataFrame, condition: Column) -> DataFrame:
    """Rows that satisfy ``condition``, and the end marker if ``stream`` is a replay."""
    return stream.filter(condition | F.col(EOS) if EOS in stream.columns else condition)


def without_marker(stream: DataFrame) -> DataFrame:
    """The stream's own rows, for jobs without event time."""
    return stream.filter(~F.col(EOS)).drop(EOS) if EOS in stream.columns else stream


def seconds_or_end(stream: DataFrame) -> Column:
    """The event time in ``ts``, in epoch seconds; the far future for the end marker of a replay."""
    return F.when(F.col(EOS), F.lit(END_OF_INPUT_SECONDS)).otherwise(F.col("ts")) if EOS in stream.columns else F.col("ts")


def with_event_time(stream: DataFrame, delay: str, event_ts: Column | None = None,
                    name: str = "event_ts") -> DataFrame:
    """Add the event time (epoch seconds in ``ts`` by default) with its watermark.

    A live stream gets just that. In a replay the end marker gets the far
    future as its time and is dropped right after the watermark has seen it.
    That filter names the event time on purpose: Spark does not push such a
    filter below the watermark, so the marker still advances it. Real rows
    stay, whatever their time.
    """
    event_ts = F.timestamp_seconds("ts") if event_ts is None else event_ts
    if EOS not in stream.columns:
        return stream.withColumn(name, event_ts).withWatermark(name, delay)
    end = F.timestamp_seconds(F.lit(END_OF_INPUT_SECONDS))
    marked = stream.withColumn(name, F.when(F.col(EOS), end).otherwise(event_ts))
    return marked.withWatermark(name, delay).filter(~F.col(EOS) | (F.col(name) < end)).drop(EOS)
