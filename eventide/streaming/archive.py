"""Load events from files that arrive in a folder into a table partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

DAY = "day"


class DailyArchive:
    """Events below ``path``, partitioned by day, each held once.

    ``key`` tells events apart. Copies of an event are equal, so they share
    its day, and a batch is only compared with the days that it touches,
    however long ago they were written. Every batch has its own folder within
    a day. One that runs again after a restart is compared with the batches
    before it and replaces its own rows.
    """

    def __init__(self, path: str, schema: T.StructType, key: str = "seq", ts: str = "ts"):
        self.path, self.key, self.ts = path.rstrip("/"), key, ts
        self.schema = T.StructType([*schema.fields, T.StructField(DAY, T.DateType())])

    def _stored(self, spark: SparkSession) -> DataFrame:
        full = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])
        return spark.read.schema(full).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._stored(spark).drop("batch")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Write the events of a micro-batch that the archive doesn't hold yet."""
        events = batch.withColumn(DAY, F.to_date(F.timestamp_seconds(self.ts))).dropDuplicates([self.key]).persist()
        # One short row for each calendar day.
        days = [row[0] for row in events.select(DAY).distinct().collect()]
        if batch_id and days:
            held = self._stored(batch.sparkSession).where(F.col(DAY).isin(days) & (F.col("batch") < batch_id))
            fresh = events.join(held.select(DAY, self.key), [DAY, self.key], "left_anti")
        else:
            fresh = events
        # One task writes one day, or a share of a large one.
        fresh.select(*self.schema.fieldNames(), F.lit(batch_id).alias("batch")).repartition(DAY, F.pmod(F.xxhash64(self.key), F.lit(8))) \
            .write.partitionBy(DAY, "batch").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(self.path)
        events.unpersist()


def archive_job(events: DataFrame, archive: DailyArchive) -> DataStreamWriter:
    """Keep ``archive`` up to date with a stream of events, without a limit on how late copies come.

    ``eventide.sources.files.csv_table`` gives the stream of a folder in which CSV files arrive.
    """
    return events.writeStream.foreachBatch(archive.add)
