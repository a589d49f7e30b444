"""A keyed table that micro-batches update by replacing rows, safe to replay.

Each micro-batch writes the new rows of the keys it changed into its own
folder, ``_batch=<id>``, overwriting that folder if the batch runs again
after a restart. The current state is the row with the largest batch id
per key, so replaying a batch leaves the state unchanged, and a reader
never sees a half-applied batch as current: a batch's folder is written
before Spark commits the batch.

Every so many batches the table is compacted: the rows as of before the
running batch go into a snapshot, ``_snapshot/<id>``. It counts once Spark has
marked it as complete, so a crash midway changes nothing. Readers take the
latest complete snapshot and the batches since. Older files are left to the
retention rules of the storage, as a reader may still be using them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH, SNAPSHOT = "_batch", "_snapshot"


def _numbered(spark: SparkSession, folder: str, prefix: str = "", complete: bool = False) -> list[int]:
    """Numbers that name the subfolders of ``folder``; only those Spark has finished if ``complete``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    found = [status.getPath() for status in files.listStatus(path)]
    return sorted(int(p.getName().removeprefix(prefix)) for p in found
                  if p.getName().startswith(prefix) and p.getName().removeprefix(prefix).isdigit()
                  and (not complete or files.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))))


class UpsertTable:
    """Rows by key below ``path``; compacted before every batch whose id is a multiple of ``compact_every``.

    Keys whose latest row doesn't satisfy ``keep`` are left out, also when the table is compacted.
    """

    def __init__(self, path: str, keys: Sequence[str], schema: T.StructType, compact_every: int = 20,
                 keep: Column | None = None):
        self.path, self.keys, self.schema, self.compact_every = path.rstrip("/"), list(keys), schema, compact_every
        self.keep = keep

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.compact_every == 0:
            self.compact(rows.sparkSession, batch_id)
        rows.select(*self.schema.fieldNames()).write.mode("overwrite") \
            .parquet(f"{self.path}/{BATCH}={int(batch_id)}")

    def compact(self, spark: SparkSession, before_batch: int) -> None:
        """Write the rows as of before ``before_batch``, which has to be the running batch: all earlier ones are final."""
        self.current(spark, before_batch).write.mode("overwrite").parquet(f"{self.path}/{SNAPSHOT}/{int(before_batch)}")

    def folders(self, spark: SparkSession, before_batch: int | None = None) -> tuple[list[str], list[str]]:
        """What a reader needs: the latest snapshot, if there is one, and the batches since."""
        snapshots = [n for n in _numbered(spark, f"{self.path}/{SNAPSHOT}", complete=True)
                     if before_batch is None or n <= before_batch]
        since = max(snapshots, default=0)
        batches = [n for n in _numbered(spark, self.path, f"{BATCH}=")
                   if n >= since and (before_batch is None or n < before_batch)]
        return [f"{self.path}/{SNAPSHOT}/{n}" for n in snapshots[-1:]], [f"{self.path}/{BATCH}={n}" for n in batches]

    def current(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """Latest row per key, optionally as of before ``before_batch``."""
        snapshot, batches = self.folders(spark, before_batch)
        parts = []
        if snapshot:
            parts.append(spark.read.schema(self.schema).parquet(*snapshot).withColumn(BATCH, F.lit(-1).cast("long")))
        if batches:
            full = T.StructType(self.schema.fields + [T.StructField(BATCH, T.LongType())])
            parts.append(spark.read.schema(full).option("basePath", self.path).parquet(*batches))
        if not parts:
            return spark.createDataFrame([], self.schema)
        versions = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        others = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = versions.groupBy(*self.keys).agg(
            F.max_by(F.struct(*others), F.col(BATCH)).alias("_row"))
        rows = latest.select(*self.keys, *[F.col("_row")[c].alias(c) for c in others]) \
            .select(*self.schema.fieldNames())
        return rows if self.keep is None else rows.where(self.keep)
