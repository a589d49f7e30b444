"""Run a streaming job over a replayed table, one slice per run.

Every run starts from the same checkpoint, processes what is new and
stops (``availableNow``), so each job is stopped and resumed several times
on the way; the last run sees the end-of-input marker and flushes windows
and timers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from eventide.session import new_folder
from eventide.sources.replay import ArrivalReplay

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StreamWorkspace:
    """Folders of one streaming job: replay input, checkpoint, outputs."""

    def __init__(self, spark: SparkSession, label: str):
        use_rocksdb_state(spark)
        self.root = new_folder(spark, label)
        self.input = f"{self.root}/input"
        self.checkpoint = f"{self.root}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.root}/out/{name}"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state in RocksDB: spills to disk, needed by stateful processors."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a job from its checkpoint over all input there is, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_replayed(spark: SparkSession, table: DataFrame, ws: StreamWorkspace,
                 *jobs: Callable[[DataFrame], DataStreamWriter], slices: int = 4) -> None:
    """Stage ``table`` slice by slice and run the jobs after each slice,
    then once more after the end marker. Each job has its own checkpoint."""
    replay = ArrivalReplay(spark, table, ws.input, slices)
    steps = [lambda k=k: replay.stage(k) for k in range(slices)] + [replay.stage_end]
    for stage in steps:
        stage()
        for number, job in enumerate(jobs):
            run_available(job(replay.stream()), f"{ws.checkpoint}/{number}")
