"""The upsert table: replays, snapshots and crashes. All rows are made up."""

from comparing import rows_of

from eventide.sinks.upsert import UpsertTable

from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def filled(spark, folder, batches, compact_every=3):
    table = UpsertTable(str(folder), ["k"], SCHEMA, compact_every)
    for number in range(batches):
        table.write_batch(spark.createDataFrame([("every", number), (f"k{number % 5}", number)], SCHEMA), number)
    return table


def test_reads_touch_one_snapshot_and_the_batches_since(spark, tmp_path):
    table = filled(spark, tmp_path, 8)
    assert rows_of(table.current(spark)) == {("every", 7): 1, ("k0", 5): 1, ("k1", 6): 1, ("k2", 7): 1, ("k3", 3): 1, ("k4", 4): 1}
    snapshot, batches = table.folders(spark)
    assert [f.rsplit("/", 1)[1] for f in snapshot + batches] == ["6", "_batch=6", "_batch=7"]


def test_state_before_any_running_batch_can_be_read(spark, tmp_path):
    table = filled(spark, tmp_path, 8)
    for batch in (0, 5, 6, 7):
        assert rows_of(table.current(spark, before_batch=batch)) == rows_of(filled(spark, tmp_path / str(batch), batch).current(spark))


def test_a_replayed_batch_and_a_half_written_snapshot_change_nothing(spark, tmp_path):
    table = filled(spark, tmp_path, 7)
    want = rows_of(table.current(spark))
    table.write_batch(spark.createDataFrame([("every", 6), ("k1", 6)], SCHEMA), 6)
    assert rows_of(table.current(spark)) == want
    # As after a crash: files, but no mark of completion.
    spark.createDataFrame([("wrong", 1)], SCHEMA).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(f"{tmp_path}/_snapshot/9")
    assert rows_of(table.current(spark)) == want
