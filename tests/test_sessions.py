"""Sessions over streams."""

from comparing import assert_same, rows_of
from pyspark.sql import functions as F

from eventide.plans import sensors
from eventide.sources.tables import read_table
from eventide.streaming import sessions
from eventide.streaming.runner import StreamWorkspace, run_available, run_replayed, use_rocksdb_state


def test_visits(spark, data_root, odd_dir):
    for folder in (f"{data_root}/sf0.001", odd_dir):
        assert_same(sessions.user_visits_stream(spark, folder), sessions.USER_VISITS_SQL, folder)


def test_sensor_sessions_equal_the_batch_analysis(spark, data_root):
    folder, ws = f"{data_root}/sf0.001", StreamWorkspace(spark, "sensor-sessions")
    out = ws.output("sessions")
    run_replayed(spark, read_table(spark, folder, "sensor_readings"), ws, lambda rows: sessions.sensor_sessions_job(rows, out))
    got = spark.read.parquet(out).select("id", F.timestamp_seconds("first_ts"), F.timestamp_seconds(F.col("last_ts") + 10),
                                         "cnt", "min_temperature")
    assert rows_of(got) == rows_of(sensors.sensor_session_window(spark, folder))


def test_a_late_event_joins_two_visits(spark, tmp_path):
    """Events are made up. The third file bridges the first two; the last one only moves the watermark."""
    use_rocksdb_state(spark)
    source, out, schema = f"{tmp_path}/in", f"{tmp_path}/out", "user_id LONG, item_id LONG, behavior STRING, ts LONG, seq LONG"
    for rows in ([(1, 5, "pv", 100, 1), (1, 5, "pv", 100, 1)], [(1, 6, "pv", 3700, 2), (1, 6, "buy", 5501, 3)], [(1, 5, "pv", 1900, 4)],
                 [(2, 5, "pv", 90_000, 5)], [(3, 5, "pv", 200_000, 6)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        live = spark.readStream.schema(schema).parquet(source)
        run_available(sessions.user_visits_job(live, out), f"{tmp_path}/state")
    got = spark.read.parquet(out).where("user_id = 1").select("first_ts", "last_ts", "events", "items", "purchases")
    assert rows_of(got) == {(100, 3700, 3, 2, 0): 1, (5501, 5501, 1, 0, 1): 1}
