"""Streaming jobs replay the tables slice by slice, stopping and resuming
from their checkpoints, and must end equal to the batch analyses."""

import pytest
from comparing import rows_of
from pyspark.sql import functions as F

from eventide.plans import ads, logins, orders, sensors, traffic, weblog, words
from eventide.sinks.upsert import UpsertTable
from eventide.sources.tables import SCHEMAS, read_table
from eventide.streaming import alerts, folds, keyed, windows
from eventide.streaming import sensors as sensor_streams
from eventide.streaming.runner import run_available, use_rocksdb_state


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


PAIRS = [
    (windows.hot_items_stream, traffic.hot_items),
    (windows.page_views_stream_upsert, traffic.page_views_hourly),
    (windows.unique_visitors_stream, traffic.unique_visitors_hourly),
    (keyed.payment_reconciliation_stream, orders.payment_reconciliation),
    (alerts.login_fail_alert_stream, logins.login_fail_alert),
    (alerts.sensor_rising_alert_stream, sensors.sensor_rising_alert),
    (folds.sensor_jump_alert_resumable, sensors.sensor_jump_alert),
    (alerts.order_timeout_stream, orders.order_timeout),
    (alerts.click_blacklist_stream, ads.click_blacklist_alerts),
    (alerts.capped_clicks_stream, ads.capped_clicks),
    (alerts.login_fail_pattern_stream, logins.login_fail_pattern),
    (alerts.sensor_over_rows_stream, sensors.sensor_over_rows),
    (folds.sensor_count_window_stream, sensors.sensor_count_window),
    (folds.sensor_retract_changelog_stream, sensors.sensor_retract_changelog),
    (folds.word_count_running, words.word_count_running),
    (folds.word_count_running_nonempty, words.word_count_running_nonempty),
    (windows.ad_click_counts_stream, ads.ad_click_counts),
    (windows.hot_pages_stream, weblog.hot_pages),
]


@pytest.mark.parametrize("stream_fn,batch_fn", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_stream_converges_to_batch(spark, small, stream_fn, batch_fn):
    want = rows_of(batch_fn(spark, small))
    assert rows_of(stream_fn(spark, small)) == want


def test_word_count_stream(spark, small):
    want = rows_of(words.word_count_batch(spark, small).filter(F.col("word") != ""))
    assert rows_of(keyed.word_count_stream(spark, small)) == want


def test_document_upsert_counts(spark, small):
    want = rows_of(sensors.sensor_group_count(spark, small))
    assert rows_of(keyed.sensor_count_document_upsert(spark, small)) == want


def test_visitors_of_long_windows_are_counted_once(spark, small):
    want = rows_of(traffic.unique_visitors_hourly(spark, small, size_s=86400))
    assert rows_of(windows.unique_visitors_stream(spark, small, size_s=86400)) == want


def test_rows_dated_far_ahead_survive(spark, small, tmp_path):
    """The last row's time is made up for the test: it is in milliseconds, as if by mistake."""
    rows = read_table(spark, small, "user_behavior").where("behavior = 'pv'")
    offset = F.col("seq") % 10**12
    late = F.when(offset == rows.agg(F.max(offset)).first()[0], F.col("ts") * 1000).otherwise(F.col("ts"))
    rows.withColumn("ts", late).write.parquet(f"{tmp_path}/user_behavior.parquet")
    streamed = windows.page_views_stream_upsert(spark, str(tmp_path))
    assert streamed.agg(F.sum("pv")).first()[0] == rows.count()


def test_creates_are_matched_or_time_out(spark, small):
    found = alerts.order_pay_pattern_stream(spark, small)
    matched = found.filter("status = 'matched'").select("order_id", "create_ts", "pay_ts", "create_seq", "pay_seq", "tx_id")
    assert rows_of(matched) == rows_of(orders.order_pay_matches(spark, small))
    timeouts = found.filter("status = 'timeout'").select("order_id", "create_ts", "create_seq")
    assert rows_of(timeouts) == rows_of(orders.order_pay_timeouts(spark, small).drop("deadline_ts"))


def test_payments_match_across_the_end_of_a_block(spark, tmp_path):
    """Creates at 50 and 59 lie in the first block, their payments in later ones. Rows are made up."""
    use_rocksdb_state(spark)
    rows = [(1, "create", None, 50, 1), (1, "pay", "a", 169, 2), (2, "create", None, 59, 3), (2, "pay", "b", 179, 4),
            (3, "create", None, 60, 5), (3, "pay", "c", 60, 6), (3, "pay", "d", 61, 7), (4, "create", None, 9000, 8)]
    spark.createDataFrame(rows, "order_id LONG, event_type STRING, tx_id STRING, ts LONG, seq LONG").coalesce(1) \
        .write.parquet(f"{tmp_path}/in")
    live = spark.readStream.schema(SCHEMAS["order_events"]).parquet(f"{tmp_path}/in")
    job = alerts.order_pay_pattern_job(live, f"{tmp_path}/out", within_s=120, delay="1 minute", block_s=60)
    run_available(job, f"{tmp_path}/state")
    found = spark.read.parquet(f"{tmp_path}/out").select("order_id", "status", "create_ts_s", "tx_id")
    assert rows_of(found) == {(1, "matched", 50, "a"): 1, (2, "timeout", 59, None): 1, (3, "matched", 60, "c"): 1}


def test_order_statuses_follow_a_growing_folder(spark, tmp_path):
    """A payment supersedes a provisional status, also if the watermark passed it. Rows are made up."""
    source, schema = f"{tmp_path}/in", "order_id LONG, event_type STRING, ts LONG"
    target = UpsertTable(f"{tmp_path}/status", ["order_id"], alerts.ORDER_STATUS)
    found = []
    for rows in ([(1, "create", 100), (2, "create", 110), (2, "pay", 120)], [(3, "pay", 1100)], [(1, "pay", 150), (1, "pay", 160)],
                 [(4, "create", 1120)], [(5, "other", 9000)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        live = spark.readStream.schema(schema).parquet(source)
        run_available(alerts.order_timeout_job(live, target, delay="1 minute"), f"{tmp_path}/state")
        found.append({(r.order_id, r.status, r.create_ts, r.pay_ts) for r in target.current(spark).collect()})
    paid = (2, "paid", 110, 120)
    assert found[:2] == [{paid}, {paid, (1, "unpaid", 100, None)}]
    assert found[2] == found[3] == {paid, (1, "paid", 100, 150)}
    assert found[4] == found[3] | {(3, "missing_create", None, 1100), (4, "unpaid", 1120, None)}


def test_job_follows_a_growing_folder(spark, tmp_path):
    """A live stream has no end marker: windows appear as later rows close them. Rows are made up."""
    use_rocksdb_state(spark)
    source, out, state = f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state"
    schema = "item_id LONG, behavior STRING, ts LONG"
    for rows in ([(1, "pv", 10), (1, "pv", 70), (2, "pv", 80), (2, "buy", 81)], [(3, "pv", 130)],
                 [(4, "pv", 900)], [(5, "pv", 2000)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        live = spark.readStream.schema(schema).parquet(source)
        run_available(windows.hot_items_job(live, out, n=1, size_s=120, slide_s=60, delay="1 minute"), state)
    got = spark.read.parquet(out).select(F.unix_seconds("window_end"), "rank", "item_id", "clicks")
    assert rows_of(got) == {(60, 1, 1, 1): 1, (120, 1, 1, 2): 1, (180, 1, 1, 1): 1, (240, 1, 3, 1): 1,
                            (960, 1, 4, 1): 1, (1020, 1, 4, 1): 1}


def test_every_known_reading_is_in_time_or_too_late(spark, small, tmp_path):
    minima = sensor_streams.sensor_late_data_stream(spark, small, folder=str(tmp_path))
    assert rows_of(minima) == rows_of(sensors.sensor_window_min_late(spark, small).select("id", "window_end", "min_temperature"))
    late = spark.read.parquet(f"{tmp_path}/too_late").select("seq", "id", "temperature", F.timestamp_seconds("ts"))
    want = rows_of(sensors.sensor_too_late_rows(spark, small))
    assert want and rows_of(late) == want


def test_arrival_windows_hold_every_sensor(spark, small):
    lowest = read_table(spark, small, "sensor_readings").where("temperature IS NOT NULL").groupBy("id").agg(F.min("temperature"))
    found = sensor_streams.sensor_processing_time_window(spark, small)
    assert rows_of(found.groupBy("id").agg(F.min("min_temperature"))) == rows_of(lowest)
    # Rows are stamped as they arrive, long after the times they hold.
    assert found.where("window_end < current_timestamp() - INTERVAL 1 HOUR").count() == 0
