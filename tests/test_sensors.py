import pytest
from comparing import assert_same, rows_of

from eventide.plans import sensors

CASES = [
    (sensors.sensor_prefix_filter, sensors.SENSOR_PREFIX_FILTER_SQL),
    (sensors.sensor_select_where, sensors.SENSOR_SELECT_WHERE_SQL),
    (sensors.sensor_split_select, sensors.SENSOR_SPLIT_SELECT_SQL),
    (sensors.sensor_side_output, sensors.SENSOR_SIDE_OUTPUT_SQL),
    (sensors.sensor_warning_comap, sensors.SENSOR_WARNING_COMAP_SQL),
    (sensors.sensor_union_all, sensors.SENSOR_UNION_ALL_SQL),
    (sensors.sensor_group_count, sensors.SENSOR_GROUP_COUNT_SQL),
    (sensors.sensor_retract_changelog, sensors.SENSOR_RETRACT_CHANGELOG_SQL),
    (sensors.sensor_rolling_min, sensors.SENSOR_ROLLING_MIN_SQL),
    (sensors.sensor_rolling_min_by, sensors.SENSOR_ROLLING_MIN_BY_SQL),
    (sensors.sensor_rolling_reduce, sensors.SENSOR_ROLLING_REDUCE_SQL),
    (sensors.sensor_over_rows, sensors.SENSOR_OVER_ROWS_SQL),
    (sensors.sensor_jump_alert, sensors.SENSOR_JUMP_ALERT_SQL),
    (sensors.sensor_window_min, sensors.SENSOR_WINDOW_MIN_SQL),
    (sensors.sensor_tumbling_stats, sensors.SENSOR_TUMBLING_STATS_SQL),
    (sensors.sensor_session_window, sensors.SENSOR_SESSION_WINDOW_SQL),
    (sensors.sensor_count_window, sensors.SENSOR_COUNT_WINDOW_SQL),
    (sensors.sensor_late_classes, sensors.SENSOR_LATE_CLASSES_SQL),
    (sensors.sensor_window_min_late, sensors.SENSOR_WINDOW_MIN_LATE_SQL),
    (sensors.sensor_too_late_rows, sensors.SENSOR_TOO_LATE_ROWS_SQL),
    (sensors.parse_sensor_lines, sensors.PARSE_SENSOR_LINES_SQL),
]
IDS = [f.__name__ for f, _ in CASES]


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_sample_tables(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_odd_tables(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("fn", [sensors.sensor_select_where, sensors.sensor_tumbling_stats,
                                sensors.sensor_hash_code, sensors.sensor_id_split])
def test_sql_form_equals_expression_form(spark, sf001, fn):
    assert rows_of(fn(spark, sf001)) == rows_of(fn(spark, sf001, use_sql=True))
