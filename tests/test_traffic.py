import pytest
from comparing import assert_same

from eventide.plans import traffic

CASES = [
    ("page_views_hourly", traffic.PAGE_VIEWS_HOURLY_SQL),
    ("unique_visitors_hourly", traffic.UNIQUE_VISITORS_HOURLY_SQL),
    ("item_window_counts", traffic.ITEM_WINDOW_COUNTS_SQL),
    ("hot_items", traffic.HOT_ITEMS_SQL),
    ("hot_categories", traffic.HOT_CATEGORIES_SQL),
    ("view_buy_interval_join", traffic.VIEW_BUY_INTERVAL_JOIN_SQL),
    ("cart_to_buy_pattern", traffic.CART_TO_BUY_PATTERN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, sf001, name, sql):
    assert_same(getattr(traffic, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(traffic, name)(spark, odd_dir), sql, odd_dir)


def test_unique_visitors_approx_within_error(spark, sf001):
    exact = {r[0]: r[1] for r in traffic.unique_visitors_hourly(spark, sf001).collect()}
    approx = {r[0]: r[1] for r in traffic.unique_visitors_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) / v <= 0.05
