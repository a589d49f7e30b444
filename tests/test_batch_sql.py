"""Each analysis against an independent SQL statement of its result, on
the sample tables and on the small tables with nulls and repeated rows."""

import pytest
from comparing import assert_same

from eventide.plans import ads, logins, orders, sensors, shopping, traffic, weblog, words

CASES = [
    (ads.ad_click_counts, ads.AD_CLICK_COUNTS_SQL),
    (ads.ad_click_counts_by_province, ads.AD_CLICK_COUNTS_BY_PROVINCE_SQL),
    (ads.capped_clicks, ads.CAPPED_CLICKS_SQL),
    (ads.click_blacklist_alerts, ads.CLICK_BLACKLIST_ALERTS_SQL),
    (ads.capped_click_counts, ads.CAPPED_CLICK_COUNTS_SQL),
    (ads.top_ads_hourly, ads.TOP_ADS_HOURLY_SQL),
    (weblog.parse_access_log, weblog.PARSE_ACCESS_LOG_SQL),
    (weblog.hot_pages, weblog.HOT_PAGES_SQL),
    (weblog.page_transitions, weblog.PAGE_TRANSITIONS_SQL),
    (traffic.item_conversion_funnel, traffic.ITEM_CONVERSION_FUNNEL_SQL),
    (weblog.page_unique_ips_hourly, weblog.PAGE_UNIQUE_IPS_HOURLY_SQL),
    (logins.login_fail_alert, logins.LOGIN_FAIL_ALERT_SQL),
    (logins.login_fail_pattern, logins.LOGIN_FAIL_PATTERN_SQL),
    (logins.login_fail_strict_next, logins.LOGIN_FAIL_STRICT_NEXT_SQL),
    (orders.order_timeout, orders.ORDER_TIMEOUT_SQL),
    (orders.order_pay_matches, orders.ORDER_PAY_MATCHES_SQL),
    (orders.order_pay_timeouts, orders.ORDER_PAY_TIMEOUTS_SQL),
    (orders.payment_reconciliation, orders.PAYMENT_RECONCILIATION_SQL),
    (orders.reconciliation_exceptions, orders.RECONCILIATION_EXCEPTIONS_SQL),
    (shopping.also_bought_items, shopping.ALSO_BOUGHT_ITEMS_SQL),
    (shopping.user_retention, shopping.USER_RETENTION_SQL),
    (sensors.level_with_temperature, sensors.LEVEL_WITH_TEMPERATURE_SQL),
    (words.word_count_batch, words.WORD_COUNT_BATCH_SQL),
    (words.word_count_running, words.WORD_COUNT_RUNNING_SQL),
    (words.word_count_running_nonempty, words.WORD_COUNT_RUNNING_NONEMPTY_SQL),
]
IDS = [f.__name__ for f, _ in CASES]


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_sample_tables(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_odd_tables(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), sql, odd_dir)
