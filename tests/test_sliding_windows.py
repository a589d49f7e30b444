"""Sliding windows are written out last, and only those that matter. All rows are made up for the test."""

from collections import Counter

import pytest
from comparing import rows_of
from pyspark.sql import functions as F

from eventide.operators.windows import may_lead, sliding_leaders
from eventide.plans import ads, traffic
from eventide.sources.tables import SCHEMAS
from eventide.streaming.windows import stretches_from_panes


def test_leaders_of_each_window(spark):
    rows = [("a", 3), ("a", 4), ("b", 4), ("b", 12), ("c", 12), ("c", 12), ("d", 13), ("a", 61), ("é", 61)]
    found = sliding_leaders(spark.createDataFrame(rows, "url string, ts long"), "ts", 20, 5, "url", "views", 2)
    want = Counter()
    for end in range(5, 90, 5):
        counts = Counter(url for url, ts in rows if end - 20 <= ts < end)
        for rank, (url, views) in enumerate(sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:2], 1):
            want[end, rank, url, views] += 1
    assert rows_of(found.withColumn("window_end", F.unix_seconds("window_end"))) == want


def test_keys_that_cannot_lead_are_not_ranked(spark):
    stretches = [(0, "busy", 1, 9, 7), (0, "second", 1, 9, 5), (0, "tied", 3, 4, 5), (0, "quiet", 1, 9, 4), (1, "quiet", 10, 12, 4)]
    kept = may_lead(spark.createDataFrame(stretches, "_block long, url string, _first long, _last long, _n long"), 2)
    assert rows_of(kept.select("_block", "url")) == {(0, "busy"): 1, (0, "second"): 1, (0, "tied"): 1, (1, "quiet"): 1}


COUNTS = [("ad_clicks", ads.ad_click_counts), ("ad_clicks", ads.ad_click_counts_by_province),
          ("ad_clicks", ads.capped_click_counts), ("user_behavior", traffic.item_window_counts)]


@pytest.mark.parametrize("table,query", COUNTS)
def test_small_partitions_of_panes_are_not_merged(spark, tmp_path, table, query):
    spark.createDataFrame([], SCHEMAS[table]).write.parquet(f"{tmp_path}/{table}.parquet")
    assert "REPARTITION_BY_NUM" in query(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table,query", COUNTS)
def test_nothing_is_summed_for_each_window(spark, tmp_path, table, query):
    spark.createDataFrame([], SCHEMAS[table]).write.parquet(f"{tmp_path}/{table}.parquet")
    plan = query(spark, str(tmp_path))._jdf.queryExecution().analyzed().toString()
    assert 0 < plan.index("Generate explode") < plan.index("Aggregate")


def test_panes_of_a_stream_become_stretches(spark):
    panes = spark.createDataFrame([(0, 20, "a", 2), (0, 25, "a", 1), (0, 0, "b", 1)], "_start long, _pane long, url string, _n long")
    found = stretches_from_panes(panes, 20, 5, ["url"]).select("url", "_first", "_last", "_n")
    assert rows_of(found) == {("a", 5, 5, 2): 1, ("a", 6, 8, 3): 1}
