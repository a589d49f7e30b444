"""How long customers take to pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.aggregates import Percentiles, merged_results, partial_states
from eventide.sources.tables import read_table


def payment_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """``create_ts`` and ``delay`` in seconds of every order with both a create and a payment."""
    def first(kind: str) -> F.Column:
        return F.min(F.when(F.col("event_type") == kind, F.col("ts")))

    orders = read_table(spark, data_dir, "order_events").groupBy("order_id") \
        .agg(first("create").alias("create_ts"), first("pay").alias("pay_ts"))
    return orders.filter("create_ts IS NOT NULL AND pay_ts IS NOT NULL") \
        .select("create_ts", F.greatest(F.col("pay_ts") - F.col("create_ts"), F.lit(0)).alias("delay"))


def payment_delay_percentiles(spark: SparkSession, data_dir: str, size_s: int = 3600, slide_s: int = 300) -> DataFrame:
    """Median and 95th percentile of the delay in sliding windows, each within 1 % of its exact value.

    Delays are added up once for each slide; the windows merge these states.
    """
    if size_s % slide_s:
        raise ValueError("the window's size must be a multiple of its slide")
    percentiles = Percentiles((50, 95))
    panes = payment_delays(spark, data_dir).withColumn("pane", F.floor(F.col("create_ts") / slide_s))
    states = partial_states(panes, ["pane"], "delay", percentiles)
    ends = F.sequence(F.col("pane") + 1, F.col("pane") + size_s // slide_s)
    windows = states.withColumn("end", F.explode(ends)).drop("pane")
    found = merged_results(windows, ["end"], percentiles, "orders LONG, median DOUBLE, p95 DOUBLE")
    return found.select(F.timestamp_seconds(F.col("end") * slide_s).alias("window_end"), "orders", "median", "p95")


# The exact values that the estimates come near to (DuckDB dialect).
EXACT_DELAY_PERCENTILES_SQL = """
WITH o AS (SELECT order_id, min(ts) FILTER (event_type = 'create') AS c, min(ts) FILTER (event_type = 'pay') AS p
           FROM order_events GROUP BY order_id),
     d AS (SELECT (c // 300 + k) * 300 AS window_end, greatest(p - c, 0) AS delay
           FROM o, range(1, 13) r(k) WHERE c IS NOT NULL AND p IS NOT NULL)
SELECT to_timestamp(window_end)::TIMESTAMP AS window_end, count(*) AS orders,
       quantile_disc(delay, 0.5) AS median, quantile_disc(delay, 0.95) AS p95
FROM d GROUP BY window_end
"""
