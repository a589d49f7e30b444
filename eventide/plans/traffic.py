"""Traffic analyses over user behaviour: page views, unique visitors,
trending items and categories, view-to-purchase and cart-to-purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import event_time
from eventide.operators.joins import interval_join
from eventide.operators.patterns import first_later
from eventide.operators.windows import sliding_counts, sliding_leaders, tumbling
from eventide.sources.tables import read_table

HOUR = 3600


def page_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``pv`` behaviour rows (exact, case-sensitive match)."""
    return read_table(spark, data_dir, "user_behavior").filter(F.col("behavior") == "pv")


def page_views_hourly(spark: SparkSession, data_dir: str, size_s: int = HOUR) -> DataFrame:
    """Page views per tumbling event-time window."""
    pv = page_view_rows(spark, data_dir).select("ts")
    return tumbling(pv, "ts", size_s, [], [F.count(F.lit(1)).alias("pv")])


def unique_visitors_hourly(spark: SparkSession, data_dir: str, size_s: int = HOUR) -> DataFrame:
    """Exact distinct visitors per tumbling window.

    Planned as a two-level aggregate: distinct ``(window, user)`` pairs
    first (partial on the map side), then a count per window, so no task
    holds a set of users in memory.
    """
    pv = page_view_rows(spark, data_dir).select("ts", "user_id")
    return tumbling(pv, "ts", size_s, [], [F.count_distinct("user_id").alias("uv")])


def unique_visitors_approx(spark: SparkSession, data_dir: str, size_s: int = HOUR,
                           rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per window (HyperLogLog++).

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps the
    error of every window well inside 5 %. The sketch is mergeable, so the
    aggregate runs partial-then-final with fixed-size buffers, and
    repeated rows cannot change it.
    """
    pv = page_view_rows(spark, data_dir).select("ts", "user_id")
    return tumbling(pv, "ts", size_s, [], [
        F.approx_count_distinct("user_id", rsd).cast("double").alias("uv")])


def item_window_counts(spark: SparkSession, data_dir: str, size_s: int = HOUR,
                       slide_s: int = 300) -> DataFrame:
    """Page views per item and sliding window."""
    pv = page_view_rows(spark, data_dir).select("ts", "item_id")
    return sliding_counts(pv, "ts", size_s, slide_s, ["item_id"], "clicks")


def hot_items(spark: SparkSession, data_dir: str, n: int = 3, size_s: int = HOUR,
              slide_s: int = 300) -> DataFrame:
    """Top ``n`` items by page views in each sliding window."""
    pv = page_view_rows(spark, data_dir).select("ts", "item_id")
    return sliding_leaders(pv, "ts", size_s, slide_s, "item_id", "clicks", n)


def hot_categories(spark: SparkSession, data_dir: str, n: int = 3, size_s: int = HOUR,
                   slide_s: int = 300) -> DataFrame:
    """Top ``n`` categories by page views in each sliding window."""
    pv = (page_view_rows(spark, data_dir).filter(F.col("category_id").isNotNull())
          .select("ts", "category_id"))
    return sliding_leaders(pv, "ts", size_s, slide_s, "category_id", "views", n)


def view_buy_interval_join(spark: SparkSession, data_dir: str, lower_s: int = 0,
                           upper_s: int = 6 * HOUR) -> DataFrame:
    """Each view paired with the same user's purchases of the item within
    ``[view + lower, view + upper]``."""
    ub = read_table(spark, data_dir, "user_behavior")
    views = ub.filter(F.col("behavior") == "pv").select(
        "user_id", "item_id", F.col("ts").alias("view_ts"), F.col("seq").alias("view_seq"))
    buys = ub.filter(F.col("behavior") == "buy").select(
        "user_id", "item_id", F.col("ts").alias("buy_ts"), F.col("seq").alias("buy_seq"))
    pairs = interval_join(views, buys, ["user_id", "item_id"], "view_ts", "buy_ts",
                          lower_s, upper_s)
    return pairs.select("user_id", "item_id", event_time("view_ts").alias("view_ts"),
                        event_time("buy_ts").alias("buy_ts"), "view_seq", "buy_seq")


def item_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who viewed each item, then put it in the cart, then bought it.

    A step counts only after the one before it, in (ts, seq) order, with
    anything in between. ``conversion`` is buyers by viewers.
    """
    at = F.struct("ts", "seq")
    steps = read_table(spark, data_dir, "user_behavior").select("user_id", "item_id", "behavior", at.alias("at"))
    pair = ["user_id", "item_id"]
    reached = steps.where("behavior = 'pv'").groupBy(*pair).agg(F.min("at").alias("pv"))
    for before, step in (("pv", "cart"), ("cart", "buy")):
        after = (steps.where(F.col("behavior") == step).join(reached, pair).where(F.col("at") > F.col(before))
                 .groupBy(*pair).agg(F.min("at").alias(step)))
        reached = reached.join(after, pair, "left")
    return (reached.groupBy("item_id")
            .agg(F.count("pv").alias("viewers"), F.count("cart").alias("carted"), F.count("buy").alias("bought"))
            .withColumn("conversion", F.col("bought") / F.col("viewers")))


def cart_to_buy_pattern(spark: SparkSession, data_dir: str, within_s: int = 86400) -> DataFrame:
    """Every add-to-cart with the first later purchase of the same item by
    the same user: ``matched`` when it comes less than ``within_s`` later,
    else ``timeout``."""
    ub = (read_table(spark, data_dir, "user_behavior")
          .filter(F.col("behavior").isin("cart", "buy"))
          .select("user_id", "item_id", "behavior", "ts", "seq"))
    carts = first_later(ub, ["user_id", "item_id"], F.col("behavior") == "cart",
                        F.col("behavior") == "buy", {})
    ok = F.col("_next").isNotNull() & (F.col("_next.ts") - F.col("ts") < F.lit(within_s))
    return carts.select(
        "user_id", "item_id", event_time("ts").alias("cart_ts"), F.col("seq").alias("cart_seq"),
        F.when(ok, event_time(F.col("_next.ts"))).alias("buy_ts"),
        F.when(ok, F.col("_next.seq")).alias("buy_seq"),
        F.when(ok, F.lit("matched")).otherwise(F.lit("timeout")).alias("status"))


# Independent SQL statement of each result (DuckDB dialect) for the analyses above, over views named
# after the tables. Used by the tests as an independent statement of each
# result.
PAGE_VIEWS_HOURLY_SQL = """
SELECT make_timestamp((ts // 3600 + 1) * 3600 * 1000000) AS window_end, count(*) AS pv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

UNIQUE_VISITORS_HOURLY_SQL = """
SELECT make_timestamp((ts // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

ITEM_WINDOW_COUNTS_SQL = """
SELECT make_timestamp((ts // 300 + k) * 300 * 1000000) AS window_end, item_id, count(*) AS clicks
FROM user_behavior, range(1, 13) AS t(k)
WHERE behavior = 'pv' GROUP BY 1, 2
"""

HOT_ITEMS_SQL = """
WITH c AS (
  SELECT (ts // 300 + k) * 300 AS e, item_id, count(*) AS clicks
  FROM user_behavior, range(1, 13) AS t(k) WHERE behavior = 'pv' GROUP BY 1, 2),
r AS (
  SELECT e, item_id, clicks,
         row_number() OVER (PARTITION BY e ORDER BY clicks DESC, item_id) AS rank FROM c)
SELECT make_timestamp(e * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, item_id, clicks
FROM r WHERE rank <= 3
"""

HOT_CATEGORIES_SQL = """
WITH c AS (
  SELECT (ts // 300 + k) * 300 AS e, category_id, count(*) AS views
  FROM user_behavior, range(1, 13) AS t(k)
  WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT e, category_id, views,
         row_number() OVER (PARTITION BY e ORDER BY views DESC, category_id) AS rank FROM c)
SELECT make_timestamp(e * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, category_id, views
FROM r WHERE rank <= 3
"""

VIEW_BUY_INTERVAL_JOIN_SQL = """
SELECT v.user_id, v.item_id, make_timestamp(v.ts * 1000000) AS view_ts,
       make_timestamp(b.ts * 1000000) AS buy_ts, v.seq AS view_seq, b.seq AS buy_seq
FROM user_behavior v JOIN user_behavior b
  ON v.user_id = b.user_id AND v.item_id = b.item_id
 AND b.ts BETWEEN v.ts AND v.ts + 21600
WHERE v.behavior = 'pv' AND b.behavior = 'buy'
"""

CART_TO_BUY_PATTERN_SQL = """
WITH cb AS (
  SELECT user_id, item_id, behavior, ts, seq FROM user_behavior WHERE behavior IN ('cart', 'buy')),
nx AS (
  SELECT c.user_id, c.item_id, c.ts, c.seq,
         (SELECT min({'ts': b.ts, 'seq': b.seq}) FROM cb b
          WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
            AND (b.ts > c.ts OR (b.ts = c.ts AND b.seq > c.seq))) AS nb
  FROM cb c WHERE c.behavior = 'cart')
SELECT user_id, item_id, make_timestamp(ts * 1000000) AS cart_ts, seq AS cart_seq,
       CASE WHEN nb.ts - ts < 86400 THEN make_timestamp(nb.ts * 1000000) END AS buy_ts,
       CASE WHEN nb.ts - ts < 86400 THEN nb.seq END AS buy_seq,
       CASE WHEN nb.ts - ts < 86400 THEN 'matched' ELSE 'timeout' END AS status
FROM nx
"""

ITEM_CONVERSION_FUNNEL_SQL = """
WITH v AS (SELECT user_id, item_id, min((ts, seq)) AS p FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2),
c AS (SELECT u.user_id, u.item_id, min((ts, seq)) AS p FROM user_behavior u JOIN v USING (user_id, item_id)
      WHERE behavior = 'cart' AND (ts, seq) > v.p GROUP BY 1, 2),
b AS (SELECT DISTINCT u.user_id, u.item_id FROM user_behavior u JOIN c USING (user_id, item_id)
      WHERE behavior = 'buy' AND (ts, seq) > c.p)
SELECT v.item_id, count(*) AS viewers, count(c.user_id) AS carted, count(b.user_id) AS bought,
       count(b.user_id) / count(*) AS conversion
FROM v LEFT JOIN c USING (user_id, item_id) LEFT JOIN b USING (user_id, item_id) GROUP BY 1
"""
