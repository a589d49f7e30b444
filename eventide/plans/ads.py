"""Advertising analyses over ad clicks: sliding click counts, a daily
per-user, per-ad click cap with blacklist alerts, and top ads per hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import event_time, local_day
from eventide.operators.routing import write_branches
from eventide.operators.scan import TS_CHUNK_SECONDS, row_number
from eventide.operators.windows import per_window_rank, sliding_counts, tumbling
from eventide.session import new_folder
from eventide.sources.tables import read_table

HOUR = 3600


def ad_click_counts(spark: SparkSession, data_dir: str, size_s: int = 600, slide_s: int = 5,
                    keys: Sequence[str] = ("user_id", "ad_id")) -> DataFrame:
    """Clicks per key and sliding window (10 min every 5 s by default)."""
    clicks = read_table(spark, data_dir, "ad_clicks").select("ts", *keys)
    return sliding_counts(clicks, "ts", size_s, slide_s, list(keys), "clicks")


def ad_click_counts_by_province(spark: SparkSession, data_dir: str, size_s: int = 600,
                                slide_s: int = 5) -> DataFrame:
    """Clicks per province (exact spelling) and ad per sliding window."""
    return ad_click_counts(spark, data_dir, size_s, slide_s, keys=("province", "ad_id"))


def numbered_clicks(clicks: DataFrame, zone: str = "UTC") -> DataFrame:
    """Number each click within its (user, ad, day) in (ts, seq) order.

    Every row is a click, replayed copies included. The numbering is a
    chunked running count, so one user hammering one ad all day is
    processed in one-minute pieces rather than as one sorted partition.
    """
    with_day = clicks.withColumn("day", local_day(F.col("ts"), zone))
    numbered = row_number(with_day, ["user_id", "ad_id", "day"], ["ts", "seq"],
                          F.floor(F.col("ts") / F.lit(TS_CHUNK_SECONDS)), "click_no")
    return numbered.withColumn("click_no", F.col("click_no").cast("int"))


def capped_clicks(spark: SparkSession, data_dir: str, cap: int = 100,
                  zone: str = "UTC") -> DataFrame:
    """Clicks numbered 1 to ``cap`` of each (user, ad, day)."""
    numbered = numbered_clicks(read_table(spark, data_dir, "ad_clicks"), zone)
    return numbered.filter(F.col("click_no") <= cap).select(
        "user_id", "ad_id", "province", "city", "ts", "seq", "day", "click_no")


def click_blacklist_alerts(spark: SparkSession, data_dir: str, cap: int = 100,
                           zone: str = "UTC", output_dir: str | None = None) -> DataFrame:
    """One alert per (user, ad, day) that reaches click ``cap + 1``.

    Passed clicks and alerts are written apart (see ``write_click_cap``),
    below ``output_dir`` or a new folder."""
    written = write_click_cap(spark, data_dir, output_dir or new_folder(spark, "click-cap"), cap, zone)
    return written.where("output = 'alert'").select(
        "user_id", "ad_id", "day", event_time("ts").alias("alert_ts"),
        F.col("seq").alias("alert_seq"))


def write_click_cap(spark: SparkSession, data_dir: str, output_dir: str, cap: int = 100,
                    zone: str = "UTC") -> DataFrame:
    """Write passed clicks and blacklist alerts as two outputs in one pass.

    The numbered clicks are tagged ``passed`` / ``alert`` / ``dropped`` and
    written once, partitioned by that tag, so the numbering runs once;
    dropped clicks are not written. Returns the written rows.
    """
    numbered = numbered_clicks(read_table(spark, data_dir, "ad_clicks"), zone)
    tagged = numbered.withColumn(
        "output", F.when(F.col("click_no") <= cap, F.lit("passed"))
        .when(F.col("click_no") == cap + 1, F.lit("alert"))).filter(F.col("output").isNotNull())
    return write_branches(tagged, "output", output_dir)


def capped_click_counts(spark: SparkSession, data_dir: str, cap: int = 100,
                        size_s: int = HOUR, slide_s: int = 300) -> DataFrame:
    """Clicks per user and ad per sliding window, after the daily cap."""
    kept = capped_clicks(spark, data_dir, cap).select("ts", "user_id", "ad_id")
    return sliding_counts(kept, "ts", size_s, slide_s, ["user_id", "ad_id"], "clicks")


def top_ads_hourly(spark: SparkSession, data_dir: str, n: int = 3,
                   size_s: int = HOUR) -> DataFrame:
    """Top ``n`` ads by clicks per tumbling hour."""
    clicks = read_table(spark, data_dir, "ad_clicks").select("ts", "ad_id")
    counts = tumbling(clicks, "ts", size_s, ["ad_id"], [F.count(F.lit(1)).alias("clicks")])
    ranked = per_window_rank(counts, ["window_end"],
                             [F.col("clicks").desc(), F.col("ad_id").asc()], n)
    return ranked.select("window_end", F.col("rank").cast("int"), "ad_id", "clicks")


# Independent SQL statement of each result (DuckDB dialect) over views named after the tables.
AD_CLICK_COUNTS_SQL = """
SELECT make_timestamp((ts // 5 + k) * 5 * 1000000) AS window_end, user_id, ad_id, count(*) AS clicks
FROM ad_clicks, range(1, 121) AS t(k) GROUP BY 1, 2, 3
"""

AD_CLICK_COUNTS_BY_PROVINCE_SQL = """
SELECT make_timestamp((ts // 5 + k) * 5 * 1000000) AS window_end, province, ad_id, count(*) AS clicks
FROM ad_clicks, range(1, 121) AS t(k) GROUP BY 1, 2, 3
"""

_NUMBERED_CLICKS_SQL = """
  SELECT *, CAST(ts // 86400 AS INTEGER) AS d,
         CAST(row_number() OVER (PARTITION BY user_id, ad_id, ts // 86400 ORDER BY ts, seq)
              AS INTEGER) AS click_no
  FROM ad_clicks
"""

CAPPED_CLICKS_SQL = f"""
WITH n AS ({_NUMBERED_CLICKS_SQL})
SELECT user_id, ad_id, province, city, ts, seq, DATE '1970-01-01' + d AS day, click_no
FROM n WHERE click_no <= 100
"""

CLICK_BLACKLIST_ALERTS_SQL = f"""
WITH n AS ({_NUMBERED_CLICKS_SQL})
SELECT user_id, ad_id, DATE '1970-01-01' + d AS day, make_timestamp(ts * 1000000) AS alert_ts,
       seq AS alert_seq
FROM n WHERE click_no = 101
"""

CAPPED_CLICK_COUNTS_SQL = f"""
WITH n AS ({_NUMBERED_CLICKS_SQL})
SELECT make_timestamp((ts // 300 + k) * 300 * 1000000) AS window_end, user_id, ad_id,
       count(*) AS clicks
FROM n, range(1, 13) AS t(k) WHERE click_no <= 100 GROUP BY 1, 2, 3
"""

TOP_ADS_HOURLY_SQL = """
WITH c AS (SELECT (ts // 3600 + 1) * 3600 AS e, ad_id, count(*) AS clicks FROM ad_clicks GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY clicks DESC, ad_id) AS rank FROM c)
SELECT make_timestamp(e * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, ad_id, clicks
FROM r WHERE rank <= 3
"""
