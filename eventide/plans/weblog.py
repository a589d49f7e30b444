"""Web access-log analyses: parsing with quarantine, hot pages per sliding
window, and requests with distinct client addresses per URL and hour."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.resources import map_with_resource
from eventide.operators.scan import neighbour, ts_bucket
from eventide.operators.windows import sliding_leaders, tumbling
from eventide.session import new_folder
from eventide.sources.parsing import (ACCESS_LOG_COLUMNS, parsed, quarantined,
                                      tag_access_log, write_parsed_and_quarantine)
from eventide.sources.tables import read_table

HOUR = 3600


def parse_access_log(spark: SparkSession, data_dir: str, zone: str = "UTC",
                     output_dir: str | None = None) -> DataFrame:
    """Typed records of the access-log lines that parse.

    The log is read and parsed once; records and quarantined lines are
    written apart, below ``output_dir`` or a new folder, and the records
    are returned as written."""
    tagged = tag_access_log(read_table(spark, data_dir, "access_log"), zone)
    return write_parsed_and_quarantine(tagged, ACCESS_LOG_COLUMNS,
                                       output_dir or new_folder(spark, "access-log"))[0]


def parsed_log(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """The records that parse, for analyses that write no log table."""
    return parsed(tag_access_log(read_table(spark, data_dir, "access_log"), zone),
                  ACCESS_LOG_COLUMNS)


def access_log_quarantine(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """The lines that do not parse, with their seq, raw text and reason."""
    return quarantined(tag_access_log(read_table(spark, data_dir, "access_log"), zone))


def access_log_pseudonyms(spark: SparkSession, data_dir: str,
                          key: Callable[[], AbstractContextManager[bytes]] = lambda: nullcontext(b"example-key")) -> DataFrame:
    """The parsed log with keyed pseudonyms in place of addresses and user names.

    A pseudonym is the HMAC-SHA-256 of the exact text in hexadecimal digits;
    ``-`` and empty texts stay. ``key`` gives a context manager that each task
    enters to get the key's bytes, so the key is in no plan or setting.
    """
    def hide(secret: bytes, rows: pd.DataFrame) -> pd.DataFrame:
        def pseudonym(text: str) -> str:
            return text if text in ("", "-") else hmac.digest(secret, text.encode(), hashlib.sha256).hex()

        known = {text: pseudonym(text) for name in ("visitor", "account") for text in rows[name].unique()}
        return rows.assign(visitor=rows["visitor"].map(known), account=rows["account"].map(known))

    log = parsed_log(spark, data_dir).select("seq", F.col("ip").alias("visitor"), F.col("user_id").alias("account"), "ts", "method", "url")
    return map_with_resource(log, key, hide, log.schema)


def page_transitions(spark: SparkSession, data_dir: str, within_s: int = 1800) -> DataFrame:
    """How often visitors go straight from one page to the next.

    A visitor is a client address. Each request and the visitor's next one
    make a transition if at most ``within_s`` seconds lie between them;
    ``share`` is the transition's part of all that leave the same page.
    """
    log = parsed_log(spark, data_dir).select("ip", F.unix_timestamp("ts").alias("ts"), "seq", "url")
    steps = neighbour(log, ["ip"], ["ts", "seq"], ts_bucket(), {"url": F.col("url"), "ts": F.col("ts")},
                      following=True, prefix="next_")
    counts = (steps.where(F.col("next_ts") - F.col("ts") <= within_s)
              .groupBy(F.col("url").alias("from_url"), F.col("next_url").alias("to_url"))
              .agg(F.count(F.lit(1)).alias("transitions")))
    leaving = counts.groupBy("from_url").agg(F.sum("transitions").alias("_all"))
    return counts.join(leaving, "from_url").select(
        "from_url", "to_url", "transitions", (F.col("transitions") / F.col("_all")).alias("share"))


def hot_pages(spark: SparkSession, data_dir: str, n: int = 3, size_s: int = 600,
              slide_s: int = 5) -> DataFrame:
    """Top ``n`` URLs by requests per sliding window (10 min every 5 s)."""
    logs = parsed_log(spark, data_dir).select("ts", "url")
    return sliding_leaders(logs, "ts", size_s, slide_s, "url", "views", n)


def page_unique_ips_hourly(spark: SparkSession, data_dir: str, size_s: int = HOUR) -> DataFrame:
    """Requests and exact distinct client addresses per URL and hour."""
    logs = parsed_log(spark, data_dir).select("ts", "url", "ip")
    return tumbling(logs, "ts", size_s, ["url"], [
        F.count(F.lit(1)).alias("views"), F.count_distinct("ip").alias("unique_ips")])


# Independent SQL statement of each result (DuckDB dialect). The parse keeps lines with at least seven
# space-separated fields whose field 3 is a valid dd/MM/yyyy:HH:mm:ss time.
_PARSED_LOG_SQL = """
  SELECT seq, f[1] AS ip, f[2] AS user_id, t AS ts, f[6] AS method, f[7] AS url
  FROM (
    SELECT seq, f, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS t
    FROM (SELECT seq, string_split(rtrim(CASE WHEN suffix(line, chr(13))
                                        THEN line[1:length(line) - 1] ELSE line END, ' '), ' ') AS f
          FROM access_log))
  WHERE len(f) >= 7 AND t IS NOT NULL
"""

PARSE_ACCESS_LOG_SQL = _PARSED_LOG_SQL

PAGE_TRANSITIONS_SQL = f"""
WITH p AS ({_PARSED_LOG_SQL}),
s AS (SELECT url, ts, lead(url) OVER w AS next_url, lead(ts) OVER w AS next_ts
      FROM p WINDOW w AS (PARTITION BY ip ORDER BY ts, seq)),
c AS (SELECT url, next_url, count(*) AS n FROM s
      WHERE epoch(next_ts) - epoch(ts) <= 1800 GROUP BY 1, 2)
SELECT url AS from_url, next_url AS to_url, n AS transitions, n / sum(n) OVER (PARTITION BY url) AS share
FROM c
"""

HOT_PAGES_SQL = f"""
WITH p AS ({_PARSED_LOG_SQL}),
c AS (SELECT (epoch(ts)::BIGINT // 5 + k) * 5 AS e, url, count(*) AS views
      FROM p, range(1, 121) AS t(k) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY views DESC, url) AS rank FROM c)
SELECT make_timestamp(e * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, url, views
FROM r WHERE rank <= 3
"""

PAGE_UNIQUE_IPS_HOURLY_SQL = f"""
WITH p AS ({_PARSED_LOG_SQL})
SELECT make_timestamp((epoch(ts)::BIGINT // 3600 + 1) * 3600 * 1000000) AS window_end, url,
       count(*) AS views, count(DISTINCT ip) AS unique_ips
FROM p GROUP BY 1, 2
"""
