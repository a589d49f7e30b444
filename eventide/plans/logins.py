"""Risk analyses over login attempts: failed-login pair alerts, repeated
failure patterns and strictly consecutive failures; and accounts that are
linked by the addresses they log in from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import event_time
from eventide.operators.graph import components
from eventide.operators.patterns import with_recent
from eventide.operators.scan import TS_CHUNK_SECONDS, running
from eventide.sources.tables import read_table


def _bucket() -> F.Column:
    return F.floor(F.col("ts") / F.lit(TS_CHUNK_SECONDS))


def failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_table(spark, data_dir, "logins").filter(F.col("event_type") == "fail")
            .select("user_id", "ts", "seq"))


def login_fail_alert(spark: SparkSession, data_dir: str, within_s: int = 2) -> DataFrame:
    """Failures of a user taken in disjoint pairs (1st-2nd, 3rd-4th, ...)
    in (ts, seq) order; a pair alerts when at most ``within_s`` apart.

    One chunked scan gives each failure both its position and the
    previous failure, so the pairing needs no per-user state.
    """
    fails = failures(spark, data_dir)
    prev = F.struct(F.col("ts").alias("_o0"), F.col("seq").alias("_o1"))
    scanned = running(fails, ["user_id"], ["ts", "seq"], _bucket(),
                      {"_before": ("sum", F.lit(1)), "_prev": ("max", prev)}, exclusive=True)
    second = scanned.filter((F.col("_before") % 2 == 1)
                            & (F.col("ts") - F.col("_prev._o0") <= F.lit(within_s)))
    return second.select(
        "user_id", event_time(F.col("_prev._o0")).alias("first_ts"),
        event_time("ts").alias("second_ts"), F.col("_prev._o1").alias("first_seq"),
        F.col("seq").alias("second_seq"))


def login_fail_pattern(spark: SparkSession, data_dir: str, within_s: int = 3) -> DataFrame:
    """Every run of two or three successive failures of a user whose span
    is less than ``within_s`` seconds; matches overlap.

    Each failure is taken as the end of a run: the two failures before it
    give the runs of length 2 and 3.
    """
    rows, w = with_recent(failures(spark, data_dir), ["user_id"], within_s)
    back = rows.select("user_id", "ts", "seq", "_recent", *[
        F.lag(c, n).over(w).alias(f"{c}{n}") for n in (1, 2) for c in ("ts", "seq")])

    def run(length: int, seqs: list[str]) -> F.Column:
        first = F.col(f"ts{length - 1}")
        return F.when(F.col("ts") - first < F.lit(within_s), F.struct(
            F.col(seqs[0]).alias("first_seq"), F.lit(length).alias("length"),
            event_time(first).alias("first_ts"), event_time("ts").alias("last_ts"), F.array(*seqs).alias("seqs")))

    runs = F.array_compact(F.array(run(2, ["seq1", "seq"]), run(3, ["seq2", "seq1", "seq"])))
    return back.filter(~F.col("_recent")).select("user_id", F.inline(runs))


def login_fail_strict_next(spark: SparkSession, data_dir: str, within_s: int = 3) -> DataFrame:
    """Neighbouring attempts of a user (successes included) that are both
    failures less than ``within_s`` seconds apart."""
    logins = read_table(spark, data_dir, "logins").select("user_id", "event_type", "ts", "seq")
    rows, w = with_recent(logins, ["user_id"], within_s)
    prev = rows.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in ("event_type", "ts", "seq")])
    hits = prev.filter(~F.col("_recent") & (F.col("event_type") == "fail") & (F.col("prev_event_type") == "fail")
                       & (F.col("ts") - F.col("prev_ts") < F.lit(within_s)))
    return hits.select("user_id", F.col("prev_seq").alias("first_seq"),
                       F.col("seq").alias("second_seq"),
                       event_time("prev_ts").alias("first_ts"), event_time("ts").alias("second_ts"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of users who share addresses they logged in from, directly or through others.

    Each user is tied to the smallest user of every address, so an address
    gives one link for each of its users, not one for each pair.
    """
    used = read_table(spark, data_dir, "logins").filter("event_type = 'success' AND ip != ''").select("user_id", "ip").distinct()
    lowest = used.groupBy("ip").agg(F.min("user_id").alias("first"))
    links = used.join(lowest, "ip").select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    roots = components(links).checkpoint()

    def rooted(rows: DataFrame, user: str) -> DataFrame:
        return rows.join(roots.withColumnRenamed("node", user), user, "left").withColumn("group_id", F.coalesce("root", user))

    users = rooted(used.select("user_id").distinct(), "user_id").select("user_id", "group_id")
    addresses = rooted(lowest, "first").groupBy("group_id").agg(F.count(F.lit(1)).alias("addresses"))
    sizes = users.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).join(addresses, "group_id")
    return users.join(sizes, "group_id").select("user_id", "group_id", "group_size", "addresses")


# Independent SQL statement of each result (DuckDB dialect) over views named after the tables.
LOGIN_FAIL_ALERT_SQL = """
WITH f AS (
  SELECT user_id, ts, seq, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS rn,
         lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS pts,
         lag(seq) OVER (PARTITION BY user_id ORDER BY ts, seq) AS pseq
  FROM logins WHERE event_type = 'fail')
SELECT user_id, make_timestamp(pts * 1000000) AS first_ts, make_timestamp(ts * 1000000) AS second_ts,
       pseq AS first_seq, seq AS second_seq
FROM f WHERE rn % 2 = 0 AND ts - pts <= 2
"""

LOGIN_FAIL_PATTERN_SQL = """
WITH f AS (
  SELECT user_id, ts, seq,
         lag(ts) OVER w AS t1, lag(seq) OVER w AS s1, lag(ts, 2) OVER w AS t2, lag(seq, 2) OVER w AS s2
  FROM logins WHERE event_type = 'fail'
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, s1 AS first_seq, 2 AS length, make_timestamp(t1 * 1000000) AS first_ts,
       make_timestamp(ts * 1000000) AS last_ts, [s1, seq] AS seqs
FROM f WHERE t1 IS NOT NULL AND ts - t1 < 3
UNION ALL
SELECT user_id, s2, 3, make_timestamp(t2 * 1000000), make_timestamp(ts * 1000000), [s2, s1, seq]
FROM f WHERE t2 IS NOT NULL AND ts - t2 < 3
"""

LOGIN_FAIL_STRICT_NEXT_SQL = """
WITH f AS (
  SELECT user_id, event_type, ts, seq,
         lag(event_type) OVER w AS pt, lag(ts) OVER w AS pts, lag(seq) OVER w AS pseq
  FROM logins WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, pseq AS first_seq, seq AS second_seq, make_timestamp(pts * 1000000) AS first_ts,
       make_timestamp(ts * 1000000) AS second_ts
FROM f WHERE event_type = 'fail' AND pt = 'fail' AND ts - pts < 3
"""
