"""Alerts about logins from addresses that never worked for a user before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventide.functions.time import event_time
from eventide.operators.scan import running, ts_bucket
from eventide.sources.replay import rows_where, with_event_time
from eventide.sources.tables import read_table
from eventide.streaming.folds import carried_job, in_event_order, results
from eventide.streaming.runner import StreamWorkspace, run_replayed

_KEYS, _ORDER = ["user_id", "ip"], ["ts", "seq"]


def _new_addresses(batch: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Alerts of a micro-batch, and what is known of each user's addresses after it."""
    worked = F.when(F.col("event_type") == "success", 1).otherwise(0)
    failed = F.when(F.col("event_type") == "fail", 1).otherwise(0)
    rows = running(batch, _KEYS, _ORDER, ts_bucket(), {"_fails": ("sum", failed), "_here": ("max", worked)}, exclusive=True)
    rows = running(rows, ["user_id"], _ORDER, ts_bucket(), {"_anywhere": ("max", worked)}, exclusive=True)
    users = known.groupBy("user_id").agg(F.max("worked").alias("_ever"))
    rows = rows.join(known, _KEYS, "left").join(users, "user_id", "left")
    here, anywhere = F.coalesce(F.greatest("_here", "worked"), F.lit(0)), F.coalesce(F.greatest("_anywhere", "_ever"), F.lit(0))
    alerts = rows.filter((F.col("event_type") == "success") & (here == 0) & (anywhere == 1)) \
        .select(*_KEYS, "ts", "seq", (F.col("_fails") + F.coalesce("fails", F.lit(0))).alias("fails"))
    now = batch.groupBy(*_KEYS).agg(F.sum(failed).alias("_failed"), F.max(worked).alias("_worked")).join(known, _KEYS, "left")
    return alerts, now.select(*_KEYS, (F.col("_failed") + F.coalesce("fails", F.lit(0))).alias("fails"),
                              F.greatest("_worked", "worked").alias("worked"))


def new_address_logins_job(logins: DataFrame, folder: str, delay: str = "2 minutes") -> DataStreamWriter:
    """Successful logins from an address that is new to a user who has logged in before.

    ``fails`` counts the user's earlier failures from that address. An
    address that worked once stays known.
    """
    rows = with_event_time(rows_where(logins, F.col("ip") != ""), delay)
    rows = in_event_order(rows.select(*_KEYS, "event_type", *_ORDER, "event_ts"), _KEYS)
    return carried_job(rows, folder, _KEYS, "user_id LONG, ip STRING, fails LONG, worked INT", _new_addresses)


def new_address_logins_stream(spark: SparkSession, data_dir: str, delay: str = "2 minutes") -> DataFrame:
    """New-address alerts from the login table in arrival order."""
    ws = StreamWorkspace(spark, "new-addresses")
    out = ws.output("alerts")
    run_replayed(spark, read_table(spark, data_dir, "logins"), ws, lambda rows: new_address_logins_job(rows, out, delay))
    return results(spark, out).select("user_id", "ip", event_time("ts").alias("login_ts"), "seq", "fails")


# Independent SQL statement of the alerts (DuckDB dialect).
NEW_ADDRESS_LOGINS_SQL = """
WITH l AS (SELECT *, event_type = 'success' AS ok FROM logins WHERE ip <> ''),
     w AS (SELECT *, count(*) FILTER (ok) OVER (PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS anywhere,
                  count(*) FILTER (ok) OVER a AS here, count(*) FILTER (event_type = 'fail') OVER a AS fails
           FROM l WINDOW a AS (PARTITION BY user_id, ip ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT user_id, ip, to_timestamp(ts)::TIMESTAMP AS login_ts, seq, fails FROM w WHERE ok AND anywhere > 0 AND here = 0
"""
