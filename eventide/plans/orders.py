"""Order analyses: payment timeouts, create-to-pay matching, and payment
to provider-receipt reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import event_time
from eventide.operators.joins import interval_join
from eventide.operators.patterns import first_later
from eventide.sources.tables import read_table


def payment_status(create: str, pay: str, timeout_s: int) -> Column:
    """Status of an order from its earliest create and earliest pay, in epoch seconds."""
    return (F.when(F.col(create).isNull(), F.lit("missing_create"))
            .when(F.col(pay).isNull(), F.lit("unpaid"))
            .when(F.col(pay) - F.col(create) <= F.lit(timeout_s), F.lit("paid"))
            .otherwise(F.lit("paid_late")))


def order_timeout(spark: SparkSession, data_dir: str, timeout_s: int = 900) -> DataFrame:
    """Status per order from its earliest create and earliest pay.

    ``paid`` when the gap is at most ``timeout_s`` (negative gaps
    included), ``paid_late`` beyond it, ``unpaid`` without a pay and
    ``missing_create`` without a create. One hash aggregate per order, so
    replays and second payments cost nothing extra.
    """
    ev = (read_table(spark, data_dir, "order_events")
          .filter(F.col("event_type").isin("create", "pay")).select("order_id", "event_type", "ts"))
    per = ev.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("c"),
        F.min(F.when(F.col("event_type") == "pay", F.col("ts"))).alias("p"))
    return per.select("order_id", payment_status("c", "p", timeout_s).alias("status"), event_time("c").alias("create_ts"),
                      event_time("p").alias("pay_ts"))


def _creates_with_next_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = (read_table(spark, data_dir, "order_events")
          .filter(F.col("event_type").isin("create", "pay"))
          .select("order_id", "event_type", "tx_id", "ts", "seq"))
    return first_later(ev, ["order_id"], F.col("event_type") == "create",
                       F.col("event_type") == "pay", {"tx_id": F.col("tx_id")})


def order_pay_matches(spark: SparkSession, data_dir: str, within_s: int = 900) -> DataFrame:
    """Each create paired with the first later pay of its order when that
    pay comes less than ``within_s`` seconds later."""
    c = _creates_with_next_pay(spark, data_dir)
    hit = c.filter(F.col("_next").isNotNull() & (F.col("_next.ts") - F.col("ts") < within_s))
    return hit.select("order_id", event_time("ts").alias("create_ts"),
                      event_time(F.col("_next.ts")).alias("pay_ts"),
                      F.col("seq").alias("create_seq"), F.col("_next.seq").alias("pay_seq"),
                      F.col("_next.tx_id").alias("tx_id"))


def order_pay_timeouts(spark: SparkSession, data_dir: str, within_s: int = 900) -> DataFrame:
    """Creates whose first later pay is missing or ``within_s`` or more
    seconds away, with their deadline."""
    c = _creates_with_next_pay(spark, data_dir)
    miss = c.filter(F.col("_next").isNull() | (F.col("_next.ts") - F.col("ts") >= within_s))
    return miss.select("order_id", event_time("ts").alias("create_ts"),
                       F.col("seq").alias("create_seq"),
                       event_time(F.col("ts") + F.lit(within_s)).alias("deadline_ts"))


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_table(spark, data_dir, "order_events")
            .filter((F.col("event_type") == "pay") & (F.col("tx_id") != ""))
            .select("tx_id", "order_id", F.col("ts").alias("pay_ts"), F.col("seq").alias("pay_seq")))


def _receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_table(spark, data_dir, "receipts").filter(F.col("tx_id") != "")
            .select("tx_id", "pay_channel", F.col("ts").alias("receipt_ts"),
                    F.col("seq").alias("receipt_seq")))


def _matched_pairs(spark: SparkSession, data_dir: str, lower_s: int, upper_s: int) -> DataFrame:
    return interval_join(_payments(spark, data_dir), _receipts(spark, data_dir), ["tx_id"],
                         "pay_ts", "receipt_ts", lower_s, upper_s)


def payment_reconciliation(spark: SparkSession, data_dir: str, lower_s: int = -300,
                           upper_s: int = 300) -> DataFrame:
    """Payments and receipts of the same transaction within the band."""
    pairs = _matched_pairs(spark, data_dir, lower_s, upper_s)
    return pairs.select("tx_id", "order_id", event_time("pay_ts").alias("pay_ts"),
                        event_time("receipt_ts").alias("receipt_ts"), "pay_channel",
                        "pay_seq", "receipt_seq")


def reconciliation_exceptions(spark: SparkSession, data_dir: str, lower_s: int = -300,
                              upper_s: int = 300) -> DataFrame:
    """Payments without a receipt in range and receipts without a payment
    in range, each classified by whether its transaction exists at all on
    the other side.

    Both sides are shuffled once, cut into time buckets as wide as the band.
    Each row stands in its own bucket, and as a candidate in the few that it
    may match in; a range frame counts a row's candidates of the other side.
    """
    pays = _payments(spark, data_dir).select(
        "tx_id", "order_id", F.col("pay_ts").alias("ts"), F.col("pay_seq").alias("seq"), F.lit(True).alias("_pay"))
    recs = _receipts(spark, data_dir).select(
        "tx_id", F.lit(None).cast("bigint").alias("order_id"), F.col("receipt_ts").alias("ts"),
        F.col("receipt_seq").alias("seq"), F.lit(False).alias("_pay"))
    both = pays.unionByName(recs)

    width = F.lit(max(upper_s - lower_s, 1))
    low = F.when(F.col("_pay"), F.lit(lower_s)).otherwise(F.lit(-upper_s))
    high = F.when(F.col("_pay"), F.lit(upper_s)).otherwise(F.lit(-lower_s))
    matching = F.sequence(F.floor((F.col("ts") + low) / width), F.floor((F.col("ts") + high) / width))
    candidates = F.transform(matching, lambda b: F.struct(b.alias("_bucket"), F.lit(False).alias("_own")))
    own = F.array(F.struct(F.floor(F.col("ts") / width).alias("_bucket"), F.lit(True).alias("_own")))
    placed = both.select("*", F.inline(F.concat(own, F.coalesce(candidates, F.slice(own, 1, 0)))))

    w = Window.partitionBy("tx_id", "_bucket").orderBy("ts")
    receipts = F.count(F.when(~F.col("_own") & ~F.col("_pay"), 1)).over(w.rangeBetween(lower_s, upper_s))
    payments = F.count(F.when(~F.col("_own") & F.col("_pay"), 1)).over(w.rangeBetween(-upper_s, -lower_s))
    lone = placed.select("*", receipts.alias("_receipts"), payments.alias("_payments")).filter(
        F.col("_own") & (F.when(F.col("_pay"), F.col("_receipts")).otherwise(F.col("_payments")) == 0))

    sides = both.groupBy("tx_id").agg((F.min("_pay") != F.max("_pay")).alias("_on_both"))
    kind = F.concat(F.when(F.col("_pay"), "payment").otherwise("receipt"),
                    F.when(F.col("_on_both"), "_out_of_range")
                    .otherwise(F.when(F.col("_pay"), "_no_receipt").otherwise("_no_payment")))
    return lone.join(sides, "tx_id").select(kind.alias("kind"), "tx_id", "seq", event_time("ts").alias("ts"), "order_id")


# Independent SQL statement of each result (DuckDB dialect) over views named after the tables.
ORDER_TIMEOUT_SQL = """
WITH o AS (
  SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS c,
         min(ts) FILTER (WHERE event_type = 'pay') AS p
  FROM order_events WHERE event_type IN ('create', 'pay') GROUP BY order_id)
SELECT order_id,
       CASE WHEN c IS NULL THEN 'missing_create' WHEN p IS NULL THEN 'unpaid'
            WHEN p - c <= 900 THEN 'paid' ELSE 'paid_late' END AS status,
       make_timestamp(c * 1000000) AS create_ts, make_timestamp(p * 1000000) AS pay_ts
FROM o
"""

_NEXT_PAY_SQL = """
  SELECT c.order_id, c.ts, c.seq,
         (SELECT min({'ts': p.ts, 'seq': p.seq, 'tx_id': p.tx_id}) FROM order_events p
          WHERE p.event_type = 'pay' AND p.order_id = c.order_id
            AND (p.ts > c.ts OR (p.ts = c.ts AND p.seq > c.seq))) AS np
  FROM order_events c WHERE c.event_type = 'create'
"""

ORDER_PAY_MATCHES_SQL = f"""
WITH n AS ({_NEXT_PAY_SQL})
SELECT order_id, make_timestamp(ts * 1000000) AS create_ts, make_timestamp(np.ts * 1000000) AS pay_ts,
       seq AS create_seq, np.seq AS pay_seq, np.tx_id AS tx_id
FROM n WHERE np.ts - ts < 900
"""

ORDER_PAY_TIMEOUTS_SQL = f"""
WITH n AS ({_NEXT_PAY_SQL})
SELECT order_id, make_timestamp(ts * 1000000) AS create_ts, seq AS create_seq,
       make_timestamp((ts + 900) * 1000000) AS deadline_ts
FROM n WHERE np IS NULL OR np.ts - ts >= 900
"""

_PAIRS_SQL = """
  SELECT p.tx_id, p.order_id, p.ts AS pts, r.ts AS rts, r.pay_channel, p.seq AS pseq, r.seq AS rseq
  FROM order_events p JOIN receipts r
    ON p.tx_id = r.tx_id AND r.ts BETWEEN p.ts - 300 AND p.ts + 300
  WHERE p.event_type = 'pay' AND p.tx_id <> '' AND r.tx_id <> ''
"""

PAYMENT_RECONCILIATION_SQL = f"""
SELECT tx_id, order_id, make_timestamp(pts * 1000000) AS pay_ts,
       make_timestamp(rts * 1000000) AS receipt_ts, pay_channel, pseq AS pay_seq, rseq AS receipt_seq
FROM ({_PAIRS_SQL})
"""

RECONCILIATION_EXCEPTIONS_SQL = f"""
WITH m AS ({_PAIRS_SQL}),
p AS (SELECT * FROM order_events WHERE event_type = 'pay' AND tx_id <> ''),
r AS (SELECT * FROM receipts WHERE tx_id <> '')
SELECT CASE WHEN EXISTS (SELECT 1 FROM r WHERE r.tx_id = p.tx_id) THEN 'payment_out_of_range'
            ELSE 'payment_no_receipt' END AS kind,
       tx_id, seq, make_timestamp(ts * 1000000) AS ts, order_id
FROM p WHERE seq NOT IN (SELECT pseq FROM m)
UNION ALL
SELECT CASE WHEN EXISTS (SELECT 1 FROM p WHERE p.tx_id = r.tx_id) THEN 'receipt_out_of_range'
            ELSE 'receipt_no_payment' END,
       tx_id, seq, make_timestamp(ts * 1000000), CAST(NULL AS BIGINT)
FROM r WHERE seq NOT IN (SELECT rseq FROM m)
"""
