"""What users buy together, come back for and might buy next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.windows import per_window_rank
from eventide.sources.tables import read_table

# Items of one user that are paired in one task.
BLOCK_ITEMS = 1000


def common_buyers(bought: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``item_id``, ``other_item_id`` and their exact number of common ``buyers``, once for each pair.

    ``bought`` has distinct ``user_id`` and ``item_id``. The counts are the
    product of this sparse matrix with itself. Each user's items are cut into
    blocks of about ``block_items``, and every block is multiplied with all
    of the user's items on its own, so a user who bought everything is
    divided among many tasks. Products are added up before the shuffle.
    """
    blocks = bought.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block_items).cast("int").alias("blocks"))
    rows = bought.join(blocks, "user_id")
    one = rows.select("user_id", F.pmod(F.xxhash64("item_id"), F.col("blocks")).cast("int").alias("block"), "item_id")
    every = rows.select("user_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                        F.col("item_id").alias("other_item_id"))
    return one.join(every, ["user_id", "block"]).filter("item_id < other_item_id") \
        .groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("buyers"))


def also_bought_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every bought item, the ``n`` other items with the most common buyers."""
    bought = read_table(spark, data_dir, "user_behavior").filter("behavior = 'buy'").select("user_id", "item_id").distinct()
    pairs = common_buyers(bought)
    both = F.array(F.struct("item_id", "other_item_id"),
                   F.struct(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id")))
    ranked = per_window_rank(pairs.select("buyers", F.inline(both)), ["item_id"], [F.desc("buyers"), F.asc("other_item_id")], n)
    return ranked.select("item_id", F.col("rank").cast("int"), "other_item_id", "buyers")


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen on each day, how many are active on each later day, and their share."""
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int"))
    active = read_table(spark, data_dir, "user_behavior").select("user_id", day.alias("day")).distinct()
    first = active.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    counts = active.join(first, "user_id").groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_no")) \
        .agg(F.count(F.lit(1)).alias("active"))
    # One row for each pair of days: all of a cohort are active on its first.
    cohort = Window.partitionBy("cohort_day").orderBy("day_no")
    return counts.withColumn("share", F.col("active") / F.first("active").over(cohort))


# Independent SQL statement of each result (DuckDB dialect).
ALSO_BOUGHT_ITEMS_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy'),
     c AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS buyers
           FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, other_item_id) AS INTEGER) AS rank,
       other_item_id, buyers
FROM c QUALIFY rank <= 10
"""

USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day FROM user_behavior),
     f AS (SELECT user_id, min(day) AS cohort_day FROM a GROUP BY user_id),
     s AS (SELECT cohort_day, count(*) AS users FROM f GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_no, count(*) AS active, count(*) / any_value(users) AS share
FROM a JOIN f USING (user_id) JOIN s USING (cohort_day) GROUP BY ALL
"""
