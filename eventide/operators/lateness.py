"""Late-data classes for tumbling windows under a bounded-disorder
watermark with allowed lateness, computed in batch.

The watermark a row meets is the largest event time seen earlier in its
source partition (smaller ``seq``, any key) minus the delay. A row is
``on_time`` when that watermark is still before its window end, ``late``
while it is within the allowed lateness after the end, else ``too_late``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import SEQ_CHUNK, running
from eventide.operators.windows import window_end_of
from eventide.sources.tables import SOURCE_PARTITION_SPAN


def source_of(seq: str = "seq") -> Column:
    """Number of the source partition that a row came from."""
    return F.floor(F.col(seq) / F.lit(SOURCE_PARTITION_SPAN))


def classify_lateness(df: DataFrame, delay_s: int, size_s: int, lateness_s: int,
                      ts: str = "ts", seq: str = "seq", before: DataFrame | None = None) -> DataFrame:
    """Add ``window_end`` and ``class`` to rows with epoch-second ``ts``.

    If earlier rows were handled elsewhere, ``before`` has the largest event
    time ``seen`` for each ``source`` partition (see ``source_of``).

    The earlier-rows maximum is a prefix maximum over arrival order, run
    as a chunked scan: each chunk of 2^20 offsets is one task and the
    per-chunk maxima carry across chunks, so a source partition with
    billions of rows is never sorted in one task.
    """
    staged = df.withColumn("_src", source_of(seq))
    seen = running(staged, ["_src"], [seq], F.floor(F.col(seq) / F.lit(SEQ_CHUNK)),
                   {"_seen": ("max", F.col(ts))}, exclusive=True)
    if before is not None:
        # One short row for each source partition.
        seen = seen.join(before.select(F.col("source").alias("_src"), F.col("seen").alias("_before")), "_src", "left") \
            .withColumn("_seen", F.greatest("_seen", "_before"))
    end = window_end_of(F.col(ts), size_s)
    wm = F.col("_seen") - F.lit(delay_s)
    cls = (F.when(F.col("_seen").isNull() | (wm < end), F.lit("on_time"))
           .when(wm < end + F.lit(lateness_s), F.lit("late"))
           .otherwise(F.lit("too_late")))
    return seen.select(*df.columns, F.timestamp_seconds(end).alias("window_end"), cls.alias("class"))
