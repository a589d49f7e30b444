"""Strict parsers for raw text lines, with a quarantine for bad lines.

Each parser returns one *tagged* DataFrame: the typed fields plus a
``reason`` column that is null for a good line. ``parsed`` and
``quarantined`` split it; ``write_parsed_and_quarantine`` writes both in a
single pass, so at scale the lines are read and parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.strings import drop_one_trailing_cr, split_dropping_trailing_empty
from eventide.functions.time import parse_local_time
from eventide.sinks.files import write_and_read

ACCESS_LOG_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"
ACCESS_LOG_COLUMNS = ["seq", "ip", "user_id", "ts", "method", "url"]
SENSOR_LINE_COLUMNS = ["seq", "id", "ts", "level"]

_SIGNED_WHOLE = "^[+-]?[0-9]+\\z"


def tag_access_log(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse ``IP - USER dd/MM/yyyy:HH:mm:ss ZONE METHOD URL`` lines.

    One trailing carriage return is removed and the line is split at each
    single space, trailing empty fields dropped. Valid lines have at least 7 fields and a real date-time
    in field 3, read in ``zone`` (field 4, the written offset, is
    ignored). Text fields are kept exactly.
    """
    f = split_dropping_trailing_empty(drop_one_trailing_cr(F.col("line")), " ")
    ts = parse_local_time(f.getItem(3), ACCESS_LOG_TIME_PATTERN, zone)
    enough = F.size(f) >= 7
    reason = (F.when(~enough, F.lit("too_few_fields"))
              .when(ts.isNull(), F.lit("bad_time")))
    return lines.select(
        *lines.columns,
        F.when(enough, f.getItem(0)).alias("ip"),
        F.when(enough, f.getItem(1)).alias("user_id"),
        F.when(enough, ts).alias("ts"),
        F.when(enough, f.getItem(5)).alias("method"),
        F.when(enough, f.getItem(6)).alias("url"),
        reason.alias("reason"))


def tag_sensor_lines(lines: DataFrame) -> DataFrame:
    """Parse ``id,ts,level`` water-level lines strictly.

    One trailing carriage return is removed; the line is split at ``,``
    with trailing empty fields dropped. Valid lines keep at least 3
    fields, a whole number within 64 bits in field 1 and one within 32
    bits in field 2 (optional sign; no spaces, point or exponent). The id
    is kept exactly as written, even empty.
    """
    f = split_dropping_trailing_empty(drop_one_trailing_cr(F.col("line")), ",")
    enough = F.size(f) >= 3
    ts_text, level_text = f.getItem(1), f.getItem(2)
    staged = lines.select("seq", "line", f.alias("_f"), enough.alias("_enough"),
                          F.when(enough, ts_text).alias("_ts_text"),
                          F.when(enough, level_text).alias("_level_text"))
    ts = F.when(F.col("_ts_text").rlike(_SIGNED_WHOLE), F.expr("try_cast(_ts_text AS BIGINT)"))
    level = F.when(F.col("_level_text").rlike(_SIGNED_WHOLE),
                   F.expr("try_cast(_level_text AS INT)"))
    reason = (F.when(~F.col("_enough"), F.lit("too_few_fields"))
              .when(ts.isNull(), F.lit("bad_ts"))
              .when(level.isNull(), F.lit("bad_level")))
    return staged.select(
        "seq", "line", F.when(F.col("_enough"), F.col("_f").getItem(0)).alias("id"),
        ts.alias("ts"), level.alias("level"), reason.alias("reason"))


def parsed(tagged: DataFrame, columns: list[str]) -> DataFrame:
    return tagged.filter(F.col("reason").isNull()).select(*columns)


def quarantined(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("reason").isNotNull()).select("seq", "line", "reason")


def write_parsed_and_quarantine(tagged: DataFrame, columns: list[str],
                                output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write good rows and quarantined lines in one pass; return both as written.

    Rows are written once, partitioned by outcome: ``outcome=parsed``
    holds the typed columns, ``outcome=quarantine`` the seq, raw line and
    reason. Every input line lands in exactly one of them.
    """
    out = tagged.select(
        *[F.when(F.col("reason").isNull(), F.col(c)).alias(c) if c != "seq" else F.col(c)
          for c in columns],
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason",
        F.when(F.col("reason").isNull(), F.lit("parsed")).otherwise(F.lit("quarantine"))
        .alias("outcome"))
    written = write_and_read(out, output_dir, by="outcome")
    return (written.where("outcome = 'parsed'").select(*columns),
            written.where("outcome = 'quarantine'").select("seq", "line", "reason"))
