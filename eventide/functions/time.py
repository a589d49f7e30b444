"""Time helpers: epoch seconds, UTC days, zone-aware parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def to_epoch_seconds(col: Column, dtype: T.DataType) -> Column:
    """Epoch seconds of a BIGINT-seconds or timestamp column."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_seconds(col.cast("timestamp"))
    return col


def event_time(col: Column | str) -> Column:
    """Timestamp from epoch seconds."""
    return F.timestamp_seconds(F.col(col) if isinstance(col, str) else col)


def local_day(ts_seconds: Column, zone: str = "UTC") -> Column:
    """Calendar date of epoch seconds in ``zone``, independent of the
    session time zone."""
    if zone.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return F.date_from_unix_date(F.floor(ts_seconds / F.lit(86400)).cast("int"))
    shifted = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(ts_seconds), zone))
    return F.date_from_unix_date(F.floor(shifted / F.lit(86400)).cast("int"))


def parse_local_time(text: Column, pattern: str, zone: str = "UTC") -> Column:
    """Parse ``text`` as a wall-clock time in ``zone``; null when invalid.

    The zone is appended to the text and parsed with it, so the result
    does not depend on the session time zone.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" " + zone)), F.lit(pattern + " VV"))
