"""String expressions with the exact tokenising rules the jobs use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def drop_one_trailing_cr(line: Column) -> Column:
    """Remove a single trailing carriage return, if any."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_dropping_trailing_empty(text: Column, sep: str) -> Column:
    """Split at every occurrence of the literal ``sep`` and drop trailing
    empty parts, keeping leading and inner ones.

    An empty string gives one empty part; a string made only of separators
    gives no parts. ``sep`` is taken literally, not as a pattern.
    """
    parts = F.split(text, _quote(sep), -1)
    last = F.array_max(F.transform(parts, lambda part, n: F.when(part != "", n + 1).otherwise(0)))
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, last))


def _quote(sep: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in sep)


def utf16_length(text: Column) -> Column:
    """Number of UTF-16 code units: characters outside the Basic
    Multilingual Plane count twice."""
    supplementary = F.length(text) - F.length(F.regexp_replace(text, "[\\x{10000}-\\x{10FFFF}]", ""))
    return (F.length(text) + supplementary).cast("int")


def shortest_double_text(value: Column) -> Column:
    """Shortest decimal text that reads back as the same double, with at
    least one digit after the point (35.8, 10.0, -3.5).

    Spark's double-to-string cast already yields the shortest round-trip
    digits. It writes very large and very small values with an exponent
    (1.5E7), which is expanded here.
    """
    s = value.cast("string")
    digits = F.regexp_replace(F.regexp_replace(s, "E.*|[-.]", ""), "(?<=.)0$", "")
    power = F.regexp_extract(s, "E(-?[0-9]+)", 1).try_cast("int")
    large = F.rpad(digits, F.greatest(F.length(digits), power + 1), "0")
    fraction = F.substring(large, power + 2, F.length(large))
    expanded = F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)) \
        .otherwise(F.concat(F.left(large, power + 1), F.lit("."), F.when(fraction == "", "0").otherwise(fraction)))
    return F.when(~s.contains("E"), s).otherwise(F.concat(F.when(value < 0, "-").otherwise(""), expanded))
