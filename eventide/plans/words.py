"""Word counts over text lines: batch totals and running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.strings import split_dropping_trailing_empty
from eventide.operators.scan import SEQ_CHUNK, row_number
from eventide.sources.tables import read_table


def tokens(lines: DataFrame, sep: str = " ") -> DataFrame:
    """One row per token occurrence: ``seq``, 1-based ``pos``, ``word``.

    Lines are split at every single ``sep``; consecutive separators give
    empty tokens, leading empty tokens stay and trailing ones are
    dropped; an empty line is one empty token and a line of separators
    none. Everything else (tabs, carriage returns, punctuation, case)
    belongs to the token.
    """
    return lines.select("seq", F.posexplode(split_dropping_trailing_empty(F.col("line"), sep))
                        .alias("pos", "word")).withColumn("pos", (F.col("pos") + 1).cast("int"))


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct token, the empty token included."""
    words = tokens(read_table(spark, data_dir, "word_lines")).select("word")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_running(spark: SparkSession, data_dir: str, skip_empty: bool = False) -> DataFrame:
    """For every occurrence in (seq, pos) order, the count of its token so
    far. A chunked running count, so a very frequent word is counted in
    bounded arrival-order chunks."""
    occ = tokens(read_table(spark, data_dir, "word_lines"))
    if skip_empty:
        occ = occ.filter(F.col("word") != "")
    counted = row_number(occ, ["word"], ["seq", "pos"],
                         F.floor(F.col("seq") / F.lit(SEQ_CHUNK)), "cnt")
    return counted.select("seq", "pos", "word", F.col("cnt").cast("bigint"))


def word_count_running_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts with empty tokens dropped (positions unchanged)."""
    return word_count_running(spark, data_dir, skip_empty=True)


# Independent SQL statement of each result (DuckDB dialect). DuckDB's string_split keeps trailing empty
# parts, so they are trimmed from the line first.
_TOKENS_SQL = """
  SELECT seq, u.pos::INTEGER AS pos, u.word
  FROM (SELECT seq, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END AS parts FROM word_lines) s,
       LATERAL (SELECT unnest(parts) AS word, unnest(range(1, len(parts) + 1)) AS pos) u
"""

WORD_COUNT_BATCH_SQL = f"""
SELECT word, count(*) AS cnt FROM ({_TOKENS_SQL}) GROUP BY word
"""

WORD_COUNT_RUNNING_SQL = f"""
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM ({_TOKENS_SQL})
"""

WORD_COUNT_RUNNING_NONEMPTY_SQL = f"""
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM ({_TOKENS_SQL}) WHERE word <> ''
"""
