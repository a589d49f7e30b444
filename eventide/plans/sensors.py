"""Sensor monitoring: filters and routing, running aggregates, alerts,
event-time windows with late data, and the registered functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import udfs
from eventide.functions.strings import shortest_double_text, split_dropping_trailing_empty, utf16_length
from eventide.functions.time import event_time
from eventide.operators.rolling import (count_windows, over_last_rows, retract_changelog,
                                        rising_alerts)
from eventide.operators.lateness import classify_lateness
from eventide.operators.routing import select_branches, tag_by_threshold, union_all, write_branches
from eventide.operators.scan import SEQ_CHUNK, TS_CHUNK_SECONDS, neighbour, running
from eventide.operators.windows import sessionize, tumbling
from eventide.session import new_folder
from eventide.sinks.files import write_and_read
from eventide.sources.parsing import (SENSOR_LINE_COLUMNS, tag_sensor_lines,
                                      write_parsed_and_quarantine)
from eventide.sources.tables import read_table

READINGS = "sensor_readings"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, READINGS)


def known_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a temperature."""
    return readings(spark, data_dir).filter(F.col("temperature").isNotNull())


def _seq_bucket() -> F.Column:
    return F.floor(F.col("seq") / F.lit(SEQ_CHUNK))


def _ts_bucket() -> F.Column:
    return F.floor(F.col("ts") / F.lit(TS_CHUNK_SECONDS))


# --- filters, projections and routing -------------------------------------

def sensor_prefix_filter(spark: SparkSession, data_dir: str, prefix: str = "sensor_1") -> DataFrame:
    """Readings whose id starts with ``prefix`` (case-sensitive)."""
    return readings(spark, data_dir).filter(F.col("id").startswith(prefix)) \
        .select("id", "ts", "temperature", "seq")


def sensor_select_where(spark: SparkSession, data_dir: str, sensor: str = "sensor_1",
                        use_sql: bool = True) -> DataFrame:
    """id and temperature of one sensor, as a relational query over the
    readings, which are registered as a named table (``use_sql``), or as
    expressions."""
    df = readings(spark, data_dir)
    df.createOrReplaceTempView(READINGS)
    if use_sql:
        return spark.sql(f"SELECT id, temperature FROM {READINGS} WHERE id = :sensor",
                         args={"sensor": sensor})
    return df.select("id", "temperature").where(F.col("id") == sensor)


def prefixed_known(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    return known_readings(spark, data_dir).filter(F.col("id").startswith(prefix))


def sensor_split_select(spark: SparkSession, data_dir: str, prefix: str = "sensor_1",
                        threshold: float = 30.0, tags: tuple[str, ...] = ("high", "low")
                        ) -> DataFrame:
    """Readings tagged ``high`` (above ``threshold``) or ``low``, with the
    chosen branches selected."""
    tagged = prefixed_known(spark, data_dir, prefix).select(
        "id", "ts", "temperature", "seq", tag_by_threshold(F.col("temperature"), threshold)
        .alias("tag"))
    return select_branches(tagged, tags)


def sensor_side_output(spark: SparkSession, data_dir: str, threshold: float = 30.0,
                       output_dir: str | None = None) -> DataFrame:
    """Write the main output (above ``threshold``) and the side output
    ``low`` apart, below ``output_dir`` or a new folder, and return the
    written rows with their ``branch``."""
    tagged = known_readings(spark, data_dir).select(
        "seq", "id", "ts", "temperature",
        tag_by_threshold(F.col("temperature"), threshold).alias("branch"))
    return write_branches(tagged, "branch", output_dir or new_folder(spark, "side-output"))


def sensor_warning_comap(spark: SparkSession, data_dir: str, prefix: str = "sensor_1",
                         threshold: float = 30.0) -> DataFrame:
    """High readings as ``(id, temperature, warning)`` and the rest as
    ``(id, healthy)``, two differently shaped branches merged into one."""
    base = prefixed_known(spark, data_dir, prefix)
    warnings = base.filter(F.col("temperature") > threshold).select(
        "seq", "id", "temperature", F.lit("warning").alias("status"))
    healthy = base.filter(~(F.col("temperature") > threshold)).select(
        "seq", "id", F.lit("healthy").alias("status"))
    return union_all(warnings, healthy).select("seq", "id", "temperature", "status")


def sensor_union_all(spark: SparkSession, data_dir: str, prefix: str = "sensor_1",
                     threshold: float = 30.0) -> DataFrame:
    """The high, low and all-readings branches unioned with duplicates.

    Every reading goes to its tag branch and to ``all``; the branches are
    produced by one scan that emits each reading under both names rather
    than by scanning the table once per branch.
    """
    base = prefixed_known(spark, data_dir, prefix)
    tag = tag_by_threshold(F.col("temperature"), threshold)
    return base.select("id", "ts", "temperature", "seq",
                       F.explode(F.array(tag, F.lit("all"))).alias("source"))


# --- functions ----------------------------------------------------------

def sensor_hash_code(spark: SparkSession, data_dir: str, factor: int = 23,
                     use_sql: bool = True) -> DataFrame:
    """Scaled 32-bit hash of each id through the registered function."""
    df = readings(spark, data_dir).select("seq", "id")
    name = udfs.register_hash_code(spark)
    if use_sql:
        df.createOrReplaceTempView("sensor_ids")
        return spark.sql(f"SELECT seq, id, {name}(id, {int(factor)}) AS hash_code FROM sensor_ids")
    return df.select("seq", "id", udfs.hash_code("id", factor).alias("hash_code"))


def sensor_id_split(spark: SparkSession, data_dir: str, sep: str = "_",
                    use_sql: bool = False) -> DataFrame:
    """Each reading joined to the parts of its id and their lengths.

    The table function is registered for SQL use; ``use_sql`` applies it,
    otherwise a native expression gives the same rows faster."""
    df = readings(spark, data_dir).select("seq", "id", "ts")
    name = udfs.register_split_udtf(spark)
    if use_sql:
        df.createOrReplaceTempView("sensor_ids")
        return spark.sql(
            f"SELECT r.seq, r.id, timestamp_seconds(r.ts) AS ts, p.pos, p.word, p.length "
            f"FROM sensor_ids r, LATERAL {name}(r.id, :sep) p", args={"sep": sep})
    parts = df.select("seq", "id", event_time("ts").alias("ts"),
                      F.posexplode(split_dropping_trailing_empty(F.col("id"), sep))
                      .alias("pos", "word"))
    return parts.select("seq", "id", "ts", (F.col("pos") + 1).cast("int").alias("pos"), "word",
                        utf16_length(F.col("word")).alias("length"))


def sensor_rich_map(spark: SparkSession, data_dir: str, suffix: str = "temperature") -> DataFrame:
    """``id + suffix`` per reading, by a per-task map with setup/teardown."""
    df = readings(spark, data_dir).select("seq", "id")
    return df.mapInPandas(lambda it: udfs.rich_map(it, suffix), "seq long, value string")


def reading_text() -> F.Column:
    """``SensorReading(id,ts,temperature)`` text of a reading."""
    return F.concat(F.lit("SensorReading("), F.col("id"), F.lit(","), F.col("ts").cast("string"),
                    F.lit(","), shortest_double_text(F.col("temperature")), F.lit(")"))


# --- aggregates ------------------------------------------------------------

def sensor_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per sensor id."""
    return readings(spark, data_dir).groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))


def sensor_retract_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract/add changelog of the running count per id in seq order."""
    return retract_changelog(readings(spark, data_dir).select("id", "seq"), ["id"], "seq",
                             _seq_bucket())


def sensor_rolling_min(spark: SparkSession, data_dir: str, prefix: str = "sensor_1") -> DataFrame:
    """Running minimum per id in arrival order, other fields from the id's
    first reading."""
    base = prefixed_known(spark, data_dir, prefix).select("id", "ts", "temperature", "seq")
    run = running(base, ["id"], ["seq"], _seq_bucket(), {
        "run_min": ("min", F.col("temperature")), "first": ("min", F.struct("seq", "ts"))})
    return run.select("id", "first.ts", F.col("run_min").alias("temperature"), "seq")


def sensor_rolling_min_by(spark: SparkSession, data_dir: str, prefix: str = "sensor_1") -> DataFrame:
    """Per reading, the whole reading holding the running minimum (the
    earliest-arrived on ties)."""
    base = prefixed_known(spark, data_dir, prefix).select("id", "ts", "temperature", "seq")
    best = F.struct(F.col("temperature").alias("t"), F.col("seq").alias("s"), F.col("ts").alias("ts"))
    run = running(base, ["id"], ["seq"], _seq_bucket(), {"_m": ("min", best)})
    return run.select("seq", "id", F.col("_m.ts").alias("min_ts"),
                      F.col("_m.t").alias("min_temperature"), F.col("_m.s").alias("min_seq"))


def sensor_rolling_reduce(spark: SparkSession, data_dir: str, prefix: str = "sensor_1") -> DataFrame:
    """Running minimum carried with each reading's own (last-arrived) ts."""
    base = prefixed_known(spark, data_dir, prefix).select("id", "ts", "temperature", "seq")
    run = running(base, ["id"], ["seq"], _seq_bucket(), {"run_min": ("min", F.col("temperature"))})
    return run.select("id", "ts", F.col("run_min").alias("temperature"), "seq")


def sensor_over_rows(spark: SparkSession, data_dir: str, rows: int = 2) -> DataFrame:
    """Count and mean temperature over each reading and the id's two
    previous readings in (ts, seq) order."""
    base = readings(spark, data_dir).select("id", "ts", "temperature", "seq")
    framed = over_last_rows(base, ["id"], ["ts", "seq"], _ts_bucket(), "temperature", rows)
    return framed.select("id", "seq", event_time("ts").alias("ts"), "cnt", "avg_temperature")


# --- alerts ------------------------------------------------------------------

def sensor_jump_alert(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Alert when a reading differs from the id's previous one (arrival
    order) by more than ``threshold``; the first reading is silent."""
    base = known_readings(spark, data_dir).select("id", "temperature", "seq")
    prev = neighbour(base, ["id"], ["seq"], _seq_bucket(), {"temperature": F.col("temperature")})
    hits = prev.filter(F.col("prev_temperature").isNotNull()
                       & (F.abs(F.col("temperature") - F.col("prev_temperature")) > threshold))
    return hits.select("id", "seq", F.col("prev_temperature").alias("previous_temperature"),
                       "temperature")


def sensor_rising_alert(spark: SparkSession, data_dir: str, interval_s: int = 10) -> DataFrame:
    """Timers armed by a rise and cancelled by a fall that fire after
    ``interval_s`` seconds of event time."""
    base = known_readings(spark, data_dir).select("id", "ts", "temperature", "seq")
    return rising_alerts(base, ["id"], interval_s, _ts_bucket())


# --- windows -----------------------------------------------------------------

def sensor_window_min(spark: SparkSession, data_dir: str, size_s: int = 15) -> DataFrame:
    """Minimum temperature and last-arrived ts per id and tumbling window."""
    base = known_readings(spark, data_dir).select("id", "ts", "temperature", "seq")
    return _window_min(base, size_s)


def _window_min(df: DataFrame, size_s: int) -> DataFrame:
    out = tumbling(df, "ts", size_s, ["id"], [
        F.min("temperature").alias("min_temperature"), F.max_by("ts", "seq").alias("_last")])
    return out.select("id", "window_end", "min_temperature", event_time("_last").alias("last_ts"))


def sensor_tumbling_stats(spark: SparkSession, data_dir: str, size_s: int = 10,
                          use_sql: bool = False) -> DataFrame:
    """Count and mean temperature per id and tumbling window."""
    df = readings(spark, data_dir)
    if use_sql:
        df.createOrReplaceTempView(READINGS)
        return spark.sql(f"""
            SELECT id, count(*) AS cnt, avg(temperature) AS avg_temperature,
                   window.end AS window_end
            FROM {READINGS}
            GROUP BY id, window(timestamp_seconds(ts), '{int(size_s)} seconds')""")
    out = tumbling(df.select("id", "ts", "temperature"), "ts", size_s, ["id"], [
        F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temperature")])
    return out.select("id", "cnt", "avg_temperature", "window_end")


def sensor_session_window(spark: SparkSession, data_dir: str, gap_s: int = 10) -> DataFrame:
    """Sessions per id closing after ``gap_s`` seconds without a reading."""
    base = known_readings(spark, data_dir).select("id", "ts", "temperature", "seq")
    s = sessionize(base, ["id"], "ts", "seq", gap_s)
    out = s.groupBy("id", "session_no").agg(
        F.min("ts").alias("_start"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("cnt"),
        F.min("temperature").alias("min_temperature"))
    return out.select("id", event_time("_start").alias("session_start"),
                      event_time(F.col("_last") + F.lit(gap_s)).alias("session_end"), "cnt",
                      "min_temperature")


def sensor_count_window(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """One result per ``size`` successive readings of an id (arrival
    order); an incomplete last group gives nothing."""
    base = known_readings(spark, data_dir).select("id", "ts", "temperature", "seq")
    return count_windows(base, ["id"], "seq", _seq_bucket(), size)


def sensor_late_classes(spark: SparkSession, data_dir: str, delay_s: int = 3, size_s: int = 15,
                        lateness_s: int = 60) -> DataFrame:
    """Each reading classified on_time / late / too_late for its window."""
    base = readings(spark, data_dir).select("id", "ts", "seq")
    c = classify_lateness(base, delay_s, size_s, lateness_s)
    return c.select("seq", "id", event_time("ts").alias("ts"), "window_end", "class")


def _classified_known(spark: SparkSession, data_dir: str, delay_s: int, size_s: int,
                      lateness_s: int) -> DataFrame:
    base = known_readings(spark, data_dir).select("id", "ts", "temperature", "seq")
    return classify_lateness(base, delay_s, size_s, lateness_s)


def sensor_window_min_late(spark: SparkSession, data_dir: str, delay_s: int = 3, size_s: int = 15,
                           lateness_s: int = 60) -> DataFrame:
    """Final window minima after late rows within the lateness are merged."""
    kept = _classified_known(spark, data_dir, delay_s, size_s, lateness_s) \
        .filter(F.col("class") != "too_late")
    return _window_min(kept, size_s)


def sensor_too_late_rows(spark: SparkSession, data_dir: str, delay_s: int = 3, size_s: int = 15,
                         lateness_s: int = 60, output_dir: str | None = None) -> DataFrame:
    """The readings that arrive after their window's allowed lateness,
    written to an output of their own (``output_dir`` or a new folder)."""
    late = _classified_known(spark, data_dir, delay_s, size_s, lateness_s) \
        .filter(F.col("class") == "too_late")
    return write_and_read(late.select("seq", "id", "temperature", event_time("ts").alias("ts")),
                          output_dir or new_folder(spark, "too-late"))


# --- parsing -------------------------------------------------------------------

def parse_sensor_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed water-level readings from the lines that parse strictly.

    Readings and quarantined lines are written apart, below ``output_dir``
    or a new folder; the readings are returned as written."""
    tagged = tag_sensor_lines(read_table(spark, data_dir, "sensor_lines"))
    return write_parsed_and_quarantine(tagged, SENSOR_LINE_COLUMNS,
                                       output_dir or new_folder(spark, "sensor-lines"))[0]


def level_with_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid water level with the latest temperature that its sensor had measured by then.

    Both kinds of rows are laid along one time line, temperatures first where
    times are equal, and the latest temperature so far is a running maximum.
    """
    levels = tag_sensor_lines(read_table(spark, data_dir, "sensor_lines")).filter(F.col("reason").isNull()) \
        .select("id", "ts", F.lit(1).alias("kind"), "seq", "level", F.lit(None).cast("double").alias("temperature"))
    known = known_readings(spark, data_dir).select("id", "ts", F.lit(0).alias("kind"), "seq", F.lit(None).cast("int").alias("level"), "temperature")
    reading = F.when(F.col("kind") == 0, F.struct("ts", "seq", "temperature"))
    rows = running(levels.unionByName(known), ["id"], ["ts", "kind"], _ts_bucket(), {"latest": ("max", reading)})
    return rows.filter("kind = 1").select("seq", "id", "ts", "level", F.col("latest.temperature").alias("temperature"),
                                          F.col("latest.ts").alias("reading_ts"))


# Independent SQL statement of each result (DuckDB dialect) over views named after the tables.
_SR = "sensor_readings"
_KNOWN_PREFIXED = f"SELECT * FROM {_SR} WHERE temperature IS NOT NULL AND starts_with(id, 'sensor_1')"

SENSOR_PREFIX_FILTER_SQL = f"SELECT id, ts, temperature, seq FROM {_SR} WHERE starts_with(id, 'sensor_1')"

SENSOR_SELECT_WHERE_SQL = f"SELECT id, temperature FROM {_SR} WHERE id = 'sensor_1'"

SENSOR_SPLIT_SELECT_SQL = f"""
SELECT id, ts, temperature, seq, CASE WHEN temperature > 30.0 THEN 'high' ELSE 'low' END AS tag
FROM ({_KNOWN_PREFIXED})
"""

SENSOR_SIDE_OUTPUT_SQL = f"""
SELECT seq, id, ts, temperature, CASE WHEN temperature > 30.0 THEN 'high' ELSE 'low' END AS branch
FROM {_SR} WHERE temperature IS NOT NULL
"""

SENSOR_WARNING_COMAP_SQL = f"""
SELECT seq, id, CASE WHEN temperature > 30.0 THEN temperature END AS temperature,
       CASE WHEN temperature > 30.0 THEN 'warning' ELSE 'healthy' END AS status
FROM ({_KNOWN_PREFIXED})
"""

SENSOR_UNION_ALL_SQL = f"""
SELECT id, ts, temperature, seq, 'high' AS source FROM ({_KNOWN_PREFIXED}) WHERE temperature > 30.0
UNION ALL SELECT id, ts, temperature, seq, 'low' FROM ({_KNOWN_PREFIXED}) WHERE temperature <= 30.0
UNION ALL SELECT id, ts, temperature, seq, 'all' FROM ({_KNOWN_PREFIXED})
"""

SENSOR_GROUP_COUNT_SQL = f"SELECT id, count(*) AS cnt FROM {_SR} GROUP BY id"

SENSOR_RETRACT_CHANGELOG_SQL = f"""
WITH n AS (SELECT id, seq, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM {_SR})
SELECT id, seq, 'add' AS op, n AS cnt FROM n
UNION ALL SELECT id, seq, 'retract', n - 1 FROM n WHERE n > 1
"""

SENSOR_ROLLING_MIN_SQL = f"""
SELECT id, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       min(temperature) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS temperature, seq
FROM ({_KNOWN_PREFIXED})
"""

SENSOR_ROLLING_MIN_BY_SQL = f"""
WITH m AS (SELECT seq, id, min({{'t': temperature, 's': seq, 'ts': ts}})
                  OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS m
           FROM ({_KNOWN_PREFIXED}))
SELECT seq, id, m.ts AS min_ts, m.t AS min_temperature, m.s AS min_seq FROM m
"""

SENSOR_ROLLING_REDUCE_SQL = f"""
SELECT id, ts, min(temperature) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
       AS temperature, seq
FROM ({_KNOWN_PREFIXED})
"""

SENSOR_OVER_ROWS_SQL = f"""
SELECT id, seq, make_timestamp(ts * 1000000) AS ts,
       count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temperature
FROM {_SR} WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

SENSOR_JUMP_ALERT_SQL = f"""
WITH p AS (SELECT id, seq, temperature, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS pt
           FROM {_SR} WHERE temperature IS NOT NULL)
SELECT id, seq, pt AS previous_temperature, temperature FROM p WHERE abs(temperature - pt) > 10.0
"""

SENSOR_WINDOW_MIN_SQL = f"""
SELECT id, make_timestamp((ts // 15 + 1) * 15 * 1000000) AS window_end,
       min(temperature) AS min_temperature, make_timestamp(arg_max(ts, seq) * 1000000) AS last_ts
FROM {_SR} WHERE temperature IS NOT NULL GROUP BY id, ts // 15
"""

SENSOR_TUMBLING_STATS_SQL = f"""
SELECT id, count(*) AS cnt, avg(temperature) AS avg_temperature,
       make_timestamp((ts // 10 + 1) * 10 * 1000000) AS window_end
FROM {_SR} GROUP BY id, ts // 10
"""

SENSOR_SESSION_WINDOW_SQL = f"""
WITH p AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) <= 10 THEN 0
                          ELSE 1 END AS o
           FROM {_SR} WHERE temperature IS NOT NULL),
s AS (SELECT *, sum(o) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sn FROM p)
SELECT id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp((max(ts) + 10) * 1000000) AS session_end, count(*) AS cnt,
       min(temperature) AS min_temperature
FROM s GROUP BY id, sn
"""

SENSOR_COUNT_WINDOW_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS n
           FROM {_SR} WHERE temperature IS NOT NULL)
SELECT id, (n - 1) // 10 + 1 AS window_no, min(temperature) AS min_temperature,
       make_timestamp(arg_max(ts, n) * 1000000) AS last_ts
FROM n GROUP BY id, (n - 1) // 10 HAVING count(*) = 10
"""

_CLASSES_SQL = """
  SELECT *, (ts // 15 + 1) * 15 AS e,
         max(ts) OVER (PARTITION BY seq // 1000000000000 ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm
  FROM {src}
"""
_CLASS_CASE = ("CASE WHEN wm IS NULL OR wm < e THEN 'on_time' WHEN wm < e + 60 THEN 'late' "
               "ELSE 'too_late' END")

SENSOR_LATE_CLASSES_SQL = f"""
SELECT seq, id, make_timestamp(ts * 1000000) AS ts, make_timestamp(e * 1000000) AS window_end,
       {_CLASS_CASE} AS class
FROM ({_CLASSES_SQL.format(src=_SR)})
"""

SENSOR_WINDOW_MIN_LATE_SQL = f"""
SELECT id, make_timestamp(e * 1000000) AS window_end, min(temperature) AS min_temperature,
       make_timestamp(arg_max(ts, seq) * 1000000) AS last_ts
FROM ({_CLASSES_SQL.format(src=f"(SELECT * FROM {_SR} WHERE temperature IS NOT NULL)")})
WHERE {_CLASS_CASE} <> 'too_late' GROUP BY id, e
"""

SENSOR_TOO_LATE_ROWS_SQL = f"""
SELECT seq, id, temperature, make_timestamp(ts * 1000000) AS ts
FROM ({_CLASSES_SQL.format(src=f"(SELECT * FROM {_SR} WHERE temperature IS NOT NULL)")})
WHERE {_CLASS_CASE} = 'too_late'
"""

PARSE_SENSOR_LINES_SQL = """
WITH s AS (
  SELECT seq, string_split(rtrim(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1]
                                      ELSE line END, ','), ',') AS f
  FROM sensor_lines)
SELECT seq, f[1] AS id, CAST(f[2] AS BIGINT) AS ts, CAST(f[3] AS INTEGER) AS level
FROM s
WHERE len(f) >= 3 AND f[1] IS NOT NULL AND regexp_full_match(f[2], '[+-]?[0-9]+')
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
"""

LEVEL_WITH_TEMPERATURE_SQL = f"""
WITH l AS ({PARSE_SENSOR_LINES_SQL}),
     t AS (SELECT id, ts, max_by(temperature, seq) AS temperature FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY id, ts)
SELECT l.seq, l.id, l.ts, l.level, t.temperature, t.ts AS reading_ts
FROM l ASOF LEFT JOIN t ON l.id = t.id AND l.ts >= t.ts
"""
