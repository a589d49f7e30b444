"""Functions against plain-Python models of their rules, and the
order-dependent operators against short sequential models."""

from collections import Counter, defaultdict

import pytest
from comparing import rows_of
from pyspark.sql import functions as F

from eventide.functions import udfs
from eventide.functions.strings import (shortest_double_text, split_dropping_trailing_empty,
                                        utf16_length)
from eventide.operators.rolling import rising_alerts
from eventide.operators.scan import nearby_rows, seq_bucket, ts_bucket
from eventide.plans import sensors
from eventide.sources.tables import read_table


def java_hash(s: str, factor: int = 23) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    h = h - 2**32 if h >= 2**31 else h
    v = (h * factor - 10000) & 0xFFFFFFFF
    return v - 2**32 if v >= 2**31 else v


def java_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


ODD_STRINGS = ["sensor_1", "", "a\U0001F600b", "__x__", "___", "_a", "z" * 40, "é_ü", "x"]


def test_repeated_long_separator_is_cut_from_the_left(spark):
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([("a___",), ("a____",), ("__a__b__",), ("____",)], "s string") \
        .select("s", split_dropping_trailing_empty(F.col("s"), "__").alias("p")).collect()
    assert all(r.p == java_split(r.s, "__") for r in rows)


def test_numbers_are_written_without_exponent(spark):
    from decimal import Decimal

    from pyspark.sql import functions as F
    values = [5e-4, 1.5e7, -1.5e7, 1e7, -2.25e-9, 123456789.125, 1e22, 1.25e300, 0.0, -3.5, 10.0, 35.8]
    rows = spark.createDataFrame([(v,) for v in values], "v double") \
        .select("v", shortest_double_text(F.col("v")).alias("s")).collect()
    for r in rows:
        assert float(r.s) == r.v and "E" not in r.s and "." in r.s
        assert Decimal(r.s) == Decimal(repr(r.v))


def test_message_ids_are_kept_as_written(spark):
    from eventide.streaming.kafka import relay_sensor_messages
    rows = spark.createDataFrame([(1, '"a",5,1.5'), (2, ",6,2.0"), (3, "a,b,7,3.0")], "seq long, value string")
    assert {r.seq: r.value for r in relay_sensor_messages(rows).collect()} == {
        1: 'SensorReading("a",5,1.5)', 2: "SensorReading(,6,2.0)", 3: "SensorReading(a,b,7,3.0)"}


def test_hash_code_matches_model(spark):
    df = spark.createDataFrame([(s,) for s in ODD_STRINGS], "id string")
    got = {r.id: r.h for r in df.select("id", udfs.hash_code("id", 23).alias("h")).collect()}
    assert got == {s: java_hash(s) for s in ODD_STRINGS}
    assert got["sensor_1"] == -1036134876


def test_hash_code_sql_function(spark):
    name = udfs.register_hash_code(spark)
    spark.createDataFrame([(s,) for s in ODD_STRINGS], "id string").createOrReplaceTempView("ids")
    got = {r.id: r.h for r in spark.sql(f"SELECT id, {name}(id, 7) AS h FROM ids").collect()}
    assert got == {s: java_hash(s, 7) for s in ODD_STRINGS}


def test_split_and_lengths(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(s,) for s in ODD_STRINGS], "id string")
    rows = df.select("id", split_dropping_trailing_empty(F.col("id"), "_").alias("p"),
                     utf16_length(F.col("id")).alias("n")).collect()
    for r in rows:
        assert r.p == java_split(r.id, "_")
        assert r.n == len(r.id.encode("utf-16-le")) // 2


def test_split_udtf_equals_model(spark):
    name = udfs.register_split_udtf(spark)
    spark.createDataFrame([(s,) for s in ODD_STRINGS], "id string").createOrReplaceTempView("ids")
    got = Counter((r.id, r.pos, r.word, r.length) for r in spark.sql(
        f"SELECT i.id, p.pos, p.word, p.length FROM ids i, LATERAL {name}(i.id, '_') p").collect())
    want = Counter((s, i + 1, w, len(w.encode("utf-16-le")) // 2)
                   for s in ODD_STRINGS for i, w in enumerate(java_split(s, "_")))
    assert got == want


@pytest.mark.parametrize("value,text", [(35.8, "35.8"), (10.0, "10.0"), (-3.5, "-3.5"),
                                        (0.1 + 0.2, "0.30000000000000004")])
def test_shortest_double_text(spark, value, text):
    got = spark.createDataFrame([(value,)], "v double").select(
        shortest_double_text(F.col("v"))).first()[0]
    assert got == text


def rising_model(rows, interval=10):
    """Sequential model of the rising-temperature timer."""
    out = []
    by_id = defaultdict(list)
    for r in rows:
        by_id[r.id].append(r)
    for sid, rs in by_id.items():
        rs.sort(key=lambda r: (r.ts, r.seq))
        prev, armed = None, None
        for r in rs:
            if armed and armed[0] + interval < r.ts:
                out.append((sid, armed[1], armed[0]))
                armed = None
            if prev is not None:
                if r.temperature > prev and armed is None:
                    armed = (r.ts, r.seq)
                elif r.temperature < prev:
                    armed = None
            prev = r.temperature
        if armed:
            out.append((sid, armed[1], armed[0]))
    return Counter(out)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_rising_alert_matches_sequential_model(spark, request, folder):
    d = request.getfixturevalue(folder)
    rows = read_table(spark, d, "sensor_readings").filter("temperature IS NOT NULL").collect()
    got = Counter((r.id, r.armed_seq, int(r.armed_ts.timestamp()))
                  for r in sensors.sensor_rising_alert(spark, d).collect())
    assert sum(got.values()) > 0
    assert got == rising_model(rows)


def test_rises_over_many_days_are_followed_day_by_day(spark):
    made_up = spark.range(3 * 86_400 // 7).selectExpr(
        "'s' id", "id * 7 + (id % 5) ts", "id seq", "cast(id - if(id % 9000 = 0, 50, 0) as double) temperature")
    got = Counter((r.id, r.armed_seq, int(r.armed_ts.timestamp()))
                  for r in rising_alerts(made_up, ["id"], 10, ts_bucket(width=5000)).collect())
    assert got == rising_model(made_up.collect())


@pytest.mark.parametrize("following", [False, True])
@pytest.mark.parametrize("width", [1, 3, 100])
def test_nearby_rows_across_chunks(spark, width, following):
    rows = spark.range(60).selectExpr("id % 2 key", "id * id % 61 seq").distinct()
    names = ["one", "two"]
    got = {(r.key, r.seq): [r[n] and r[n].seq for n in names] for r in nearby_rows(
        rows, ["key"], ["seq"], seq_bucket(width=width), {"seq": F.col("seq")}, names,
        following=following).collect()}
    want = {}
    for key in (0, 1):
        order = sorted((r.seq for r in rows.collect() if r.key == key), reverse=following)
        for at, seq in enumerate(order):
            want[key, seq] = [order[at - n] if at >= n else None for n in (1, 2)]
    assert got == want


def test_rich_map_runs_setup_and_teardown():
    import pandas as pd
    life = []
    batches = [pd.DataFrame({"seq": [1, 2], "id": ["a", "b"]}), pd.DataFrame({"seq": [3], "id": ["c"]})]
    out = list(udfs.rich_map(iter(batches), "temperature", life))
    assert life == ["open", "close"]
    assert list(pd.concat(out)["value"]) == ["atemperature", "btemperature", "ctemperature"]
    life.clear()
    assert list(udfs.rich_map(iter([]), "t", life)) == [] and life == ["open", "close"]


def test_rich_map_query(spark, sf001):
    got = rows_of(sensors.sensor_rich_map(spark, sf001))
    base = read_table(spark, sf001, "sensor_readings").collect()
    assert got == Counter((r.seq, r.id + "temperature") for r in base)
