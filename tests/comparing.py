"""Compare a result with SQL over the same tables, or with another result."""

import math
import os
from collections import Counter
from datetime import datetime

TABLES = ["user_behavior", "access_log", "ad_clicks", "logins", "order_events",
          "receipts", "sensor_readings", "sensor_lines", "word_lines"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(sql, data_dir, tables=TABLES):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        p = f"{data_dir}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(sql).fetchall()
    return Counter(tuple(_norm(x) for x in r) for r in res)


def assert_same(df, sql, data_dir):
    got, want = rows_of(df), duck_rows(sql, data_dir)
    assert sum(want.values()) > 0, "SQL result is empty"
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra e.g. {list(extra)[:3]}")
