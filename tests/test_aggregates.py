"""Aggregates that the caller defines."""

import random

import pytest
from comparing import duck_rows
from pyspark import cloudpickle

from eventide.operators.aggregates import Percentiles, aggregate_by
from eventide.plans import delays


class Longest:
    """The longest text and the number of texts."""

    def create(self):
        return (None, 0)

    def add(self, state, values):
        return self.merge(state, (max(values, key=lambda v: (len(v), v)), len(values)))

    def merge(self, a, b):
        return (max(filter(None, (a[0], b[0])), key=lambda v: (len(v), v), default=None), a[1] + b[1])

    def result(self, state):
        return state


def test_any_aggregate_on_any_split(spark):
    rows = [(None if n % 3 == 0 else f"k{n % 3}", n % 2 == 0, "x" * (n * 7 % 50)) for n in range(200)]
    want = {}
    for a, b, text in rows:
        best, n = want.get((a, b), ("", 0))
        want[a, b] = (max(best, text, key=len), n + 1)
    for parts in (1, 9):
        df = spark.createDataFrame(rows, "a STRING, b BOOLEAN, text STRING").repartition(parts)
        found = aggregate_by(df, ["a", "b"], "text", Longest(), "longest STRING, n LONG")
        assert {(r.a, r.b): (r.longest, r.n) for r in found.collect()} == want


def test_percentiles_stay_within_their_error(spark):
    rng = random.Random(2)
    values = [0.0] * 40 + [rng.lognormvariate(5, 3) for _ in range(3000)]
    exact = sorted(values)
    df = spark.createDataFrame([(1, v) for v in values], "k INT, v DOUBLE").repartition(7)
    row = aggregate_by(df, ["k"], "v", Percentiles((1, 50, 95, 100)), "n LONG, a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE").first()
    assert row.n == len(values) and row.a == 0
    for percent, got in zip((50, 95, 100), row[3:]):
        assert got == pytest.approx(exact[-(-percent * len(values) // 100) - 1], rel=0.01)


def test_payment_delays(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        want = {r[0]: r[1:] for r in duck_rows(delays.EXACT_DELAY_PERCENTILES_SQL, folder)}
        got = {r.window_end: tuple(r)[1:] for r in delays.payment_delay_percentiles(spark, folder).collect()}
        assert got.keys() == want.keys()
        for end, (orders, median, p95) in want.items():
            assert got[end][0] == orders
            assert got[end][1:] == (pytest.approx(median, rel=0.01, abs=0), pytest.approx(p95, rel=0.01, abs=0))


# The aggregate runs inside Spark tasks; ship this module's class by value.
cloudpickle.register_pickle_by_value(__import__(__name__))
