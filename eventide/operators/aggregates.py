"""Aggregates that the caller defines, run in partial and final steps.

An aggregate is an object with four methods:

* ``create()`` gives an empty state,
* ``add(state, values)`` adds a ``pandas.Series`` of values and gives the state,
* ``merge(state, other)`` joins two states,
* ``result(state)`` gives a tuple of results.

Each task adds up its own rows, so only states are shuffled. The states of
one key are merged in two steps, as a key may have one from every task. The
result must not depend on how rows are split and merged.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys whose states a task holds at once, and groups that a key's states are first merged in.
_HELD_KEYS, _GROUPS = 50_000, 64
STATE = "_state"


class Aggregate(Protocol):
    def create(self) -> Any: ...

    def add(self, state: Any, values: pd.Series) -> Any: ...

    def merge(self, state: Any, other: Any) -> Any: ...

    def result(self, state: Any) -> tuple: ...


def partial_states(df: DataFrame, keys: Sequence[str], value: str, aggregate: Aggregate) -> DataFrame:
    """``keys`` and a state of the aggregate over ``value``; a key has one or more for each task."""
    keys = list(keys)
    schema = T.StructType([*df.select(*keys).schema.fields, T.StructField(STATE, T.BinaryType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[tuple, Any] = {}

        def held() -> pd.DataFrame:
            rows = [(*key, pickle.dumps(state)) for key, state in states.items()]
            states.clear()
            return pd.DataFrame(rows, columns=[*keys, STATE])

        for rows in batches:
            for key, group in rows.groupby(keys, dropna=False, sort=False):
                state = states[key] if key in states else aggregate.create()
                states[key] = aggregate.add(state, group[value])
            if len(states) > _HELD_KEYS:
                yield held()
        yield held()

    return df.select(*keys, value).mapInPandas(run, schema)


def merged_results(states: DataFrame, keys: Sequence[str], aggregate: Aggregate, result: str) -> DataFrame:
    """``keys`` and the columns of the schema ``result``, from the states of ``partial_states``."""
    def merged(found: list[bytes]) -> Any:
        return reduce(aggregate.merge, map(pickle.loads, found))

    merge = F.udf(lambda found: pickle.dumps(merged(found)), "binary")
    finish = F.udf(lambda found: aggregate.result(merged(found)), result)
    parts = states.withColumn("_group", F.spark_partition_id() % _GROUPS) \
        .groupBy(*keys, "_group").agg(F.collect_list(STATE).alias(STATE)).select(*keys, merge(STATE).alias(STATE))
    return parts.groupBy(*keys).agg(F.collect_list(STATE).alias(STATE)).select(*keys, finish(STATE).alias("_result")) \
        .select(*keys, "_result.*")


def aggregate_by(df: DataFrame, keys: Sequence[str], value: str, aggregate: Aggregate, result: str) -> DataFrame:
    """Aggregate ``value`` by ``keys``; ``result`` is the schema of what ``aggregate.result`` gives."""
    return merged_results(partial_states(df, keys, value, aggregate), keys, aggregate, result)


class Percentiles:
    """Count and percentiles of numbers from 0 on, each within ``error`` of its exact value.

    Values are counted by their logarithm in steps as wide as the error
    allows. Counts add up to the same whatever the order, and their number
    only grows with the range of the values. A null isn't counted.
    """

    def __init__(self, percents: Sequence[int], error: float = 0.01):
        self.percents = tuple(percents)
        # A little finer than asked for, to be safe from rounding.
        error *= 0.99
        self.ratio = (1 + error) / (1 - error)

    def create(self) -> dict[int | None, int]:
        return {}

    def _step(self, value: float) -> int | None:
        return None if value <= 0 else math.ceil(math.log(value, self.ratio))

    def add(self, state: dict, values: pd.Series) -> dict:
        for value, n in values.dropna().value_counts().items():
            step = self._step(value)
            state[step] = state.get(step, 0) + n
        return state

    def merge(self, state: dict, other: dict) -> dict:
        for step, n in other.items():
            state[step] = state.get(step, 0) + n
        return state

    def result(self, state: dict) -> tuple:
        total, found = sum(state.values()), []
        steps = sorted(state.items(), key=lambda s: -math.inf if s[0] is None else s[0])
        for percent in self.percents:
            left, value = -(-percent * total // 100), None
            for step, n in steps:
                value = 0.0 if step is None else 2 * self.ratio**step / (self.ratio + 1)
                left -= n
                if left <= 0:
                    break
            found.append(value)
        return (int(total), *found)
