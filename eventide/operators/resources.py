"""Map rows with the help of something that each task opens and closes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def map_with_resource(df: DataFrame, resource: Callable[[], AbstractContextManager],
                      step: Callable[[Any, pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """Apply ``step(opened, rows)`` to the rows of ``df``, batch by batch.

    ``resource()`` gives a context manager: a connection, a model, a key. Each
    task makes its own on the worker and enters it before its first row. It
    is left after the last row, and also if a row fails, the error being
    passed to it. A task without rows opens and closes it too.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with resource() as opened:
            for rows in batches:
                yield step(opened, rows)

    return df.mapInPandas(run, schema)
