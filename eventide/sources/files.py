"""Text and CSV files as tables, or as streams of a folder that grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def text_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One row per line of the files in ``path``, in column ``line``."""
    reader = spark.readStream if stream else spark.read
    return reader.text(path).withColumnRenamed("value", "line")


def csv_table(spark: SparkSession, path: str, schema: T.StructType | str, name: str | None = None,
              sep: str = ",", stream: bool = False) -> DataFrame:
    """Headerless CSV files in ``path`` with a declared schema; ``name``
    also registers them as a table for SQL. An empty field is null, and a
    quoted empty field an empty string; a quote inside quotes is doubled."""
    # Spark reads a text equal to nullValue as null, so it must differ from the empty string.
    reader = (spark.readStream if stream else spark.read).option("nullValue", "\u0000")
    table = reader.schema(schema).option("sep", sep).option("header", "false").option("quote", '"') \
        .option("escape", '"').option("emptyValue", "").option("multiLine", "true").csv(path)
    if name:
        table.createOrReplaceTempView(name)
    return table
