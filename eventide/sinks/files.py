"""File sinks: text lines and headerless CSV, always to a new folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _check_new(folder: str, *inputs: str) -> None:
    for path in inputs:
        if path and folder.rstrip("/") == path.rstrip("/"):
            raise ValueError("a sink never writes to its own input path")


def write_and_read(df: DataFrame, folder: str, by: str | None = None) -> DataFrame:
    """Write ``df`` once, a folder for each value of ``by`` if given, and
    return the written rows. An empty result keeps its columns."""
    writer = df.write.partitionBy(by) if by else df.write
    writer.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def write_text_lines(df: DataFrame, line_col: str, folder: str, inputs: tuple[str, ...] = ()) -> str:
    """Append one line per row to part files in ``folder``."""
    _check_new(folder, *inputs)
    df.select(line_col).write.mode("append").text(folder)
    return folder


def write_csv(df: DataFrame, folder: str, sep: str = ",", inputs: tuple[str, ...] = ()) -> str:
    """Append headerless CSV rows; a null is written as an empty field."""
    _check_new(folder, *inputs)
    df.write.mode("append").option("header", "false").option("sep", sep) \
        .option("nullValue", "").csv(folder)
    return folder
