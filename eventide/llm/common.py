"""Pieces that the corpus operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import configure
from eventide.sources.tables import table_path

# Python workers receive rows in batches of at most this size, so that a
# run of very long texts doesn't fill a worker's memory.
BATCH_BYTES = 16 << 20


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the corpus, with the session set up for its operators."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(key: Column, folds: int) -> Column:
    """True for the ids of fold 0: crc32 of the id as text, modulo ``folds``.

    A null id is in no fold.
    """
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == 0, F.lit(False))


def words_of(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8: A-Z lower-cased, cut at ASCII white space.

    ``bytes.lower`` and ``bytes.split`` touch ASCII only, which is the rule
    wanted here; other letters and Unicode spaces stay as they are.
    """
    return text.encode().lower().split() if text else []


def hashed_sample(rows: DataFrame, key: str, most: int, count: int) -> DataFrame:
    """About ``most`` of ``count`` rows, chosen by a hash of ``key``; all of them if there are no more.

    Each row is judged by itself, so nothing is sorted or gathered, and
    every run chooses the same rows.
    """
    return rows if count <= most else rows.where(F.pmod(F.xxhash64(key), F.lit(count)) < most)


def known_labels(labels: DataFrame, label: str, held_out: Column) -> DataFrame:
    """``doc_id`` and ``label`` of the documents for training, each once.

    ``held_out`` is a condition on ``doc_id`` that excludes documents. An
    id with both labels counts as 1.
    """
    return (labels.where(~held_out & F.col(label).isNotNull())
            .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(label).cast("int").alias("label")))


def labelled(docs: DataFrame, labels: DataFrame, label: str, held_out: Column) -> DataFrame:
    """The rows of ``docs`` for training, each with its label from ``known_labels``."""
    return docs.join(known_labels(labels, label, held_out), "doc_id")


# Rows for a regression: ``features`` is a sparse vector.
EXAMPLES = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("features", VectorUDT())])
_VECTOR = [pa.field("type", pa.int8(), False), pa.field("size", pa.int32()),
           pa.field("indices", pa.list_(pa.field("element", pa.int32(), False))),
           pa.field("values", pa.list_(pa.field("element", pa.float64(), False)))]


def examples(labels: np.ndarray, size: int, counts: np.ndarray, places: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Rows of ``EXAMPLES``, each with the next ``counts`` of the ascending ``places`` and their ``values``."""
    ends = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
    vectors = pa.StructArray.from_arrays(
        [pa.array(np.zeros(len(labels), np.int8)), pa.array(np.full(len(labels), size, np.int32)),
         pa.ListArray.from_arrays(ends, pa.array(places, pa.int32()), _VECTOR[2].type),
         pa.ListArray.from_arrays(ends, pa.array(values, pa.float64()), _VECTOR[3].type)], fields=_VECTOR)
    return pa.RecordBatch.from_arrays([pa.array(labels, pa.float64()), vectors], ["label", "features"])
