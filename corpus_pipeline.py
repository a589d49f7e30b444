"""From raw documents to tokens for training, stage by stage.

Each stage takes the documents that the one before it kept, as a table
written in the shared folder, so a stage can be run again by itself and a
lost executor never sets the work back further than the stage in hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import bpe, lines, mixing, quality, simhash
from eventide.llm.common import corpus_table, in_fold
from eventide.session import new_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects."""
    return quality.good_documents(docs, corpus_table(spark, sf_dir, "labels"), in_fold(F.col("doc_id"), 5))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier line of the corpus, and count characters anew."""
    cleaned = lines.without_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents, some of them repeatedly, so that sources have their target weights."""
    return mixing.mixed(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    vocabulary = bpe.default_vocabulary()
    return bpe.decode_tokens(bpe.encode_texts(docs, vocabulary), vocabulary)


STAGES = [
    ("keep good documents", keep_good),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    docs, folder = corpus_table(spark, sf_dir, "documents"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
