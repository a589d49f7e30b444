"""Toxic texts by a linear model over character n-grams.

An n-gram's presence counts by its naive Bayes log-count ratio: how much
more often toxic documents hold it than others. Logistic regression then
weighs the scaled features. N-grams are taken from lower-case text in UTF-8
and numbered by a hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import EXAMPLES, corpus_table, examples, in_fold, known_labels
from eventide.session import new_folder

# Lengths of n-grams in bytes, numbers that they are hashed to, and n-grams in the model.
LENGTHS, BUCKET_BITS, FEATURES = (4, 5, 6, 7), 20, 8192
THRESHOLD = 0.5
# Bytes of a text that are read at once.
_BLOCK = 1 << 20
# Bits of the map that tells labels by ids, and bits in one row of it.
_MAP_BITS, _PAGE_BITS = 1 << 25, 1 << 15


def ngram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of all n-grams of a text, block by block; white space counts as single spaces."""
    data = np.frombuffer(b" " + b" ".join((text or "").lower().encode().split()) + b" ", np.uint8)
    for at in range(0, len(data), _BLOCK):
        block = data[at:at + _BLOCK + max(LENGTHS) - 1].astype(np.uint32)
        state = np.zeros(len(block), np.uint32)
        for n in range(1, max(LENGTHS) + 1):
            if n > len(block):
                break
            state = state[:len(block) - n + 1] * np.uint32(16777619) + block[n - 1:] + np.uint32(n)
            if n in LENGTHS:
                yield (state * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def document_counts(texts: list[str | None]) -> np.ndarray:
    """Number of texts that hold each n-gram."""
    counts, seen = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(1 << BUCKET_BITS, bool)
    last = np.zeros(1 << BUCKET_BITS, np.int32)
    for text in texts:
        found = []
        for buckets in ngram_buckets(text):
            fresh = buckets[~seen[buckets]]
            # Of equal n-grams, only the last one finds its own place here.
            places = np.arange(len(fresh), dtype=np.int32)
            last[fresh] = places
            found.append(fresh[last[fresh] == places])
            seen[found[-1]] = True
            counts[found[-1]] += 1
        for buckets in found:
            seen[buckets] = False
    return counts


@dataclass
class Model:
    """Weight of each n-gram of the model, by its place, and the place of each n-gram number (0: none)."""

    places: np.ndarray
    weights: np.ndarray
    intercept: float

    def features(self, text: str | None) -> np.ndarray:
        """Places of the model's n-grams that a text holds."""
        found = [self.places[b] for b in ngram_buckets(text)]
        found = np.concatenate([f[f > 0] for f in found]) if found else np.empty(0, np.int64)
        return np.unique(found)

    def score(self, text: str | None) -> float:
        total = self.intercept + self.weights[self.features(text)].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def log_count_ratios(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    """Naive Bayes ratios from the numbers of documents that hold each n-gram."""
    return np.log((toxic + 1) / (n_toxic + 2)) - np.log((other + 1) / (n_other + 2))


def labelled_texts(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``text`` and ``label`` of all ``docs`` whose ``doc_id`` has a ``label`` (0 or 1) in ``known``.

    Ids are shuffled to their labels, but texts hardly are: a map of fixed
    size tells which labels the documents have that share a hash of their
    id. Only where that is more than one, or some have none, texts meet the
    labels in a join.
    """
    docs = docs.where("doc_id IS NOT NULL")
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(_MAP_BITS))
    page, place = F.floor(bit / _PAGE_BITS), bit % _PAGE_BITS
    kinds = docs.select("doc_id").join(known, "doc_id", "left") \
        .select(F.coalesce("label", F.lit(2)).alias("kind"), page.alias("page"), place.alias("place"))
    names = ["other", "toxic", "unlabelled"]
    pages = kinds.groupBy("page").agg(*[F.expr(f"bitmap_construct_agg(place) FILTER (WHERE kind = {kind})").alias(name)
                                        for kind, name in enumerate(names)])

    def held(name: str) -> Column:
        byte = F.conv(F.hex(F.substring(name, F.floor(F.col("place") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, (F.col("place") % 8).cast("int")) == 1

    told = docs.withColumns({"page": page, "place": place}).join(F.broadcast(pages), "page") \
        .select("doc_id", "text", *[held(name).alias(name) for name in names])
    several = told.where("(toxic AND other) OR (toxic AND unlabelled) OR (other AND unlabelled)")
    return told.where("toxic != other AND NOT unlabelled").select("text", F.col("toxic").cast("int").alias("label")) \
        .unionByName(several.join(known, "doc_id").select("text", "label"))


def trained(sample: DataFrame, features: int = FEATURES) -> Model:
    """A model learned from rows of ``text`` and ``label`` (1: toxic).

    All rows are learned from. The driver gets the counts of the chosen
    n-grams and their weights.
    """
    # A few large parts, as each sends on the counts of its own n-grams.
    parts = sample.coalesce(sample.sparkSession.sparkContext.defaultParallelism)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros((2, 1 << BUCKET_BITS), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            toxic = batch["label"].to_numpy() == 1
            for side in (0, 1):
                texts = batch["text"].filter(pa.array(toxic == side)).to_pylist()
                counts[side] += document_counts(texts)
                rows[side] += len(texts)
        found = np.flatnonzero(counts.any(axis=0))
        # Number -1 stands for the documents themselves.
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(counts[1, found], rows[1])),
                                          pa.array(np.append(counts[0, found], rows[0]))], ["ngram", "toxic", "other"])

    counts = parts.mapInArrow(count, "ngram long, toxic long, other long").groupBy("ngram") \
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).checkpoint()
    documents = counts.where("ngram = -1").first()
    if not documents or not documents.toxic or not documents.other:
        return Model(np.zeros(1 << BUCKET_BITS, np.uint16), np.zeros(1), 10.0 if documents and documents.toxic else -10.0)
    n_toxic, n_other = documents.toxic, documents.other
    # Difference of the two shares in units of its chance variation.
    strength = F.abs(F.col("toxic") / max(1, n_toxic) - F.col("other") / max(1, n_other)) / F.sqrt(F.col("toxic") + F.col("other") + 1)
    chosen = counts.where("ngram >= 0").orderBy(strength.desc(), "ngram").limit(features).collect()
    ratios = np.append(0, log_count_ratios(np.array([r.toxic for r in chosen]), np.array([r.other for r in chosen]),
                                           n_toxic, n_other))
    places = np.zeros(1 << BUCKET_BITS, np.uint16)
    places[[r.ngram for r in chosen]] = np.arange(1, len(chosen) + 1)
    model = Model(places, np.zeros(len(ratios)), 0.0)

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(p.as_py(), "<u2") for p in batch["places"]]
            places = np.concatenate(found).astype(np.int64)
            yield examples(batch["label"].to_numpy() == 1, len(ratios), np.array(list(map(len, found))), places, ratios[places])

    # The regression reads its rows several times.
    folder = new_folder(sample.sparkSession, "ngrams")
    sample.select(places_column(model, F.col("text")).alias("places"), "label").write.parquet(folder)
    fit = LogisticRegression(standardization=False, maxIter=40, regParam=0.1 / (n_toxic + n_other)) \
        .fit(sample.sparkSession.read.parquet(folder).mapInArrow(hold, EXAMPLES))
    return Model(places, fit.coefficients.toArray() * ratios, fit.intercept)


def places_column(model: Model, text: Column) -> Column:
    """Places of the model's n-grams that each whole text holds, as packed 16-bit numbers."""
    @F.arrow_udf("binary")
    def places(texts: pa.Array) -> pa.Array:
        return pa.array([model.features(t.as_py()).astype("<u2").tobytes() for t in texts], pa.binary())

    return places(text)


def score_column(model: Model, text: Column) -> Column:
    """Score of each whole text."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(text.cast("string"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Toxicity score of every document, from its text alone.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); those where
    ``held_out``, a condition on ``doc_id``, is true aren't learned from.
    Returns ``doc_id``, ``held_out``, ``score`` from 0 to 1 and
    ``predicted``, which is 1 from ``THRESHOLD`` on.

    Null, empty and blank texts hold no n-grams and get the score of such
    a text. Repeated rows stay repeated; null labels and other columns are
    ignored; an empty table gives no rows. If labels are all alike or
    missing, every document gets that label (not toxic, if there are none).
    """
    texts = docs.where(~held_out).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    model = trained(labelled_texts(texts, known_labels(labels, "toxic", held_out)))
    scored = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"),
                         score_column(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``; a fifth of the labels is held out of training."""
    return toxicity_scores(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"),
                           in_fold(F.col("doc_id"), 5))
