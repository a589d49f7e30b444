"""Document quality by pairwise ranking (Bradley-Terry).

A document's strength is a sum of weights over its features. The chance
that one document is preferred to another is the logistic function of the
difference of their strengths; training pairs every good document with a bad
one and every bad one with a good one. Features are shares and counts that describe a text's surface, such as
repetition, symbols and capitals. Each is cut into bands at its quantiles,
and every band has a weight of its own, so that a feature may be suspicious
at either end.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import EXAMPLES, corpus_table, examples, in_fold, labelled

# Least number of pairs to learn from; where there are fewer documents, each is in several pairs.
TRAINING_PAIRS = 40_000
# Documents that are paired among each other, and how many of the rarer side there should be.
_GROUP, _RARER = 8192, 64
# Score from which a document counts as good.
THRESHOLD = 0.3
_BANDS = 12

# Kinds of bytes whose share of a text is a feature.
_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".", b",", b"!?", b"|",
          b"#$%&*+/<=>@\\^_`{}~", b"()[]:;\"'-", b"\n", b"\r\t ", bytes(range(128, 256)))
# Shares of these kinds, then nine figures of words and lines.
_FEATURES = len(_KINDS) + 9
_KIND_OF = np.full(256, len(_KINDS))
for _n, _bytes in enumerate(_KINDS):
    _KIND_OF[list(_bytes)] = _n


def text_features(text: str | None) -> list[float]:
    """Surface features of one whole text; all zero if it has no words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * _FEATURES
    kinds = np.bincount(_KIND_OF, np.bincount(np.frombuffer(data, np.uint8), minlength=256), len(_KINDS) + 1)
    counts = Counter(words)
    n = len(words)
    often = np.array(list(counts.values()), float)
    lengths = np.array(list(map(len, words)))
    lines = data.split(b"\n")
    return [*(kinds[:-1] / len(data)).tolist(), float(np.log1p(n)), len(counts) / n, float(often.max() / n),
            float(np.square(often).sum() / n**2), sum(map(bytes.__eq__, words, words[1:])) / n,
            float(lengths.mean()), float((lengths <= 3).mean()), float(lengths.max()), len(set(lines)) / len(lines)]


def surfaces(texts: pa.Array) -> np.ndarray:
    """Features of many texts, to three digits, so that they have a limited number of values."""
    features = np.array([text_features(t.as_py()) for t in texts]).reshape(-1, _FEATURES)
    return np.minimum(features, 60_000).astype(np.float16).astype(np.float32)


@dataclass
class Ranking:
    """Band edges of each feature, weights of the bands, and the strength that separates good from bad."""

    edges: list[np.ndarray]
    weights: np.ndarray
    cut: float = 0.0

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return self.weights[banded(features, self.edges)].sum(axis=1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1; the cut is at ``THRESHOLD``."""
        odds = np.clip(self.strengths(features) - self.cut, -500, 500) + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-odds))


def banded(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """For each feature, the number of the band that the value lies in; bands are numbered throughout."""
    starts = np.cumsum([0, *(len(e) + 1 for e in edges[:-1])])
    return np.stack([at + np.searchsorted(cuts, column, side="right")
                     for at, column, cuts in zip(starts, features.T, edges)], axis=1)


def _matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(features.to_pylist(), np.float32).reshape(-1, _FEATURES)


def pairs(rows: DataFrame, edges: list[np.ndarray], good: int, bad: int) -> DataFrame:
    """Differences between the bands of a good and a bad document, in which each document takes part.

    Documents are dealt into groups by their ids and paired within them. A
    side with too few for all groups is in several.
    """
    groups = max(good, bad) // _GROUP + 1
    partners = TRAINING_PAIRS // max(good, bad) + 1
    copies = [min(groups, -(-_RARER * groups // n)) for n in (good, bad)]
    size = sum(len(e) + 1 for e in edges)

    def pair(group: pa.Table) -> pa.Table:
        bands, is_good = banded(_matrix(group["features"]), edges), group["label"].to_numpy() == 1
        ups, downs = bands[is_good], bands[~is_good]
        if not len(ups) or not len(downs):
            return pa.Table.from_batches([examples(np.zeros(0), size, *np.zeros((3, 0), int))])
        most = max(len(ups), len(downs))
        turn, at = np.divmod(np.arange(most * partners), most)
        up, down = ups[(at + turn) % len(ups)], downs[at % len(downs)]
        # Every other pair is turned round, so that both outcomes occur.
        won = np.arange(len(at)) % 2
        sign = np.where(up < down, 1.0, -1.0) * (2 * won - 1)[:, None]
        differ = np.repeat(up != down, 2, axis=1)
        places = np.stack([np.minimum(up, down), np.maximum(up, down)], axis=2).reshape(len(at), -1)
        values = np.stack([sign, -sign], axis=2).reshape(len(at), -1)
        return pa.Table.from_batches([examples(won, size, differ.sum(axis=1), places[differ], values[differ])])

    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("label") == 1, copies[0]).otherwise(copies[1]) - 1))
    dealt = rows.select("doc_id", "features", "label", copy.alias("_copy"))
    return dealt.groupBy(F.pmod(F.xxhash64("doc_id") + F.col("_copy"), F.lit(groups)).alias("_group")) \
        .applyInArrow(pair, EXAMPLES)


def best_cut(strengths: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """Where to cut between ascending strengths, given how many good and bad documents have each.

    Counts the share of good documents below the cut and of bad ones above.
    """
    errors = np.append(0, np.cumsum(good)) / good.sum() + 1 - np.append(0, np.cumsum(bad)) / bad.sum()
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    at = best[len(best) // 2]
    return float(strengths[max(0, at - 1):at + 1].mean())


def trained(docs: DataFrame, labels: DataFrame, held_out: Column) -> Ranking:
    """A ranking learned from all labelled documents (1: good) that aren't held out.

    The driver gets quantiles, weights and counts of rounded strengths only.
    """
    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(surfaces(texts)), pa.list_(pa.float32()))

    known = docs.where(~held_out).select(F.col("doc_id").cast("long"), features(F.col("text").cast("string")).alias("features"))
    rows = labelled(known, labels, "quality", held_out).withColumn("label", (F.col("label") == 1).cast("int")).checkpoint()
    # Quantiles of either side, so that the rarer one gets bands of its own.
    levels = np.linspace(0, 1, _BANDS)[1:-1].tolist()
    sides = rows.select("label", F.posexplode("features").alias("at", "value")).groupBy("at", "label") \
        .agg(F.percentile("value", levels).alias("cuts"), F.count(F.lit(1)).alias("n")).collect()
    counts = {side.label: side.n for side in sides}
    if len(counts) < 2:
        # Everything is good where nothing is known to be bad.
        return Ranking([np.empty(0)] * _FEATURES, np.zeros(_FEATURES), 10.0 if 0 in counts else -10.0)
    edges = [np.unique(np.concatenate([side.cuts for side in sides if side.at == at])) for at in range(_FEATURES)]
    found = pairs(rows, edges, counts[1], counts[0])
    fit = LogisticRegression(fitIntercept=False, standardization=False, maxIter=40,
                             regParam=1 / max(TRAINING_PAIRS, *counts.values()))
    ranking = Ranking(edges, fit.fit(found).coefficients.toArray())

    @F.arrow_udf("double")
    def strength(lists: pa.Array) -> pa.Array:
        return pa.array(ranking.strengths(_matrix(lists)))

    levels = rows.groupBy(F.round(strength("features"), 2).alias("strength")) \
        .agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad")).orderBy("strength").collect()
    ranking.cut = best_cut(*np.array(levels, float).T)
    return ranking


def score_column(ranking: Ranking, text: Column) -> Column:
    """Score of each whole text."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(ranking.scores(surfaces(texts)))

    return score(text.cast("string"))


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Quality score of every document, from its text alone.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad); those
    where ``held_out``, a condition on ``doc_id``, is true aren't learned
    from. Returns ``doc_id``, ``held_out``, ``score`` from 0 to 1 and
    ``predicted``, which is 1 from ``THRESHOLD`` on.

    Null, empty and blank texts get the score of a text without words.
    Repeated rows stay repeated; null labels and other columns are
    ignored; an empty table gives no rows. If labels are all alike or
    missing, every document gets that label (good, if there are none).
    """
    ranking = trained(docs, labels, held_out)
    scored = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"),
                         score_column(ranking, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """The rows of ``docs`` that count as good, with all their columns."""
    ranking = trained(docs, labels, held_out)
    return docs.where(score_column(ranking, F.col("text")) >= THRESHOLD)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all ``documents``; a fifth of the labels is held out of training."""
    return quality_scores(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"),
                          in_fold(F.col("doc_id"), 5))
