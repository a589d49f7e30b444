"""Language-model scores from a hidden Markov model of word classes.

Every word belongs to one class: the most frequent words have one each, and
all others share classes by their last letters. The model gives a text the
probability

    P(text) = P(classes of its words) * product of P(word | its class)

The first factor comes from a hidden Markov model, learned by Baum-Welch:
each task adds up the expected counts of its texts, and only these sums,
whose size depends on the model alone, reach the driver. The second factor
comes from smoothed word counts over all training texts. Their number grows
with the corpus, so the table of words is never held in one place: a
bounded list of frequent words travels with the tasks, and all other words
are looked up by a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import corpus_table, in_fold, words_of

STATES = 8
ITERATIONS = 6
# Words with a class of their own, and classes that the other words share by their last three bytes.
OWN_CLASS, SHARED_CLASSES = 1024, 1024
CLASSES = 1 + OWN_CLASS + SHARED_CLASSES
# Frequent words whose counts travel with the tasks.
CARRIED_WORDS = 200_000
# Added to each word's count, and once for all words never seen.
SMOOTHING = 0.1
# Class of the end of a text, which no word has, and of what fills up short rows.
END, FILLER = 0, CLASSES
# Longest stretch that training reads at once, and stretches in one step.
_STRETCH, _STRETCHES = 256, 2048
# Distinct words that a task counts before it hands them on.
_COUNTED = 500_000


@dataclass
class Model:
    """Probabilities of the first state, of the next state and of each state's classes."""

    first: np.ndarray
    later: np.ndarray
    emit: np.ndarray
    # State probabilities somewhere within a text, where a later stretch of it starts.
    within: np.ndarray

    def emissions(self) -> np.ndarray:
        """A row for each class; the filler says nothing about the state."""
        return np.vstack((self.emit.T, np.ones(len(self.first)))).astype(np.float32)


def starting_model(class_counts: np.ndarray, states: int = STATES) -> Model:
    """States that tend to last and differ by chance, around the classes' overall frequencies."""
    rng = np.random.default_rng(42)
    emit = class_counts * np.exp(rng.normal(0, 1, (states, len(class_counts))))
    even = np.full(states, 1 / states)
    return Model(even, 0.1 / states + 0.9 * np.eye(states), emit / emit.sum(axis=1, keepdims=True), even)


def stretches(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of at most ``_STRETCH`` classes, filled up, and whether each row starts its text."""
    rows, starts = [], []
    for text in texts:
        for at in range(0, len(text), _STRETCH):
            rows.append(text[at:at + _STRETCH])
            starts.append(at == 0)
    order = np.argsort([-len(r) for r in rows], kind="stable")
    for at in range(0, len(rows), _STRETCHES):
        chosen = order[at:at + _STRETCHES]
        table = np.full((len(chosen), len(rows[chosen[0]])), FILLER, np.int64)
        for row, n in zip(table, chosen):
            row[:len(rows[n])] = rows[n]
        yield table, np.array([starts[n] for n in chosen])


def expected_counts(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Baum-Welch sums over some texts: log likelihood, first, later and emitted, in one flat array."""
    k = len(model.first)
    emissions, later = model.emissions(), model.later.astype(np.float32)
    likelihood, first, moved, emitted = 0.0, np.zeros(k), np.zeros((k, k)), np.zeros((k, CLASSES + 1))
    for table, starts in stretches(texts):
        rows, steps = table.shape
        seen = emissions[table.T]
        forward, scale = np.empty((steps, rows, k), np.float32), np.empty((steps, rows, 1), np.float32)
        state = np.where(starts[:, None], model.first, model.within).astype(np.float32)
        for t in range(steps):
            state = (state if t == 0 else state @ later) * seen[t]
            scale[t] = state.sum(axis=1, keepdims=True)
            state /= scale[t]
            forward[t] = state
        likelihood += float(np.log(scale).sum(dtype=np.float64))
        backward = np.ones((rows, k), np.float32)
        for t in range(steps - 1, -1, -1):
            posterior = forward[t] * backward
            if t:
                ahead = seen[t] * backward / scale[t]
                real = table[:, t] != FILLER
                moved += forward[t - 1][real].T @ ahead[real]
                backward = ahead @ later.T
            else:
                first += posterior[starts].sum(axis=0)
            forward[t] = posterior
        for state in range(k):
            emitted[state] += np.bincount(table.T.ravel(), forward[:, :, state].ravel(), CLASSES + 1)
    return np.concatenate(([likelihood], first, (moved * model.later).ravel(), emitted[:, :CLASSES].ravel()))


def improved(sums: np.ndarray, class_counts: np.ndarray, states: int) -> Model:
    """The next model from the expected counts of all texts."""
    first, later, emit = np.split(sums[1:], np.cumsum([states, states * states]))
    later, emit = later.reshape(states, states) + 1, emit.reshape(states, -1)
    within = emit.sum(axis=1) + 1
    # Every state keeps a small share of the overall frequencies, so that nothing is impossible.
    emit = emit + 100 * class_counts / class_counts.sum()
    return Model((first + 1) / (first + 1).sum(), later / later.sum(axis=1, keepdims=True),
                 emit / emit.sum(axis=1, keepdims=True), within / within.sum())


def log_likelihoods(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each whole text's classes, by the scaled forward recursion.

    All texts take a step together; the finished ones drop out.
    """
    sizes = np.array([len(t) for t in texts])
    order = np.argsort(-sizes, kind="stable")
    flat, sizes = np.concatenate([texts[n] for n in order]).astype(np.int64), sizes[order]
    starts = np.cumsum(sizes) - sizes
    active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
    emissions, later = model.emissions().astype(np.float64), model.later
    total, state = np.zeros(len(texts)), np.tile(model.first, (len(texts), 1))
    for t, n in enumerate(active):
        state = (state[:n] if t == 0 else state[:n] @ later) * emissions[flat[starts[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(texts))
    out[order] = total
    return out


class WordClasses(dict):
    """Class of each word; remembers those asked for lately."""

    def __init__(self, frequent: list[bytes]):
        super().__init__()
        self.own = {word: n + 1 for n, word in enumerate(frequent[:OWN_CLASS])}

    def __missing__(self, word: bytes) -> int:
        if len(self) > _COUNTED:
            self.clear()
        if not word:
            return END
        found = self[word] = self.own.get(word) or 1 + OWN_CLASS + crc32(word[-3:]) % SHARED_CLASSES
        return found


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over the whole texts of ``docs``; the empty word counts the texts' ends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()),
                                              pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return out
        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text.as_py()))
                counts[b""] += 1
                if len(counts) > _COUNTED:
                    yield counted()
        yield counted()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(vocabulary: DataFrame, most: int) -> dict[bytes, int]:
    """At most ``most`` words with their counts, the most frequent first.

    The count from which a word belongs to them is read off a short
    histogram, so only the chosen words reach the driver. Words about as
    frequent as the last one go in or stay out together.
    """
    band = F.floor(F.log2("n") * 32).cast("int")
    room, least = most, None
    for row in vocabulary.groupBy(band.alias("band")).count().orderBy(F.desc("band")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row.band
    chosen = vocabulary.where(band >= least).collect() if least is not None else []
    return {bytes(word): n for word, n in sorted(chosen, key=lambda row: (-row.n, row.word))}


def class_totals(vocabulary: DataFrame, frequent: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and distinct words of each class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, tokens, words = WordClasses(frequent), np.zeros(CLASSES), np.zeros(CLASSES)
        for batch in batches:
            if batch.num_rows:
                of = np.array([classes[w] for w in batch["word"].to_pylist()])
                tokens += np.bincount(of, batch["n"].to_numpy(), CLASSES)
                words += np.bincount(of, minlength=CLASSES)
        seen = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, tokens[seen], words[seen])],
                                         ["class", "tokens", "words"])

    totals = np.zeros((2, CLASSES))
    for row in vocabulary.mapInArrow(run, "class long, tokens double, words double") \
            .groupBy("class").agg(F.sum("tokens"), F.sum("words")).collect():
        totals[:, row[0]] = row[1:]
    return totals[0], totals[1]


def encoded_texts(docs: DataFrame, frequent: dict[bytes, int]) -> DataFrame:
    """Class sequence of each text, with the counts of its frequent words; the others are listed."""
    names = list(frequent)
    logs = {word: math.log10(n + SMOOTHING) for word, n in frequent.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = WordClasses(names)
        for batch in batches:
            packed, log_counts, known, others, times = [], [], [], [], []
            for text in batch["text"]:
                words = [*words_of(text.as_py()), b""]
                packed.append(np.array([classes[w] for w in words], "<u2").tobytes())
                total, found, other = 0.0, 0, {}
                for word, n in Counter(words).items():
                    if (log := logs.get(word)) is None:
                        other[word] = n
                    else:
                        total += n * log
                        found += n
                log_counts.append(total)
                known.append(found)
                others.append(list(other))
                times.append(list(other.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(packed, pa.binary()),
                 pa.array(log_counts, pa.float64()), pa.array(known, pa.int64()),
                 pa.array(others, pa.list_(pa.binary())), pa.array(times, pa.list_(pa.int64()))],
                ["doc_id", "held_out", "classes", "log_counts", "known", "others", "times"])

    return docs.mapInArrow(run, "doc_id long, held_out boolean, classes binary, log_counts double, "
                                "known long, others array<binary>, times array<long>")


def trained(texts: DataFrame, class_counts: np.ndarray, states: int = STATES,
            iterations: int = ITERATIONS) -> Model:
    """A model learned from all ``classes`` sequences of ``texts``."""
    model = starting_model(class_counts, states)
    # No more sums than the cluster has cores, however many partitions the texts have.
    gathered = texts.select("classes").coalesce(max(1, texts.sparkSession.sparkContext.defaultParallelism))
    for _ in range(iterations):
        def run(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(1 + states + states * states + states * CLASSES)
            for batch in batches:
                sums += expected_counts(model, [np.frombuffer(c.as_py(), "<u2") for c in batch["classes"]])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["at", "value"])

        total = np.zeros(1 + states + states * states + states * CLASSES)
        for at, value in gathered.mapInArrow(run, "at long, value double").groupBy("at") \
                .agg(F.sum("value")).collect():
            total[at] = value
        model = improved(total, class_counts, states)
    return model


def text_scores(docs: DataFrame, held_out: Column, states: int = STATES, iterations: int = ITERATIONS,
                carried_words: int = CARRIED_WORDS) -> DataFrame:
    """log10 probability of every whole text of ``docs``.

    The model learns from the rows where ``held_out``, a condition on
    ``doc_id``, is false. Tokens are the words of the text with A-Z in
    lower case, then one end. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (smoothed word frequencies alone) and
    ``score`` (the model).

    A null or blank text is just an end. Repeated rows are scored each
    time and counted each time in training; other columns of ``docs`` are
    ignored; an empty table gives no rows. With no training texts every
    word is unseen. ``carried_words`` only shifts work between tasks and a
    join; scores don't depend on it beyond the choice of classes, which
    needs ``OWN_CLASS`` of them.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), held_out.alias("held_out"))
    vocabulary = word_counts(docs.where("NOT held_out")).checkpoint()
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = most_frequent(vocabulary, carried_words)
    # The end of texts has its own class already.
    names = {b"": frequent.pop(b"")} if b"" in frequent else {}
    class_tokens, class_words = class_totals(vocabulary, list(frequent))
    encoded = encoded_texts(docs, frequent | names).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    model = trained(encoded.where("NOT held_out"), class_tokens + SMOOTHING, states, iterations)

    within_class = np.log10(class_tokens + SMOOTHING * (class_words + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(c.as_py(), "<u2") for c in batch["classes"]]
            if texts:
                of_words = np.array([within_class[t].sum() for t in texts])
                yield pa.RecordBatch.from_arrays(
                    [*(batch[n] for n in ("row", "doc_id", "held_out", "log_counts", "known")),
                     pa.array([len(t) for t in texts], pa.int64()),
                     pa.array(log_likelihoods(model, texts) - of_words)],
                    ["row", "doc_id", "held_out", "log_counts", "known", "n_tokens", "of_classes"])

    scored = encoded.select("row", "doc_id", "held_out", "log_counts", "known", "classes").mapInArrow(
        score, "row long, doc_id long, held_out boolean, log_counts double, known long, n_tokens long, "
               "of_classes double")
    others = (encoded.select("row", F.explode(F.arrays_zip("others", "times")).alias("other"))
              .select("row", F.col("other.others").alias("word"), F.col("other.times").alias("times"))
              .join(vocabulary, "word", "left").groupBy("row")
              .agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("other_logs"),
                   F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("other_known")))
    counted = F.col("log_counts") + F.coalesce("other_logs", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("other_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * math.log10(tokens + SMOOTHING * (distinct + 1))).alias("base_score"),
        (counted + F.col("of_classes")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all ``documents``; a tenth of them is held out of training."""
    return text_scores(corpus_table(spark, data_dir, "documents"), in_fold(F.col("doc_id"), 10))
