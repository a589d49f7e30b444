"""Collocations: phrases whose words stand together more often than apart.

Phrases are found by set-oriented mining. An occurrence relation holds the
places where a frequent phrase begins, sorted by piece and position. Two
neighbouring occurrences of one length, a word apart, make an occurrence of
the next length, so each relation comes from a merge join of the one before
it. It is written down, its phrases are grouped and counted, and only
occurrences of frequent phrases go on to the next length.

A relation is stored as one row for each text, with its words and places as
packed numbers. The words of one text never meet those of another, so the
merge join needs no shuffle. Only counts are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventide.llm.common import corpus_table
from eventide.session import new_folder

LONGEST, LEAST, MOST = 4, 30, 2000
# Score of a phrase whose parts never stand apart, times two.
SCALE = 2_000_000
# A phrase goes if a longer one makes up this share of its occurrences.
COVERED_PERCENT = 80
NO_LANGUAGE = "und"
# Characters that end a piece all become the last one of these, which no word holds.
_MARKS = bytes.maketrans(b".,:!?\n\v\f\r", b";" * 9)
# Phrases and words that a task counts before it hands them on, word numbers that it remembers,
# and bytes of a text that are split at once.
_COUNTED, _COUNTED_WORDS, _REMEMBERED, _BLOCK = 1 << 20, 1 << 18, 1 << 17, 4 << 20
# Bits of the map that tells which phrases may be frequent, and bits in one row of it.
_MAP_BITS, _PAGE_BITS = 1 << 26, 1 << 15


def _blocks(text: str | None) -> Iterator[list[bytes]]:
    """Words of a text in order, with ``;`` between pieces, some megabytes at a time."""
    data = (text or "").encode().lower().translate(_MARKS)
    at = 0
    while at < len(data):
        end = at + _BLOCK
        while end < len(data) and data[end] not in b" \t;":
            end += 1
        yield data[at:end].replace(b";", b" ; ").split()
        at = end


class WordIds(dict):
    """Number of each word of a language: a 63-bit hash, 0 for what stands between pieces."""

    def __init__(self, lang: str):
        super().__init__({b";": 0})
        self.start = lang.encode() + b"\0"

    def __missing__(self, word: bytes) -> int:
        if len(self) > _REMEMBERED:
            self.clear()
            self[b";"] = 0
        found = self[word] = xxh64_intdigest(self.start + word) >> 1 or 1
        return found


def vocabulary(docs: DataFrame) -> DataFrame:
    """``id``, ``lang``, ``word`` and ``n`` of all words of ``docs`` (``lang``, ``text``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter[bytes]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, words in counts.items():
                words.pop(b";", None)
                ids = WordIds(lang)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[w] for w in words], pa.int64()), pa.array([lang] * len(words), pa.string()),
                     pa.array(list(words), pa.binary()).cast(pa.string()), pa.array(list(words.values()), pa.int64())],
                    ["id", "lang", "word", "n"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                of_lang = counts.setdefault(lang, Counter())
                for words in _blocks(text.as_py()):
                    of_lang.update(words)
                if sum(map(len, counts.values())) > _COUNTED_WORDS:
                    yield from counted()
        yield from counted()

    return docs.mapInArrow(run, "id long, lang string, word string, n long") \
        .groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))


def _mixed(phrases: np.ndarray) -> np.ndarray:
    """A hash of each phrase, a row of word numbers."""
    mixed = np.zeros(len(phrases), np.uint64)
    for word in phrases.T:
        mixed = (mixed ^ word.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _bits(phrases: np.ndarray) -> np.ndarray:
    """Place of each phrase in the map of frequent ones."""
    return (_mixed(phrases) % np.uint64(_MAP_BITS)).astype(np.int64)


def frequent_map(phrases: DataFrame) -> np.ndarray:
    """A map with a bit set for every one of ``phrases`` (``words``, an array of word numbers).

    Its size is fixed, whatever the corpus. Where it grows crowded, more
    infrequent phrases are counted, which the counts then tell apart.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = batch["words"].flatten().to_numpy().reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([pa.array(_bits(words))], ["bit"])

    bits = np.zeros((_MAP_BITS // _PAGE_BITS, _PAGE_BITS // 8), np.uint8)
    pages = phrases.select("words").mapInArrow(run, "bit long").groupBy(F.expr(f"bit div {_PAGE_BITS}").alias("page")) \
        .agg(F.bitmap_construct_agg(F.col("bit") % _PAGE_BITS).alias("bits"))
    for page, held in pages.collect():
        bits[page] = np.frombuffer(held, np.uint8)
    return bits.ravel()


def _phrases(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The phrases of ``size`` words that begin at ``starts``, one in a row."""
    return words[starts[:, None] + np.arange(size)]


def _extended(words: np.ndarray, starts: np.ndarray, size: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of ``size`` + 1 words, from those of ``size`` words.

    Infrequent ones are left out, then neighbours are joined. Words that no
    occurrence needs any more go, but for a 0 that keeps the others apart.
    """
    bits = _bits(_phrases(words, starts, size))
    starts = starts[frequent[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 == 1]
    starts = starts[:-1][np.diff(starts) == 1]
    needed = np.zeros(len(words) + 1, bool)
    for n in range(size + 1):
        needed[starts + n] = True
    kept = needed.copy()
    kept[1:] |= needed[:-1]
    places = np.cumsum(kept) - 1
    return np.where(needed, np.append(words, 0), 0)[kept], places[starts]


_RELATION = "words binary, starts binary"


def _relation(rows: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One batch of a relation; ``starts`` has a bit for every word."""
    flags = []
    for words, starts in rows:
        flag = np.zeros(len(words), np.uint8)
        flag[starts] = 1
        flags.append(np.packbits(flag).tobytes())
    return pa.RecordBatch.from_arrays([pa.array([w.astype("<i8").tobytes() for w, _ in rows], pa.binary()),
                                       pa.array(flags, pa.binary())], ["words", "starts"])


def _occurrences(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for words, starts in zip(batch["words"], batch["starts"]):
        yield np.frombuffer(words.as_py(), "<i8"), np.flatnonzero(np.unpackbits(np.frombuffer(starts.as_py(), np.uint8)))


def word_pairs(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The relation of two words, from the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, WordIds] = {}
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                ids = numbers.setdefault(lang, WordIds(lang))
                words = [np.fromiter(map(ids.__getitem__, block), np.int64, len(block)) for block in _blocks(text.as_py())]
                if words:
                    words = np.concatenate(words)
                    rows.append(_extended(words, np.flatnonzero(words), 1, frequent))
            yield _relation([row for row in rows if len(row[1])])

    return docs.mapInArrow(run, _RELATION)


def longer_phrases(relation: DataFrame, size: int, frequent: np.ndarray) -> DataFrame:
    """The relation of ``size`` + 1 words, from that of ``size`` words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_extended(words, starts, size, frequent) for words, starts in _occurrences(batch)]
            yield _relation([row for row in rows if len(row[1])])

    return relation.mapInArrow(run, _RELATION)


def _grouped(phrases: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different phrases and the sum of their ``times``.

    Sorting by a hash brings equal ones together. If two phrases share a
    hash, one of them may be listed several times.
    """
    order = np.argsort(_mixed(phrases))
    phrases = phrases[order]
    first = np.flatnonzero(np.append(True, (phrases[1:] != phrases[:-1]).any(axis=1)))
    return phrases[first], np.add.reduceat(times[order], first)


def phrase_counts(relation: DataFrame, size: int) -> DataFrame:
    """``words`` and ``n`` of the phrases of ``size`` words in a relation.

    A task adds up what it has read again and again, and hands counts on
    only when different phrases fill half of its room.
    """
    names = [f"word_{n}" for n in range(size)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0

        def counted(phrases: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in (*phrases.T.copy(), times)], [*names, "n"])

        def added() -> tuple[np.ndarray, np.ndarray]:
            phrases, times = (np.concatenate(parts) for parts in zip(*waiting))
            waiting.clear()
            return _grouped(phrases, times)

        for batch in batches:
            for words, starts in _occurrences(batch):
                for at in range(0, len(starts), _COUNTED):
                    phrases = _phrases(words, starts[at:at + _COUNTED], size)
                    waiting.append((phrases, np.ones(len(phrases), np.int64)))
                    held += len(phrases)
                    if held >= _COUNTED:
                        waiting.append(added())
                        held = len(waiting[0][0])
                        if held > _COUNTED // 2:
                            yield counted(*waiting.pop())
                            held = 0
        if waiting:
            yield counted(*added())

    return relation.mapInArrow(run, ", ".join(f"{c} long" for c in [*names, "n"])) \
        .groupBy(*names).agg(F.sum("n").alias("n")).select(F.array(*names).alias("words"), "n")


def frequent_phrases(docs: DataFrame, words: DataFrame, longest: int, least: int) -> DataFrame:
    """``words`` and ``n`` of all phrases of up to ``longest`` words that occur ``least`` times or more."""
    folder = new_folder(docs.sparkSession, "phrases")
    found = [words.where(F.col("n") >= least).select(F.array("id").alias("words"), "n")]
    relation = docs
    for size in range(2, longest + 1):
        frequent = frequent_map(found[-1])
        relation = word_pairs(docs, frequent) if size == 2 else longer_phrases(relation, size - 1, frequent)
        relation.write.option("compression", "zstd").parquet(f"{folder}/occurrences-{size}")
        relation = docs.sparkSession.read.parquet(f"{folder}/occurrences-{size}")
        found.append(phrase_counts(relation, size).where(F.col("n") >= least).checkpoint())
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every


def _part(words: str, start: int | Column, size: int | Column) -> Column:
    return F.slice(words, start, size)


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, most: int = MOST) -> DataFrame:
    """The ``most`` highest-scoring phrases of each language of ``docs`` (``lang``, ``text``).

    A text has its A-Z lower-cased and is cut into pieces at ``.,;:!?`` and
    line ends; words are what spaces and tabs leave. A phrase has two to
    ``longest`` words of one piece and occurs ``least`` times or more. Cut in
    two, it scores by its occurrences among those of both parts; the worst
    cut counts. Phrases that mostly occur inside one longer phrase are left
    out.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l``
    and ``r`` (those of its parts), ``n`` (all words of the language) and
    ``score``. Ties in score go to the more frequent phrase, then to the
    smaller one in UTF-8. A null language is called ``und``; a null or empty
    text has no words; repeated rows count each time; other columns are
    ignored; an empty table gives no rows.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                       F.col("text").cast("string").alias("text"))
    words = vocabulary(docs).checkpoint()
    phrases = frequent_phrases(docs, words, longest, least)
    size = F.size("words")

    cuts = phrases.where(size > 1).select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumn("first", _part("words", 1, F.col("cut"))).withColumn("rest", _part("words", F.col("cut") + 1, size))
    parts = cuts.join(phrases.select(F.col("words").alias("first"), F.col("n").alias("l")), "first") \
        .join(phrases.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest")
    score = F.expr(f"(CAST(a AS DECIMAL(38,0)) * {SCALE}) div (l + r)").alias("score")
    scored = parts.groupBy("words", "a").agg(F.min(F.struct(score, "cut", "l", "r")).alias("worst")) \
        .select("words", "a", "worst.*")

    # The phrases one word longer are enough: any longer one makes them at least as frequent as itself.
    inside = phrases.where(size > 2).select("n", F.explode(F.array(_part("words", 1, size - 1), _part("words", 2, size - 1))).alias("words")) \
        .groupBy("words").agg(F.max("n").alias("longer"))
    alone = scored.join(inside, "words", "left") \
        .where(F.coalesce(F.col("longer") * 100 < F.col("a") * COVERED_PERCENT, F.lit(True)))

    spelt = alone.select("words", "a", "l", "r", "score", F.posexplode("words").alias("at", "id")) \
        .join(words.select("id", "lang", "word"), "id").groupBy("words", "a", "l", "r", "score", "lang") \
        .agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("of")) \
        .withColumn("phrase", F.array_join("of.word", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return spelt.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).join(totals, "lang") \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of all ``documents``, language by language."""
    return collocations(corpus_table(spark, data_dir, "documents"))
