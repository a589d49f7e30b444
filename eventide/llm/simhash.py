"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint holds 64 majority bits over the hashes of a text's word
shingles. Two texts are linked when their fingerprints differ in at most
three bits, and linked texts form one component.

Links are found without comparing all pairs. A fingerprint is cut into
segments of 22, 21 and 21 bits, each read as a word of the perfect binary
Golay code (23 bits, every word within distance 3 of exactly one codeword).
Three differing bits leave only two cases:

* one segment is equal and another differs in at most one bit, or
* every segment differs in exactly one bit.

So a fingerprint gets one key for each pair (equal segment, codeword near
another segment) and for each triple of nearby codewords. Words that differ
in one bit have different parity. It is enough that the even word names its
own codeword and the odd word names the codewords of all its neighbours:
the even word's codeword is among them. This gives about 50 keys of 33 or
more bits to a fingerprint. Equal keys bring candidates together, and the
bit distance is then checked exactly, so no link is lost and none is false.

A key that many fingerprints share doesn't produce all their pairs. Its
fingerprints are searched breadth-first, and only a spanning forest of the
links among them goes on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import corpus_table, words_of
from eventide.llm.graph import components

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 3

# Shingles hashed at a time; bounds the memory that one long text takes.
_HASH_BLOCK = 1 << 16
# Generator polynomial of the Golay code: x^11+x^9+x^7+x^6+x^5+x+1.
_GENERATOR = 0b101011100011
# (first bit, width) of the fingerprint's segments.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of one text; 0 if the text has no words."""
    words = words_of(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), _HASH_BLOCK):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[at:at + _HASH_BLOCK], ends[at:at + _HASH_BLOCK])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint_of(t.as_py(), shingle_words) for t in batch["text"]],
                              np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, fingerprint long")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (_GENERATOR << bit - 11), rest)
    return rest


def _decoding_table() -> np.ndarray:
    """For every syndrome, the one error pattern of at most three bits."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4)
                       for bits in combinations(range(23), n)], np.int64)
    table = np.zeros(2048, np.int64)
    table[_syndromes(errors)] = errors
    return table


def codeword_keys(words: np.ndarray, width: int) -> np.ndarray:
    """Golay keys of ``width``-bit words: six columns, -1 where there are fewer.

    Words at distance 0 or 1 share a key. A key is the 12 leading bits of
    a codeword, which name it.
    """
    nearest = _decoding_table()
    flips = np.concatenate(([0], 1 << np.arange(width)))
    # Row s: the patterns that lead from a word of syndrome s to the codewords of its neighbours.
    moves = np.sort(flips ^ nearest[np.arange(2048)[:, None] ^ _syndromes(flips)], axis=1)
    moves[:, 1:][moves[:, 1:] == moves[:, :-1]] = -1
    moves = -np.sort(-moves, axis=1)[:, :6]
    syndrome = _syndromes(words)
    keys = np.where(moves[syndrome] < 0, -1, (words[:, None] ^ moves[syndrome]) >> 11)
    even = np.bitwise_count(words) % 2 == 0
    keys[even] = -1
    keys[even, 0] = (words ^ nearest[syndrome])[even] >> 11
    return keys


def candidate_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys such that any two fingerprints within three bits share a key."""
    parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64)
             for at, width in _SEGMENTS]
    near = [codeword_keys(part, width) for part, (_, width) in zip(parts, _SEGMENTS)]
    rows, keys = [], []

    def emit(key: np.ndarray, valid: np.ndarray) -> None:
        where = np.nonzero(valid)
        rows.append(where[0])
        keys.append(key[where])

    for kind, (i, j) in enumerate((i, j) for i in range(3) for j in range(3) if i != j):
        emit(kind << 60 | parts[i][:, None] << 12 | near[j], near[j] >= 0)
    a, b, c = near[0][:, :, None, None], near[1][:, None, :, None], near[2][:, None, None, :]
    emit(6 << 60 | a << 24 | b << 12 | c, (a >= 0) & (b >= 0) & (c >= 0))
    return np.concatenate(rows), np.concatenate(keys)


def spanning_links(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """A spanning forest of the links among distinct fingerprints.

    A step compares one reached fingerprint with those not yet reached, so
    a dense group costs little more than one pass.
    """
    links, todo = [], prints
    while len(todo) > 1:
        reached, todo = [todo[0]], todo[1:]
        while reached and len(todo):
            at = reached.pop()
            close = np.bitwise_count(todo ^ at) <= max_bits
            links += [(int(at), int(x)) for x in todo[close]]
            reached += list(todo[close])
            todo = todo[~close]
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct ``fingerprint`` values within ``max_bits``.

    ``max_bits`` is at most 3, the distance the keys are made for.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for at in range(0, len(values), 4096):
                block = values[at:at + 4096]
                rows, keys = candidate_keys(block.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(block[rows])],
                                                 ["key", "fingerprint"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in chain(batches, [None]):
            done = len(keys)
            if batch is not None:
                keys = np.concatenate((keys, batch["key"].to_numpy()))
                values = np.concatenate((values, batch["fingerprint"].to_numpy()))
                # The last key may go on in the next batch.
                done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield _links_by_key(keys[:done], values[:done].view(np.uint64), max_bits)
            keys, values = keys[done:], values[done:]

    return (prints.mapInArrow(keyed, "key long, fingerprint long")
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(linked, "a long, b long").distinct())


def _links_by_key(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within each run of equal keys."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else keys
    sizes = np.diff(np.append(starts, len(keys)))
    first = starts[sizes == 2]
    close = np.bitwise_count(prints[first] ^ prints[first + 1]) <= max_bits
    a, b = [prints[first][close]], [prints[first + 1][close]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        found = np.array(spanning_links(prints[start:start + size], max_bits), np.uint64).reshape(-1, 2)
        a.append(found[:, 0])
        b.append(found[:, 1])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)],
                                      ["a", "b"])


def _named_components(found: DataFrame, max_bits: int) -> DataFrame:
    """``root`` and ``component_id`` of every ``fingerprint``; the root names a component that has no id too."""
    prints = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = components(fingerprint_links(prints.select("fingerprint"), max_bits)) \
        .withColumnRenamed("node", "fingerprint")
    members = prints.join(roots, "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    named = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return members.join(named, "root").select("fingerprint", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Component of near duplicates of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` that links lead to.

    Null, empty and blank texts have fingerprint zero and are linked like
    any other. Repeated rows of an id stay repeated; rows with a null id
    belong to a component but don't name it, unless it has no other id.
    Other columns of ``docs`` are ignored. An empty table gives no rows.
    """
    found = fingerprints(docs, shingle_words).checkpoint()
    return found.join(_named_components(found, max_bits), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(corpus_table(spark, data_dir, "documents"))


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose id names their component, all columns kept.

    Of repeated rows of such an id, all stay. Of a component whose rows all
    have a null id, one row stays: one with the smallest hash of its text.
    """
    named = _named_components(fingerprints(docs, shingle_words).checkpoint(), max_bits).checkpoint()
    kept = named.where("component_id IS NOT NULL").select(F.col("component_id").alias("_kept_id")).distinct()

    text_hash = F.xxhash64(F.col("text").cast("string"))
    nameless = docs.where("doc_id IS NULL")
    chosen = (fingerprints(nameless.select(text_hash.alias("doc_id"), "text"), shingle_words)
              .join(named.where("component_id IS NULL"), "fingerprint")
              .groupBy("root").agg(F.min("doc_id").alias("hash")).select("hash"))
    without_id = (nameless.select(F.struct(*docs.columns).alias("row"), text_hash.alias("hash"))
                  .join(chosen, "hash", "left_semi").dropDuplicates(["hash"]).select("row.*"))
    return docs.join(kept, docs["doc_id"] == F.col("_kept_id"), "left_semi").unionByName(without_id)
