"""Byte-level BPE encoding and decoding with a published vocabulary.

The vocabulary is a ``tokenizers`` JSON file with a ByteLevel pre-tokenizer
and decoder. Only the file is taken from there; merging is done here. A
piece of text is a doubly linked list of symbols, and a priority queue
holds the possible merges by rank. A merge that an earlier one has made
impossible stays in the queue and is skipped when it comes up.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import corpus_table

VOCABULARY_FILE = "byte_bpe_50k.json"

# How the ByteLevel pre-tokenizer cuts a text into pieces.
_PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Encoded pieces that a worker remembers before it starts afresh, and the longest such piece.
_REMEMBERED, _REMEMBERED_CHARS = 100_000, 64
# Rows that a worker holds results for at a time.
_BLOCK_ROWS = 512


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes
    take the code points from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {chr(b if b in plain else next(others)): b for b in range(256)}


class Vocabulary:
    """Tokens, merges and added tokens of one vocabulary file's text."""

    def __init__(self, text: str):
        spec = json.loads(text)
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: bytes(letters[c] for c in token) if all(c in letters for c in token)
                       else token.encode() for token, i in ids.items()}
        self.tokens |= {i: token.encode() for token, i in self.added.items()}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.cut = regex.compile("|".join(regex.escape(t) for t in
                                          sorted(self.added, key=len, reverse=True)) or r"(?!)")
        self.known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        ids: list[int | None] = [self.byte_ids[b] for b in piece]
        after = [*range(1, len(ids)), -1]
        before = list(range(-1, len(ids) - 1))
        merges = self.merges
        queue = [(*found, at) for at, pair in enumerate(zip(ids, ids[1:])) if (found := merges.get(pair))]
        heapify(queue)
        while queue:
            _, new, at = heappop(queue)
            right = after[at]
            if ids[at] is None or right < 0 or merges.get((ids[at], ids[right]), (0, None))[1] != new:
                continue
            ids[at], ids[right] = new, None
            after[at] = follows = after[right]
            if follows >= 0:
                before[follows] = at
                if found := merges.get((new, ids[follows])):
                    heappush(queue, (*found, at))
            if (left := before[at]) >= 0 and (found := merges.get((ids[left], new))):
                heappush(queue, (*found, left))
        return [i for i in ids if i is not None]

    def _piece(self, piece: str) -> bytes:
        packed = np.array(self.merge(piece.encode()), "<u4").tobytes()
        if len(piece) <= _REMEMBERED_CHARS:
            if len(self.known) >= _REMEMBERED:
                self.known.clear()
            self.known[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers.

        Strings of added tokens become those tokens.
        """
        out, at, known = [], 0, self.known
        for cut in [*self.cut.finditer(text), None]:
            part = text[at:cut.start() if cut else None]
            out += [known.get(p) or self._piece(p) for p in _PIECES.findall(part)]
            if cut:
                out.append(np.array([self.added[cut[0]]], "<u4").tobytes())
                at = cut.end()
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Text of packed token ids; bytes that aren't UTF-8 become U+FFFD."""
        tokens = self.tokens
        return b"".join([tokens.get(i, b"") for i in np.frombuffer(ids, "<u4").tolist()]) \
            .decode("utf-8", "replace")


@cache
def _vocabulary(text: str) -> Vocabulary:
    """Built once in each Python worker."""
    return Vocabulary(text)


def default_vocabulary() -> str:
    """Text of the 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row's whole ``text``.

    ``vocabulary`` is the text of a vocabulary file; ``token_ids`` packs
    the ids as little-endian unsigned 32-bit integers. A null text counts
    as empty and gives no tokens. Repeated rows stay repeated, other
    columns of ``docs`` are ignored, an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _vocabulary(vocabulary).encode
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK_ROWS):
                block = batch.slice(at, _BLOCK_ROWS)
                packed = [encode(text.as_py() or "") for text in block["text"]]
                yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(packed, pa.binary())],
                                                 ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, token_ids binary")


def decode_tokens(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``text`` to rows of ``doc_id`` and ``token_ids``.

    Null ids give a null text; ids that the vocabulary lacks give nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _vocabulary(vocabulary).decode
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK_ROWS):
                block = batch.slice(at, _BLOCK_ROWS)
                texts = [None if ids is None else decode(ids) for ids in block["token_ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [block["doc_id"], block["token_ids"], pa.array(texts, pa.string())],
                    ["doc_id", "token_ids", "text"])

    return encoded.select("doc_id", "token_ids") \
        .mapInArrow(run, "doc_id long, token_ids binary, text string")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for comparing two encodings."""
    decoded = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every whole text of ``documents``, decode it again and digest both."""
    return token_digests(corpus_table(spark, data_dir, "documents"), default_vocabulary())
