import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventide.llm import bpe

TEXTS = ["", " ", "Hello, world!  It's 2024.\n\n  x", "naïve Ünïcode 漢字 🙂‍🙂", "\t\t a\r\n b",
         "a<|endoftext|> b<|endoftext|><|endoftext", "x" * 3000, "ab" * 700 + " " * 400, "'S 's 'll'LL",
         "thtithwhinghe éémentque", "\x00\x01\x7f\xad", "١٢٣ ½ ²", "é́ 　  z"]


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    found.no_truncation()
    found.no_padding()
    return found


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(bpe.default_vocabulary())


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_encoding_equals_the_library(library, vocabulary):
    for text in TEXTS:
        assert vocabulary.encode(text) == packed(library.encode(text, add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(exclude_categories=("Cs",)), max_size=60))
def test_any_text_survives_a_round_trip(library, vocabulary, text):
    ids = vocabulary.encode(text)
    assert ids == packed(library.encode(text, add_special_tokens=False).ids)
    assert vocabulary.decode(ids) == text


def test_decoding_equals_the_library(library, vocabulary):
    rng = np.random.default_rng(1)
    for _ in range(100):
        ids = rng.integers(0, 50257, 12).tolist()
        assert vocabulary.decode(packed(ids)) == library.decode(ids, skip_special_tokens=False)


def test_table(spark, documents, library):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(99, None), (None, "a"), (0, "")]
    docs = documents(rows).selectExpr("*", "'x' AS token_ids", "1 AS n_tokens")
    got = bpe.token_digests(docs, bpe.default_vocabulary()).collect()
    want = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), hashlib.sha256(packed(ids)).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert bpe.token_digests(documents([]), bpe.default_vocabulary()).count() == 0
