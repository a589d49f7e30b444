import math
import random
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from eventide.llm import hmm


def small_model(seed=1, states=3):
    rng = np.random.default_rng(seed)
    emit = rng.random((states, hmm.CLASSES))
    later = rng.random((states, states))
    first = rng.random(states)
    return hmm.Model(first / first.sum(), later / later.sum(axis=1, keepdims=True),
                     emit / emit.sum(axis=1, keepdims=True), np.full(states, 1 / states))


def path_sums(model, text):
    """Likelihood and expected counts by listing every path of states."""
    k = len(model.first)
    total, first, later, emit = 0.0, np.zeros(k), np.zeros((k, k)), np.zeros((k, hmm.CLASSES))
    for path in product(range(k), repeat=len(text)):
        p = model.first[path[0]] * model.emit[path[0], text[0]]
        for a, b, seen in zip(path, path[1:], text[1:]):
            p *= model.later[a, b] * model.emit[b, seen]
        total += p
        first[path[0]] += p
        for a, b in zip(path, path[1:]):
            later[a, b] += p
        for state, seen in zip(path, text):
            emit[state, seen] += p
    return total, np.concatenate((first, later.ravel(), emit.ravel())) / total


def test_forward_recursion_and_expected_counts_equal_all_paths():
    model = small_model()
    texts = [np.array(t) for t in ([5, 0], [0], [7, 7, 9, 1030, 0], [2, 3, 4, 0])]
    want = [path_sums(model, t) for t in texts]
    got = hmm.log_likelihoods(model, texts)
    assert np.allclose(got, [math.log10(p) for p, _ in want])
    sums = hmm.expected_counts(model, texts)
    assert np.allclose(sums[0], sum(math.log(p) for p, _ in want), rtol=1e-4)
    assert np.allclose(sums[1:], sum(c for _, c in want), atol=1e-4)


def test_training_raises_the_likelihood_of_long_and_short_texts():
    rng = np.random.default_rng(2)
    texts = [rng.integers(1, 50, n) + 500 * (n % 2) for n in rng.integers(1, 900, 60)]
    counts = sum(np.bincount(t, minlength=hmm.CLASSES) for t in texts) + 0.1
    model, seen = hmm.starting_model(counts, 4), []
    for _ in range(5):
        sums = hmm.expected_counts(model, texts)
        seen.append(sums[0])
        model = hmm.improved(sums, counts, 4)
    assert seen == sorted(seen) and seen[-1] > seen[0] + 100


def test_scores_of_a_table(spark, documents):
    rng = random.Random(3)
    sides = [[f"{start}{i}{end}" for i in range(40)] for start, end in (("a", "xxx"), ("B", "yyy"))]
    rows = [(i, " ".join(rng.choices(sides[i % 2], k=rng.randint(1, 300)))) for i in range(300)]
    rows += [(300, None), (301, " \n"), (302, "never seen never"), (303, "É é"), (None, "a1xxx"), rows[5]]
    docs = documents(rows).selectExpr("*", "1 AS row", "'x' AS word", "2 AS n_tokens")
    held_out = F.coalesce(F.col("doc_id") % 4 == 2, F.lit(False))
    got = hmm.text_scores(docs, held_out, states=2, iterations=8, carried_words=30).collect()

    def tokens(text):
        return "".join(c.lower() if c < "\x7f" else c for c in text or "").split() + [None]
    counts = Counter(t for i, text in rows if i is None or i % 4 != 2 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    want = {}
    for i, text in rows:
        words = tokens(text)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        want[i] = (i is not None and i % 4 == 2, len(words), sum(w in counts for w in words), total, base)
    assert len(got) == len(rows)
    for r in got:
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:4]
        assert math.isclose(r.base_score, want[r.doc_id][4], rel_tol=1e-9)
    held = [r for r in got if r.held_out and r.doc_id < 300]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.2 * sum(r.n_tokens for r in held)


def test_word_probabilities_within_the_classes_sum_to_one(spark, documents):
    """Over all training words and one unseen word for each class."""
    docs = documents([(1, "a b a cxyz dxyz"), (2, "a exyz")])
    vocabulary = hmm.word_counts(docs)
    tokens, words = hmm.class_totals(vocabulary, ["a".encode()])
    classes = hmm.WordClasses([b"a"])
    mass = Counter()
    for word, n in vocabulary.collect():
        of = classes[bytes(word)]
        mass[of] += (n + 0.1) / (tokens[of] + 0.1 * (words[of] + 1))
    for of, p in mass.items():
        assert math.isclose(p + 0.1 / (tokens[of] + 0.1 * (words[of] + 1)), 1)


def test_empty_table(documents):
    assert hmm.text_scores(documents([]), F.lit(False), iterations=1).count() == 0
