"""Accuracy on labelled texts that training didn't see. All texts are made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import quality, toxicity

HELD_OUT = "coalesce(doc_id % 4 = 0, false)"


def prose(rng, n):
    words = ["the", "of", "and", *("".join(rng.choices("abdeilmnorstu", k=rng.randint(3, 9))) for _ in range(n))]
    return " ".join(rng.choices(words, k=n)).capitalize() + "."


def labelled(spark, seed, spoil):
    rng = random.Random(seed)
    rows, labels = [], []
    for i in range(600):
        text, bad = prose(rng, rng.choice((30, 100, 900))), i % 5 < 2
        rows.append((i, spoil(rng, text) if bad else text, "x"))
        labels.append((i, int(not bad), int(bad)))
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, " \n", "x"), (None, "some text", "x"), rows[3]]
    labels += [(5000, 1, 1), (1000, None, None), labels[0]]
    return (spark.createDataFrame(rows, "doc_id long, text string, score string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def noisy(rng, text):
    return rng.choice((text.upper().replace(" ", "!! "), " ".join([text.split()[0]] * 80), text.replace(" ", "%% ")))


def insulting(rng, text):
    words = text.split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(("grumbleface", "Grumblehead", "snotgoblin")))
    return " ".join(words)


@pytest.mark.parametrize("scores,spoil,bad", [(quality.quality_scores, noisy, 0), (toxicity.toxicity_scores, insulting, 1)])
def test_held_out_accuracy(spark, scores, spoil, bad):
    docs, labels = labelled(spark, 1, spoil)
    got = scores(docs, labels, F.expr(HELD_OUT)).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 1000]
    right = [r.predicted == (bad if r.doc_id % 5 < 2 else 1 - bad) for r in held]
    assert len(held) == 150 and sum(right) / len(right) > 0.97


@pytest.mark.parametrize("scores,none", [(quality.quality_scores, 1), (toxicity.toxicity_scores, 0)])
def test_missing_and_uniform_labels(spark, scores, none):
    docs = spark.createDataFrame([(1, "a b c"), (2, None), (3, "d")], "doc_id long, text string")
    schema = "doc_id long, quality int, toxic int"
    for labels, want in (([], none), ([(1, 1, 1), (3, 1, 1)], 1), ([(1, 0, 0), (3, 0, 0)], 0)):
        got = scores(docs, spark.createDataFrame(labels, schema), F.lit(False)).collect()
        assert [r.predicted for r in got] == [want] * 3
    assert scores(docs.limit(0), spark.createDataFrame([], schema), F.lit(False)).count() == 0


def test_filter_keeps_all_columns_of_good_documents(spark):
    docs, labels = labelled(spark, 2, noisy)
    kept = quality.good_documents(docs, labels, F.expr(HELD_OUT))
    want = {r.doc_id for r in quality.quality_scores(docs, labels, F.expr(HELD_OUT)).where("predicted = 1").collect()}
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == want


def test_every_labelled_document_is_in_a_pair(spark, monkeypatch):
    monkeypatch.setattr(quality, "_GROUP", 50)
    monkeypatch.setattr(quality, "TRAINING_PAIRS", 0)
    # The first feature has a band for each document.
    rest = quality._FEATURES - 1
    rows = spark.createDataFrame([(i, [float(i)] + [0.0] * rest, int(i % 10 == 0)) for i in range(300)],
                                 "doc_id long, features array<float>, label int")
    found = quality.pairs(rows, [np.arange(1.0, 300.0)] + [np.empty(0)] * rest, 30, 270).collect()
    assert {i for pair in found for i in pair.features.indices} == set(range(300))


@pytest.mark.parametrize("bits", [toxicity._PAGE_BITS, toxicity._MAP_BITS])
def test_texts_get_their_labels_without_a_shuffle(spark, monkeypatch, bits):
    """In a small map, many ids share a place with others."""
    monkeypatch.setattr(toxicity, "_MAP_BITS", bits)
    docs = spark.range(20000).selectExpr("IF(id = 7, NULL, id) AS doc_id", "concat('text ', id) AS text")
    known = spark.range(0, 30000, 2).selectExpr("id AS doc_id", "CAST(id % 3 = 0 AS INT) AS label")
    found = toxicity.labelled_texts(docs.union(docs.where("doc_id = 4")), known)
    want = [(f"text {i}", int(i % 3 == 0)) for i in [*range(0, 20000, 2), 4]]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    # Most texts only meet the map, which is broadcast.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan[plan.index("Union"):].split("Join")[1]
