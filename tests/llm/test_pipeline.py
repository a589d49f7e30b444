"""Stages of the corpus pipeline on a small corpus made up for the test."""

import random

import numpy as np

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(1)
    words = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 9))) for _ in range(500)]
    rows, labels = [], []
    for i in range(300):
        text = "\n".join(" ".join(rng.choices(words, k=40)) for _ in range(4))
        text = text.upper().replace(" ", "!! ") if i % 5 == 0 else text + "\nThe same closing line for all of them."
        rows.append((i, text, rng.choice(("en", "de")), f"s{i % 3}", len(text)))
        labels.append((i, int(i % 5 != 0), 0))
    rows += [(1000 + i, *rows[i][1:]) for i in range(1, 4)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        after.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        seen.append(docs.collect())
    good, cleaned, single, mixed = seen
    assert {r.doc_id for r in good} == {r[0] for r in rows if r[0] % 5 or r[0] >= 1000}
    assert sum("closing line" in r.text for r in cleaned) == 1 and len(cleaned) == len(good)
    assert all(r.n_chars == len(r.text) for r in cleaned)
    # The copies lost all lines, and one empty document stays for them.
    assert {r.doc_id for r in single if r.text} == {i for i in range(300) if i % 5}
    assert {r.doc_id for r in mixed} <= {r.doc_id for r in single}

    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.text for r in tokens) == sorted(r.text for r in mixed)
    assert all(len(np.frombuffer(r.token_ids, "<u4")) <= len(r.text) for r in tokens)
