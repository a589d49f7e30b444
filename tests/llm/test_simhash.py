import random
from itertools import combinations

import numpy as np
import xxhash

from eventide.llm import simhash
from eventide.llm.graph import components


def plain_fingerprint(text, n=3):
    """The fingerprint's definition, bit by bit."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64(g.encode(), 42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprint_follows_its_definition():
    for text in (None, "", " \n\t", "One", "one two", "ÀB c d e\x0bF g", "a b c " * 50, "x" * 5000):
        assert simhash.fingerprint_of(text) == plain_fingerprint(text)


def test_every_pair_within_three_bits_shares_a_key():
    rng = random.Random(1)
    for n in (0, 1, 2, 3):
        for _ in range(300):
            a = rng.getrandbits(64)
            b = a
            for bit in rng.sample(range(64), n):
                b ^= 1 << bit
            rows, keys = simhash.candidate_keys(np.array([a, b], np.uint64))
            assert set(keys[rows == 0]) & set(keys[rows == 1]), (a, b)


def test_spanning_links_join_what_all_pairs_join():
    rng = random.Random(2)
    start = rng.getrandbits(64)
    prints = list({start ^ sum(1 << b for b in rng.sample(range(12), rng.randint(0, 6)))
                   for _ in range(80)})
    pairs = [(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 1]
    links = simhash.spanning_links(np.array(prints, np.uint64), 1)
    assert len(links) < len(prints)
    assert plain_components(prints, pairs) == plain_components(prints, links)


def test_components_equal_a_comparison_of_all_pairs(spark, documents):
    rng = random.Random(3)
    vocabulary = [f"word{i}" for i in range(400)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (None, "one")]
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.choice((2, 40, 600)))
        rows.append((i, " ".join(words)))
        for copy in range(rng.randint(0, 3)):
            if len(words) > 2:
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((100 + 5 * i + copy, " ".join(words)))
    rows.append(rows[-1])
    docs = documents(rows).selectExpr("*", "'x' AS fingerprint", "1 AS component_id", "'y' AS root")
    prints = {plain_fingerprint(t): [] for _, t in rows}
    for i, t in rows:
        prints[plain_fingerprint(t)].append(i)
    roots = plain_components(prints, [(a, b) for a, b in combinations(prints, 2)
                                      if (a ^ b).bit_count() <= 3])
    smallest = {}
    for p, ids in prints.items():
        smallest[roots[p]] = min([smallest.get(roots[p], 10**9), *[i for i in ids if i is not None]])
    want = sorted(((i, f"{plain_fingerprint(t):016x}", smallest[roots[plain_fingerprint(t)]])
                   for i, t in rows), key=str)
    got = simhash.near_duplicates(docs)
    assert sorted(map(tuple, got.collect()), key=str) == want
    assert len({c for _, _, c in want}) < len(prints)
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, _, c in want}


def test_one_row_stays_of_each_component_without_an_id(documents):
    text = " ".join(f"word{i}" for i in range(600))
    near = text.replace("word7 ", "other ")
    assert 0 < (plain_fingerprint(text) ^ plain_fingerprint(near)).bit_count() <= 3
    rows = [(None, "unique text that has no id"), (None, text), (None, near), (None, near), (None, text),
            (4, "a text with an id"), (None, "a text with an id"), (None, None), (None, "")]
    kept = [tuple(r) for r in simhash.one_of_each(documents(rows)).collect()]
    assert len(kept) == 4 and {(None, rows[0][1]), rows[5]} < set(kept)
    assert len({(None, text), (None, near)} & set(kept)) == len({(None, None), (None, "")} & set(kept)) == 1


def test_empty_table(documents):
    assert simhash.near_duplicates(documents([])).count() == 0
    assert simhash.one_of_each(documents([])).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1001 + i) for i in range(50)] + [(7, 7)]
    random.Random(4).shuffle(links)
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {1000 + i: 1000 for i in range(51)}
