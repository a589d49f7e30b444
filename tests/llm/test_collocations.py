import random
import re
from collections import Counter

from eventide.llm import collocations as c


def plain(rows, longest, least, most):
    """Every phrase of every piece, counted one by one."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", "".join(x.lower() if x.isascii() else x for x in text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                found.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, n in counts.items():
        scored = []
        for phrase, a in n.items():
            if len(phrase) == 1 or a < least:
                continue
            score, _, left, right = min((c.SCALE * a // (n[phrase[:k]] + n[phrase[k:]]), k, n[phrase[:k]], n[phrase[k:]])
                                        for k in range(1, len(phrase)))
            longer = [b for q, b in n.items() if len(q) > len(phrase) and b >= least
                      and any(q[i:i + len(phrase)] == phrase for i in range(len(q) - len(phrase) + 1))]
            if not any(100 * b >= c.COVERED_PERCENT * a for b in longer):
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    # Small enough that long texts are split and counts are handed on midway.
    monkeypatch.setattr(c, "_BLOCK", 50)
    monkeypatch.setattr(c, "_COUNTED", 64)
    rng = random.Random(3)
    words = ["a", "b", "É", "é", "New", "york", "city", "🙂", "x y", "end"]
    rows = [(rng.choice(["en", "de", None]), "".join(
        rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", "; "]) for _ in range(rng.choice((1, 5, 60, 400)))))
        for _ in range(60)]
    rows += [("en", "New York City hall")] * 9 + [("en", None), ("en", ""), ("fr", " . "), (None, "one word")]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS words", "2 AS n", "3 AS `a.b`").repartition(3)
    for least, most in ((3, 1000), (5, 7)):
        got = sorted(tuple(r) for r in c.collocations(docs, least=least, most=most).collect())
        assert got == plain(rows, 4, least, most) and got


def test_empty_table(spark):
    assert c.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_blocks_of_a_text_join_up(monkeypatch):
    text = "One two, three  four\tfive;six " * 20
    whole = [word for block in c._blocks(text) for word in block]
    monkeypatch.setattr(c, "_BLOCK", 7)
    assert [word for block in c._blocks(text) for word in block] == whole and len(list(c._blocks(text))) > 9
