import random
from collections import defaultdict

import pytest

from eventide.llm import mixing

LEVELS = ("domain", "lang", "source")


def plain_budgets(stock, weights, budget, epochs, path=()):
    """Budgets by filling up siblings in proportion to their weights, again and again."""
    below = defaultdict(float)
    for leaf, tokens in stock.items():
        if leaf[:len(path)] == path:
            below[leaf[:len(path) + 1]] += tokens * epochs
    if not path:
        budget = min(budget, sum(below.values()))
    given, open_ = {}, dict(below)
    while open_:
        left = budget - sum(given.values())
        total = sum(weights.get(c, 1) for c in open_)
        short = [c for c, room in open_.items() if room <= left * weights.get(c, 1) / total]
        if not short:
            given |= {c: left * weights.get(c, 1) / total for c in open_}
            break
        for c in short:
            given[c] = open_.pop(c)
    if len(path) == 2:
        return given
    return {k: v for c, b in given.items() for k, v in plain_budgets(stock, weights, b, epochs, c).items()}


def stock_of(seed):
    rng = random.Random(seed)
    return {(d, l, f"s{n}"): rng.choice((0, 3, 50, 1000, 20000)) for d in "abc" for l in ("en", "de", "fr")
            for n in range(rng.randint(1, 5))}


@pytest.mark.parametrize("seed", range(4))
def test_budgets_go_to_siblings_before_ancestors(spark, seed):
    stock = stock_of(seed)
    weights = {("a",): 5.0, ("a", "en"): 3.0, ("b", "de", "s0"): 10.0}
    table = spark.createDataFrame([(*k, v) for k, v in stock.items()], "domain string, lang string, source string, tokens long")
    for budget in (100, 30_000, 10**9):
        got = {tuple(r[:3]): r.budget for r in mixing.leaf_budgets(table, LEVELS, weights, budget, 2).collect()}
        want = plain_budgets(stock, weights, budget, 2)
        assert got.keys() == want.keys()
        assert all(got[k] == pytest.approx(want[k], abs=1e-6) for k in want)


def test_each_leaf_takes_full_passes_and_the_start_of_one_more(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.choice((1, 20, 150, 2500)), rng.choice(("en", "de", None)), f"s{int(rng.random()**3 * 4)}", "x")
            for i in range(700)]
    rows += [(900, None, "en", "s0", "x"), (901, "", "fr", None, "x"), (None, "a b", "en", "s0", "x"), rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch string")
    weights = {("long",): 1.0, ("short",): 9.0, ("short", "de"): 5.0}
    got = mixing.mixed(docs, weights, share=0.7, max_epochs=3).collect()
    assert got[0].epoch == "x" and [*got[0].asDict()] == [*docs.columns, "mix"]

    def leaf(text, lang, source):
        n = len((text or "").split())
        return "short" if n < 100 else "article" if n < 2000 else "long", lang, source
    stock, longest, taken, epochs = defaultdict(int), defaultdict(int), defaultdict(int), defaultdict(set)
    for _, text, lang, source, _ in rows:
        n = len((text or "").split())
        stock[leaf(text, lang, source)] += n
        longest[leaf(text, lang, source)] = max(longest[leaf(text, lang, source)], n)
    for r in got:
        assert r.mix.tokens == len((r.text or "").split())
        taken[leaf(r.text, r.lang, r.source)] += r.mix.tokens
        epochs[leaf(r.text, r.lang, r.source)].add(r.mix.epoch)
    for name, budget in plain_budgets(stock, weights, 0.7 * sum(stock.values()), 3).items():
        # Repeated rows may end a pass together.
        assert budget - 1 <= taken[name] < budget + 2 * longest[name] + 1, name
        assert len(epochs[name]) <= 3
    again = mixing.mixed(docs, weights, share=0.7, max_epochs=3).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_whole_budget_of_one_pass_keeps_everything(spark):
    docs = spark.createDataFrame([(i, "a b c", "en", "s", "d") for i in range(50)],
                                 "doc_id long, text string, lang string, source string, domain string")
    assert mixing.mixed(docs, max_epochs=1).count() == 50
    assert mixing.mixed(docs.limit(0)).count() == 0
