"""Secrets in texts, found with an inverted index of trigrams.

A text can only match a rule's pattern if it holds certain groups of three
letters. These are read off the pattern as a Boolean query. The index lists,
for each trigram that some rule asks for, the texts that hold it; a rule's
candidates are what remains after its lists are united and intersected. Only
candidates are searched with the pattern itself. A rule whose pattern has no
trigram that it can't do without is searched for in every text.

Texts go by a hash of their content, so copies share their entries. The
lists are kept in blocks of a bounded number of texts.
"""

from __future__ import annotations

import re._constants as op
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import corpus_table

# Texts in one block of the index, on average.
BLOCK_TEXTS = 8192
# Strings that a part of a pattern may stand for before it counts as open.
_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of ``group`` in a match."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    # The same matches as of all runs, less those that are too short.
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Formats that say what they are.
NAMED_RULES = (
    Rule("key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("webtoken", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + NAMED_RULES

# A query is a list of conditions that must all hold. Each is a set of
# alternatives, and an alternative is a set of trigrams that a text must hold.
Query = list[frozenset[frozenset[str]]]


def _strings(node: tuple) -> set[str] | None:
    """All strings that one piece of a pattern stands for; None if they are too many to list."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.BRANCH:
        found = [_all_strings(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind is op.SUBPATTERN:
        return _all_strings(value[3])
    if kind is op.MAX_REPEAT and value[1] <= 3:
        once = _all_strings(value[2])
        if once is not None:
            found = {"".join(p) for n in range(value[0], value[1] + 1) for p in product(once, repeat=n)}
            return found if len(found) <= _STRINGS else None
    return None


def _all_strings(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        more = _strings(node)
        if more is None or len(found) * len(more) > _STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> Query:
    """What trigrams a lower-cased text must hold to match ``pattern``; empty if nothing is certain."""
    query: Query = []

    def close(found: set[str]) -> None:
        every = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in found}
        # An alternative that asks for more than another one adds nothing.
        least = frozenset(a for a in every if not any(b < a for b in every))
        if frozenset() not in least:
            query.append(least)

    def walk(nodes) -> None:
        found = {""}
        for node in nodes:
            more = _strings(node)
            if more is not None and len(found) * len(more) <= _STRINGS:
                found = {a + b for a in found for b in more}
                continue
            close(found)
            found = more or {""}
            if more is None and node[0] is op.SUBPATTERN:
                walk(node[1][3])
            elif more is None and node[0] is op.MAX_REPEAT and node[1][0]:
                walk(node[1][2])
        close(found)

    walk(_parser.parse(pattern))
    return query


def _text_key(text: Column) -> Column:
    return F.xxhash64(text)


def trigram_index(texts: DataFrame, trigrams: list[str], blocks: int) -> DataFrame:
    """``block``, ``trigram`` and ``texts``, the keys of the texts of a block that hold the trigram."""
    low = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in trigrams]))
    return texts.select(_text_key(F.col("text")).alias("key"), F.explode(held).alias("trigram")) \
        .groupBy(F.pmod("key", F.lit(blocks)).alias("block"), "trigram").agg(F.collect_set("key").alias("texts"))


def _matching(query: Query, postings: Column) -> Column:
    """Keys of the texts of a block that satisfy a query."""
    def of(trigram: str) -> Column:
        return F.coalesce(F.try_element_at(postings, F.lit(trigram)), F.array().cast("array<bigint>"))

    conditions = [reduce(F.array_union, [reduce(F.array_intersect, map(of, sorted(alternative)))
                                         for alternative in sorted(alternatives, key=sorted)])
                  for alternatives in query]
    return reduce(F.array_intersect, conditions)


def candidates(texts: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """``key`` of every text that may match a rule, with the ``kinds`` of those rules."""
    trigrams = sorted({t for query in queries.values() for alternatives in query for a in alternatives for t in a})
    blocks = max(1, texts.count() // BLOCK_TEXTS)
    lists = trigram_index(texts, trigrams, blocks).groupBy("block") \
        .agg(F.map_from_entries(F.collect_list(F.struct("trigram", "texts"))).alias("postings"))
    found = F.array(*[F.struct(F.lit(kind).alias("kind"), _matching(query, F.col("postings")).alias("texts"))
                      for kind, query in queries.items()])
    return lists.select(F.inline(found)).select("kind", F.explode("texts").alias("key")) \
        .groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """Start, place of the rule, end and kind of each match in a text, in characters.

    What stands between the matches gives their positions.
    """
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern), F.length)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    sizes = F.arrays_zip(between.alias("gap"), F.transform(matches, F.length).alias("size"),
                         F.transform(values, F.length).alias("value"))
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")

    def add(seen: Column, match: Column) -> Column:
        start = seen["at"] + match["gap"]
        end = start + F.coalesce(match["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(match["value"] >= rule.least, F.array_append(seen["spans"], span))
                        .otherwise(seen["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(sizes, start, add)["spans"]).otherwise(none)


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets`` of every row of ``docs``.

    ``secrets`` lists the ``kind``, ``start`` and ``end`` (excluded) of each
    match, counted in characters of the whole text, ordered by start and then
    by the order of ``rules``. Matches of one rule don't overlap; those of
    different rules may.

    A null or empty text holds no secrets. Rows stay as they are, repeated
    ones too, whether or not they have an id; other columns are ignored; an
    empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    rows = texts.withColumn("key", _text_key(F.col("text")))
    rows = rows.join(candidates(texts, queries), "key", "left") if queries else rows.withColumn("kinds", F.array().cast("array<string>"))
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    found = F.concat(*[_spans(F.col("text"), rule, n) if rule.kind not in queries else
                       F.when(F.array_contains("kinds", rule.kind), _spans(F.col("text"), rule, n)).otherwise(none)
                       for n, rule in enumerate(rules)])
    return rows.select("doc_id", F.transform(F.array_sort(found), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all ``documents``: how many of each basic kind, a hash of their spans, and all spans."""
    found = with_secrets(corpus_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in BASE_RULES]

    def of(*wanted: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*wanted))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(_listed(of(*kinds)), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
