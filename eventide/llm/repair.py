"""Repair dialogues so that user and assistant take turns, at the least cost.

A sound dialogue may open with a system turn; then user and assistant
alternate, and the assistant has the last word. Turns may be kept, given to
the other speaker, deleted or put in, each at a price.

The cheapest repair is found by weighted interval parsing. A symbol of the
grammar, written as a pair (before, after), stands for any stretch that
takes a dialogue whose last speaker is ``before`` to one whose last speaker
is ``after``. The grammar is in Chomsky's normal form:

    (p, q) -> (p, r) (r, q)     two stretches in a row
    (p, q) -> turn              one turn, kept, changed or deleted

A cell holds the cheapest way to read a span of turns as each symbol, with
the edits made. Added turns are closed over beforehand, as they take up no
span. A stretch can be cut anywhere, so one cut of each span is enough, and
spans double in length from single turns to whole dialogues. Long dialogues
are parsed in parts by many tasks, whose cells are then combined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Turns in one part of a dialogue.
PART_TURNS = 1024
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# Who may speak after whom; "" is the start. A dialogue may end with "" (no turn at all) or "a".
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
ENDS = ("", "a")
SPEAKERS = {"u": "user", "a": "assistant"}
_SPACE = " \t\n\v\f\r"
# Mark of a turn that has to go.
GONE = "-"

# Cheapest (cost, edits) for each symbol. Edits are text, or a tuple with an entry for each part.
Cells = dict[tuple[str, str], tuple]


def joined(left: Cells, right: Cells) -> Cells:
    """Cells of a span from those of its two halves.

    Equal costs go to the smaller edits. That choice can be made half by
    half, as no cheapest edits of a span continue others of the same span.
    """
    best: Cells = {}
    for (before, middle), (cost, edits) in left.items():
        for (again, after), (more, others) in right.items():
            if middle == again:
                found = (cost + more, edits + others)
                if (before, after) not in best or found < best[before, after]:
                    best[before, after] = found
    return best


def whole(cells: list[Cells]) -> Cells:
    """Cells of all spans in a row, combined bottom-up by length."""
    while len(cells) > 1:
        pairs = [joined(*cells[n:n + 2]) for n in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[len(pairs) * 2:]
    return cells[0]


def _insertions() -> Cells:
    """Cells of an empty span: nothing, or added turns."""
    one = {(p, q): (INSERT, "I") for p, q in FOLLOWS if q != "s"}
    none = {(p, p): (0, "") for p in ("", "s", "u", "a")}
    return joined(one | none, one | none)


INSERTIONS = _insertions()


@lru_cache(maxsize=10_000)
def _turn(mark: str, copies: int) -> Cells:
    """Cells of one turn, with what is put in before it; repeats of it are deleted.

    ``mark`` is the first letter of the speaker, with a ``+`` if the text is truncated, or ``GONE``.
    """
    cells = {(p, p): (DELETE, "D") for p in ("", "s", "u", "a")}
    if mark != GONE:
        truncated = TRUNCATED * mark.endswith("+")
        cells |= {(p, q): (REROLE + truncated, "R") for p, q in FOLLOWS if q != "s"}
        cells |= {(p, q): (truncated, "K") for p, q in FOLLOWS if q == mark[:1]}
    repeats = {(p, p): (DELETE * (copies - 1), "D" * (copies - 1)) for p in ("", "s", "u", "a")}
    return joined(joined(INSERTIONS, cells), repeats)


@lru_cache(maxsize=50_000)
def parsed(turns: tuple[tuple[str, int], ...]) -> Cells:
    """Cells of successive turns, each a mark and a number of copies."""
    return whole([_turn(*turn) for turn in turns])


def _illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting = []
    yield pa.RecordBatch.from_pylist(waiting, schema)


_CELL = pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("edits", pa.string())])
_CELL_DDL = "array<struct<before:string,after:string,cost:long,edits:string>>"


def _part_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of each part, and its speakers at both ends."""
    schema = pa.schema([("conv", pa.int64()), ("part", pa.int64()), ("first", pa.string()), ("last", pa.string()),
                        ("illegal", pa.int64()), ("cells", pa.list_(_CELL))])

    def rows() -> Iterator[dict]:
        for row in _rows(batches):
            turns = row["turns"]
            who = [t["who"] for t in turns]
            illegal = sum(map(_illegal, who, who[1:])) + sum(t["copies"] - 1 for t in turns if _illegal(t["who"], t["who"]))
            cells = parsed(tuple((t["mark"], t["copies"]) for t in turns))
            yield {"conv": row["conv"], "part": row["part"], "first": who[0], "last": who[-1], "illegal": illegal,
                   "cells": [{"before": p, "after": q, "cost": c, "edits": e} for (p, q), (c, e) in cells.items()]}

    return _batches(rows(), schema)


def _cheapest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of each dialogue, with the speaker before each of its parts."""
    edits = pa.struct([("part", pa.int64()), ("edits", pa.string()), ("before", pa.string())])
    schema = pa.schema([("conv", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("parts", pa.list_(edits))])

    def rows() -> Iterator[dict]:
        for row in _rows(batches):
            parts = row["parts"]
            spans = [{(c["before"], c["after"]): (c["cost"], ((p["part"], c["edits"], c["before"]),)) for c in p["cells"]}
                     for p in parts]
            # What is put in after the last turn goes with the last part.
            after = {(p, q): (cost, ((parts[-1]["part"] + 1, text, p),)) for (p, q), (cost, text) in INSERTIONS.items()}
            found = joined(whole(spans), after)
            cost, chosen = min(found["", end] for end in ENDS if ("", end) in found)
            illegal = sum(p["illegal"] for p in parts) + sum(_illegal(p["last"], q["first"]) for p, q in zip(parts, parts[1:]))
            *chosen, (_, text, _) = chosen
            part, last, before = chosen[-1]
            chosen[-1] = (part, last + text, before)
            yield {"conv": row["conv"], "illegal": illegal, "cost": cost,
                   "parts": [{"part": p, "edits": e, "before": b} for p, e, b in chosen]}

    return _batches(rows(), schema)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each edit of a part makes: the place of a turn, the edit and the new speaker."""
    schema = pa.schema([("conv", pa.int64()), ("place", pa.int64()), ("step", pa.int64()), ("edit", pa.string()),
                        ("speaker", pa.string())])

    def rows() -> Iterator[dict]:
        for row in _rows(batches):
            turns, speaker, step, left = iter(row["turns"]), row["before"], 0, 0
            turn = None
            for edit in row["edits"]:
                if edit != "I":
                    if left:
                        # A repeat of the turn before.
                        left -= 1
                        continue
                    turn = next(turns)
                    left = turn["copies"] - 1
                if edit == "D":
                    continue
                step += 1
                speaker = turn["who"] if edit == "K" else "a" if speaker == "u" else "u"
                yield {"conv": row["conv"], "place": turn["place"] if turn and edit != "I" else None, "step": (row["part"] << 20) + step,
                       "edit": edit, "speaker": SPEAKERS.get(speaker)}

    return _batches(rows(), schema)


def repaired(turns: DataFrame, part_turns: int = PART_TURNS) -> tuple[DataFrame, DataFrame]:
    """A report on every dialogue of ``turns``, and the turns of the repaired dialogues.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and
    ``text``. A dialogue's turns are taken by number, those without one
    first; turns of one number by role and text.

    The report has ``conv_id``; ``gaps``, the missing numbers between the
    first and last; how many turns are ``blank``, else ``duplicate`` (role
    and text were there before), else ``truncated`` (the last character
    that isn't white space doesn't end a sentence); ``illegal``, the
    neighbours who don't alternate; and the ``cost`` and ``audit`` of the
    cheapest repair. The audit has a letter for each edit: K keeps a turn,
    R gives it to the user or the assistant, D deletes it and I puts in an
    empty one. Blank and duplicate turns are always deleted. Of equally
    cheap repairs the first in the alphabet is taken.

    The repaired turns have ``conv_id``, ``step`` (their order), ``edit``,
    ``role`` and ``text``.

    A null role or text is empty. Rows without a ``conv_id`` belong to no
    dialogue and are left out; other columns are ignored; an empty table
    gives no rows.
    """
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Equal turns of one number stand together, so their number is enough.
    different = said.groupBy("conv", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies")) \
        .withColumn("words", F.xxhash64("role", "text")).withColumn("at", F.struct("turn"))
    first = different.groupBy("conv", "role", "text").agg(F.min("at").alias("at")) \
        .select("conv", "at", F.xxhash64("role", "text").alias("words"), F.lit(True).alias("new"))
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("new").isNull(), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    order = ["conv", "turn", "role", "text"]
    # Long texts don't go into the bounds between partitions.
    bounds = [F.col("conv"), F.col("turn"), F.left(F.concat_ws(":", "role", "text"), F.lit(32))]
    placed = different.join(first, ["conv", "at", "words"], "left").select(*order, "copies", fault.alias("fault")) \
        .repartitionByRange(*bounds).sortWithinPartitions("conv", "turn", F.concat_ws(":", "role", "text")) \
        .withColumn("place", F.monotonically_increasing_id()).checkpoint()

    who = F.left("role", F.lit(1))
    mark = F.when(F.col("fault").isin("blank", "duplicate"), GONE).otherwise(
        F.concat(who, F.when(F.col("fault") == "truncated", "+").otherwise("")))
    parts = placed.groupBy("conv", F.expr(f"place div {part_turns}").alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("place", who.alias("who"), mark.alias("mark"), "copies"))).alias("turns"))
    cells = parts.mapInArrow(_part_cells, f"conv long, part long, first string, last string, illegal long, cells {_CELL_DDL}")
    repairs = cells.groupBy("conv").agg(F.sort_array(F.collect_list(
        F.struct("part", "first", "last", "illegal", "cells"))).alias("parts")).mapInArrow(
        _cheapest, "conv long, illegal long, cost long, parts array<struct<part:long,edits:string,before:string>>").checkpoint()

    def having(name: str, copies: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("fault") == name, F.expr(copies))), F.lit(0)).alias(name)

    repeats = F.coalesce(F.sum(F.when(F.coalesce("fault", F.lit("")).isin("", "truncated"), F.col("copies") - 1)), F.lit(0))
    faults = placed.groupBy("conv").agg(
        F.expr("coalesce(CAST(max(turn) AS DECIMAL(38,0)) - min(turn) + 1 - count(DISTINCT turn), 0)").alias("gaps"),
        having("blank", "copies"), having("duplicate", "copies"), repeats.alias("repeats"), having("truncated", "1"))
    report = repairs.join(faults, "conv").select(
        F.col("conv").alias("conv_id"), F.col("gaps").cast("long"), "blank",
        (F.col("duplicate") + F.col("repeats")).alias("duplicate"), F.col("truncated").cast("long"), "illegal", "cost",
        F.array_join("parts.edits", "").alias("audit"))

    edits = repairs.select("conv", F.inline("parts")).join(parts, ["conv", "part"]).select("conv", "part", "edits", "before", "turns") \
        .mapInArrow(_edited, "conv long, place long, step long, edit string, speaker string")
    texts = placed.select("place", "role", "text")
    return report, edits.join(texts, "place", "left").select(
        F.col("conv").alias("conv_id"), "step", "edit",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("speaker")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def dialogue_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each dialogue, from its ``role:text`` lines by ``step``.

    Lines are hashed as they come, so a long dialogue is never held whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])

        def rows() -> Iterator[dict]:
            conv, state = None, None
            for row in _rows(batches):
                if state is not None and row["conv_id"] == conv:
                    state.update(b"\n")
                else:
                    if state is not None:
                        yield {"conv_id": conv, "sha256": state.hexdigest()}
                    conv, state = row["conv_id"], hashlib.sha256()
                state.update(row["line"].encode())
            if state is not None:
                yield {"conv_id": conv, "sha256": state.hexdigest()}

        return _batches(rows(), schema)

    lines = turns.select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").drop("step") \
        .mapInArrow(run, "conv_id long, sha256 string")
