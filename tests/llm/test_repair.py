import hashlib
import heapq
import random
import re

from eventide.llm import repair as r


def cheapest(turns):
    """Cost, audit and lines of the best repair, by trying edits in order of cost and audit.

    ``turns`` has (role, text, must go, truncated).
    """
    waiting, done = [(0, "", 0, "", ())], set()
    while waiting:
        cost, audit, at, roles, lines = heapq.heappop(waiting)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, lines
        if (at, roles[-1:], audit) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, roles[-1:], audit))
        for role in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 2, audit + "I", at, roles + role[0], (*lines, role + ":")))
        if at < len(turns):
            role, text, gone, truncated = turns[at]
            heapq.heappush(waiting, (cost + 3, audit + "D", at + 1, roles, lines))
            if not gone:
                heapq.heappush(waiting, (cost + truncated, audit + "K", at + 1, roles + (role[:1] or "-"), (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(waiting, (cost + 2 + truncated, audit + "R", at + 1, roles + new[0], (*lines, f"{new}:{text}")))


def plain(rows):
    out = {}
    for conv in {row[0] for row in rows} - {None}:
        turns = sorted((turn is not None, turn or 0, f"{role or ''}:{text or ''}", role or "", text or "")
                       for c, turn, role, text in rows if c == conv)
        seen, judged, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, _, _, role, text in turns:
            end = text.strip(" \t\n\v\f\r")[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
            seen.add((role, text))
            if fault:
                faults[fault] += 1
            judged.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
        numbers = {t for known, t, *_ in turns if known}
        cost, audit, lines = cheapest(judged)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        out[conv] = (gaps, *faults.values(), illegal, cost, audit, lines)
    return out


def made_up(rng, conv, turns):
    """A dialogue made up for the test."""
    return [(conv, rng.choice([None, n, n, n, n + 1]), rng.choice(["user", "assistant", "system", "user", "assistant", "bot", None, ""]),
             rng.choice(["Hi.", "Yes!", "so what", " ", None, "Why? \n", f"Turn {n}.", f"Turn {n}", "é🙂."])) for n in range(turns)]


def test_repairs_equal_a_search_of_all_edits(spark):
    rng = random.Random(7)
    rows = [row for conv in range(150) for row in made_up(rng, conv, rng.choice((1, 2, 3, 4, 5, 6)))]
    rows += [(None, 0, "user", "lost"), rows[0], rows[0], *rows[5:9]]
    want = plain(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string") \
        .selectExpr("*", "1 AS part", "2 AS `a.b`", "3 AS copies").repartition(5)
    for part_turns in (2, 1024):
        report, repaired = r.repaired(turns, part_turns)
        lines = {}
        for t in sorted(repaired.collect(), key=lambda t: (t.conv_id, t.step)):
            lines.setdefault(t.conv_id, []).append(f"{t.role}:{t.text}")
        got = {row.conv_id: (*row[1:], tuple(lines.get(row.conv_id, ()))) for row in report.collect()}
        assert got == want
        hashes = {row.conv_id: row.sha256 for row in r.dialogue_hashes(repaired).collect()}
        assert hashes == {conv: hashlib.sha256("\n".join(found).encode()).hexdigest() for conv, found in lines.items()}


def test_long_dialogue_is_parsed_in_parts(spark):
    turns = spark.range(5000).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                         "concat(id, '.') AS text").where("turn != 2001")
    report, repaired = r.repaired(turns, 64)
    row = report.first()
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 2)
    assert row.audit == "K" * 2001 + "I" + "K" * 2998
    assert repaired.count() == 5000


def test_empty_table(spark):
    report, repaired = r.repaired(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == 0
