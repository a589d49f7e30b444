import random

from eventide.llm.lines import without_repeated_lines


def within_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def near(a, b, min_chars, min_words):
    words_a, words_b = a.split(" "), b.split(" ")
    return (min(len(a), len(b)) >= min_chars and within_one_edit(a, b)
            or min(len(words_a), len(words_b)) >= min_words and within_one_edit(words_a, words_b))


def plain(rows, min_chars, min_words):
    """Every line against every earlier one."""
    earlier, out = [], {}
    for i, text in sorted(((i, t) for i, t in rows if i is not None)):
        kept = []
        for line in (text or "").split("\n"):
            if not line.strip() or not any(line == e or near(line, e, min_chars, min_words) for e in earlier):
                kept.append(line)
            earlier.append(line)
        out[i] = None if text is None else "\n".join(kept)
    return out


def edited(rng, line):
    if rng.random() < 0.4:
        words = line.split(" ")
        at = rng.randrange(len(words))
        return " ".join(words[:at] + rng.choice(([], ["changed"], ["put", words[at]])) + words[at + 1:])
    at, kind = rng.randrange(len(line) + 1), rng.randrange(4)
    return (line, line[:at] + rng.choice("xyé🙂") + line[at:], line[:at] + line[at + 1:],
            line[:at] + "q" + line[at + 1:])[kind]


def test_lines_equal_a_comparison_of_all_pairs(spark, documents):
    rng = random.Random(1)
    seen, rows = [], []
    for i in range(120):
        lines = []
        for _ in range(rng.randint(1, 9)):
            if seen and rng.random() < 0.6:
                line = edited(rng, rng.choice(seen))
            else:
                line = "".join(rng.choices("abcd é", k=rng.choice((0, 3, 10, 11, 40, 200, 3000))))
            seen.append(line)
            lines.append(line)
        rows.append((i, "\n".join(lines)))
    rows += [(500, ""), (501, "\n\n"), (502, "same line again\nsame line again"), (503, "aaaaaaaaaaaa\naaaaaaaaaaaaa")]
    want = plain(rows, 10, 5)
    assert any(len(want[i]) < len(t) for i, t in rows)
    docs = documents([*rows, (504, None), (None, rows[0][1]), rows[7]]).selectExpr("*", "1 AS line_no", "3 AS `a.b`", "'k' AS _kept", "2 AS _id")
    got = without_repeated_lines(docs, 10, 5)
    assert got.columns == docs.columns
    got = got.collect()
    assert len(got) == docs.count()
    want |= {504: None, None: rows[0][1]}
    for r in got:
        assert r.text == want[r.doc_id], r.doc_id


def test_short_lines_go_only_if_equal(documents):
    docs = documents([(1, "Les.\n\n \nAnd so."), (2, "Les.\n\n \nLes!\nAnd so.")])
    assert {r.doc_id: r.text for r in without_repeated_lines(docs).collect()} == {1: "Les.\n\n \nAnd so.", 2: "\n \nLes!"}


def test_empty_table(documents):
    assert without_repeated_lines(documents([])).count() == 0


def test_a_changed_word_makes_no_new_line(documents):
    first = "The quick brown fox jumps over the lazy dog"
    docs = documents([(1, first), (2, first.replace("fox", "cat") + "\nThe quick brown fox sleeps under the lazy dog"),
                      (3, "The brown fox jumps over the lazy dog"), (4, "Press the red key"), (5, "Press the green key")])
    assert {r.doc_id: r.text for r in without_repeated_lines(docs).collect()} == {
        1: first, 2: "The quick brown fox sleeps under the lazy dog", 3: "", 4: "Press the red key", 5: "Press the green key"}
