"""Remove lines that repeat an earlier line of the corpus, up to one edit.

An edit puts in, takes out or replaces one character or, in a line of
several words, one whole word. For the latter, a line is written with one
character for each word, so that both kinds are found in the same way. Two
texts are within one edit exactly when deleting the same position makes them equal, or when
deleting one character of the longer gives the shorter. So a text gives a
hashed key for each of its deletions, and texts with a key in common are
near duplicates.

A line has as many deletions as characters, and each is as long as the
line, so deletions are made only where they can matter. One edit changes
one stretch of a line and leaves all before and after it as it was. Lines
are therefore first matched by what is around a stretch, for every stretch
of a division into equal parts, and the parts are divided again until they
are short. Deletions are then made within those short parts. Equal lines
are brought together before all this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import corpus_table

# Shorter lines go only if an earlier line is equal: one edit makes a different line of them.
MIN_CHARS = 20
# In lines with fewer words, another word makes a different line.
MIN_WORDS = 8
# Parts that a stretch is divided into, and the length from which it is divided.
_PARTS, _SHORT = 16, 48
_PLACE = ("doc_id", "line_no")


def _blank(line: Column) -> Column:
    """True for a line of white space only."""
    return ~line.rlike(r"\S")


def _word_signs(line: Column, seed: int = 0) -> Column:
    """A line with each of its words, cut at spaces, as one character.

    Different words may get the same of 40,960 characters, from U+1000 on;
    another ``seed`` gives them others.
    """
    signs = F.transform(F.split(line, " "), lambda word: F.hex(F.pmod(F.xxhash64(F.lit(seed), word), F.lit(40960)) + 4096))
    return F.decode(F.unhex(F.array_join(signs, "")), "UTF-16BE")


def _forms(line: Column, min_chars: int, min_words: int) -> list[Column]:
    """A line as characters and as words; null where it is too short for an edit of that kind."""
    words = _word_signs(line)
    return [F.when(F.length(line) >= min_chars, line), F.when(F.length(words) >= min_words, words)]


def _around(text: Column, parts: int, longer: bool, n: Column) -> Column:
    """Part ``n`` of a text, with a key of what surrounds it.

    The shorter of two texts sets where the parts lie: the text itself, or
    one that is a character shorter if this is the ``longer`` one.
    """
    size = F.length(text) - int(longer)
    start, rest = F.floor(size * n / parts).cast("int"), (size - F.floor(size * (n + 1) / parts)).cast("int")
    key = F.xxhash64(size, n, F.left(text, start), F.right(text, rest))
    return F.struct(key.alias("key"), F.lit(longer).alias("longer"),
                    F.substring(text, start + 1, F.length(text) - start - rest).alias("part"))


def _surroundings(text: Column, parts: int) -> Column:
    """All parts of a text, as the shorter and as the longer of two."""
    every = F.sequence(F.lit(0), F.lit(parts - 1))
    return F.concat(F.transform(every, lambda n: _around(text, parts, False, n)),
                    F.transform(every, lambda n: _around(text, parts, True, n)))


def _matched(rows: DataFrame) -> DataFrame:
    """Rows whose ``key`` another line has too, one of them being the shorter or both equally long."""
    # No line has a key twice.
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("lines"), F.bool_and("longer").alias("no_shorter")) \
        .where("lines > 1 AND NOT no_shorter")
    return rows.join(shared.select("key"), "key")


def _half(size: Column) -> Column:
    """At most half of ``size``, rounded down so that most neighbouring sizes have the same."""
    step = F.pow(F.lit(2), F.greatest(F.floor(F.log2(size)) - 3, F.lit(0)))
    return (F.floor(size / 2 / step) * step).cast("int")


def _with_ends(lines: DataFrame, min_chars: int, min_words: int) -> DataFrame:
    """``lines`` with ``ends``: keys of about half a line from either end, in characters and in words.

    Two lines within one edit are equal in one of these halves. As their
    sizes may differ by one, a line also has the halves of a line that is
    one shorter, where those are others. Unused keys are null.
    """
    sizes = {"chars": (F.length("line"), min_chars),
             "words": (F.length("line") - F.length(F.replace("line", F.lit(" "))) + 1, min_words)}
    sized = lines.select("*", *[F.when(size >= least, size).alias(kind) for kind, (size, least) in sizes.items()])
    halved = sized.select("*", *[_half(F.col(kind)).alias(f"{kind}_0") for kind in sizes],
                          *[_half(F.col(kind) - 1).alias(f"{kind}_1") for kind in sizes])

    def keys(kind: str, shorter: int) -> list[Column]:
        half = F.col(f"{kind}_{shorter}")
        ends = [F.left("line", half), F.right("line", half)] if kind == "chars" else \
            [F.call_function("substring_index", F.col("line"), F.lit(" "), n) for n in (half, -half)]
        needed = half.isNotNull() if not shorter else half != F.col(f"{kind}_0")
        return [F.when(needed, F.xxhash64(F.lit(f"{kind} {side}"), half, end)) for side, end in enumerate(ends)]

    every = [key for kind in sizes for shorter in (0, 1) for key in keys(kind, shorter)]
    return halved.select(*lines.columns, F.struct(*[key.alias(f"end_{n}") for n, key in enumerate(every)]).alias("ends"))


def _deletions(part: Column) -> Column:
    """(variant, side) of all deletions of a short part.

    Side 0 marks variants that any two lines may share; side 1 is a whole
    part and side 2 a part less one character, which make a pair only with
    each other.
    """
    whole = F.struct(F.xxhash64(F.lit(-1), part).alias("variant"), F.lit(1).alias("side"))

    def less(at: Column) -> Column:
        left = F.concat(F.left(part, at - 1), F.substring(part, at + 1, F.length(part)))
        return F.array(F.struct(F.xxhash64(at, left).alias("variant"), F.lit(0).alias("side")),
                       F.struct(F.xxhash64(F.lit(-1), left).alias("variant"), F.lit(2).alias("side")))

    every = F.when(F.length(part) > 0, F.sequence(F.lit(1), F.length(part))).otherwise(F.array().cast("array<int>"))
    return F.concat(F.array(whole), F.flatten(F.transform(every, less)))


def near_repeats(lines: DataFrame, min_chars: int, min_words: int) -> DataFrame:
    """``doc_id`` and ``line_no`` of those distinct ``lines`` that are within one edit of an earlier one."""
    forms = F.posexplode(F.array(*_forms(F.col("line"), min_chars, min_words))).alias("kind", "part")
    stretches = lines.select(F.struct(*_PLACE).alias("place"), forms) \
        .where("part IS NOT NULL").select("place", F.col("kind").cast("long").alias("key"), "part")
    longest = _SHORT + 1
    while longest > _SHORT:
        divided = stretches.select("place", F.col("key").alias("around"), F.explode(_surroundings(F.col("part"), _PARTS)).alias("inner")) \
            .select("place", F.xxhash64("around", "inner.key").alias("key"), "inner.longer", "inner.part")
        stretches = _matched(divided).select("place", "key", "part").distinct().checkpoint()
        longest = stretches.agg(F.max(F.length("part"))).first()[0] or 0

    variants = stretches.select("place", "key", F.explode(_deletions(F.col("part"))).alias("of")) \
        .select("place", F.xxhash64("key", "of.variant").alias("key"), "of.side")
    # For each key, the earliest line of each side.
    earliest = variants.groupBy("key").agg(
        *[F.min(F.when(F.col("side") == side, F.col("place"))).alias(f"first_{side}") for side in (0, 1, 2)],
        F.min("place").alias("a"), F.max("place").alias("b")).where("a != b").drop("a", "b")
    partner = F.when(F.col("side") == 0, F.col("first_0")).when(F.col("side") == 1, F.col("first_2")).otherwise(F.col("first_1"))
    pairs = variants.join(earliest, "key").select("place", partner.alias("partner")).where("partner < place").distinct()
    texts = lines.select(F.struct(*_PLACE).alias("place"), "line")

    def close(least: int, a: Column, b: Column) -> Column:
        return (F.least(F.length(a), F.length(b)) >= least) & (F.levenshtein(a, b, 1) >= 0)

    # Words are compared by other signs than before, so that words which shared one are told apart.
    same = close(min_chars, F.col("line"), F.col("other")) \
        | close(min_words, _word_signs(F.col("line"), 1), _word_signs(F.col("other"), 1))
    return (pairs.join(texts, "place")
            .join(texts.select(F.col("place").alias("partner"), F.col("line").alias("other")), "partner")
            .where(same).select("place.*").distinct())


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every line removed that has an earlier equal or near copy.

    Earlier means a smaller ``doc_id``, then a smaller line number. A line
    goes if any earlier line of the corpus is equal to it, whether or not
    that one stays. If both have ``min_chars`` or more, it also goes if
    they differ by one inserted, deleted or replaced character; if both
    have ``min_words`` or more, also if they differ by one such word. Words
    are cut at spaces. Blank lines always stay.

    All rows and columns stay; only ``text`` changes. A document may be
    left with an empty text; a null text stays null. Rows with a null
    ``doc_id`` stay as they are, and their lines don't count as earlier.
    Rows that repeat an id are one document: what stays at a line number
    stays in all of them. An empty table gives no rows.
    """
    slim = docs.where("doc_id IS NOT NULL").select("doc_id", F.split("text", "\n").alias("lines"))
    every = slim.select("doc_id", F.posexplode("lines").alias("line_no", "line")).where(~_blank(F.col("line")))
    # Two hashes name a line; its text stays behind.
    distinct = (_with_ends(every, min_chars, min_words)
                .select(F.xxhash64("line").alias("one"), F.xxhash64(F.lit(1), "line").alias("two"), F.struct(*_PLACE, "ends.*").alias("first"))
                .groupBy("one", "two").agg(F.min("first").alias("first")).select("first.*").checkpoint())

    ends = distinct.select(*_PLACE, F.explode(F.array(*[c for c in distinct.columns if c not in _PLACE])).alias("key")) \
        .where("key IS NOT NULL")
    shared = ends.groupBy("key").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1")
    suspects = ends.join(shared, "key", "left_semi").groupBy("doc_id").agg(F.collect_set("line_no").alias("numbers"))
    texts = (slim.join(suspects, "doc_id")
             .select("doc_id", F.explode(F.transform("numbers", lambda n: F.struct(
                 n.alias("line_no"), F.get("lines", n).alias("line")))).alias("of"))
             .select("doc_id", "of.*").where("line IS NOT NULL").dropDuplicates(list(_PLACE)).checkpoint())

    kept = distinct.select(*_PLACE).join(near_repeats(texts, min_chars, min_words), list(_PLACE), "left_anti") \
        .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line_no").alias("_kept"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"))
    lines = F.split("row.text", "\n")
    blank = F.filter(F.transform(lines, lambda line, n: F.when(_blank(line), n)), lambda n: n.isNotNull())
    order = F.array_sort(F.concat(F.coalesce("_kept", F.array().cast("array<int>")), blank))
    text = F.when(F.col("_id").isNull(), F.col("row.text")) \
        .otherwise(F.array_join(F.transform(order, lambda n: F.get("_lines", n)), "\n"))
    return rows.join(kept, "_id", "left").withColumn("_lines", lines) \
        .select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without the lines that repeat earlier ones."""
    return without_repeated_lines(corpus_table(spark, data_dir, "documents"))
