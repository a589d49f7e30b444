"""Training views of multi-party dialogues, one for each participant.

In a participant's view they are the assistant and everyone else is a named
user. Only the participant's own words are to be learned, each with the mark
that ends the turn, so each view carries the character spans of these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import corpus_table

# Turns in one part of a view.
TURNS_PER_PART = 64
# Speaker whose turns set the scene: it has no view of its own and keeps its name in all others.
NARRATOR = "system"
UNNAMED = "unknown"
_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>\n"


def _plain(text: Column) -> Column:
    """A text whose marks of turns are spaced out, so that it can't open or end a turn."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def _header(speaker: Column, view: Column) -> Column:
    """What stands before a turn's text."""
    name = F.when(speaker == view, "assistant").when(speaker == NARRATOR, NARRATOR) \
        .otherwise(F.concat(F.lit("user name="), speaker))
    return F.concat(F.lit(_OPEN), name, F.lit("\n"))


def participant_views(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Render every dialogue once for each of its participants.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker's name) and
    ``text``. Returns ``conv_id``, ``view`` (the participant), ``part``,
    ``text`` and ``learn``, the spans (``start``, ``end`` in characters of
    ``text``, end excluded) of the participant's own words and the mark after
    them. Marks of turns within a name or text are spaced out, and line ends
    in a name are spaces, so that no text can pass for another turn.

    A dialogue goes into parts by turn number, so that a very long one is
    rendered by many tasks; its parts in order are the whole view. Turns
    of one number are ordered by speaker and text, and repeated rows stay
    repeated. A null turn number comes first, in part -1; a null or empty speaker
    is called ``unknown``, a null text is empty. Rows without a
    ``conv_id`` belong to no dialogue and are left out. A dialogue in which
    only the narrator speaks has no participant and gives no row. Other
    columns are ignored.
    """
    speaker = _plain(F.translate(F.coalesce(F.nullif("role", F.lit("")), F.lit(UNNAMED)), "\r\n", "  "))
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(-1)).alias("part"),
        F.struct("turn", speaker.alias("speaker"), _plain(F.coalesce("text", F.lit(""))).alias("text")).alias("said"))
    parts = said.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    views = said.select("conv_id", F.col("said.speaker").alias("view")).where(F.col("view") != NARRATOR).distinct()

    view = F.col("view")
    pieces = F.transform("turns", lambda t: F.concat(_header(t["speaker"], view), t["text"], F.lit(_CLOSE)))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(seen: Column, t: Column) -> Column:
        start = seen["at"] + F.length(_header(t["speaker"], view))
        end = start + F.length(t["text"])
        own = F.array(F.struct(start.alias("start"), (end + len(_CLOSE.rstrip())).alias("end")))
        return F.struct((end + len(_CLOSE)).alias("at"),
                        F.when(t["speaker"] == view, F.concat(seen["spans"], own)).otherwise(seen["spans"]).alias("spans"))

    return parts.join(views, "conv_id").select(
        "conv_id", "view", "part", F.array_join(pieces, "").alias("text"),
        F.aggregate("turns", nothing, add)["spans"].alias("learn"))


def conversation_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every participant's view of all ``conversations``."""
    return participant_views(corpus_table(spark, data_dir, "conversations"))
