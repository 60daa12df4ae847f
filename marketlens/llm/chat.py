"""Dialogues as training text, once from the view of each speaker.

In a speaker's rendering that speaker is the assistant, all others are users with their names, and only the
speaker's own words are learned. System turns set the scene for everyone and are never learned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns of a dialogue in one row of the result; longer dialogues continue in further parts.
PART_TURNS = 512


def rotate_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    system: str = "system",
) -> DataFrame:
    """One row per conversation, part of 512 turn numbers and speaker who has a turn in it.

    Later parts open with the first system turn of the conversation. Returns ``conv_id``, ``perspective`` (the speaker who is the assistant), ``part``, ``n_turns``, ``text`` and
    ``learned``: the ranges of characters (start, end) to learn, which hold the assistant's words and end marks.
    A turn reads ``<|assistant|>``, ``<|system|>`` or ``<|user name=...|>``, a line break, the words and
    ``<|end|>`` with a line break. These marks inside names and words are broken by a space after ``<``; in names ``|>`` and line breaks are broken as well.

    A null speaker is named ``unknown`` and a null text is empty. A null turn number counts as 0. Turns with the same
    number follow each other by speaker and text, and repeated rows stay. Conversations with no speaker but
    the system have no row. Rows without a conversation id form one conversation. Other columns are ignored.
    """
    plain = lambda c: F.regexp_replace(F.coalesce(c.cast("string"), F.lit("")), r"<\|", "< |")
    named = lambda c: F.regexp_replace(F.regexp_replace(plain(c), r"\|>", "| >"), r"[\r\n]+", " ")
    name = F.coalesce(F.col(speaker).cast("string"), F.lit("unknown"))
    number = F.coalesce(F.col(turn).cast("bigint"), F.lit(0))
    rows = turns.select(
        F.col(conversation).alias("conv_id"),
        F.floor(number / PART_TURNS).cast("bigint").alias("part"),
        number.alias("turn"),
        name.alias("speaker"),
        plain(F.col(text)).alias("words"),
    )
    said = F.struct("turn", "speaker", "words")
    parts = rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    parts = parts.withColumn("n_turns", F.size("turns"))
    scenes = rows.where(F.col("speaker") == system).groupBy(F.col("conv_id").alias("of"))
    scenes = scenes.agg(F.min("part").alias("opening"), F.min(said).alias("scene"))
    parts = parts.join(scenes, F.col("conv_id").eqNullSafe(F.col("of")), "left").withColumn(
        "turns", F.when(F.col("opening") < F.col("part"), F.concat(F.array("scene"), "turns")).otherwise(F.col("turns"))
    )
    # A speaker who is silent in a part has nothing to learn from it.
    others = F.array_distinct(F.filter(F.col("turns")["speaker"], lambda s: s != system))
    views = parts.withColumn("perspective", F.explode(others))

    own = lambda t: t["speaker"] == F.col("perspective")
    label = lambda t: (
        F.when(own(t), F.lit("<|assistant|>\n"))
        .when(t["speaker"] == system, F.lit("<|system|>\n"))
        .otherwise(F.concat(F.lit("<|user name="), named(t["speaker"]), F.lit("|>\n")))
    )
    end = F.lit("<|end|>\n")
    pieces = F.transform(
        "turns",
        lambda t: F.struct(own(t).alias("own"), label(t).alias("label"), F.concat(t["words"], end).alias("words")),
    )
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("spans"))

    def advance(state, piece):
        begin = state["at"] + F.length(piece["label"])
        stop = begin + F.length(piece["words"])
        span = F.array(F.struct(begin.alias("start"), stop.alias("end")))
        spans = F.when(piece["own"], F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(stop.alias("at"), spans.alias("spans"))

    return views.withColumn("pieces", pieces).select(
        "conv_id",
        "perspective",
        "part",
        "n_turns",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["label"], p["words"])), "").alias("text"),
        F.aggregate("pieces", start, advance, lambda s: s["spans"]).alias("learned"),
    )
