"""Training views of a conversation: each speaker in turn is the assistant, the others are named users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def perspectives(conversations: DataFrame, part_turns: int = 512) -> DataFrame:
    """One row per conversation, speaker and part of ``part_turns`` turn numbers.

    ``conversations`` has conv_id, turn, role (the speaker's name, or ``system``) and
    text. Returns conv_id, speaker, part, ``text`` and ``pieces``: the text in pieces, each with
    its ``mask``, 1 where a model learns to write (what the speaker says and the end
    of the turn) and 0 elsewhere. Conversations of any length are rendered in
    parts, so that none is gathered whole; joining the parts in order gives it.

    System turns stay as they are in every view and are no speaker's; a conversation with nothing else has
    no view. Rows that repeat are one turn, and turns with the same number follow each
    other by name and text. A null role is the speaker ``unknown``, a null text is
    empty, a null turn comes first, and rows without a conv_id are left out.
    Turn markers inside a text or a speaker's name are broken up, and line breaks in a name become spaces, so
    that neither can end its turn or open another.
    """

    def harmless(value: Column) -> Column:
        return F.regexp_replace(value, r"<\|", "< |")

    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).alias("part"),
        "turn",
        harmless(F.regexp_replace(F.coalesce("role", F.lit("unknown")), r"[\r\n]+", " ")).alias("role"),
        harmless(F.coalesce("text", F.lit(""))).alias("text"),
    )
    speakers = turns.where("role != 'system'").select("conv_id", F.col("role").alias("speaker")).distinct()
    parts = turns.groupBy("conv_id", "part").agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))

    def piece(text: Column, mask: Column | int) -> Column:
        return F.struct(text.alias("text"), (F.lit(mask) if isinstance(mask, int) else mask).cast("int").alias("mask"))

    def rendered(turn: Column) -> Column:
        own = turn.role == F.col("speaker")
        name = F.when(own, "assistant").when(turn.role == "system", "system")
        name = F.coalesce(name, F.concat(F.lit("user name="), turn.role))
        return F.array(
            piece(F.concat(F.lit("<|im_start|>"), name, F.lit("\n")), 0),
            piece(F.concat(turn.text, F.lit("<|im_end|>\n")), own),
        )

    views = parts.join(speakers, "conv_id").withColumn("pieces", F.flatten(F.transform("turns", rendered)))
    return views.select("conv_id", "speaker", "part", F.array_join("pieces.text", "").alias("text"), "pieces")
