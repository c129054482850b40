"""Perspective rotation of multi-party dialogues.

Every participant of a conversation is in turn the assistant: their turns
become assistant turns to learn from, everybody else speaks as a named user.
Masks say which characters of the rendering the model learns from. Everything
is built from Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>\n"


def _header(role: Column, speaker: Column) -> Column:
    return (F.when(role == speaker, F.lit("<|assistant|>\n"))
            .when(role == "system", F.lit("<|system|>\n"))
            .otherwise(F.concat(F.lit("<|user name="), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"))))


def _learned_spans(turns: Column, speaker: Column) -> Column:
    """Character spans [start, end) of the speaker's words and their end marks.

    ``at`` is where a turn ends if everybody is a named user. The speaker's own turns
    have another header, so each of them moves what follows by the same distance."""
    shift = F.length(_header(speaker, speaker)) - F.length(_header(speaker, F.lit(None)))

    def span(turn: Column, earlier: Column) -> Column:
        end = turn["at"] + shift * (earlier + 1)
        start = end - F.length(F.coalesce(turn["text"], F.lit(""))) - len(END)
        return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))

    return F.transform(F.filter(turns, lambda t: t["role"] == speaker), span)


def rotate(turns: DataFrame, turns_per_part: int | None = None) -> DataFrame:
    """One row per conversation and participant: ``conv_id``, ``speaker`` (who is
    the assistant), ``part``, ``n_turns``, ``text`` and ``mask`` (the character spans to
    learn from).

    Turns follow ``turn``, those without a number first, equal numbers by role and
    text; repeated rows are repeated turns. A dialogue is rendered whole, as part 0, so
    an executor must hold the longest one. With ``turns_per_part`` each range of so many
    turn numbers is a row of its own instead, and turns without a number form a part with
    a null number; parts in order are the whole dialogue.

    A ``system`` turn stays a system turn in every perspective and its author
    is no participant; nor is a missing role, whose turns are those of a user
    named ``unknown``. A null text is an empty turn. A conversation in which
    nobody takes part has no rows. Other columns of ``turns`` are ignored."""
    part = F.floor(F.col("turn") / turns_per_part) if turns_per_part else F.lit(0).cast("long")
    length = F.length(F.concat(_header(F.col("role"), F.lit(None)), F.coalesce("text", F.lit("")), F.lit(END)))
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    parts = (turns.select("conv_id", part.alias("part"), "turn", "role", "text")
             .withColumn("at", F.sum(length).over(so_far)).groupBy("conv_id", "part")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "at"))).alias("turns")))
    speakers = (turns.where(F.col("role") != "system")
                .select(F.col("conv_id").alias("_conv"), F.col("role").alias("speaker")).distinct())
    lines = F.transform("turns", lambda t: F.concat(
        _header(t["role"], F.col("speaker")), F.coalesce(t["text"], F.lit("")), F.lit(END)))
    return (parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv")))
            .select("conv_id", "speaker", "part", F.size("turns").alias("n_turns"),
                    F.array_join(lines, "").alias("text"),
                    _learned_spans(F.col("turns"), F.col("speaker")).alias("mask")))
