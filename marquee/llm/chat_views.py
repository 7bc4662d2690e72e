"""Training views of a dialogue, one for every participant.

In a participant's view that speaker is the assistant and everyone else a named
user, and only the assistant's words are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import bound

#: Roles that set the scene and take no part in the dialogue.
NARRATORS = ("system",)
UNKNOWN = "unknown"
#: Turn numbers in one rendered part, so that no row grows with a dialogue's length.
PART_TURNS = 256

OPEN, CLOSE = "<|start|>", "<|end|>\n"


def _escaped(text: Column) -> Column:
    """``text`` with a bar added after each ``<|``, so that it holds no marker; reversible."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def _header(role: Column, viewer: Column, narrators: tuple[str, ...]) -> Column:
    """What stands before a message: the role it has in the viewer's eyes, and its name."""
    name = _escaped(F.translate(role, "\r\n", "  "))
    return F.when(role.isin(*narrators), F.concat(F.lit(OPEN), name, F.lit("\n"))).when(
        role == viewer, F.lit(f"{OPEN}assistant\n")).otherwise(
        F.concat(F.lit(f"{OPEN}user name="), name, F.lit("\n")))


def participant_views(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text",
                      narrators: tuple[str, ...] = NARRATORS,
                      part_turns: int = PART_TURNS) -> DataFrame:
    """Every dialogue as seen by each of its participants.

    Returns ``conv_id``, ``speaker``, ``part`` (parts hold ``part_turns`` turn numbers
    each and follow on one another), ``text`` (the rendered messages), ``spans``
    (start and end of what the speaker said, closing marker included, in characters
    of ``text``), ``n_messages`` and ``n_trained`` (characters inside the spans).

    Messages are in order of turn, then role and text; those without a turn come
    last, in a part of their own with the number null.  A null role is the speaker
    ``unknown`` and a null text an empty message.  Repeated rows are repeated
    messages.  Markers inside a message or name are escaped by a second bar
    (``<||start|>``), so no speaker can open a turn for another.  A dialogue of narrators alone has no participant and no view.
    """
    said = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit(UNKNOWN)).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.floor(F.col(turn_col) / part_turns).alias("part"))
    speakers = said.where(~F.col("role").isin(*narrators)).select(
        F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct()
    parts = said.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(
        F.struct("turn", "role", "text"))).alias("messages"))

    def rendered(message: Column) -> Column:
        head = _header(message["role"], F.col("speaker"), narrators)
        return F.struct(head.alias("head"), F.concat(_escaped(message["text"]), F.lit(CLOSE)).alias("body"),
                        (message["role"] == F.col("speaker")).alias("own"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["own"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"),
                       F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    view = bound(F.transform("messages", rendered), lambda pieces: F.struct(
        F.array_join(F.transform(pieces, lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        F.aggregate(pieces, nothing, add, lambda state: state["spans"]).alias("spans"),
        F.size(pieces).alias("n_messages")))
    return parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "speaker", "part", view.alias("view")).select(
        "conv_id", "speaker", "part", "view.*").withColumn(
        "n_trained", F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]))
