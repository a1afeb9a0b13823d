"""Chat conversations as training text, with a loss flag for every stretch of it.

A template declares the markers around a turn, the roles whose texts are
trained on and a finite-state machine over the roles.  Turns become segments,
each with its text and loss flag.  Control strings inside roles and texts are
broken up by a backslash after their first character, which is undone when
the segments are read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """``start`` role ``middle`` text ``end`` makes a turn.

    ``reserved`` are further control strings that a text must not contain.
    Control strings begin with ``<`` or ``[`` and have neither of these nor a
    backslash further on.  ``moves`` maps a state and a role to the next
    state; a conversation is in order if each turn has a move and the last
    state is in ``final``.
    """

    start: str = "<|start|>"
    middle: str = "<|message|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained: tuple[str, ...] = ("assistant",)
    first: str = "open"
    final: tuple[str, ...] = ("answered",)
    moves: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("open", "system"): "briefed", ("open", "user"): "asked", ("briefed", "user"): "asked",
        ("asked", "assistant"): "answered", ("answered", "user"): "asked"})

    def _rest(self) -> str:
        return "|".join(sorted({re.escape(x[1:]) for x in (self.start, self.middle, self.end, *self.reserved)}))

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"([<\[])(\\*)(?={self._rest()})", r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={self._rest()})", "$1$2")


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``in_order`` and ``segments``, an array of text and loss flag.

    Takes rows of conv_id, turn, role and text.  Turns are sorted by turn,
    then role and text; repeated rows are repeated turns.  Null roles and texts
    are empty.  A conversation out of order is formatted like any other and
    marked by ``in_order``; drop those rows if training can't use them.
    """
    t = template
    said = F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    moves = F.create_map(*[F.lit(x) for (state, role), to in t.moves.items() for x in (f"{state} {role}", to)])
    state = F.aggregate("turns", F.lit(t.first), lambda s, x: F.coalesce(
        F.element_at(moves, F.concat(s, F.lit(" "), x["role"])), F.lit("refused")))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def of(x: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(t.start), t.escape(x["role"]), F.lit(t.middle)), F.lit(False)),
            segment(t.escape(x["text"]), x["role"].isin(*t.trained)), segment(F.lit(t.end), F.lit(False)))

    return (turns.groupBy("conv_id").agg(said.alias("turns"))
            .select("conv_id", state.isin(*t.final).alias("in_order"),
                    F.flatten(F.transform("turns", of)).alias("segments")))


def read_chats(chats: DataFrame, template: Template = Template()) -> DataFrame:
    """Undo ``format_chats``: adds ``formatted``, the whole training text, ``turns``, an array of role and text
    parsed from it, and ``trained``, the texts under the loss flags."""
    t = template

    def turn(x: Column) -> Column:
        parts = F.split(x, re.escape(t.middle), 2)
        return F.struct(t.unescape(parts[0]).alias("role"), t.unescape(
            F.substring(parts[1], F.lit(1), F.length(parts[1]) - len(t.end))).alias("text"))

    return (chats.withColumn("formatted", F.concat_ws("", F.transform("segments", lambda s: s["text"])))
            .withColumn("turns", F.split("formatted", re.escape(t.start)))
            .withColumn("turns", F.transform(F.slice("turns", F.lit(2), F.size("turns")), turn))
            .withColumn("trained", F.transform(
                F.filter("segments", lambda s: s["loss"]), lambda s: t.unescape(s["text"]))))
