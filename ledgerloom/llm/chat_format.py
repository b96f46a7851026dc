"""Format conversations for training with a finite-state machine over roles.

A declarative template gives each role its markers and says whether its text is
trained on, and which role may follow which.  Control strings inside texts are
escaped, so the formatted text can be read back exactly.  Only DataFrame functions
are used.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class Turn:
    """How a role's turns are marked, and whether their text counts for the loss."""

    open: str
    close: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Markers by role, and for each state the roles that may come next; a role is its own state.

    Roles that are not listed get the ``other`` markers around their name and text.
    """

    turns: dict[str, Turn]
    follows: dict[str, tuple[str, ...]]
    final: tuple[str, ...]
    other: Turn = field(default=Turn("[ROLE]", "[/ROLE]"))
    named: str = "[TEXT]"

    def controls(self) -> list[str]:
        found = {x for t in (*self.turns.values(), self.other) for x in (t.open, t.close)} | {self.named}
        firsts = {x[0] for x in found}
        if any(c in firsts or c == ESCAPE for x in found for c in x[1:]) or ESCAPE in firsts:
            raise ValueError("a control string may hold a first character of control strings only at its start")
        return sorted(found, key=lambda x: (-len(x), x))


INSTRUCT = Template(
    turns={
        "system": Turn("[SYS]", "[/SYS]"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", loss=True),
    },
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    final=("assistant",),
)


def escape(text: Column, template: Template) -> Column:
    """Break up the template's control strings inside a text, reversibly."""
    text = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE * 2))
    for control in template.controls():
        text = F.replace(text, F.lit(control), F.lit(control[0] + ESCAPE + control[1:]))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _next_state(state: Column, role: Column, template: Template) -> Column:
    """The state after a turn; null once a role came out of turn."""
    allowed = [state.eqNullSafe(F.lit(before)) & role.isin(*roles) for before, roles in template.follows.items()]
    found = allowed[0]
    for one in allowed[1:]:
        found = found | one
    return F.when(found, role)


def format_conversations(turns: DataFrame, template: Template = INSTRUCT, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation from rows of ``id_column``, turn, role and text.

    Returns the id, ``segments`` (text and loss flag, in order), ``formatted`` (the segments
    joined) and ``in_order`` (the roles follow the template from its start to a final
    state).  Conversations out of order are formatted too.  Turns are sorted by number,
    those of one number by role and text; repeated rows are repeated turns.  A null role
    or text counts as empty.  A conversation is one training example and so one row.
    """
    rows = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy(id_column).agg(F.sort_array(F.collect_list(rows)).alias("turns"))
    state = F.aggregate("turns", F.lit(""), lambda state, turn: _next_state(state, turn["role"], template))

    def segment(text: Column, loss: bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    def marked(turn: Column) -> Column:
        text = escape(turn["text"], template)
        other = F.concat(F.lit(template.other.open), escape(turn["role"], template), F.lit(template.named))
        found = F.array(segment(other), segment(text, template.other.loss), segment(F.lit(template.other.close)))
        for role, marks in template.turns.items():
            own = F.array(segment(F.lit(marks.open)), segment(text, marks.loss), segment(F.lit(marks.close)))
            found = F.when(turn["role"] == role, own).otherwise(found)
        return found

    segments = grouped.select(id_column, F.flatten(F.transform("turns", marked)).alias("segments"), F.coalesce(state.isin(*template.final), F.lit(False)).alias("in_order"))
    return segments.select(id_column, "segments", F.array_join(F.transform("segments", lambda x: x["text"]), "").alias("formatted"), "in_order")


def read_turns(formatted: Column, template: Template = INSTRUCT) -> Column:
    """The turns (role and text) that a formatted conversation holds."""
    opening = "|".join(re.escape(t.open) for t in (*template.turns.values(), template.other))
    closing = "|".join(re.escape(t.close) for t in (*template.turns.values(), template.other))
    turns = F.split(formatted, f"(?:{closing})(?=(?:{opening})|\\z)")
    turns = F.filter(turns, lambda x: x != "")

    def read(turn: Column) -> Column:
        inner = F.substring_index(turn, template.named, 1)
        found = F.struct(
            unescape(F.substring(inner, F.lit(len(template.other.open) + 1), F.length(inner))).alias("role"),
            unescape(F.substring(turn, F.length(inner) + len(template.named) + 1, F.length(turn))).alias("text"),
        )
        for role, marks in template.turns.items():
            own = F.struct(F.lit(role).alias("role"), unescape(F.substring(turn, F.lit(len(marks.open) + 1), F.length(turn))).alias("text"))
            found = F.when(F.startswith(turn, F.lit(marks.open)), own).otherwise(found)
        return found

    return F.transform(turns, read)


def conversation_digests(formatted: DataFrame, template: Template = INSTRUCT, id_column: str = "conv_id") -> DataFrame:
    """Digests of what formatted conversations hold, read back from the output.

    ``turns_sha256`` covers role and text of every turn, each followed by a line break;
    ``loss_chars`` and ``loss_sha256`` cover all text under the loss mask.
    """
    turns = F.transform(read_turns(F.col("formatted"), template), lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    trained = F.transform(F.filter("segments", lambda x: x["loss"]), lambda x: unescape(x["text"]))
    read = formatted.select(id_column, turns.alias("turns"), F.array_join(trained, "").alias("trained"), F.length("formatted").cast("bigint").alias("formatted_chars"), "in_order")
    return read.select(
        id_column,
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "in_order",
    )
