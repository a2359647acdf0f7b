"""Format conversations as training text with a loss mask, from a declarative template.

A finite-state machine over roles checks the turn order while turns stream by;
each turn becomes text segments, of which only those of trained roles count
towards the loss.  Control strings inside texts are escaped reversibly, so the
formatted text can always be read back turn by turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles may follow which, and which are trained on.

    ``marks`` gives (opening, closing) strings per role; any other role is
    opened by ``other[0]``, its escaped name and ``other[1]``, and closed by
    ``other[2]``.  The first character of a control string may not occur again
    in it, and none may hold a backslash, the escape character.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("[ANS]", "</s>")})
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)
    trained: tuple[str, ...] = ("assistant",)

    def controls(self) -> list[str]:
        return [*self.other, *(s for pair in self.marks.values() for s in pair)]

    def escape(self, text: str) -> str:
        """Double backslashes and put one after the first character of each control string."""
        found = "|".join(re.escape(c) for c in sorted(self.controls(), key=len, reverse=True))
        return re.sub(found, lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def frame(self, role: str) -> tuple[str, str]:
        """Opening and closing text of a turn."""
        if role in self.marks:
            return self.marks[role]
        return self.other[0] + self.escape(role) + self.other[1], self.other[2]


SEGMENTS = "conv_id long, turn long, position long, role string, part int, text string, loss boolean, in_order boolean"


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Text segments of every turn, in order, with a loss flag each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Each turn gives
    three segments: opening, text, closing; only the text of a trained role
    carries loss.  ``in_order`` is false from the first turn that the state
    machine does not allow; such turns are still formatted.  A null text or role
    is empty; rows with a null ``conv_id`` form one conversation.  Turns with
    equal numbers are ordered by role and text; repeated rows are repeated turns.
    Turns stream through in sorted order, so a conversation of any length takes
    constant memory; each task returns its conversations one after the other.
    """

    def segments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, position, state, in_order = False, 0, START, True
        for f in frames:
            out = []
            for conv, has_conv, turn, role, text in f.itertuples(index=False):
                key = (has_conv, conv)
                if key != seen:
                    seen, position, state, in_order = key, 0, START, True
                in_order = in_order and role in template.follows.get(state, ())
                state, (opening, closing) = role, template.frame(role)
                for part, piece in enumerate((opening, template.escape(text), closing)):
                    out.append((conv if has_conv else None, turn, position, role, part, piece,
                                part == 1 and role in template.trained, in_order))
                position += 1
            yield pd.DataFrame(out, columns=[c.split()[0] for c in SEGMENTS.split(", ")]).astype({"conv_id": "Int64", "turn": "Int64"})

    order = turns.select(F.coalesce("conv_id", F.lit(0)).alias("conv"), F.col("conv_id").isNotNull().alias("has_conv"),
                         F.coalesce("turn", F.lit(-1)).alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    return (order.repartition("conv", "has_conv").sortWithinPartitions("conv", "has_conv", "turn", "role", "text")
            .mapInPandas(segments, SEGMENTS))
