"""Read formatted conversations back and describe them by exact digests."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame

from rillet.llm.chat_format import START, ChatTemplate


class TurnReader:
    """Splits formatted text into (role, text) turns; takes it in pieces."""

    def __init__(self, template: ChatTemplate):
        self.template, self.rest, self.role = template, "", None
        self.by_opening = {opening: role for role, (opening, _) in template.marks.items()}
        self.opening = re.compile("|".join(map(re.escape, [template.other[0], *self.by_opening])))

    def feed(self, piece: str) -> Iterator[tuple[str, str]]:
        self.rest += piece
        while self.rest:
            if self.role is None:
                found = self.opening.match(self.rest)
                if not found:
                    return
                if found[0] in self.by_opening:
                    self.role, self.rest = self.by_opening[found[0]], self.rest[found.end():]
                else:
                    name, closed, after = self.rest[found.end():].partition(self.template.other[1])
                    if not closed:
                        return
                    self.role, self.rest = self.template.unescape(name), after
            text, closed, after = self.rest.partition(self.template.frame(self.role)[1])
            if not closed:
                return
            yield self.role, self.template.unescape(text)
            self.role, self.rest = None, after


def read_back(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation with counts and digests of what its formatted text says.

    ``segments`` comes straight from ``format_chats`` (its row order matters).
    ``turns_sha256`` covers role, newline, text, newline of each turn as parsed
    from the formatted text; ``loss_sha256`` the unescaped text under the loss
    mask.  ``valid`` tells whether the turn order was allowed and ended on a
    final role.  Empty input gives no rows.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state = START, None

        def row():
            n, turns, chars, loss, size, in_order, role, _ = state
            return (None if pd.isna(conv) else conv, n, turns.hexdigest(), chars, loss.hexdigest(), size,
                    bool(in_order and role in template.ends))

        for f in frames:
            out = []
            for c, position, part, text, loss, in_order in f[["conv_id", "position", "part", "text", "loss", "in_order"]].itertuples(index=False):
                if position == 0 and part == 0:
                    if state:
                        out.append(row())
                    conv, state = c, [0, sha256(), 0, sha256(), 0, True, START, TurnReader(template)]
                for role, said in state[7].feed(text):
                    state[0], state[6] = state[0] + 1, role
                    state[1].update(f"{role}\n{said}\n".encode())
                if loss:
                    plain = template.unescape(text)
                    state[2] += len(plain)
                    state[3].update(plain.encode())
                state[4] += len(text)
                state[5] = in_order
            yield pd.DataFrame(out, columns=columns).astype({"conv_id": "Int64"})
        if state:
            yield pd.DataFrame([row()], columns=columns).astype({"conv_id": "Int64"})

    return segments.mapInPandas(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long, valid boolean")
