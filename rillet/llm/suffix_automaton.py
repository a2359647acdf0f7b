"""Suffix automata as transition tables, and cross-parsing of many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def build_automaton(symbols: np.ndarray, alphabet: int) -> np.ndarray:
    """Transitions ``[state, symbol]`` of the smallest automaton of all substrings (-1: none).

    State 0 is the start.  Built online: each symbol adds one state, and a
    second one where an existing state has to be split.
    """
    edges, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols.tolist():
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in edges[at]:
            edges[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = edges[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(edges)
                edges.append(dict(edges[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and edges[at].get(symbol) == target:
                    edges[at][symbol] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    table = np.full((len(edges), alphabet), -1, np.int32)
    for state, out in enumerate(edges):
        table[state, list(out)] = list(out.values())
    return table


@dataclass(frozen=True)
class CrossParser:
    """One automaton per label, stacked in a single table of ``width`` symbols a state."""

    labels: list[str]
    table: np.ndarray
    starts: np.ndarray
    width: int

    @classmethod
    def fit(cls, texts: dict[str, np.ndarray], width: int) -> CrossParser:
        tables, starts, size = [], [], 0
        for symbols in texts.values():
            table = build_automaton(symbols, width)
            tables.append(np.where(table < 0, -1, (table + size) * width))
            starts.append(size * width)
            size += len(table)
        return cls(list(texts), np.concatenate([np.empty((0, width), np.int32), *tables]).astype(np.int32).ravel(), np.array(starts, np.int32), width)

    def phrases(self, symbols: np.ndarray, offsets: np.ndarray, lane: int = 2048) -> np.ndarray:
        """Phrases each label needs to spell each text: ``[label, text]``.

        A phrase is the longest match from where the last one ended; a symbol
        that the label never saw is a phrase of its own.  Long texts are parsed
        in lanes of ``lane`` symbols side by side, which adds at most one phrase
        a lane for every label alike.
        """
        sizes = np.diff(offsets)
        lanes = -(-sizes // lane)
        text = np.repeat(np.arange(len(sizes)), lanes)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        begin = offsets[text] + nth * lane
        length = np.minimum(offsets[text + 1] - begin, lane)
        order = np.argsort(-length, kind="stable")
        text, begin, length = text[order], begin[order], length[order]
        active = np.searchsorted(-length, -np.arange(1, (length[0] if len(length) else 0) + 1), side="right")
        starts = self.starts[:, None]
        state = np.repeat(starts, len(text), axis=1)
        count = np.ones(state.shape, np.int32)
        for step, n in enumerate(active.tolist()):
            symbol = symbols[begin[:n] + step].astype(np.int32)
            following = self.table[state[:, :n] + symbol]
            broken = following < 0
            if broken.any():
                again = self.table[starts + symbol]
                following = np.where(broken, np.where(again < 0, starts, again), following)
                if step:
                    count[:, :n] += broken
            state[:, :n] = following
        return np.stack([np.bincount(text, row, len(sizes)) for row in count]) if len(self.labels) else np.empty((0, len(sizes)))
