"""Remove passages that already stand in an earlier document, byte by byte.

Equal 50-byte strings are found with suffix arrays.  Sorting every suffix of a
corpus against all others would move each byte dozens of times, so shards first
tell which strings can repeat at all: each 50-byte string is known by the
smallest hash of its 24-byte pieces, equal strings by equal hashes.  Spans whose
hash occurs in two documents are then compared as a whole, which settles all but
the edges of matches.  Only different spans with one hash travel as text, each
once, to a shard picked by that hash; there a suffix array of the spans groups
equal strings, and the smallest document of each group keeps its copy.

A common phrase shorter than a string gives many documents a span with one hash
but other surroundings.  Such a crowded hash is not compared in one place: its
spans are known by the hash of their whole text, and their strings each by its
own hash, so they spread over all hash ranges however many surroundings exist.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rillet.llm.sharding import ANSWERED, ASKED, answering, answers_in_order, ask, nullable, received, remind, reply, shard_texts, sorted_shard
from rillet.llm.suffix_arrays import common_prefixes, suffix_array
from rillet.llm.words import RunningHash, byte_values, mix, text_buffer
from rillet.session import ship_package

PIECE = 24
MOST = 32
CROWDED = 2
_LAST = np.iinfo(np.int64).max
_MOST_COUNTED = 32767


class Spans(NamedTuple):
    """Runs of neighbouring strings with one hash: row, first byte, number of strings, hash and hash of the run's text."""

    row: np.ndarray
    begin: np.ndarray
    size: np.ndarray
    hash: np.ndarray
    content: np.ndarray


def _running_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from minima of growing powers of two."""
    reach = 1
    while 2 * reach <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    return np.minimum(x[:len(x) - (width - reach)], x[width - reach:]) if width > reach else x


def find_spans(data: np.ndarray, offsets: np.ndarray, length: int, block: int = 1 << 18) -> Spans:
    """Cut all strings of ``length`` bytes that lie inside one text into spans of at most ``MOST``.

    Texts are taken in blocks small enough for the processor's cache.
    """
    found, row = [_block_spans(data[:0], offsets[:1], length)], 0
    while row < len(offsets) - 1:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block, side="right")) - 1)
        spans = _block_spans(data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row], length)
        found.append(spans._replace(row=spans.row + row, begin=spans.begin + offsets[row]))
        row = last
    return Spans(*map(np.concatenate, zip(*found)))


def _block_spans(data: np.ndarray, offsets: np.ndarray, length: int) -> Spans:
    none = np.empty(0, np.int64)
    if len(data) < length:
        return Spans(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    hashed = RunningHash(data, byte_values(b"", False))
    lowest = _running_minimum(hashed.pieces(PIECE), length - PIECE + 1)
    strings = np.maximum(np.diff(offsets) - length + 1, 0)
    edge = np.zeros(len(data) + 1, np.int8)
    edge[offsets[:-1][strings > 0]] = 1
    edge[(offsets[:-1] + strings)[strings > 0]] = -1
    inside = np.cumsum(edge, dtype=np.int8)[:len(lowest)] > 0
    new = inside.copy()
    new[1:] &= (lowest[1:] != lowest[:-1]) | ~inside[:-1]
    begin = np.flatnonzero(new)
    row = np.searchsorted(offsets, begin, side="right") - 1
    size = np.minimum(np.r_[begin[1:], len(data)], (offsets[:-1] + strings)[row]) - begin
    pieces = -(-size // MOST)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    row, begin, size = (np.repeat(x, pieces) for x in (row, begin, size))
    begin, size = begin + nth * MOST, np.minimum(size - nth * MOST, MOST)
    # Minima crowd at small values; mixed, they spread evenly over hash ranges.
    return Spans(row, begin, size, mix(lowest[begin]), hashed.ranges(begin, size + length - 1))


def _distinct(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by (major, minor) and the places in it where a new pair begins."""
    order = np.lexsort((minor, major))
    a, b = major[order], minor[order]
    return order, np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]) if len(order) else order


class _Shard:
    """Texts of a shard, with their spans; built the same way from the same rows each time."""

    def __init__(self, table: pa.Table, length: int):
        self.table, self.length = sorted_shard(table), length
        self.data, self.offsets = text_buffer(self.table.column("text").combine_chunks())
        self.doc = self.table.column("doc_id").fill_null(_LAST).to_numpy()
        self.spans = find_spans(self.data, self.offsets, length)

    def hashes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct span hashes, each span's place in them, and per hash twice its
        number of spans, plus one if two documents of this shard have it."""
        order = np.argsort(self.spans.hash)
        hashes, doc = self.spans.hash[order], self.doc[self.spans.row[order]]
        new = np.r_[True, hashes[1:] != hashes[:-1]] if len(order) else np.empty(0, bool)
        begin, place = np.flatnonzero(new), np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        several = np.minimum.reduceat(doc, begin) != np.maximum.reduceat(doc, begin) if len(order) else new
        count = np.minimum(np.diff(np.r_[begin, len(order)]), _MOST_COUNTED)
        return hashes[begin], place, (2 * count + several).astype(np.uint16)

    def repeated(self, shared: np.ndarray):
        """Spans whose hash is shared: which, their distinct (hash, text) in order, first documents, places,
        and which of the distinct ones have a crowded hash."""
        verdict = shared[self.hashes()[1]] if len(shared) else np.empty(0, np.uint8)
        chosen = np.flatnonzero(verdict)
        order, begin = _distinct(self.spans.hash[chosen], self.spans.content[chosen])
        place = np.empty(len(order), np.int64)
        place[order] = np.repeat(np.arange(len(begin)), np.diff(np.r_[begin, len(order)]))
        doc = np.minimum.reduceat(self.doc[self.spans.row[chosen[order]]], begin) if len(order) else order
        example = chosen[order[begin]]
        return chosen, example, doc, place, verdict[example] == CROWDED

    def keys(self, example: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes by which whole spans are compared, and the order that sorts them."""
        keys = np.where(crowded, self.spans.content[example], self.spans.hash[example])
        return keys, np.argsort(keys, kind="stable")

    def strings(self, example: np.ndarray, doc: np.ndarray):
        """Sorted distinct hashes of all strings in some spans, their first documents, and each string's place, span and number in it."""
        size = self.spans.size[example]
        span = np.repeat(np.arange(len(example)), size)
        nth = np.arange(len(span)) - np.repeat(np.cumsum(size) - size, size)
        if not len(span):
            return span.astype(np.uint64), span, span, span, nth
        hashes = RunningHash(self.data, byte_values(b"", False)).ranges(self.spans.begin[example][span] + nth, self.length)
        found, place = np.unique(hashes, return_inverse=True)
        first = np.full(len(found), _LAST)
        np.minimum.at(first, place, doc[span])
        return found, first, place, span, nth


NONE, ALL, COMPARE, SPLIT = 0, 1, 2, 3
_CONTENT = np.dtype([("content", "<u8"), ("doc", "<i8")])


def _span_type(length: int) -> np.dtype:
    return np.dtype([("doc", "<i8"), ("size", "u1"), ("text", "u1", (MOST + length - 1,))])


def _find_shared(hashes: np.ndarray, counts: np.ndarray, crowd: int) -> np.ndarray:
    """Per hash that a shard sent: 0 if one document has it, ``CROWDED`` if it has more than ``crowd`` spans, else 1."""
    order = np.argsort(hashes)
    shared = np.empty(len(order), np.uint8)
    if len(order):
        ordered, counts = hashes[order], counts[order].astype(np.int64)
        begin = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        times = np.diff(np.r_[begin, len(order)])
        several = (times > 1) | (np.maximum.reduceat(counts & 1, begin) > 0)
        crowded = np.add.reduceat(counts >> 1, begin) > crowd
        shared[order] = np.repeat(np.where(several, np.where(crowded, CROWDED, 1), 0), times)
    return shared


def _compare_contents(hashes: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Per span whether an earlier document has it as a whole (ALL), or other spans with its hash need a look."""
    order, begin = _distinct(hashes, spans["content"])
    answer = np.full(len(order), ALL, np.uint8)
    if len(order):
        first = np.minimum.reduceat(spans["doc"][order], begin)
        several = hashes[order[begin]]
        changes = np.r_[True, several[1:] != several[:-1], True]
        several = ~(changes[1:] & changes[:-1])
        count = np.diff(np.r_[begin, len(order)])
        own = spans["doc"][order] == np.repeat(first, count)
        answer[order] = np.where(own, np.where(np.repeat(several, count), COMPARE, NONE), ALL)
    return answer


def _earlier(spans: np.ndarray, length: int) -> np.ndarray:
    """Per span a bit for each of its strings that a document before the span's own has."""
    mask = np.zeros(len(spans), np.uint64)
    if not len(spans):
        return mask
    width = MOST + length
    text = np.zeros(len(spans) * width + length + 8, np.uint8)
    rows = text[:len(spans) * width].reshape(len(spans), width)
    rows[:, :-1] = spans["text"]
    size = spans["size"].astype(np.int64)
    used = np.arange(width) < (size + length - 1)[:, None]
    used[:, -1] = True  # one gap keeps suffixes of different spans apart
    place = np.flatnonzero(used.ravel())
    symbols = rows.ravel()[place].astype(np.int64) + 1
    symbols[np.cumsum(size + length) - 1] = 0
    suffixes = place[suffix_array(symbols, length)[0]]
    suffixes = suffixes[suffixes % width < size[suffixes // width]]
    group = np.flatnonzero(common_prefixes(text, suffixes, length) < length)
    doc = spans["doc"][suffixes // width]
    earliest = np.repeat(np.minimum.reduceat(doc, group), np.diff(np.r_[group, len(suffixes)]))
    earlier = suffixes[earliest < doc]
    np.bitwise_or.at(mask, earlier // width, np.uint64(1) << (earlier % width).astype(np.uint64))
    return mask


def remove_repeats(docs: DataFrame, length: int = 50, also: list[str] = (), keep_text: bool = True,
                   crowd: int = 4096) -> DataFrame:
    """Every document without the bytes that repeat an earlier one.

    A byte goes if a string of ``length`` bytes that covers it also starts in a
    document with a smaller ``doc_id``; all strings are judged on the given
    texts, as UTF-8.  Returned: ``doc_id``, ``text`` (what is left; characters cut
    in two are dropped), ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes), ``kept_sha256`` (of the remaining bytes) and the columns in ``also``.
    A null text is empty and stays null; a null ``doc_id`` comes after all others;
    rows with the same id do not remove each other's text.  Without ``keep_text``
    the column ``text`` is null and only the figures are made.  ``crowd`` is the number
    of spans with one hash up to which they are compared in one place; it does not
    change the result.
    """
    ship_package(docs.sparkSession)
    texts, shards = shard_texts(docs, also)
    span_type = _span_type(length)

    def ask_hashes(table: pa.Table) -> pa.Table:
        hashes, _, counts = _Shard(table, length).hashes()
        return ask(table.column("shard")[0].as_py(), hashes, counts, shards)

    def tell_shared(asked: pa.Table) -> pa.Table:
        hashes, counts, begins = received(asked, np.uint16)
        return reply(asked, _find_shared(hashes, counts, crowd), begins)

    def ask_contents(table: pa.Table, replies: pa.Table) -> pa.Table:
        own, shard = _Shard(table, length), table.column("shard")[0].as_py()
        shared = answers_in_order(replies, np.uint8, shards)[0]
        _, example, doc, _, crowded = own.repeated(shared)
        keys, order = own.keys(example, crowded)
        sent = np.zeros(len(example), _CONTENT)
        sent["content"], sent["doc"] = own.spans.content[example[order]], doc[order]
        return pa.concat_tables([ask(shard, keys[order], sent, shards), remind(shard, shared, shards)])

    def tell_contents(asked: pa.Table) -> pa.Table:
        hashes, spans, begins = received(asked, _CONTENT)
        return reply(asked, _compare_contents(hashes, spans), begins)

    def ask_spans(table: pa.Table, replies: pa.Table) -> pa.Table:
        own, shard = _Shard(table, length), table.column("shard")[0].as_py()
        answers, shared, _ = answers_in_order(replies, np.uint8, shards)
        _, example, doc, _, crowded = own.repeated(shared)
        verdict = np.empty_like(answers)
        verdict[own.keys(example, crowded)[1]] = answers
        verdict[crowded & (verdict != ALL)] = SPLIT
        strings, first, *_ = own.strings(example[verdict == SPLIT], doc[verdict == SPLIT])
        open_ = verdict == COMPARE
        example, sent = example[open_], np.zeros(np.count_nonzero(open_), span_type)
        begin, size = own.spans.begin[example], own.spans.size[example]
        sent["doc"], sent["size"] = doc[open_], size
        padded = np.r_[own.data, np.zeros(MOST + length, np.uint8)]
        sent["text"] = np.lib.stride_tricks.sliding_window_view(padded, MOST + length - 1)[begin]
        sent["text"][np.arange(MOST + length - 1) >= (size + length - 1)[:, None]] = 0
        return pa.concat_tables([ask(shard, own.spans.hash[example], sent, shards), ask(shard, strings, first, shards, lane=2),
                                 remind(shard, np.r_[verdict, shared], shards)])

    def tell_earlier(asked: pa.Table) -> pa.Table:
        _, spans, begins = received(asked, span_type)
        return reply(asked, _earlier(spans, length), begins)

    def tell_earlier_strings(asked: pa.Table) -> pa.Table:
        hashes, doc, begins = received(asked, np.int64)
        found, place = np.unique(hashes, return_inverse=True)
        first = np.full(len(found), _LAST)
        np.minimum.at(first, place, doc)
        return reply(asked, (first[place] < doc).astype(np.uint8), begins)

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        own = _Shard(table, length)
        earlier, known, earlier_strings = answers_in_order(replies, np.uint64, shards)
        verdict, shared = np.split(known, [len(known) - len(own.hashes()[0])])
        chosen, example, first, place, _ = own.repeated(shared)
        mask = np.where(verdict == ALL, np.uint64(2 ** MOST - 1), np.uint64(0))
        mask[verdict == COMPARE] = earlier
        split = np.flatnonzero(verdict == SPLIT)
        _, doc, string, span, nth = own.strings(example[split], first[split])
        gone = (earlier_strings[string] > 0) | (doc[string] < first[split][span])
        np.bitwise_or.at(mask, split[span[gone]], np.uint64(1) << nth[gone].astype(np.uint64))
        mask = mask[place]
        mask[own.doc[own.spans.row[chosen]] > first[place]] = np.uint64(2 ** MOST - 1)
        return _without(own, own.spans.begin[chosen], own.spans.size[chosen], mask, own.table.column("others") if also else None, keep_text)

    by_shard = texts.groupBy("shard")
    replies = by_shard.applyInArrow(ask_hashes, ASKED).groupBy("part").applyInArrow(tell_shared, ANSWERED)
    for question, *answers in (ask_contents, tell_contents), (ask_spans, tell_earlier, tell_earlier_strings):
        replies = (by_shard.cogroup(replies.groupBy("shard")).applyInArrow(question, ASKED)
                   .groupBy("part").applyInArrow(answering(answers[0], shards, *answers[1:]), ANSWERED))
    schema = "doc_id long, text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    if also:
        schema += f", others {texts.schema['others'].dataType.simpleString()}"
    out = by_shard.cogroup(replies.groupBy("shard")).applyInArrow(remove, schema)
    return out.select("*", "others.*").drop("others") if also else out


def _without(own: _Shard, begin: np.ndarray, size: np.ndarray, mask: np.ndarray, others: pa.ChunkedArray | None,
             keep_text: bool) -> pa.Table:
    """A shard's documents without the strings whose bits are set."""
    edge = np.zeros(len(own.data) + own.length + 1, np.int32)
    for k in range(MOST):
        at = begin[(mask >> np.uint64(k) & np.uint64(1)).astype(bool) & (k < size)] + k
        edge[at] += 1
        edge[at + own.length] -= 1
    gone = np.cumsum(edge, dtype=np.int32)[:len(own.data)] > 0
    out = []
    for a, b, null in zip(own.offsets, own.offsets[1:], own.table.column("text").is_null().to_pylist()):
        here = gone[a:b]
        removed = int(np.count_nonzero(here))
        left = own.data[a:b][~here].tobytes() if removed else own.data[a:b].tobytes()
        runs = int(np.count_nonzero(here[1:] & ~here[:-1]) + here[0]) if removed else 0
        out.append((None if null or not keep_text else left.decode(errors="ignore"), int(b - a), removed, runs, sha256(left).hexdigest()))
    text, *numbers = zip(*out)
    columns = {"doc_id": own.table.column("doc_id"), "text": pa.array(text, pa.string())}
    columns |= {name: pa.array(values) for name, values in zip(["n_bytes", "n_removed", "n_spans", "kept_sha256"], numbers)}
    return pa.table(columns | ({"others": others.cast(nullable(others.type))} if others else {}))
