"""Find benchmark passages in training documents with suffix arrays.

Each block of documents gets a suffix array over its words, and every suffix of
the benchmark is located in it by binary search.  Only stretches of words that
the benchmark also uses enter the array, since no match can leave them.  The
benchmark is broadcast in parts of bounded size; further parts take further
passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.suffix_arrays import find_suffixes, suffix_array
from rillet.llm.words import NOT_ALPHANUMERIC, byte_values, split_words, text_blocks, text_buffer
from rillet.session import materialize, ship_package

_WORDS = (NOT_ALPHANUMERIC, True)
FOUND = ["n_words", "n_hit", "item_ids", "longest_match", "longest_start", "hit_words"]


@dataclass(frozen=True)
class BenchmarkWords:
    """Benchmark items as one sequence of word numbers, with the windows to look for."""

    items: list[str]
    vocabulary: np.ndarray
    words: np.ndarray
    begin: np.ndarray
    need: np.ndarray
    item: np.ndarray
    shortest: np.ndarray

    @classmethod
    def prepare(cls, ids: list, texts: list, window: int) -> BenchmarkWords:
        words = split_words(*text_buffer(pa.array(texts, pa.string())), byte_values(*_WORDS))
        vocabulary, numbers = np.unique(words.hash, return_inverse=True)
        size = np.bincount(words.row, minlength=len(ids))
        need = np.minimum(size, window)[words.row]
        ends = np.cumsum(size)[words.row]
        begin = np.flatnonzero(np.arange(len(words.row)) + need <= ends)
        # A document word can only begin a match if as many known words follow as some window from it has.
        shortest = np.full(len(vocabulary) + 1, np.iinfo(np.int64).max)
        np.minimum.at(shortest, numbers[begin] + 1, need[begin])
        return cls(["" if i is None else str(i) for i in ids], vocabulary, numbers + 1, begin, need[begin], words.row[begin], shortest)

    def locate(self, row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (window, document word) where a window begins."""
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(self.vocabulary) or not len(row):
            return none
        number = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[number] == hashes
        stops = np.flatnonzero(~known | np.r_[row[1:] != row[:-1], True])
        stop = stops[np.searchsorted(stops, np.arange(len(row)))]
        follow = stop - np.arange(len(row)) + known[stop]
        start = known & (follow >= self.shortest[np.where(known, number + 1, 0)])
        if not start.any():
            return none
        edge = np.zeros(len(row) + 1, np.int64)
        np.add.at(edge, np.flatnonzero(start), 1)
        np.add.at(edge, np.flatnonzero(start) + follow[start], -1)
        inside = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
        # One 0 between stretches and between documents, so no match crosses them.
        gap = np.r_[False, (inside[1:] != inside[:-1] + 1) | (row[inside[1:]] != row[inside[:-1]])]
        place = np.arange(len(inside)) + np.cumsum(gap)
        text, back = np.zeros(place[-1] + 1, np.int64), np.zeros(place[-1] + 1, np.int64)
        text[place], back[place] = number[inside] + 1, inside
        order, _ = suffix_array(text, int(self.need.max()))
        low, high = find_suffixes(text, order, self.words, self.begin, self.need)
        count = high - low
        window = np.repeat(np.arange(len(low)), count)
        nth = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
        return window, back[order[low[window] + nth]]


def _longest(size: int, row: np.ndarray, bench: BenchmarkWords, window: np.ndarray, at: np.ndarray,
             offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length in words and first word of each row's longest verbatim match: windows in step join up."""
    length, first = np.zeros(size, np.int64), np.full(size, -1, np.int64)
    if len(at):
        step = at - bench.begin[window]
        order = np.lexsort((at, step, bench.item[window]))
        w, at, step = window[order], at[order], step[order]
        new = np.r_[True, (at[1:] != at[:-1] + 1) | (step[1:] != step[:-1]) | (bench.item[w[1:]] != bench.item[w[:-1]])
                    | (row[at[1:]] != row[at[:-1]])]
        begin = np.flatnonzero(new)
        run = np.diff(np.r_[begin, len(at)]) - 1 + bench.need[w[begin]]
        for k in np.argsort(run, kind="stable"):
            length[row[at[begin[k]]]], first[row[at[begin[k]]]] = run[k], at[begin[k]] - offsets[row[at[begin[k]]]]
    return length, first


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, returned: list[str] | None = None,
                            part_bytes: int = 64 << 20) -> DataFrame:
    """Add to every document which of its words stand in benchmark passages.

    ``benchmark`` has ``item_id`` and ``text``.  Words are runs of letters,
    digits and non-ASCII characters, A-Z lower-cased.  A passage is ``window``
    consecutive words of an item, or the whole item if it has fewer.  Added:
    ``n_words``; ``n_hit`` (words inside any occurrence of a passage);
    ``item_ids`` (distinct ids as text, sorted, of items that occur);
    ``longest_match`` and ``longest_start`` (words of the longest verbatim match
    and where it begins; 0 and -1 without one) and ``hit_words`` (a bit per
    word, null without hits).  Null texts and items have no words.  ``returned``
    names the columns of ``docs`` to keep (all by default).
    """
    spark = docs.sparkSession
    ship_package(spark)
    kept = [c for c in (returned or docs.columns) if c not in FOUND]
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    frame = docs.select(*dict.fromkeys([*kept, "text"]))
    for k in range(parts):
        rows = benchmark.where(part == k).select("item_id", "text").collect()
        shared = spark.sparkContext.broadcast(BenchmarkWords.prepare([r.item_id for r in rows], [r.text for r in rows], window))
        columns = kept if k == parts - 1 else list(dict.fromkeys([*kept, "text"]))
        frame = frame.mapInArrow(_finder(shared, columns), _schema(frame, columns))
        if k < parts - 1:
            frame = materialize(frame, "benchmark-passages")
    return frame


def _schema(frame: DataFrame, columns: list[str]) -> str:
    return ", ".join([f"`{c}` {frame.schema[c].dataType.simpleString()}" for c in columns]
                     + ["n_words long, n_hit long, item_ids array<string>, longest_match long, longest_start long, hit_words binary"])


def _finder(shared, columns: list[str]):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench = shared.value
        for block in text_blocks(batches, "text"):
            n = block.num_rows
            words = split_words(*text_buffer(block.column("text")), byte_values(*_WORDS))
            window, at = bench.locate(words.row, words.hash)
            edge = np.zeros(len(words.row) + 1, np.int64)
            np.add.at(edge, at, 1)
            np.add.at(edge, at + bench.need[window], -1)
            hit = np.cumsum(edge[:-1]) > 0
            n_words = np.bincount(words.row, minlength=n)
            offsets = np.cumsum(n_words) - n_words
            longest, first = _longest(n, words.row, bench, window, at, offsets)
            items: list[set] = [set() for _ in range(n)]
            for r, i in np.unique(np.stack([words.row[at], bench.item[window]]), axis=1).T.tolist() if len(at) else []:
                items[r].add(bench.items[i])
            if "hit_words" in block.schema.names:  # what earlier parts of the benchmark found
                for r, (bits, ids, length, begin) in enumerate(zip(*[block.column(c).to_pylist() for c in ("hit_words", "item_ids", "longest_match", "longest_start")])):
                    items[r].update(ids)
                    if length > longest[r]:
                        longest[r], first[r] = length, begin
                    if bits:
                        hit[offsets[r]:offsets[r] + n_words[r]] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=n_words[r]).astype(bool)
            n_hit = np.bincount(words.row[hit], minlength=n)
            bits = [np.packbits(hit[a:a + m]).tobytes() if h else None for a, m, h in zip(offsets, n_words, n_hit)]
            yield pa.record_batch(
                [*[block.column(c) for c in columns], pa.array(n_words), pa.array(n_hit), pa.array([sorted(s) for s in items], pa.list_(pa.string())),
                 pa.array(longest), pa.array(first), pa.array(bits, pa.binary())], [*columns, *FOUND])

    return find


def is_contaminated(share: int = 20):
    """At least one word in ``share`` (and one at all) stands in a benchmark passage."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """``docs`` without contaminated rows; columns stay as they are."""
    return find_benchmark_passages(docs, benchmark, window).where(~is_contaminated(share)).select(*docs.columns)
