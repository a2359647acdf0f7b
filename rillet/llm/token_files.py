"""Token files: texts as token ids in compressed shards that can be read from any position.

Documents are sorted by id and dealt to shards in that order.  In each shard,
frequent neighbouring ids are replaced by new symbols again and again (Re-Pair).
A shard stores its rules and how many ids each symbol stands for, so any range of
ids is decoded without the ones before it.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.words import text_blocks, text_buffer
from rillet.session import ship_package

SHARD_TYPES = pa.schema([
    ("part", pa.int64()), ("shard", pa.int64()), ("begin", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
    ("terminals", pa.binary()), ("rules", pa.binary()), ("rounds", pa.list_(pa.int64())), ("lengths", pa.binary()), ("symbols", pa.binary())])
SHARD = ("part long, shard long, begin long, doc_ids array<long>, ends array<long>, terminals binary, rules binary, rounds array<long>, "
         "lengths binary, symbols binary")
_SLOTS = 18


class Grammar(NamedTuple):
    """A sequence of ids as symbols: first the ids that occur, then one symbol per rule."""

    terminals: np.ndarray  # token id of each of the first symbols
    rules: np.ndarray      # two symbols for each further one
    rounds: np.ndarray     # rules made up to the end of each round; a rule uses symbols of earlier rounds only
    lengths: np.ndarray    # ids that each symbol stands for
    symbols: np.ndarray


def _pieces(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Positions of consecutive ranges, given where each begins and its size."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + size, size)


def compress(ids: np.ndarray, min_count: int = 8, min_gain: float = 0.01) -> Grammar:
    """Replace frequent pairs of neighbours by new symbols, round by round.

    A round takes every pair that occurs ``min_count`` times; where two overlap,
    the more frequent one goes first and the other waits for the next round.
    Rounds end when one shortens the sequence by less than ``min_gain``.
    """
    present = np.zeros(int(ids.max()) + 1 if len(ids) else 0, bool)
    present[ids] = True
    terminals = np.flatnonzero(present)
    seq = (np.cumsum(present, dtype=np.uint32) - np.uint32(1))[ids] if len(ids) else np.empty(0, np.uint32)
    rules, rounds, lengths = [np.empty((0, 2), np.uint32)], [], np.ones(len(terminals), np.int64)
    while len(seq) > 1:
        count = np.uint64(len(lengths))
        kind = np.uint32 if len(lengths) < 1 << 16 else np.uint64
        codes = seq[:-1].astype(kind) * kind(count) + seq[1:]
        ordered = np.sort(codes)
        edges = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1], True])
        often = np.diff(edges)
        frequent = np.flatnonzero(often >= min_count)
        frequent = frequent[np.argsort(-often[frequent], kind="stable")]
        pairs = ordered[edges[frequent]]
        # A table of slots gives each position the rank of its pair; a pair whose slot is taken waits for a later round.
        slot = lambda c: (c.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)
        _, first = np.unique(slot(pairs), return_index=True)
        pairs = pairs[np.sort(first)]
        table = np.full(1 << _SLOTS, len(pairs), np.int32)
        table[slot(pairs)] = np.arange(len(pairs))
        rank = table[slot(codes)]
        rank[np.r_[pairs, kind(0)][rank] != codes] = len(pairs)
        chosen = rank < len(pairs)
        chosen[1:] &= rank[1:] < rank[:-1]
        # In a run of one id every other pair goes.
        run = np.flatnonzero((rank[1:] == rank[:-1]) & (rank[1:] < len(pairs))) + 1
        begins = np.r_[True, run[1:] > run[:-1] + 1][:len(run)]
        chosen[run[(run - run[begins][np.cumsum(begins) - 1]) % 2 == 1]] = True
        chosen[:-1] &= rank[:-1] <= rank[1:]
        worth = np.bincount(rank[chosen], minlength=len(pairs) + 1) >= min_count
        worth[len(pairs):] = False
        at = np.flatnonzero(chosen & worth[rank])
        if len(at) < min_gain * len(seq) or not len(at):
            break
        symbol = np.cumsum(worth, dtype=np.uint32) - np.uint32(1) + np.uint32(len(lengths))
        new = np.stack([pairs[worth[:-1]] // kind(count), pairs[worth[:-1]] % kind(count)], axis=1).astype(np.uint32)
        seq[at] = symbol[rank[at]]
        stay = np.ones(len(seq), bool)
        stay[at + 1] = False
        seq = seq[stay]
        rules.append(new)
        lengths = np.r_[lengths, lengths[new].sum(axis=1)]
        rounds.append(len(lengths) - len(terminals))
    return Grammar(terminals, np.concatenate(rules), np.array(rounds, np.int64), lengths, seq)


def expansions(grammar: Grammar) -> tuple[np.ndarray, np.ndarray]:
    """The ids of every symbol, one after another, and where each symbol's begin."""
    begins = np.cumsum(grammar.lengths) - grammar.lengths
    flat = np.empty(int(grammar.lengths.sum()), np.uint32)
    known = len(grammar.terminals)
    flat[:known] = grammar.terminals
    first = 0
    for last in grammar.rounds:
        parts = grammar.rules[first:last].ravel()
        flat[begins[known]:][:grammar.lengths[parts].sum()] = flat[_pieces(begins[parts], grammar.lengths[parts])]
        first, known = last, known + last - first
    return flat, begins


def decode(grammar: Grammar, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from position ``first`` to before ``last``; only symbols that touch this range are expanded."""
    flat, begins = expansions(grammar)
    ends = np.cumsum(grammar.lengths[grammar.symbols])
    last = int(ends[-1]) if last is None and len(ends) else last or 0
    a, b = np.searchsorted(ends, first, side="right"), np.searchsorted(ends, last, side="left") + 1
    symbols = grammar.symbols[a:b]
    skipped = int(ends[a - 1]) if a else 0
    return flat[_pieces(begins[symbols], grammar.lengths[symbols])][first - skipped:last - skipped]


class TextEncoder:
    """Encode columns of texts, each distinct word once.

    A byte-level tokenizer never joins a single blank to the word before it, so
    texts can be cut there, and the words' ids put together again.
    """

    def __init__(self, definition: str, remembered: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.whole = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.remembered, self.number, self.ids = remembered, {}, []

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column, with ``end_id`` after each text, and where each text's end."""
        data, offsets = text_buffer(texts)
        cut = _word_cuts(data)
        for token in self.whole:  # a special token's text stays in one piece
            for found in re.finditer(re.escape(token), data):
                cut[found.start() + 1:found.end()] = False
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))]
        words = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, buffers).dictionary_encode()
        ids, sizes = self._ids(words.dictionary.to_pylist())
        begins = np.cumsum(sizes) - sizes
        word = words.indices.to_numpy()
        flat = ids[_pieces(begins[word], sizes[word])]
        ends = np.r_[0, np.cumsum(sizes[word])][np.searchsorted(cuts, offsets[1:])]
        return np.insert(flat, ends, end_id), ends + np.arange(1, len(ends) + 1)

    def _ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.number) > self.remembered:
            self.number, self.ids = {}, []
        new = [w for w in words if w not in self.number]
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.number[word] = len(self.ids)
            self.ids.append(array("I", found.ids).tobytes())
        found = [self.ids[self.number[w]] for w in words]
        return np.frombuffer(b"".join(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found)) // 4


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """The encoder of this Python worker, which remembers words from one task to the next."""
    return TextEncoder(definition)


_BLANK, _WORD, _MARK, _QUOTE = 1, 2, 3, 4
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(9, 14), 32]] = _BLANK
_KINDS[33:127] = [_WORD if chr(b).isalnum() else _MARK for b in range(33, 127)]
_KINDS[ord("'")] = _QUOTE


def _word_cuts(data: np.ndarray) -> np.ndarray:
    """Whether a word surely begins at each byte: at a single blank, and where letters or digits and other marks meet."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) < 4:
        return cut
    kind = _KINDS[data]
    # An apostrophe may belong to the letters after it, never to those before it.
    cut[1:-1] = (kind[:-1] == _WORD) & (kind[1:] >= _MARK) | (kind[:-1] == _MARK) & (kind[1:] == _WORD)
    at = np.flatnonzero(kind[2:-1] == _BLANK) + 2
    before, after = data[at - 1], data[at + 1]
    # Some characters of several bytes are blanks too; those led by C3 to DF never are.
    seen = (kind[at - 1] > _BLANK) | ((before >= 128) & (data[at - 2] >= 0xC3) & (data[at - 2] <= 0xDF))
    at = at[seen & ((kind[at + 1] > _BLANK) | ((after >= 0xC3) & (after <= 0xDF)))]
    cut[at] = True
    cut[at[data[at] != 32] + 1] = True  # only a space joins the word after it
    return cut


def _packed(numbers: np.ndarray) -> bytes:
    """16-bit numbers where they suffice, else 32-bit ones; the first byte says which."""
    wide = len(numbers) > 0 and int(numbers.max()) >= 1 << 16
    return bytes([4 if wide else 2]) + numbers.astype("<u4" if wide else "<u2").tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1).astype(np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, shard_bytes: int = 4 << 20) -> None:
    """Encode every text and write the ids to ``path``, in ascending order of ``doc_id`` (nulls first).

    ``tokenizer`` names the JSON definition of a byte-level tokenizer, read where
    this runs and sent to the executors.  ``end_id`` follows each text; a null text
    is empty.  Shards hold whole documents with about ``shard_bytes`` of text.
    Each row of the files is a shard; rows follow each other in order.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, begin = shared_encoder(definition.value), TaskContext.get().partitionId(), 0
        for shard, block in enumerate(text_blocks(batches, "text", shard_bytes)):
            ids, ends = encoder.encode(block.column("text"), end_id)
            g = compress(ids)
            row = [part, shard, begin, block.column("doc_id").to_pylist(), ends, _packed(g.terminals), _packed(g.rules.ravel()),
                   g.rounds, _packed(g.lengths), _packed(g.symbols)]
            yield pa.record_batch([pa.array([value], kind) for value, kind in zip(row, SHARD_TYPES.types)], schema=SHARD_TYPES)
            begin += len(ids)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SHARD).write.parquet(path)


def read_grammar(shard: dict) -> Grammar:
    """The compressed ids of a row of a token file."""
    return Grammar(_unpacked(shard["terminals"]), _unpacked(shard["rules"]).reshape(-1, 2), np.array(shard["rounds"], np.int64),
                   _unpacked(shard["lengths"]).astype(np.int64), _unpacked(shard["symbols"]))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int]) -> dict[int, list[int]]:
    """Token ids of a few documents; of their shards, only the parts that hold them are decoded."""
    held = spark.read.parquet(path).where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, doc_ids))))
    out = {}
    for row in held.toLocalIterator():
        grammar, begins = read_grammar(row.asDict()), [0, *row.ends]
        out |= {i: decode(grammar, begins[k], row.ends[k]).tolist() for k, i in enumerate(row.doc_ids) if i in set(doc_ids)}
    return out


def describe_tokens(spark: SparkSession, path: str) -> DataFrame:
    """What the files at ``path`` hold, read back in full: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before this one, ``n_tokens`` its own
    with the end id, and ``ids_crc32`` is their checksum as little-endian 32-bit numbers.
    """
    ship_package(spark)
    shards = spark.read.parquet(path)
    sizes = shards.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("size"))  # a row per task that wrote
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids, begins = decode(read_grammar(row)).astype("<u4"), [0, *row["ends"]]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins, row["ends"])]
                yield pa.record_batch([
                    pa.array([row["part"]] * len(sums), pa.int64()), pa.array(row["doc_ids"], pa.int64()), pa.array(np.array(begins[:-1]) + row["begin"], pa.int64()),
                    pa.array(np.diff(begins), pa.int64()), pa.array(sums, pa.int64())], ["part", "doc_id", "begin", "n_tokens", "ids_crc32"])

    read = shards.mapInArrow(describe, "part long, doc_id long, begin long, n_tokens long, ids_crc32 long")
    return read.join(starts, "part").select("doc_id", (F.col("begin") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")
