"""Ask corpus-wide tables, partitioned by hash, from shards of documents.

Exploding every n-gram of a corpus into a row of its own costs far more than
the n-grams.  Here documents are dealt to shards of bounded size; a shard sends
each distinct hash once, packed by hash range, and gets one answer per hash
back in the order it asked.  However often a hash occurs, a range receives it
at most once a shard, so frequent items do not crowd one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 6 << 20
ASKED = "part long, shard long, hashes binary, payload binary"
ASKED_TYPES = pa.schema([("part", pa.int64()), ("shard", pa.int64()), ("hashes", pa.binary()), ("payload", pa.binary())])
ANSWERED = "shard long, part long, answers binary"


def shard_texts(docs: DataFrame, also: list[str] = (), shard_bytes: int = SHARD_BYTES) -> tuple[DataFrame, int]:
    """``doc_id``, ``text`` and ``shard`` of every row, and the number of shards.

    The number follows from the size of all texts, so shards stay as small at any
    scale.  The columns named in ``also`` travel along in the struct ``others``.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 100)).first()[0] or 0
    shards = max(1, -(-size // shard_bytes))
    others = [F.struct(*also).alias("others")] if also else []
    return docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard"), *others), shards


def nullable(kind: pa.DataType) -> pa.DataType:
    """``kind`` with all inner values nullable, as Spark declares types by name."""
    if pa.types.is_struct(kind):
        return pa.struct([pa.field(f.name, nullable(f.type)) for f in kind])
    return pa.list_(nullable(kind.value_type)) if pa.types.is_list(kind) else kind


def sorted_shard(table: pa.Table) -> pa.Table:
    """A shard's rows in an order that depends on nothing but the rows."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def _packed(numbers: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones and so on: the many zeros of small numbers lie together and compress."""
    if numbers.dtype.itemsize > 16:  # texts, whose copies compress as they are
        return numbers.tobytes()
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), numbers.dtype.itemsize).T.tobytes()


def _unpacked(packed: bytes, kind: np.dtype) -> np.ndarray:
    kind = np.dtype(kind)
    if kind.itemsize > 16:
        return np.frombuffer(packed, kind)
    return np.frombuffer(np.frombuffer(packed, np.uint8).reshape(kind.itemsize, -1).T.tobytes(), kind)


def _squeezed(data: bytes) -> bytes:
    """Entropy-coded bytes after their length; the shuffle's own compression leaves numbers of odd bit lengths as they are."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _expanded(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def ask(shard: int, hashes: np.ndarray, payload: np.ndarray, parts: int, lane: int = 0, unused_bits: int = 0, squeeze: bool = False) -> pa.Table:
    """Pack sorted hashes, as differences, and one fixed-size payload each into a row per hash range.

    Questions of another kind asked in the same step take lane 2; lane 1 holds reminders.
    The lowest ``unused_bits`` of hashes are not sent, and ``squeeze`` makes them smaller still.
    """
    shrink = _squeezed if squeeze else bytes
    part = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.empty(0, np.int64)
    ends = np.r_[cuts[1:], len(part)]
    return pa.table({
        "part": pa.array(part[cuts].astype(np.int64) + lane * parts), "shard": pa.array(np.full(len(cuts), shard, np.int64)),
        "hashes": pa.array([shrink(_packed(np.diff(hashes[a:b] >> np.uint64(unused_bits), prepend=np.uint64(0)))) for a, b in zip(cuts, ends)], pa.binary()),
        "payload": pa.array([_packed(payload[a:b]) for a, b in zip(cuts, ends)], pa.binary())})


def received(asked: pa.Table, payload: np.dtype, squeezed: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and payloads of all shards' questions to one range, and where each row of ``asked`` begins."""
    grow = _expanded if squeezed else bytes
    hashes = [np.cumsum(_unpacked(grow(x.as_py()), np.uint64), dtype=np.uint64) for x in asked.column("hashes")]
    values = [_unpacked(x.as_py(), payload) for x in asked.column("payload")]
    return np.concatenate(hashes), np.concatenate(values), np.cumsum([0, *map(len, hashes)])


def reply(asked: pa.Table, answers: np.ndarray, begins: np.ndarray) -> pa.Table:
    """One answer per received hash, sent back row by row."""
    return pa.table({"shard": asked.column("shard"), "part": asked.column("part"),
                     "answers": pa.array([_packed(answers[a:b]) for a, b in zip(begins, begins[1:])], pa.binary())})


def remind(shard: int, known: np.ndarray, parts: int) -> pa.Table:
    """A question that a shard addresses to itself, to have what it knows at hand in the next step."""
    return pa.table({"part": [parts + shard], "shard": [shard], "hashes": [b""], "payload": [known.tobytes()]}, ASKED_TYPES)


def answering(answer: Callable[[pa.Table], pa.Table], parts: int,
              second: Callable[[pa.Table], pa.Table] | None = None) -> Callable[[pa.Table], pa.Table]:
    """``answer`` for questions to hash ranges, ``second`` for those in lane 2; reminders go back as they are."""

    def give(asked: pa.Table) -> pa.Table:
        lane = asked.column("part")[0].as_py() // parts
        if lane != 1:
            return (second if lane else answer)(asked)
        return pa.table({"shard": asked.column("shard"), "part": asked.column("part"), "answers": asked.column("payload")})

    return give


def answers_in_order(replies: pa.Table, answer: type, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Answers aligned with the sorted hashes that the shard sent, what it reminded itself of, and answers in lane 2 (bytes)."""
    replies = replies.sort_by("part")
    rows = list(zip(replies.column("part").to_pylist(), replies.column("answers")))
    return tuple(np.concatenate([np.empty(0, kind), *[_unpacked(x.as_py(), kind) for part, x in rows if part // parts == lane]])
                 for lane, kind in enumerate((answer, np.uint8, np.uint8)))
