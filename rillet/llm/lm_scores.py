"""Stupid-backoff language model scores of every document against all others."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rillet.llm.sharding import ANSWERED, ASKED, answers_in_order, ask, received, reply, shard_texts, sorted_shard
from rillet.llm.words import WHITESPACE, byte_values, mix, split_words, text_buffer
from rillet.session import ship_package

_TOKENS = np.uint64(0)
#: Text of a shard: its n-grams of all lengths must fit a Python worker.
_SHARD_BYTES = 4 << 20


def _unused_bits(text_bytes: int, order: int) -> int:
    """Hash bits that a corpus of this size can do without: beside enough to count its n-grams, 20 are kept.

    One n-gram in a million then shares its number with another one.
    """
    return max(0, 64 - 20 - (text_bytes * order).bit_length())


def _ngrams(texts: pa.Array, order: int, unused_bits: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Row of each word, and per length 1..order the hash of the n-gram that ends there (0: none)."""
    words = split_words(*text_buffer(texts), byte_values(WHITESPACE, True))
    grams = [words.hash | np.uint64(1)]
    for n in range(2, order + 1):
        gram = np.zeros(len(words.row), np.uint64)
        fits = words.row[n - 1:] == words.row[:-n + 1]
        gram[n - 1:][fits] = mix(grams[-1][n - 2:-1][fits] * np.uint64(0xD6E8FEB86659FD93) + words.hash[n - 1:][fits]) | np.uint64(1)
        grams.append(gram)
    low = np.uint64((1 << unused_bits) - 1)
    return words.row, [np.where(gram == 0, gram, gram | low) for gram in grams]


def lm_scores(docs: DataFrame, order: int = 3, backoff: float = 0.4) -> DataFrame:
    """``doc_id``, ``n_words``, ``score`` and ``perplexity`` of every document.

    Words are lower-cased (A-Z) runs without white space.  N-gram counts cover
    the whole corpus; a document is scored without its own counts, so text that
    occurs nowhere else backs off: from n words to n-1 at ``backoff`` times the
    shorter score, down to the word's share of all words (a word unknown
    elsewhere counts as seen once).  The first words of a document, with fewer
    than ``order - 1`` before them, back off likewise.  ``score`` is the mean natural logarithm per
    word, null without words.  Repeated rows are documents of their own.
    """
    ship_package(docs.sparkSession)
    texts, shards = shard_texts(docs, shard_bytes=_SHARD_BYTES)
    unused = _unused_bits(shards * _SHARD_BYTES, order)

    def count(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        _, grams = _ngrams(sorted_shard(table).column("text").combine_chunks(), order, unused)
        found, times = np.unique(np.concatenate([g[g != 0] for g in grams]), return_counts=True)
        return ask(shard, np.r_[_TOKENS, found], np.r_[len(grams[0]), times].astype(np.uint32), shards, unused_bits=unused, squeeze=True)

    def total(asked: pa.Table) -> pa.Table:
        hashes, times, begins = received(asked, np.uint32, squeezed=True)
        _, place = np.unique(hashes, return_inverse=True)
        return reply(asked, np.bincount(place, times).astype(np.int64)[place], begins)

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        table = sorted_shard(table)
        row, grams = _ngrams(table.column("text").combine_chunks(), order, unused)
        place = np.unique(np.r_[_TOKENS, *grams], return_inverse=True)[1][1:].reshape(order, -1)
        totals = answers_in_order(replies, np.int64, shards)[0]
        others = []
        for gram, at in zip(grams, place):
            # Without the document's own uses: count (n-gram, row) pairs inside the shard, one length at a time.
            _, back, own = np.unique(at * np.int64(table.num_rows) + row, return_inverse=True, return_counts=True)
            others.append(np.where(gram == 0, 0, totals[at] - own[back]))
        n_words = np.bincount(row, minlength=table.num_rows)
        rest = np.maximum(totals[0] - n_words, 1)[row] if len(totals) else np.ones(len(row))
        logs = np.log(np.maximum(others[0], 1))
        value = logs - np.log(rest)
        for n in range(1, order):
            before = np.r_[0.0, logs[:-1]]
            logs = np.log(np.maximum(others[n], 1))
            value = np.where(others[n] > 0, logs - before, np.log(backoff) + value)
        mean = np.bincount(row, value, table.num_rows) / np.maximum(n_words, 1)
        empty = n_words == 0
        return pa.table({"doc_id": table.column("doc_id"), "n_words": pa.array(n_words.astype(np.int64)),
                         "score": pa.array(mean, mask=empty), "perplexity": pa.array(np.exp(-mean), mask=empty)})

    asked = texts.groupBy("shard").applyInArrow(count, ASKED)
    replies = asked.groupBy("part").applyInArrow(total, ANSWERED)
    return texts.groupBy("shard").cogroup(replies.groupBy("shard")).applyInArrow(
        score, "doc_id long, n_words long, score double, perplexity double")
