"""Rank documents for search items, scoring equal bags of words once.

For a set of items only the words that they use matter.  Documents whose counts of
these words and whose length norm agree form a class and have equal scores, so
each class is scored once and only winning classes are spread to their documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.words import NOT_ALPHANUMERIC, byte_values, split_words, text_blocks, text_buffer
from rillet.session import materialize, ship_package

_WORDS = (NOT_ALPHANUMERIC, True)
_CLASS = ["m", "terms", "counts"]


class Items(NamedTuple):
    """Words of a set of items by number, and per word the items that use it, with how often."""

    vocabulary: np.ndarray
    first: np.ndarray
    item: np.ndarray
    times: np.ndarray

    @classmethod
    def prepare(cls, texts: list[str | None]) -> Items:
        words = split_words(*text_buffer(pa.array(texts, pa.string())), byte_values(*_WORDS))
        vocabulary, number = np.unique(words.hash, return_inverse=True)
        uses, times = np.unique(number * max(len(texts), 1) + words.row, return_counts=True)
        used = uses // max(len(texts), 1)
        return cls(vocabulary, np.searchsorted(used, np.arange(len(vocabulary) + 1)), uses % max(len(texts), 1), times)


def _bags(docs: DataFrame, items) -> DataFrame:
    """Per document its number of words ``n`` and how often it has which item words (``terms`` ascending, ``counts``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = items.value.vocabulary
        size = max(len(vocabulary), 1)
        for block in text_blocks(batches, "text"):
            words = split_words(*text_buffer(block.column("text")), byte_values(*_WORDS))
            number = np.searchsorted(vocabulary, words.hash)
            known = np.r_[vocabulary, np.uint64(0)][number] == words.hash
            known &= number < len(vocabulary)
            uses, counts = np.unique(words.row[known] * size + number[known], return_counts=True)
            ends = pa.array(np.searchsorted(uses // size, np.arange(block.num_rows + 1)), pa.int32())
            yield pa.record_batch([
                block.column("doc_id"), pa.array(np.bincount(words.row, minlength=block.num_rows)),
                pa.ListArray.from_arrays(ends, pa.array((uses % size).astype(np.int32))),
                pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))], ["doc_id", "n", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n long, terms array<int>, counts array<int>")


def _score(classes: DataFrame, items, weights, n_items: int, top: int) -> DataFrame:
    """``item``, ``class`` and ``score`` of the ``top`` best classes per item of every task, equal scores by ``first_id``."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, first, item, times = items.value
        weight = weights.value
        kept, least = np.empty((4, 0), np.int64), np.ones(n_items, np.int64)
        rows = max(1, (1 << 20) // n_items)
        for block in (b.slice(k, rows) for b in batches for k in range(0, b.num_rows, rows)):
            terms, counts = block.column("terms"), block.column("counts").flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(block.num_rows), np.diff(terms.offsets.to_numpy()))
            term, m = terms.flatten().to_numpy(), block.column("m").to_numpy()
            value = weight[term] * (1_000_000_000 * counts // (1000 * counts + 8 * m[row]))
            scores = np.zeros(block.num_rows * n_items, np.int64)
            for part in (slice(k, k + (1 << 14)) for k in range(0, len(term), 1 << 14)):  # many items may use a word
                users = first[term[part] + 1] - first[term[part]]
                ends = np.cumsum(users)
                use = np.arange(ends[-1]) + np.repeat(first[term[part]] - ends + users, users)
                np.add.at(scores, np.repeat(row[part] * n_items, users) + item[use], np.repeat(value[part], users) * times[use])
            scores = scores.reshape(-1, n_items)
            if len(scores) >= top:  # lower scores than the last of these cannot win
                least = np.maximum(least, np.partition(scores, -top, axis=0)[-top])
            r, i = np.nonzero(scores >= least)
            found = [i, scores[r, i], block.column("first_id").to_numpy()[r], block.column("class").to_numpy()[r]]
            kept = np.concatenate([kept, found], axis=1)
            kept = kept[:, np.lexsort((kept[3], kept[2], -kept[1], kept[0]))]
            kept = kept[:, np.arange(kept.shape[1]) - np.searchsorted(kept[0], kept[0]) < top]
        yield pa.record_batch([pa.array(column) for column in kept], ["item", "score", "first_id", "class"])

    return classes.mapInArrow(best, "item long, score long, first_id long, class long")


def _rank_part(docs: DataFrame, rows: list, top: int, norm: int) -> DataFrame:
    spark = docs.sparkSession
    items = spark.sparkContext.broadcast(Items.prepare([r.text for r in rows]))
    bags = materialize(_bags(docs, items), "search-bags")
    total = bags.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    m = F.expr(f"{100 - norm}L + ({norm}L * n * {total.docs}L) div {max(total.words, 1)}L")
    bags = bags.where(F.size("terms") > 0).withColumn("m", m)
    # Grouping sends equal hashes together and compares the bags themselves.
    last = F.lit((1 << 63) - 1)
    classes = materialize(bags.groupBy(*_CLASS).agg(F.coalesce(F.min("doc_id").cast("long"), last).alias("first_id"), F.count(F.lit(1)).alias("copies"))
                          .withColumn("class", F.monotonically_increasing_id()), "search-classes")
    holders = classes.select(F.explode("terms").alias("term"), "copies").groupBy("term").agg(F.sum("copies").alias("docs")).collect()
    weights = np.zeros(len(items.value.vocabulary), np.int64)  # a number per item word
    for term, having in holders:
        weights[term] = math.floor(1000 * math.log((2 * total.docs + 2) / (2 * having + 1)))
    scored = _score(classes.select("class", "first_id", *_CLASS), items, spark.sparkContext.broadcast(weights), max(len(rows), 1), top)
    by_item = Window.partitionBy("item").orderBy(F.desc("score"), "first_id", "class")
    winners = materialize(scored.withColumn("nth", F.row_number().over(by_item)).where(F.col("nth") <= top).select("item", "score", "class"), "search-winners")
    won = classes.join(winners.select("class").distinct(), "class").select("class", *_CLASS)
    in_class = Window.partitionBy("class").orderBy(F.asc_nulls_last("doc_id"))
    members = (bags.join(won, _CLASS).select("class", "doc_id").withColumn("nth", F.row_number().over(in_class))
               .where(F.col("nth") <= top).drop("nth"))
    ranks = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame([(k, r.item_id) for k, r in enumerate(rows)], f"item long, item_id {_kind(rows)}")
    return (winners.join(members, "class").withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top)
            .join(names, "item").select("item_id", "rank", "doc_id", "score"))


def _kind(rows: list) -> str:
    return "string" if any(isinstance(r.item_id, str) for r in rows) else "long"


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, norm: int = 75, part_bytes: int = 16 << 20) -> DataFrame:
    """The ``top`` documents for every item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has a whole number ``doc_id`` and ``text``, ``items`` has ``item_id``
    (a whole number or text) and ``text``.  Words are runs of letters, digits and
    non-ASCII characters, A-Z lower-cased.  A word weighs more the fewer documents
    hold it, counts less with each repeat in a document, and less in long
    documents (by ``norm`` percent).  Equal scores rank by ascending id, null ids
    last; documents that share no word with an item are left out.  Null texts have
    no words.  Repeated item rows count once; different texts under one
    ``item_id`` are ranked apart.  Items enter in parts of about ``part_bytes``, each
    with a pass over the documents.
    """
    ship_package(docs.sparkSession)
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return reduce(DataFrame.unionByName, [_rank_part(docs, items.where(part == k).orderBy("item_id", "text").collect(), top, norm) for k in range(parts)])
