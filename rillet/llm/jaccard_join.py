"""Link documents whose word shingles overlap enough, exactly, by set relations.

Shingles have one global order in which frequent ones come last, so two sets
that reach the threshold share one of their first shingles.  Index lists over
those are sorted by set size and skipped in blocks: a set's position in a list
bounds the size of any partner.  What remains are groups of sets that may link.
Long texts meet there by chance, so parity bits, about a hundredth of a text,
first split the groups: they never differ in more places than the sets do.
Inside a group, one set is compared with all others; the sets close to it
derive their own overlaps from how they differ from it, and the triangle
inequality of the Jaccard distance excludes the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.components import connected_components
from rillet.llm.words import WHITESPACE, byte_values, mix, split_words, text_blocks, text_buffer
from rillet.session import materialize, ship_package

_FREQUENT = np.uint64(1 << 63)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every shingle; a text of fewer words is one shingle, without words none."""
    words = split_words(*text_buffer(texts), byte_values(WHITESPACE, True))
    count = np.bincount(words.row, minlength=len(texts))
    begin = np.cumsum(count) - count
    row = np.repeat(np.arange(len(texts)), np.maximum(count - size + 1, count > 0))
    first = begin[row] + np.arange(len(row)) - np.searchsorted(row, row)
    value = np.zeros(len(row), np.uint64)
    for k in range(size):
        inside = k < count[row]
        value[inside] = mix(value[inside] * np.uint64(0xD6E8FEB86659FD93) + words.hash[(first + k)[inside]])
    return row, value >> np.uint64(1)


def shingle_sets(texts: pa.Array, size: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in global order, end to end, and where each text's begin."""
    row, value = shingles(texts, size)
    if len(frequent):
        maybe = np.zeros(1 << 16, bool)
        maybe[frequent & np.uint64(0xFFFF)] = True
        check = np.flatnonzero(maybe[value & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(frequent, value[check]), len(frequent) - 1)
        value[check[frequent[place] == value[check]]] |= _FREQUENT
    ends = np.searchsorted(row, np.arange(len(texts) + 1))
    for a, b in zip(ends.tolist(), ends[1:].tolist()):
        if b - a > 1:
            value[a:b].sort()
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def _set_ids(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A 64-bit id per set, equal for equal sets."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values), out=total[1:])
    return mix(total[begins[1:]] - total[begins[:-1]] + np.diff(begins).astype(np.uint64)).view(np.int64)


def bits_per_shingle(percent: int) -> int:
    """Parity bits needed so that unrelated sets differ in more places than ``alike_sets`` allows."""
    return max(1, math.ceil(2 * (100 - percent) / percent * (1 + 100 / percent)))


def parity_bits(values: np.ndarray, begins: np.ndarray, spread: int) -> pa.Array:
    """For each set the parities of how many shingles fall on each bit; ``spread`` to twice as many bits a shingle, 64 at least.

    The bits of two sets differ in at most as many places as the sets have
    shingles that the other lacks.  Both halves of a set's bits, combined by
    exclusive or, are its bits at half the width.
    """
    size = np.diff(begins)
    width = 1 << np.ceil(np.log2(np.maximum(size * spread, 64))).astype(np.int64)
    ends = np.cumsum(width)
    place = np.repeat(ends - width, size) + (values & np.repeat(width - 1, size).astype(np.uint64)).astype(np.int64)
    bits = np.packbits((np.bincount(place, minlength=width.sum()) & 1).astype(bool))
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(np.r_[0, ends // 8].astype(np.int32)), pa.py_buffer(bits)])


def alike_sets(bits: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect at least the sets with a similarity of ``percent``, judged by parity bits.

    Sets close to a leader are settled with it: a partner of theirs differs
    from the leader by no more than both distances together.
    """
    places, group, links = np.arange(len(sizes)), np.arange(len(sizes)), []
    while len(places) > 1:
        differ = np.bitwise_count(bits[1:] ^ bits[0]).sum(axis=1)
        most = (100 - percent) / percent * sizes[0] + 1e-6
        reach = places[1:][differ <= most * (1 + 100 / percent)]
        others, first = np.unique(group[reach], return_index=True)
        if (others != group[places[0]]).any():  # one link joins two groups, however many of their sets are alike
            links += [(int(places[0]), int(reach[k])) for k in first[others != group[places[0]]]]
            group[np.isin(group, others)] = group[places[0]]
        left = (differ > most) | (percent * sizes[1:] > 100 * sizes[0])
        bits, sizes, places = (x[1:] if left.all() else x[1:][left] for x in (bits, sizes, places))
    return links


def frequent_shingles(docs: DataFrame, size: int, at_least: int = 8, most: int = 1 << 19) -> np.ndarray:
    """Shingles that stand out in some partition of the documents, the ``most`` frequent of them.

    They only order the index: any choice gives the same links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << 22, np.uint32)  # by the low bits of a shingle, over all blocks so far
        for block in text_blocks(batches, "text"):
            value, times = np.unique(shingles(block.column("text"), size)[1], return_counts=True)
            slot = (value & np.uint64(len(seen) - 1)).astype(np.int64)
            np.add.at(seen, slot, times.astype(np.uint32))
            often = seen[slot] >= at_least
            yield pa.record_batch([pa.array(value[often].view(np.int64)), pa.array(times[often])], ["shingle", "times"])

    rows = (docs.select("text").mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
            .orderBy(F.desc("times"), "shingle").limit(most).select("shingle").toPandas())
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def _ranges(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All integers of the ranges [begin, end), one range after the other."""
    size = end - begin
    return np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)


def linked_sets(values: np.ndarray, begins: np.ndarray, percent: int, near: float = 0.3) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs with a similarity of ``percent`` or more.

    A leader is compared with every set left.  Sets within ``near`` of it are
    then settled for good: a partner of theirs is at most the threshold's
    distance further from the leader, and overlaps with it follow from both
    sets' differences to the leader.
    """
    n, sizes = len(begins) - 1, np.diff(begins)
    token = np.unique(values, return_inverse=True)[1].astype(np.int32)
    owner = np.repeat(np.arange(n, dtype=np.int32), sizes)
    listed = np.argsort(token, kind="stable")
    lists = np.searchsorted(token[listed], np.arange(token.max(initial=-1) + 2))
    in_leader = np.zeros(len(lists), bool)
    parent, links = list(range(n)), []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    left = np.ones(n, bool)
    for leader in range(n):
        if not left[leader]:
            continue
        own = token[begins[leader]:begins[leader + 1]]
        common = np.bincount(owner[listed[_ranges(lists[own], lists[own + 1])]], minlength=n)
        distance = 1 - common / (sizes + sizes[leader] - common)
        core = left & (distance <= near)
        reach = np.flatnonzero(left & (distance <= near + 1 - percent / 100 + 1e-9))
        left[core] = False
        if len(reach) < 2:
            continue
        in_leader[own] = True
        held = token[_ranges(begins[reach], begins[reach + 1])]
        holder, shared = np.repeat(np.arange(len(reach)), sizes[reach]), in_leader[held]
        in_leader[own] = False
        own = np.sort(own)
        has = np.zeros((len(reach), len(own)), bool)
        has[holder[shared], np.searchsorted(own, held[shared])] = True
        lacks_set, lacks = np.nonzero(~has)
        # Differences to the leader as (token, set), grouped by token.
        diff_token, diff_set = np.r_[own[lacks], held[~shared]], np.r_[lacks_set, holder[~shared]]
        order = np.argsort(diff_token, kind="stable")
        diff_token, diff_set = diff_token[order], diff_set[order]
        first, last = (np.searchsorted(diff_token, diff_token, side) for side in ("left", "right"))
        by_set = np.argsort(diff_set, kind="stable")
        bounds = np.searchsorted(diff_set[by_set], np.arange(len(reach) + 1))
        differs = np.diff(bounds)
        size = sizes[reach]
        for x in np.flatnonzero(core[reach]).tolist():
            mine = by_set[bounds[x]:bounds[x + 1]]
            alike = np.bincount(diff_set[_ranges(first[mine], last[mine])], minlength=len(reach))
            overlap = (size[x] + size - differs[x] - differs + 2 * alike) // 2
            for y in np.flatnonzero(100 * overlap >= percent * (size[x] + size - overlap)).tolist():
                a, b = root(int(reach[x])), root(int(reach[y]))
                if a != b:
                    parent[max(a, b)] = min(a, b)
                    links.append((int(reach[x]), int(reach[y])))
    return links


def _candidate_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Sets that may link, each tied to the first set of its block in an index list."""
    postings = sets.select("set_id", "n_shingles", F.posexplode("first").alias("position", "shingle")).distinct()
    # A partner shares at most what follows this position, which bounds its size.
    reach = F.floor((F.col("n_shingles") - F.col("position")) * (100 + percent) / percent) - F.col("n_shingles")
    order = Window.partitionBy("shingle").orderBy("n_shingles", "set_id")
    skip = F.coalesce(F.max("reach").over(order.rowsBetween(Window.unboundedPreceding, -1)) < F.col("n_shingles"), F.lit(True))
    block = F.last(F.when(F.col("skip"), F.col("set_id")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (postings.withColumn("reach", reach).withColumn("skip", skip)
            .select(F.col("set_id").alias("a"), block.alias("b")).where("a <> b"))


def _block_pairs(members: DataFrame, keys: list[str], percent: int, limit: int, job: str, least: int = 1) -> DataFrame:
    """Each group's sets in blocks of about ``limit`` shingles, once per pair (``low``, ``high``) of blocks to compare.

    Blocks follow the size of their sets; those too far apart never meet.  A
    set counts as ``least`` shingles at least.
    """
    by_size = Window.partitionBy(*keys).orderBy("n", "set_id").rowsBetween(Window.unboundedPreceding, 0)
    members = materialize(members.withColumn("block", F.floor(F.sum(F.greatest("n", F.lit(least))).over(by_size) / limit)), job)
    blocks = members.groupBy(*keys, "block").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    pairs = (blocks.alias("x").join(blocks.alias("y"), keys)
             .where((F.col("x.block") <= F.col("y.block")) & (100 * F.col("x.most") >= percent * F.col("y.least")))
             .select(*keys, F.col("x.block").alias("low"), F.col("y.block").alias("high"))
             .withColumn("block", F.explode(F.array_distinct(F.array("low", "high")))))
    return members.join(pairs, [*keys, "block"]).drop("block")


def _split_by_parity(members: DataFrame, percent: int) -> DataFrame:
    """Links between sets of a group that parity bits do not tell apart."""
    # Sets just above a width's limit are also compared at that width, with those just below it.
    width = F.octet_length("parities")
    half = F.when((width > 8) & (percent * bits_per_shingle(percent) * F.col("n") <= 100 * 4 * width), (width / 2).cast("int"))
    sized = members.select("root", "set_id", "n", "parities", F.explode(F.array_compact(F.array(width, half))).alias("width"))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n", "ascending"), ("set_id", "ascending")])
        width, ids = table.column("width")[0].as_py(), table.column("set_id").to_numpy()
        bits = np.zeros((len(ids), width // 8), np.uint64)
        for k, value in enumerate(table.column("parities")):
            bits[k] = np.bitwise_xor.reduce(np.frombuffer(value.as_py(), np.uint64).reshape(-1, width // 8), axis=0)
        found = np.array(alike_sets(bits, table.column("n").to_numpy(), percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    keys = ["root", "width"]
    return (_block_pairs(sized, keys, percent, 16_000_000, "jaccard-parities", least=2000)
            .groupBy(*keys, "low", "high").applyInArrow(link, "a long, b long"))


def jaccard_components(docs: DataFrame, size: int = 3, percent: int = 90, block_shingles: int = 1_500_000) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``row_key`` of every document.

    Words are runs without white space, A-Z lower-cased; a document's set holds
    its distinct shingles of ``size`` words (all words as one if it has fewer).
    Documents link when 100 times the overlap is at least ``percent`` times the
    union; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Documents without words (or text) link with nothing.  Repeated rows stay.
    ``row_key`` (a hash of id and text) tells rows apart whose ids are equal or
    null, and ``group_key`` the components themselves.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text", row_key().alias("row_key"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs, size))
    spread = bits_per_shingle(percent)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            values, begins = shingle_sets(block.column("text"), size, frequent.value)
            n = np.diff(begins)
            first = np.where(n > 0, n + (-percent * n // 100) + 1, 0)
            taken = np.arange(len(values)) - np.repeat(begins[:-1], n) < np.repeat(first, n)
            lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(first)].astype(np.int32), values[taken].view(np.int64))
            yield pa.record_batch([block.column("doc_id"), block.column("row_key"), pa.array(n), pa.array(_set_ids(values, begins)), lists,
                                   parity_bits(values, begins, spread)], ["doc_id", "row_key", "n_shingles", "set_id", "first", "parities"])

    sets = materialize(docs.mapInArrow(index, "doc_id long, row_key long, n_shingles long, set_id long, first array<long>, parities binary"),
                       "jaccard-sets")
    some = sets.where("n_shingles > 0")
    one = some.groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.min("row_key").alias("row_key"), F.first("parities").alias("parities"))
    groups = connected_components(_candidate_edges(some, percent)).withColumnRenamed("node", "set_id")
    groups = connected_components(_split_by_parity(one.join(groups, "set_id"), percent)).withColumnRenamed("node", "set_id")

    def link(table: pa.Table) -> pa.Table:
        ids, parts = table.column("set_id").to_numpy(), []
        for block in text_blocks(table.to_batches(), "text", 1 << 20):  # hashing takes far more memory than its result
            parts.append(shingle_sets(block.column("text"), size, frequent.value))
        values = np.concatenate([v for v, _ in parts])
        begins = np.r_[0, np.cumsum(np.concatenate([np.diff(b) for _, b in parts]))]
        del parts
        places = {i: k for k, i in enumerate(ids.tolist())}
        places = sorted(places.values(), key=lambda k: (begins[k + 1] - begins[k], ids[k]))
        chosen = values[_ranges(begins[places], begins[1:][places])]
        found = linked_sets(chosen, np.r_[0, np.cumsum(np.diff(begins)[places])], percent)
        return pa.table({c: pa.array([ids[places[pair[k]]] for pair in found], pa.int64()) for k, c in enumerate("ab")})

    tasks = _block_pairs(one.drop("parities").join(groups, "set_id"), ["root"], percent, block_shingles, "jaccard-groups").drop("n")
    links = (docs.join(tasks, "row_key").select("root", "low", "high", "set_id", "text")
             .groupBy("root", "low", "high").applyInArrow(link, "a long, b long"))
    linked = connected_components(links).withColumnRenamed("node", "set_id")
    group = F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")).otherwise(F.col("row_key"))
    placed = sets.drop("first", "parities").join(linked, "set_id", "left").withColumn("group_key", group)
    smallest = placed.groupBy("group_key").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "group_key").select("doc_id", "n_shingles", "component_id", "row_key", "group_key")


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def keep_one_per_component(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each component: the smallest ``doc_id`` (null last); columns stay as they are."""
    found = jaccard_components(docs, size, percent)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = found.groupBy("group_key").agg(F.min(order)["row_key"].alias("row_key")).select("row_key")
    keyed = docs.withColumn("row_key", row_key())
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*[keyed[c] for c in docs.columns])
