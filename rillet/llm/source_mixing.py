"""Mix sources to target weights with exact token budgets.

Every document gets a hash-random key.  Within its source, documents are
ordered by that key in hash-range buckets; bucket totals give each bucket's
start, a window inside the bucket gives each document's start, and the source
is cut where its budget ends.  A budget above the source's size repeats whole
epochs first.  No step gathers a source in one task: a hot source simply has
more buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import materialize


def word_count(text: Column) -> Column:
    """Number of whitespace-separated words (space, tab to carriage return); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_sizes(docs: DataFrame) -> DataFrame:
    """Documents and total ``size`` per ``source``."""
    return docs.groupBy("source").agg(F.count("*").alias("source_docs"), F.sum("size").alias("source_size"))


def cyclic_weights(sizes: DataFrame, cycle: list[float]) -> DataFrame:
    """Weigh sources by their place in code point order (null last), repeating ``cycle``."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in cycle]),
                                                   (place % len(cycle) + 1).cast("int")))


def share_budget(sizes: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Divide ``share`` times all sizes among sources by ``weight`` as column ``target``.

    A target stops at ``max_epochs`` times its source's size and the excess is
    shared again by weight until none is above.  That fixed point is a water
    level: with sources ordered by limit per weight, the level is the largest
    of (total - limits before) / (weights from here on).  Sources of size 0 get 0.
    One row per source is all this step sees.
    """
    limit, everything = F.col("source_size") * float(max_epochs), Window.partitionBy()
    by_ratio = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(limit).over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sizes.withColumn("level", (F.sum("source_size").over(everything) * share - before) / after)
            .withColumn("target", F.least(F.max("level").over(everything) * F.col("weight"), limit))
            .drop("level"))


def take_to_budget(docs: DataFrame, budgets: DataFrame, seed: int = 0, bucket_docs: int = 50_000) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken``: how much of each document the mix uses.

    ``docs`` has ``doc_id``, ``source`` and ``size``.  The document at the cut
    is taken in part, so the taken sizes of a source add up to its rounded
    target exactly.  The same rows and seed give the same result; rows equal in
    id, source and size are interchangeable.
    """
    key = F.xxhash64(F.lit(seed), "doc_id", "size")
    rows = (docs.withColumn("key", F.shiftrightunsigned(key, 33)).alias("d")
            .join(budgets.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")))
            .select("d.*", "b.source_size", "b.target",
                    F.expr(f"shiftright(key * ceil(b.source_docs / {bucket_docs}D), 31)").alias("bucket")))
    starts = (rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
              .select(F.col("source").alias("s"), F.col("bucket").alias("k"),
                      (F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket"))
                       - F.col("bucket_size")).alias("bucket_start")))
    inside = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("k")))
              .withColumn("start", F.col("bucket_start") + F.sum("size").over(inside) - F.col("size")))
    budget, total = F.round("target").cast("long"), F.greatest(F.col("source_size"), F.lit(1))
    rest = F.least(F.greatest(budget % total - F.col("start"), F.lit(0)), F.col("size"))
    taken = F.floor(budget / total) * F.col("size") + rest
    return placed.withColumn("taken", taken.cast("long")).drop("key", "bucket", "s", "k", "bucket_start", "start")


def plan_mix(docs: DataFrame, share: float = 1.5, cycle: tuple[float, ...] = (5, 2, 1), max_epochs: int = 2, seed: int = 0) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    The mix has ``share`` times the words of ``docs``; sources are weighed by
    ``cycle`` in code point order.  Keeps ``doc_id``, ``source`` and ``row_key`` (a
    hash of id and text) and adds ``size`` in words and what ``take_to_budget``
    adds.  A null source is a source of its own; a null text has size 0.
    """
    sized = materialize(docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("row_key"), word_count(F.col("text")).alias("size")),
                        "source-mixing")
    budgets = share_budget(cyclic_weights(source_sizes(sized), list(cycle)), share, max_epochs)
    return take_to_budget(sized, budgets, seed)


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, with ``taken``: the words to use of each, epochs added up.

    Documents of which nothing is taken are left out; rows equal in id and text
    become one row.
    """
    taken = plan_mix(docs, **settings).groupBy("row_key").agg(F.sum("taken").alias("taken")).where("taken > 0")
    keyed = docs.drop("taken").withColumn("row_key", F.xxhash64("doc_id", "text")).dropDuplicates(["row_key"])
    return keyed.join(taken, "row_key").drop("row_key")
