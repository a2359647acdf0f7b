"""A keyed table maintained by upserts, without a table-format library.

Merges append the incoming rows to a log folder ("merge on read"); reading
reduces the log to one row per key with a deterministic winner rule.  Because
the winner is the extreme of a total order, the reduction is associative:
re-merging the same rows, or older ones, leaves the table unchanged, and a
merge retried after a lost executor cannot double anything.  Appends are fully
parallel and the read is one partially aggregated shuffle on the key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from rillet.functions.select import pick_one_per_key


class UpsertTable:
    """Parquet log at ``path`` reduced by ``keys`` with ``order`` (smallest or largest wins)."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 order: Callable[[], Sequence[Column]], largest: bool = False):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), list(keys)
        self.order, self.largest = order, largest
        self._schema = None

    def merge(self, updates: DataFrame) -> None:
        """Upsert ``updates``; safe to repeat."""
        self._schema = updates.schema
        updates.write.mode("append").parquet(f"{self.path}/log")

    def read(self) -> DataFrame:
        log = self.spark.read.parquet(f"{self.path}/log")
        return pick_one_per_key(log, self.keys, self.order(), largest=self.largest)

    def compact_to(self, new_path: str) -> "UpsertTable":
        """Write the reduced table as a new table's log, to bound read cost after many merges."""
        fresh = UpsertTable(self.spark, new_path, self.keys, self.order, self.largest)
        fresh.merge(self.read())
        return fresh
