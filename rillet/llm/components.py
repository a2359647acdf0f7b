"""Connected components of an edge table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for every node of edges ``a``, ``b`` (long).

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Each round
    keeps at most as many edges as before and is written to the shared folder,
    so rounds do not recompute each other and survive lost executors.  Edges
    with a null end or equal ends are left out.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                        "components")
    state, before = _fingerprint(edges), None
    while state != before:
        smallest = F.min("b").over(Window.partitionBy("a"))
        both = edges.union(edges.select("b", "a")).withColumn("low", F.least("a", smallest))
        larger = both.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = larger.withColumn("low", smallest)
        edges = materialize(smaller.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                           F.col("low").alias("b")).distinct(), "components")
        state, before = _fingerprint(edges), state
    roots = edges.select("b", "b").distinct()
    return edges.union(roots).toDF("node", "root")


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
