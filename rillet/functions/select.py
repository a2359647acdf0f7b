"""Skew-safe helpers: one row per key, running values in blocks, top-k and distinct estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def asc_nulls_last(col: Column | str) -> list[Column]:
    """Sort-key parts that order ascending with nulls after every value."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull(), c]


def desc_key(ts: Column | str) -> Column:
    """A key that orders a timestamp descending when sorted ascending."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return -F.unix_micros(c)


def pick_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                     payload: Sequence[str] | None = None, largest: bool = False) -> DataFrame:
    """Keep, per key, the row whose ``order`` tuple is smallest (or largest).

    Inside the tuple a null field sorts below every value, as in Spark's struct ordering.

    Implemented as ``min_by(payload, struct(order..., payload...))`` in a grouped aggregate,
    so Spark combines map-side before the shuffle: a key holding a large share of
    the rows costs one partial aggregate per task instead of one huge window sort.
    Ties on the whole tuple fall to the payload columns, which keeps it deterministic.
    """
    payload = [c for c in (payload or df.columns) if c not in keys]
    orderable = [F.col(c) for c in payload if not _has_map(df.schema[c].dataType)]
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *orderable)
    by = F.max_by if largest else F.min_by
    best = by(F.struct(*[F.col(c) for c in payload]), rank).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload]))


def _has_map(dt: T.DataType) -> bool:
    if isinstance(dt, T.MapType):
        return True
    if isinstance(dt, T.StructType):
        return any(_has_map(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _has_map(dt.elementType)
    return False


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add derived columns that are computed exactly once per row.

    The columns come out of a one-element ``inline`` generator.  Catalyst never
    pushes a later filter below a generator's output, so a filter on these
    columns cannot re-inline (and re-evaluate) the expressions that produced
    them, e.g. a JSON parse or timestamp parse repeated in every predicate.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def running_last(df: DataFrame, key: str, order: str, values: dict[str, Column],
                 include_current: bool = True, block_size: int = 1024) -> DataFrame:
    """Add, per row, the last non-null value of each expression among rows of the same ``key``
    ordered by ``order`` up to the row (or strictly before it).

    A plain running window sorts a whole key in one task, so a key holding a
    large share of the rows becomes one huge task.  Here rows are cut into
    blocks of ``block_size`` consecutive ``order`` values: the window runs
    within (key, block), the value carried in from earlier blocks comes from a
    per-block aggregate (``max_by``, combined map-side) and a running window
    over blocks, which is ``block_size`` times smaller than the rows.
    ``order`` must be a whole number column.
    """
    block = F.floor(F.col(order) / F.lit(block_size))
    names = list(values)
    staged = df.select("*", block.alias("_blk"),
                       *[F.when(expr.isNotNull(), F.struct(F.col(order).alias("o"), expr.alias("v"))).alias(f"_r_{n}")
                         for n, expr in values.items()])
    per_block = staged.groupBy(key, "_blk").agg(
        *[F.max_by(F.col(f"_r_{n}"), F.col(f"_r_{n}.o")).alias(f"_b_{n}") for n in names])
    before_blocks = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(key, "_blk", *[F.last(f"_b_{n}", ignorenulls=True).over(before_blocks).alias(f"_c_{n}")
                                            for n in names])
    end = 0 if include_current else -1
    within = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    joined = staged.join(carry, [key, "_blk"], "left")
    out = joined.select("*", *[F.coalesce(F.last(f"_r_{n}", ignorenulls=True).over(within), F.col(f"_c_{n}"))
                               .alias(f"_x_{n}") for n in names])
    return out.select(*df.columns, *[F.col(f"_x_{n}.v").alias(n) for n in names])


def totals_before(df: DataFrame, key: str, block: Column, order: Sequence[Column], sums: dict[str, Column] | None = None,
                  maxima: dict[str, Column] | None = None) -> DataFrame:
    """Add, per row, sums and maxima over the earlier rows of the same ``key`` in ``order``; the first row has 0 and null.

    ``block`` cuts a key's rows into consecutive stretches and must never fall along
    ``order``.  Rows are sorted only within their block; what earlier blocks hold
    comes from an aggregate with a row per block, so a key with a large share of
    all rows is spread over many tasks.
    """
    sums, maxima = sums or {}, maxima or {}
    staged = df.select("*", block.alias("_blk"), *[c.alias(f"_t_{n}") for n, c in {**sums, **maxima}.items()])
    per_block = staged.groupBy(key, "_blk").agg(*[F.sum(f"_t_{n}").alias(f"_b_{n}") for n in sums], *[F.max(f"_t_{n}").alias(f"_b_{n}") for n in maxima])
    blocks = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(key, "_blk", *[F.sum(f"_b_{n}").over(blocks).alias(f"_c_{n}") for n in sums],
                             *[F.max(f"_b_{n}").over(blocks).alias(f"_c_{n}") for n in maxima])
    within = Window.partitionBy(key, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return staged.join(carry, [key, "_blk"]).select(
        *df.columns, *[(F.coalesce(F.sum(f"_t_{n}").over(within), F.lit(0)) + F.coalesce(f"_c_{n}", F.lit(0))).alias(n) for n in sums],
        *[F.greatest(F.max(f"_t_{n}").over(within), F.col(f"_c_{n}")).alias(n) for n in maxima])


def filtered_top_k(df: DataFrame, columns: Sequence[str], predicate: Column, order_by: Sequence[Column],
                   k: int = 50) -> DataFrame:
    """``columns`` of the first ``k`` rows matching ``predicate`` in ``order_by`` order, ranked from 1.

    ``order_by`` should end in a unique key so ties are deterministic.  Spark
    plans filter + order + limit as a top-k (each task keeps k rows), never a
    full sort.
    """
    top = df.where(predicate).orderBy(*order_by).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order_by)).cast("int").alias("rank"), *columns)


def distinct_estimate(col: Column | str, lg_config_k: int = 14) -> Column:
    """Estimated distinct count as a double, from a DataSketches HLL sketch.

    Small groups are counted exactly in practice (the sketch keeps a list of
    hash coupons until it fills), large ones within about 1.04 / sqrt(2**k)
    relative standard error (0.8% at k=14) in constant memory per group.
    ``hll_sketch_agg`` results are mergeable, so per-day sketches can be kept
    and unioned into longer periods.
    """
    c = F.col(col) if isinstance(col, str) else col
    # Sketches skip empty strings, so values enter by their hash; nulls stay out.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), lg_config_k)).cast("double")
