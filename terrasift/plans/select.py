"""Row selection shapes that stay skew-safe on hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1) -> DataFrame:
    """Rows ranked 1..n per key by `order`.

    `row_number() <= n` lets Spark insert a partial window-group limit before the
    shuffle, so a key holding a third of all rows sends only n rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n).drop("_rank")


def latest_hits(portal_hits: DataFrame) -> DataFrame:
    """The current view of each dataset: its hit with the latest fetched_at (ties: larger hit_id)."""
    return first_per_key(portal_hits, ["dataset_id"], [F.col("fetched_at").desc(), F.col("hit_id").desc()])


def latest_state(harvest_state: DataFrame) -> DataFrame:
    """One state row per (source, key): the latest saved_at."""
    return first_per_key(harvest_state, ["source", "key"], [F.col("saved_at").desc_nulls_last()])


def distinct_rows(cells: DataFrame, keys: Sequence[str] = ("file_id", "row_no")) -> DataFrame:
    """Rows equal in (file_id, row_no) are copies: keep one of each.

    When every column is atomic, a plain `distinct()` groups on all of them, which
    Spark runs as a hash aggregation with a partial step before the shuffle; rows
    carrying maps or arrays (which cannot be grouping keys) fall back to
    `dropDuplicates` on the keys.
    """
    from pyspark.sql.types import ArrayType, MapType, StructType

    nested = any(isinstance(f.dataType, (ArrayType, MapType, StructType)) for f in cells.schema.fields)
    return cells.dropDuplicates(list(keys)) if nested else cells.distinct()


# Rows that one task ranks, and the most ranges that rows are dealt into.
RANKED_ROWS = 100_000
MAX_RANGES = 1_000
# Sampled keys between two range boundaries.
_PER_RANGE = 20
_LEAP = 32


def global_rank(df: DataFrame, order: Sequence[Column], unique: str, name: str = "rank") -> DataFrame:
    """Add a 1-based rank over the whole frame in `order` (ascending, nulls first), without a single-partition window.

    Boundaries from a sample by hash of the column `unique` part the rows into ranges; a row's
    rank is its place in its range plus the rows of earlier ranges. A range depends on values
    only, so it is the same however often and in whatever partitions the frame is computed.
    End `order` with a unique column: then one frequent value still spreads over ranges.
    """
    total = df.count()
    ranges = min(MAX_RANGES, total // RANKED_ROWS + 1)
    keyed = df.withColumn("_key", F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)]))
    every = max(1, total // (_PER_RANGE * ranges))
    sample = keyed.filter(F.pmod(F.xxhash64(unique), F.lit(every)) == 0).agg(F.sort_array(F.collect_list("_key")).alias("_all"))
    bounds = sample.select(F.filter("_all", lambda _, i: i % _PER_RANGE == 0).alias("_bounds")).select(
        "_bounds", F.filter("_bounds", lambda _, i: i % _LEAP == _LEAP - 1).alias("_leaps"))
    # One row of some MAX_RANGES keys at most. Every _LEAP-th boundary is compared first, then those up to the next one.
    passed = F.size(F.filter("_leaps", lambda b: b <= F.col("_key"))) * _LEAP
    near = F.slice("_bounds", F.col("_range") + 1, F.lit(_LEAP))
    dealt = keyed.crossJoin(F.broadcast(bounds)).withColumn("_range", passed).withColumn(
        "_range", F.col("_range") + F.size(F.filter(near, lambda b: b <= F.col("_key")))).drop("_bounds", "_leaps")
    before = Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(F.col("_range").alias("_of")).agg(F.count("*").alias("_n")).select(
        "_of", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy("_key"))
    ranked = dealt.withColumn("_place", place).join(F.broadcast(offsets), F.col("_range") == F.col("_of"))
    return ranked.select(*df.columns, (F.col("_offset") + F.col("_place")).cast("bigint").alias(name))
