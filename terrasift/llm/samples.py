"""Samples of bounded size that are the same on every run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasift.llm.stored import stored

_STEPS = 1 << 52


def sample_by_hash(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """About `rows` rows, or all if there are no more: those whose keys have the smallest hashes.

    One count and one filter, without a sort; rows with equal keys stay or go together.
    """
    total = df.count()
    return df if total <= rows else df.filter(F.pmod(F.xxhash64(*keys), F.lit(_STEPS)) < int(rows / total * _STEPS))


def sample_each_by_hash(df: DataFrame, group: str, keys: Sequence[str], rows: int) -> tuple[DataFrame, DataFrame]:
    """(group, n) over all rows, and about `rows` rows of each group, or all if it has no more.

    Like `sample_by_hash` within each group; the row with a group's smallest hash always stays.
    """
    placed = df.withColumn("_place", F.pmod(F.xxhash64(*keys), F.lit(_STEPS)))
    sizes = stored(placed.groupBy(group).agg(F.count("*").alias("n"), F.min("_place").alias("_least")), "group-sizes")
    limits = sizes.select(F.col(group).alias("_group"), F.greatest("_least", (F.least(F.lit(1.0), F.lit(rows) / F.col("n")) * _STEPS).cast("long")).alias("_limit"))
    # One row per group.
    near = placed.join(F.broadcast(limits), placed[group] == limits["_group"]).filter("_place <= _limit")
    return sizes.select(group, "n"), near.select(*df.columns)
