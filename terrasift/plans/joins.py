"""Joins whose small side is broadcast only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a per-file or per-dataset table that may be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def sized_join(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    bound: int | None = None,
) -> DataFrame:
    """Join `big` to `small`, broadcasting `small` only when it holds at most `max_rows` rows.

    `bound` is a known upper bound of the small side's rows (for a per-file table,
    the number of landed files, read from Parquet metadata); without it the small
    side is counted. Above the limit the join stays a shuffle join, which AQE may
    still turn into a broadcast or split for skew at run time.
    """
    n = small.count() if bound is None else bound
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)
