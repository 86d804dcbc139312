"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) that is shipped to every task.
MAX_BROADCAST_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast when its size is proven bounded, else unchanged
    (the join then shuffles both sides like any other)."""
    return F.broadcast(small) if has_at_most(small, max_rows) else small


def lookup_join(df: DataFrame, small: DataFrame, on: Column | str | list, how: str = "left",
                max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    return df.join(bounded_broadcast(small, max_rows), on, how)
