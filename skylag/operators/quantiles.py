"""Exact quantiles of whole numbers per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``(*keys, value, n)``: how often each value occurs; missing values don't count."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(counts: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int]) -> DataFrame:
    """Per group the value at position ceil(percent / 100 * n) in ascending order, and ``n``.

    ``counts`` holds each value with its number of occurrences ``n``, so a group
    is sorted by its distinct values only, and the sort can spill.
    """
    group = Window.partitionBy(*keys)
    up_to = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumns({"_up_to": F.sum("n").over(up_to), "_all": F.sum("n").over(group)})
    found = [F.min(F.when(F.col("_up_to") * 100 >= F.col("_all") * percent, F.col(value))).alias(name)
             for name, percent in percents.items()]
    return placed.groupBy(*keys).agg(*found, F.max("_all").alias("n"))
