"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.session import ship_library, work_root

# Texts differ widely in length, so Arrow batches are kept short: a batch of
# long texts must still fit beside the JVM heap of a small executor.
ROWS_PER_ARROW_BATCH = 500


def prepare(df: DataFrame) -> SparkSession:
    """Ready the session of ``df`` for Python workers and checkpoints."""
    spark = df.sparkSession
    work_root(spark)
    ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_ARROW_BATCH)
    return spark


def type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def unused(df: DataFrame, name: str) -> str:
    """``name``, or that with underscores behind it if ``df`` has such a column."""
    while name in df.columns:
        name += "_"
    return name


def set_aside(df: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with all columns but ``used`` renamed, so that working columns clash with none, and what brings its columns back."""
    names = [c if c in used else f"column {i}" for i, c in enumerate(df.columns)]
    return df.toDF(*names), lambda worked: worked.select(*names).toDF(*df.columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, computing ``value`` once.

    An expression named inside a lambda is computed again for every element;
    bound as a lambda's own variable it is not.
    """
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """A-Z to lower case, every other character as it is."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))
