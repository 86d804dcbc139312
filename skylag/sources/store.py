"""The day-partitioned observation store.

Rows are appended to the UTC day of their ``start_time`` however late they
arrive; there is no key, no upsert and no sort order across files.  Readers
prune by day through the ``start_date`` partition column.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.times import to_utc_datetime
from skylag.sources import fs
from skylag.schema import OBSERVATION_COLUMNS, STORE
from skylag.session import apply_job_settings, work_root


def with_start_date(df: DataFrame) -> DataFrame:
    return df.withColumn("start_date", F.to_date(F.col("start_time")))


def partitioned_append(df: DataFrame, path: str, partition_col: str = "start_date") -> None:
    """Append rows to ``path`` partitioned by day.

    ``rebalance`` on the day lets adaptive execution split a heavy day into
    several similar-sized files instead of one task per day, and sorting each
    file by ``start_time`` keeps row-group statistics selective for time ranges.
    """
    (df.hint("rebalance", partition_col)
       .sortWithinPartitions(partition_col, "start_time")
       .write.mode("append").partitionBy(partition_col).parquet(path))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The store as a DataFrame with its declared schema (empty if nothing was written)."""
    return spark.read.schema(STORE).parquet(path)


def range_scan(spark: SparkSession, path: str, start, end=None) -> DataFrame:
    """Every stored row of the UTC days from ``start``'s date to ``end``'s date.

    Only those day folders are read; absent days are skipped and a range with
    no data gives an empty result.  A range ending before it starts is refused.
    """
    start_dt = to_utc_datetime(start)
    end_dt = to_utc_datetime(end) if end is not None else start_dt
    if end_dt < start_dt:
        raise ValueError(f"range ends ({end}) before it starts ({start})")
    return read_store(spark, path).where(
        F.col("start_date").between(F.lit(start_dt.date()), F.lit(end_dt.date())))


def store_import(observations: DataFrame, path: str) -> DataFrame:
    """Write observation rows into the store at ``path``; returns rows per ``start_date``.

    Every input row is kept, exact repeats included.  The per-day counts are
    read back from what was written, so they report the store, not the input.
    """
    partitioned_append(with_start_date(observations.select(*OBSERVATION_COLUMNS)), path)
    spark = observations.sparkSession
    return read_store(spark, path).groupBy("start_date").count().withColumnRenamed("count", "rows")


def materialized_store(spark: SparkSession, observations: DataFrame, source_path: str) -> str:
    """Path of a store built once from ``observations`` (read from ``source_path``).

    The stores of a source lie under the shared work folder, keyed by the source
    files' identity, so repeated queries read the partitioned store instead of
    rebuilding it.  Every build writes a folder of its own, which counts once
    its write has been committed.  Concurrent first users may build twice; all
    then read one complete store, the first by name.
    """
    apply_job_settings(spark)
    builds = f"{work_root(spark)}/stores/{fs.fingerprint(spark, source_path)}"
    if not fs.finished_writes(spark, builds):
        store_import(observations, f"{builds}/{uuid.uuid4().hex}")
    return fs.finished_writes(spark, builds)[0]
