"""Global row positions in a total order, without a single-task window.

A window over the whole table (``row_number().over(Window.orderBy(...))``)
moves every row into one task.  Instead the rows are range-partitioned and
sorted in parallel, the sorted result is checkpointed (so partition ids and
in-partition order are fixed), and each row's position is its partition's
offset - a running sum over one count per partition - plus its index within
the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skylag.session import work_root

_INDEX_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def with_positions(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> tuple[DataFrame, Column]:
    """Add a 0-based ``name`` column giving each row's position in ``order``.

    Returns the frame and a scalar column holding the total row count.
    """
    work_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftrightunsigned(F.col("_mid"), _INDEX_BITS)
    index = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a tiny table, so the global running sum is cheap.
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_rows").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    total = counts.select(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long")).scalar()
    positioned = (tagged.withColumn("_part", part)
                  .join(F.broadcast(offsets.select("_part", "_offset")), "_part")
                  .withColumn(name, (F.col("_offset") + index).cast("long"))
                  .drop("_part", "_offset", "_mid"))
    return positioned, total


def stride_downsample(df: DataFrame, order: Sequence[Column | str], threshold: int = 5000,
                      target: int = 2000, name: str = "position", bucket: Column | None = None) -> DataFrame:
    """Keep every k-th row of ``order`` (k = ceil(n / target)) when n exceeds ``threshold``.

    Rows at positions 0, k, 2k, ... survive; with n <= threshold all rows stay.
    The ``name`` column keeps each survivor's position in the full order.

    ``bucket`` is a coarse value that never falls along ``order``, such as the
    minute of its first column.  Counting rows per bucket tells which buckets
    hold a wanted position, and only their rows are sorted.
    """
    df = df.withColumn("_bucket", F.lit(0) if bucket is None else bucket)
    everything, so_far = Window.partitionBy(), Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("_rows").over(everything)
    # One row per bucket, so these windows are small.
    buckets = df.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_bucket", "_rows", F.coalesce(F.sum("_rows").over(so_far), F.lit(0)).alias("_first"),
        F.when(total > threshold, F.ceil(total / F.lit(float(target)))).otherwise(F.lit(1)).cast("long").alias("_k"))
    # At most one bucket per survivor.
    wanted = (buckets.where(F.ceil(F.col("_first") / F.col("_k")) * F.col("_k") < F.col("_first") + F.col("_rows"))
              .withColumn("_shift", F.col("_first") - F.coalesce(F.sum("_rows").over(so_far), F.lit(0)))
              .select(F.col("_bucket").alias("_wanted"), "_shift", "_k"))
    rows = df.join(F.broadcast(wanted), F.col("_bucket").eqNullSafe(F.col("_wanted")))
    positioned, _ = with_positions(rows, order, name)
    return (positioned.withColumn(name, F.col(name) + F.col("_shift")).where(F.col(name) % F.col("_k") == 0)
            .drop("_bucket", "_wanted", "_shift", "_k"))
