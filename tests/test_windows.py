"""Global positions, trailing rates and silences against direct computations."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from skylag.operators.ordering import stride_downsample, with_positions

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("n,kept", [(5000, 5000), (5001, 1667), (10000, 2000)])
def test_stride_downsample_sizes(spark, n, kept):
    df = spark.range(n).select(F.col("id").alias("v"), (F.col("id") % 7).alias("g")).repartition(5)
    out = stride_downsample(df, ["g", "v"], 5000, 2000)
    assert out.count() == kept


def test_thinning_by_buckets_keeps_the_rows_of_the_full_order(spark):
    rng = random.Random(5)
    # Half of the rows share one value, some have none.
    values = [(rng.choice([None, *[7] * 12, *range(0, 100, 9)]), i) for i in range(6000)]
    df = spark.createDataFrame(values, "a INT, b INT").repartition(6)
    got = stride_downsample(df, ["a", "b"], 5000, 2000, bucket=F.floor(F.col("a") / 10))
    expected = sorted(values, key=lambda v: (v[0] is not None, v[0] or 0, v[1]))
    assert sorted((r.position, r.a, r.b) for r in got.collect()) == [(i, *expected[i]) for i in range(0, 6000, 3)]
    assert stride_downsample(df.limit(0), ["a", "b"]).count() == 0


def test_positions_follow_the_total_order(spark):
    rng = random.Random(3)
    values = [(rng.randint(0, 50), rng.random()) for _ in range(3000)]
    df = spark.createDataFrame(values, "a INT, b DOUBLE").repartition(7)
    positioned, total = with_positions(df, ["a", "b"])
    rows = positioned.collect()
    expected = sorted(values)
    assert positioned.select(total.alias("n")).first().n == len(values)
    assert sorted((r.position, r.a, r.b) for r in rows) == [(i, a, b) for i, (a, b) in enumerate(expected)]
