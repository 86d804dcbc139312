"""Scalar expressions: time parsing, latency, subscriptions, line filtering."""

import datetime as dt
import itertools
import re

from pyspark.sql import functions as F

from skylag.functions.times import iso_offset_text, latency_seconds, parse_zoneless_utc
from skylag.operators.filters import null_line_filter, time_like_filter, trailing_ranges

UTC = dt.timezone.utc


def test_zoneless_times_parse_as_utc_and_reject_other_shapes(spark):
    texts = ["2024-06-27 15:38:25.4", "2024-06-27T15:38:25", "2024-06-27T15:38:25.123456", None, "junk",
             "2024-6-7", "2024-06-27T15:38:25Z", "2024-06-27 15:38:25.1234567", "2024-02-30 00:00:00", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING").select(
        parse_zoneless_utc(F.col("t")).alias("p")).collect()
    got = [r.p for r in rows]
    assert got[0] == dt.datetime(2024, 6, 27, 15, 38, 25, 400000)
    assert got[1] == dt.datetime(2024, 6, 27, 15, 38, 25)
    assert got[2] == dt.datetime(2024, 6, 27, 15, 38, 25, 123456)
    assert got[3:] == [None] * 7


def test_latency_counts_millisecond_boundaries(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)

    def us(n):
        return base + dt.timedelta(microseconds=n)
    df = spark.createDataFrame([(us(900), us(1100)), (us(1100), us(900)), (us(0), us(999)), (None, us(5))],
                               "start_time TIMESTAMP, reception_time TIMESTAMP")
    got = [r.l for r in df.select(latency_seconds(F.col("reception_time"), F.col("start_time")).alias("l")).collect()]
    assert got == [0.001, -0.001, 0.0, None]


def test_null_line_filter_ignores_ascii_case_only(spark):
    lines = spark.createDataFrame([(1, "x!NULL!y"), (2, "annulled"), (3, "None"), (4, "nUlL")], "line_id BIGINT, value STRING")
    assert [r.line_id for r in null_line_filter(lines).collect()] == [3]


def test_time_like_needs_the_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 8, 31, 10, 15, 0, tzinfo=UTC),)], "start_time TIMESTAMP")
    assert time_like_filter(df, "%:15:00").count() == 0
    assert time_like_filter(df, "%:15:00.%").count() == 1


def test_iso_offset_text_omits_zero_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 1, 2, 3, tzinfo=UTC),),
                                (dt.datetime(2024, 1, 1, 1, 2, 3, 500, tzinfo=UTC),)], "t TIMESTAMP")
    got = [r.s for r in df.select(iso_offset_text(F.col("t")).alias("s")).collect()]
    assert got == ["2024-01-01T01:02:03+00:00", "2024-01-01T01:02:03.000500+00:00"]


def test_trailing_ranges_hold_both_ends(spark):
    end = dt.datetime(2026, 3, 20, 0, 30, tzinfo=dt.timezone.utc)
    ages = [dt.timedelta(microseconds=-1), dt.timedelta(0), dt.timedelta(hours=1), dt.timedelta(hours=1, microseconds=1),
            dt.timedelta(hours=3), dt.timedelta(hours=3, microseconds=1)]
    rows = spark.createDataFrame([(i, end - age) for i, age in enumerate(ages)] + [(9, None)], "id INT, start_time TIMESTAMP")
    assert sorted((r.hours, r.id) for r in trailing_ranges(rows, end, [1, 3]).collect()) == [(1, 1), (1, 2), (3, 1), (3, 2), (3, 3), (3, 4)]
