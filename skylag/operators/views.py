"""Preparing query results for the day view: cleaning, display labels,
per-source series, the table head and debug profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skylag.operators.filters import day_filter, with_latency
from skylag.schema import DIMENSIONS, NOT_AVAILABLE

UNKNOWN = "Unknown"
UNDEFINED = "undefined"

# Stored order of rows, used wherever the viewer depends on fetch order.
STORED_ORDER = ["start_time", "reception_time", "topic", "satellite_id", "instrument", "coverage", "band",
                "section", "ingest_source", "end_time", "create_time"]


def asc_nulls_first(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def record_clean(df: DataFrame) -> DataFrame:
    """Rows with a numeric latency; NULL dimensions (not ``topic``) become 'Not Available'.

    Adds ``latency`` when the frame does not carry it yet.
    """
    if "latency" not in df.columns:
        df = with_latency(df)
    df = df.where(F.col("latency").isNotNull() & ~F.isnan("latency"))
    return df.withColumns({d: F.coalesce(F.col(d), F.lit(NOT_AVAILABLE)) for d in DIMENSIONS if d in df.columns})


def display_labels(df: DataFrame) -> DataFrame:
    """Viewer labels: empty satellite, empty or missing instrument and coverage, and
    missing source are shown as 'Unknown'."""
    def unknown_if(col: str, *values: str) -> Column:
        c = F.col(col)
        return F.when(c.isin(list(values)), F.lit(UNKNOWN)).otherwise(c)
    return df.withColumns({
        "satellite_id": unknown_if("satellite_id", ""),
        "instrument": unknown_if("instrument", "", NOT_AVAILABLE),
        "coverage": unknown_if("coverage", "", NOT_AVAILABLE),
        "ingest_source": unknown_if("ingest_source", NOT_AVAILABLE),
    })


DISPLAY_COLUMNS = ["satellite_id", "instrument", "coverage", "ingest_source", "start_time", "latency"]


def display_normalize(cleaned: DataFrame, day) -> DataFrame:
    """One UTC day of cleaned rows with a valid latency, six columns, display labels."""
    df = day_filter(cleaned, day).where(F.col("latency").isNotNull() & ~F.isnan("latency"))
    return display_labels(df.select(*DISPLAY_COLUMNS))


def _points(df: DataFrame) -> Column:
    return F.array_sort(F.collect_list(F.struct(F.col("start_time"), F.col("latency"))))


def source_series(displayed: DataFrame) -> DataFrame:
    """One (start_time, latency) series per ingest source label, sorted by time then
    latency, with the group's first and last start time."""
    return displayed.groupBy("ingest_source").agg(
        _points(displayed).alias("points"),
        F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start"))


def chart_series(thinned: DataFrame) -> DataFrame:
    """Per-source chart series of already thinned display rows, with the point count."""
    return thinned.groupBy("ingest_source").agg(_points(thinned).alias("points")).withColumn(
        "n_points", F.size("points").cast("int"))


TABLE_ORDER = ["start_time", "latency", "satellite_id", "instrument", "coverage", "ingest_source"]


def latency_text(latency: Column) -> Column:
    """Two decimals, rounded half up from whole milliseconds, no thousands separator.

    Works on integer milliseconds so 1.005 s gives '1.01' exactly; a negative
    latency keeps its minus sign.
    """
    millis = F.round(latency * 1000).cast("long")
    cents = F.floor((F.abs(millis) + 5) / 10).cast("long")
    sign = F.when(millis < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(latency.isNotNull(), F.concat(
        sign, (cents / 100).cast("long").cast("string"), F.lit("."), F.lpad((cents % 100).cast("string"), 2, "0")))


def table_head(displayed: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` displayed rows in table order, formatted, with the displayed total.

    ``orderBy(...).limit(n)`` plans as a top-n per task merged once, so only
    ``n`` rows per task move; the total is a scalar subquery over the input.
    """
    total = displayed.select(F.count(F.lit(1)).cast("long")).scalar()
    head = displayed.orderBy(*asc_nulls_first(TABLE_ORDER)).limit(n)
    position = F.row_number().over(Window.orderBy(*asc_nulls_first(TABLE_ORDER))).cast("int")
    return head.select(
        position.alias("position"),
        F.date_format("start_time", "yyyy-MM-dd HH:mm:ss.SSS").alias("time_text"),
        "satellite_id", "instrument", "coverage", "ingest_source",
        latency_text(F.col("latency")).alias("latency_text"),
        total.alias("total"))


def result_summary(cleaned: DataFrame) -> DataFrame:
    """Row count and the sorted distinct instruments and coverages of a cleaned result."""
    return cleaned.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.array_sort(F.collect_set("instrument")).alias("instruments"),
        F.array_sort(F.collect_set("coverage")).alias("coverages"))


def dimension_profile(df: DataFrame, order: Sequence[str] = STORED_ORDER[:9], sample: int = 1000) -> DataFrame:
    """Distinct satellites, instruments and coverages among the first ``sample`` rows
    (NULL or empty shown as 'undefined'), the first row's topic and start time,
    and the full row count."""
    total = df.select(F.count(F.lit(1)).cast("long")).scalar()
    head = df.orderBy(*asc_nulls_first(order)).limit(sample)

    def shown(col: str) -> Column:
        c = F.col(col)
        return F.when(c.isNull() | (c == ""), F.lit(UNDEFINED)).otherwise(c)

    # Each order column once, NULL ranking first, so the least key is the first row.
    rank_key = F.struct(*[F.struct(F.col(c).isNotNull(), F.col(c)) for c in order])
    prof = head.agg(
        F.array_sort(F.collect_set(shown("satellite_id"))).alias("satellites"),
        F.array_sort(F.collect_set(shown("instrument"))).alias("instruments"),
        F.array_sort(F.collect_set(shown("coverage"))).alias("coverages"),
        F.min_by(F.struct("topic", "start_time"), rank_key).alias("_first"))
    return prof.select(
        "satellites", F.size("satellites").cast("int").alias("n_satellites"),
        "instruments", F.size("instruments").cast("int").alias("n_instruments"),
        "coverages", F.size("coverages").cast("int").alias("n_coverages"),
        F.col("_first.topic").alias("first_topic"), F.col("_first.start_time").alias("first_start_time"),
        total.alias("row_count"))
