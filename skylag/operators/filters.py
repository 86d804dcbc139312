"""Row filters and the latency column of the observation store.

All predicates are plain Catalyst expressions, so ranges and IN-lists reach
the Parquet scan as pushed filters, and a ``start_date`` predicate derived from
the time range prunes whole day partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.times import latency_seconds, to_utc_datetime, ts_literal

DIMENSION_PARAMETERS = {
    "satellite_ids": "satellite_id",
    "coverages": "coverage",
    "bands": "band",
    "sections": "section",
    "ingest_sources": "ingest_source",
    "instruments": "instrument",
}


def _day_predicate(df: DataFrame, start: dt.datetime, end: dt.datetime) -> Column | None:
    """Partition predicate on ``start_date`` covering every UTC day the range touches."""
    if "start_date" not in df.columns:
        return None
    return F.col("start_date").between(F.lit(start.date()), F.lit(end.date()))


def time_filter(df: DataFrame, start, end=None, closed: str = "both") -> DataFrame:
    """Rows with ``start <= start_time <= end`` (``closed="both"``) or ``start <= start_time < end``.

    ``end`` defaults to the current time.  When the frame carries the
    ``start_date`` partition column, the covered days are added as a partition
    filter, because Catalyst cannot derive it from ``start_time`` by itself.
    """
    start_dt = to_utc_datetime(start)
    end_dt = to_utc_datetime(end) if end is not None else dt.datetime.now(dt.timezone.utc)
    if closed == "both":
        cond = F.col("start_time").between(ts_literal(start_dt), ts_literal(end_dt))
    elif closed == "left":
        cond = (F.col("start_time") >= ts_literal(start_dt)) & (F.col("start_time") < ts_literal(end_dt))
    else:
        raise ValueError(f"closed must be 'both' or 'left', not {closed!r}")
    days = _day_predicate(df, start_dt, end_dt)
    if days is not None:
        cond = days & cond
    return df.where(cond)


def trailing_ranges(df: DataFrame, as_of, hours: Sequence[int]) -> DataFrame:
    """Rows of each of the last ``hours`` hours up to ``as_of``, as column ``hours``; both ends belong to a range.

    A row comes once for every range that holds it.
    """
    end = to_utc_datetime(as_of)
    inside = [F.when(F.col("start_time") >= ts_literal(end - dt.timedelta(hours=h)), F.lit(h)) for h in hours]
    return time_filter(df, end - dt.timedelta(hours=max(hours)), end).withColumn("hours", F.explode(F.array_compact(F.array(*inside))))


def day_filter(df: DataFrame, day) -> DataFrame:
    """Rows of one whole UTC day: ``day <= start_time < day + 1 day``."""
    start = to_utc_datetime(day).replace(hour=0, minute=0, second=0, microsecond=0)
    return time_filter(df, start, start + dt.timedelta(days=1), closed="left")


def as_list(values: Sequence[str] | str) -> list[str]:
    """A text with a comma is a list as a user types it, whose parts are trimmed; a
    text without one is a single value, taken as it is."""
    if isinstance(values, str):
        return [v.strip() for v in values.split(",")] if "," in values else [values]
    return list(values)


def membership(column: str, values: Sequence[str] | str | None) -> Column | None:
    """Exact IN-list; ``None`` means no filter, an empty list matches nothing, NULL never matches."""
    if values is None:
        return None
    values = as_list(values)
    return F.col(column).isin(values) if values else F.lit(False)


def dimension_filter(df: DataFrame, **lists: Sequence[str] | str | None) -> DataFrame:
    """AND of exact membership filters on up to six dimensions.

    Keyword names are ``satellite_ids``, ``coverages``, ``bands``, ``sections``,
    ``ingest_sources`` and ``instruments``.  Values compare exactly: case,
    spaces and Unicode matter.
    """
    unknown = set(lists) - set(DIMENSION_PARAMETERS)
    if unknown:
        raise TypeError(f"unknown dimension lists: {sorted(unknown)}")
    for name, values in lists.items():
        cond = membership(DIMENSION_PARAMETERS[name], values)
        if cond is not None:
            df = df.where(cond)
    return df


def time_like_filter(df: DataFrame, pattern: str) -> DataFrame:
    """SQL LIKE over the ISO text of ``start_time`` with six fraction digits.

    ``%`` and ``_`` are the only special characters; a backslash is itself.
    """
    text = F.date_format(F.col("start_time"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return df.where(text.like(pattern.replace("\\", "\\\\")))


_REGEX_META = set("\\^$.|?*+()[]{}")


def topic_regex_filter(df: DataFrame, regex: str) -> DataFrame:
    """Unanchored, case-sensitive regular-expression search in ``topic``; NULL topics drop.

    A pattern without metacharacters is a plain substring test, which the
    Parquet reader receives as a pushed ``StringContains`` filter.
    """
    if regex and not (set(regex) & _REGEX_META):
        return df.where(F.col("topic").contains(regex))
    return df.where(F.col("topic").rlike(regex))


def null_line_filter(lines: DataFrame, token: str = "null", column: str = "value") -> DataFrame:
    """Drop lines containing ``token`` anywhere, ignoring ASCII case."""
    quoted = "".join(ch if ch.isalnum() else "\\" + ch for ch in token)
    return lines.where(~F.coalesce(F.col(column).rlike("(?i)" + quoted), F.lit(False)))


def with_latency(df: DataFrame, name: str = "latency") -> DataFrame:
    """Add latency in seconds, floored to milliseconds on both ends (see ``latency_seconds``)."""
    return df.withColumn(name, latency_seconds(F.col("reception_time"), F.col("start_time")))
