"""The filtered latency query over the observation store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skylag.operators.filters import dimension_filter, time_filter, time_like_filter, topic_regex_filter, with_latency
from skylag.schema import QUERY_COLUMNS


def latency_query(
    store: DataFrame,
    start,
    end=None,
    *,
    satellite_ids: Sequence[str] | str | None = None,
    coverages: Sequence[str] | str | None = None,
    bands: Sequence[str] | str | None = None,
    sections: Sequence[str] | str | None = None,
    ingest_sources: Sequence[str] | str | None = None,
    instruments: Sequence[str] | str | None = None,
    topic_regex: str | None = None,
    date_like: str | None = None,
    columns: Sequence[str] | None = QUERY_COLUMNS,
) -> DataFrame:
    """Observations with ``start <= start_time <= end`` that pass every given filter, with latency.

    One scan -> filter -> project stage: the day range prunes partitions, the
    time range and IN-lists are pushed into the Parquet reader, and the regex
    and latency run in the same generated code.  ``columns=None`` returns every
    stored column plus ``latency``.  A dimension takes a list or a comma list as
    text, and ``date_like`` is a LIKE pattern over the ISO start time.  Repeated rows stay; there is no order.
    """
    df = time_filter(store, start, end)
    df = dimension_filter(
        df, satellite_ids=satellite_ids, coverages=coverages, bands=bands, sections=sections,
        ingest_sources=ingest_sources, instruments=instruments)
    if topic_regex is not None:
        df = topic_regex_filter(df, topic_regex)
    if date_like is not None:
        df = time_like_filter(df, date_like)
    df = with_latency(df)
    if columns is None:
        return df.drop("start_date") if "start_date" in df.columns else df
    return df.select(*columns)
