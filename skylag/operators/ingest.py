"""Typing observation rows from decoded notices or from '!'-separated log lines.

Both paths produce the stored observation columns plus ``start_date`` and a
``reject_reason``: 'start_time' when the start time is missing or malformed,
'time' when another present time is malformed, NULL for a row to store.
Nothing is trimmed, unquoted or case-changed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions import payload as P
from skylag.functions.once import with_columns_once
from skylag.functions.times import parse_zoneless_utc
from skylag.schema import DIMENSIONS, OBSERVATION_COLUMNS

# Order of the fields in a log line.
LINE_FIELDS = ["topic", "band", "coverage", "ingest_source", "instrument", "satellite_id", "section",
               "reception_time", "start_time", "end_time", "create_time"]
LINE_SEPARATOR = "!"
# Text that stands for a missing field in a log line (besides the empty field).
UNKNOWN_FIELD = "?UNKNOWN?"

# Payload field holding each stored dimension.
PAYLOAD_DIMENSIONS = {"band": "band", "coverage": "coverage", "ingest_source": "ingest_source",
                      "instrument": "instrument", "satellite_id": "satellite_ID", "section": "section"}


def typed_observations(df: DataFrame, topic: Column, dims: Mapping[str, Column], time_texts: Mapping[str, Column],
                       reception_default: Column | None = None) -> DataFrame:
    """Add typed observation columns, ``start_date`` and ``reject_reason``.

    ``time_texts`` maps the four time columns to their text.  When
    ``reception_default`` is given it is used where the reception text is
    absent (a present but malformed text still rejects the row).
    """
    texts = with_columns_once(df, {"topic": topic, **dims, **{f"_{name}": text for name, text in time_texts.items()}})
    times = {name: parse_zoneless_utc(F.col(f"_{name}")) for name in time_texts}
    if reception_default is not None:
        times["reception_time"] = F.when(F.col("_reception_time").isNull(), reception_default).otherwise(times["reception_time"])
    other_bad = F.lit(False)
    for name in ("reception_time", "end_time", "create_time"):
        other_bad = other_bad | (F.col(f"_{name}").isNotNull() & F.col(name).isNull())
    reason = F.when(F.col("start_time").isNull(), F.lit("start_time")).when(other_bad, F.lit("time"))
    return with_columns_once(texts, times).withColumns({"start_date": F.to_date("start_time"), "reject_reason": reason}).drop(
        *[f"_{name}" for name in time_texts])


# All payload fields that an observation is made of.
PAYLOAD_FIELDS = [*PAYLOAD_DIMENSIONS.values(), "__reception_time__", "start_time", "end_time", "create_time"]


def notice_observations(messages: DataFrame) -> DataFrame:
    """Observation columns of messages with ``body``, ``topic`` and ``arrival_time``.

    Dimensions are the payload's values as text (numbers as the body spells them, null or
    absent as NULL); ``reception_time`` is the payload's relayed
    ``__reception_time__`` when present, else the arrival time.  Column ``texts``
    is used if it holds the ``PAYLOAD_FIELDS`` already.
    """
    body, texts, bare = F.col("body"), F.col("texts"), F.col("_bare")
    known = messages if "texts" in messages.columns else with_columns_once(messages, {"texts": P.object_texts(body, PAYLOAD_FIELDS)})
    read = with_columns_once(known, {"_bare": P.bare_texts(body, texts, list(PAYLOAD_DIMENSIONS.values()))})
    dims = {col: P.text_as_written(body, texts, bare, name) for col, name in PAYLOAD_DIMENSIONS.items()}
    times = {"reception_time": texts["__reception_time__"], **{name: texts[name] for name in ("start_time", "end_time", "create_time")}}
    return typed_observations(read, F.col("topic"), dims, times, reception_default=F.col("arrival_time")).drop("texts", "_bare")


def line_fields(parts: Column) -> dict[str, Column]:
    """Positional text fields from the split line; short lines give NULL, surplus
    fields are ignored, empty and '?UNKNOWN?' fields are NULL."""
    fields = {}
    for i, name in enumerate(LINE_FIELDS):
        raw = F.get(parts, i)
        fields[name] = F.when(raw.isin("", UNKNOWN_FIELD), F.lit(None).cast("string")).otherwise(raw)
    return fields


def line_observations(lines: DataFrame, column: str = "value", sep: str = LINE_SEPARATOR) -> DataFrame:
    """Observation columns of '!'-separated log lines.

    The line is split once into a projected array column, so the split is
    not repeated (or inlined) for each of the eleven fields.
    """
    pattern = sep if sep.isalnum() else "\\" + sep
    split = lines.withColumn("_parts", F.split(F.col(column), pattern, -1))
    f = line_fields(F.col("_parts"))
    return typed_observations(split, f["topic"], {d: f[d] for d in DIMENSIONS},
                              {t: f[t] for t in ("reception_time", "start_time", "end_time", "create_time")})


def split_rejects(typed: DataFrame, key: str, raw: str) -> tuple[DataFrame, DataFrame]:
    """Rows to store ``(key, observation columns, start_date)`` and rejects ``(key, reason, raw)``."""
    stored = typed.where(F.col("reject_reason").isNull()).select(key, *OBSERVATION_COLUMNS, "start_date")
    rejects = typed.where(F.col("reject_reason").isNotNull()).select(
        key, F.col("reject_reason").alias("reason"), F.col(raw))
    return stored, rejects
