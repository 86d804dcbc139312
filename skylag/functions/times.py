"""Time parsing, formatting and latency arithmetic.

All times are UTC.  Text times from producers carry no zone; they are read as
UTC, which requires the session time zone to be UTC (see ``skylag.session``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a zone-less time text: date, 'T' or space, clock, optional 1-6
# fraction digits.  Spark's own cast also accepts single-digit months, zones and
# bare clocks; the guard keeps those out.
ZONELESS_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"


def parse_zoneless_utc(text: Column) -> Column:
    """Timestamp from zone-less ISO text read as UTC; NULL if absent or malformed."""
    return F.when(text.rlike(ZONELESS_TIME_PATTERN), text.try_cast("timestamp"))


def malformed_time(text: Column) -> Column:
    """True when a present time text does not parse."""
    return text.isNotNull() & parse_zoneless_utc(text).isNull()


def latency_seconds(reception: Column, start: Column) -> Column:
    """Seconds from start to reception, counting millisecond boundaries crossed.

    Both times are floored to whole milliseconds before subtracting, so 900 us to
    1,100 us is 0.001 s.  NULL if either time is NULL; negative values stay.
    """
    return (F.unix_millis(reception) - F.unix_millis(start)).cast("double") / F.lit(1000.0)


def iso_micros_text(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.ffffff', always six fraction digits."""
    return F.date_format(ts, ISO_MICROS)


def iso_offset_text(ts: Column) -> Column:
    """ISO text with '+00:00'; the fraction is written only when it is not zero."""
    whole = F.date_format(ts, ISO_SECONDS)
    fraction = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNotNull(), F.concat(
        whole, F.when(fraction != "000000", F.concat(F.lit("."), fraction)).otherwise(F.lit("")), F.lit("+00:00")))


def to_utc_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    """A parameter time as an aware UTC datetime; naive values are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def to_utc_date(value: str | dt.datetime | dt.date) -> dt.date:
    return to_utc_datetime(value).date()


def ts_literal(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp literal for a parameter time (see ``to_utc_datetime``)."""
    return F.lit(to_utc_datetime(value)).cast("timestamp")
