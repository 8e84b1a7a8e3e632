"""Date and time expressions that never depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def hour_boundaries(end: Column, start: Column) -> Column:
    """Signed number of hour boundaries crossed from ``start`` to ``end``.

    10:59 to 11:01 crosses one boundary although only two minutes pass. Both
    sides are wall-clock values, so no zone or daylight-saving rule applies.
    NULL when either side is NULL.
    """
    days = F.datediff(F.to_date(end), F.to_date(start))
    return (F.lit(24) * days + F.hour(end) - F.hour(start)).cast("long")


def micros_of_day(time: Column) -> Column:
    """Microseconds since midnight of a wall-clock value."""
    minutes = (F.hour(time) * 60 + F.minute(time)).cast("long")
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")


def utc_wallclock(instant: Column) -> Column:
    """The UTC wall-clock time of an instant, computed from epoch microseconds."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ))


def utc_date(instant: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.to_date(utc_wallclock(instant))


def iso_utc_text(instant: Column) -> Column:
    """Render an instant as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``."""
    return F.concat(F.date_format(utc_wallclock(instant), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def iso_utc_literal(instant: datetime) -> str:
    """The same rendering for a Python instant, done once on the driver."""
    if instant.tzinfo is None:
        raise ValueError("instants must carry a time zone")
    return instant.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")


def day_text(day: date) -> str:
    return day.isoformat()


def partition_day_text(created_text: Column) -> Column:
    """First ten characters of the creation text, unchecked; NULL when missing or empty."""
    return F.substring(F.nullif(created_text, F.lit("")), 1, 10)
