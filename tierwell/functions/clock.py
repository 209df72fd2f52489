"""Wall-clock arithmetic and labels for ``timestamp_ntz`` columns.

``date_trunc`` and ``timestampdiff`` convert through the session time zone and shift timestamps
that fall in a daylight-saving gap. These helpers avoid that conversion, so their results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    lit,
    month,
    timestamp_add,
    unix_micros,
    weekday,
    when,
    year,
)

# Report labels for the four six-hour dayparts, starting at midnight.
DAYPARTS = ("Madrugada", "Manhã", "Tarde", "Noite")


def am_pm(hour: Column) -> Column:
    """Return ``AM`` for hours before 12 and ``PM`` otherwise; null for a null hour."""
    return when(hour < 12, "AM").when(hour >= 12, "PM")


def daypart(hour: Column) -> Column:
    """Return the daypart label for an hour from 0 to 23; null for a null hour."""
    return get(lit(list(DAYPARTS)), (hour / 6).cast("int"))


def iso_weekday(timestamp: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(timestamp) + 1


def day_start(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    return timestamp_add("HOUR", F.hour(timestamp), day_start(timestamp))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` truncated to whole seconds."""
    return (end - start).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole wall-clock seconds since 1970-01-01 00:00:00."""
    return whole_seconds_between(_epoch(), timestamp)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch())


def month_index(timestamp: Column) -> Column:
    """Return the ``Period.index`` of the timestamp's calendar month."""
    return year(timestamp) * 12 + month(timestamp) - 1


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
