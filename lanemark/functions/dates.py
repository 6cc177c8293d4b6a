"""Column expressions for dates and timezone-naive timestamps.

Source timestamps have no time zone and are never converted to one, so results do not depend on the session time zone
or on daylight saving time.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_AND_TIME = r"^(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight at the start of that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_timestamp(date_text: Column | str, time_text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` and ``HH:mm:ss`` strings into a timestamp, or null if either is missing or invalid."""
    text = F.concat(date_text, F.lit(" "), time_text)
    return F.when(text.rlike(_DATE_AND_TIME), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(20,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the number of whole seconds since 1970-01-01 00:00:00."""
    return (timestamp - timestamp_literal(date(1970, 1, 1))).cast("bigint")


def month_of(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def month_to_index(month: Column | str) -> Column:
    """Convert ``yyyy-MM`` to an index in which consecutive months differ by one, even across year boundaries."""
    year = F.substring_index(month, "-", 1).cast("int")
    return year * 12 + F.substring_index(month, "-", -1).cast("int") - 1


def index_to_month(month_index: Column) -> Column:
    """Convert a month index back to ``yyyy-MM``. Inverse of :func:`month_to_index`."""
    return month_of(
        F.make_date(
            F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
        )
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def iso_year(day: Column | str) -> Column:
    """Return the ISO week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), day)
