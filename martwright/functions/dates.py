"""Date arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    """Return the Unix epoch as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def day_of(ts_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(ts_col).cast("date")


def month_of(ts_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(ts_col), "month")


def month_key(ts_col: Column | str) -> Column:
    """Return the month as a yyyyMM integer, used as the monthly partition key."""
    return F.year(ts_col) * 100 + F.month(ts_col)


def months_crossed(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two timestamps: 31 January to 1 February is 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference from ``start`` to ``end`` in whole seconds."""
    return (end - start).cast("bigint")


def timestamp_key(ts_col: Column | str) -> Column:
    """Encode a timestamp as a yyyyMMddHHmmss integer that sorts chronologically."""
    date_key = month_key(ts_col).cast("bigint") * 100 + F.dayofmonth(ts_col)
    return (
        date_key * 1_000_000
        + F.hour(ts_col) * 10_000
        + F.minute(ts_col) * 100
        + F.second(ts_col)
    )
