"""Calendar buckets and epoch conversions used by reports and map layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(ts: Column) -> Column:
    """Calendar date of a UTC timestamp."""
    return F.to_date(ts)


def week_start(day: Column) -> Column:
    """Monday starting the ISO week of ``day``."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    """First day of the month."""
    return F.trunc(day, "month")


def mid_month(day: Column) -> Column:
    """The 15th of the month: the label monthly reports use."""
    return F.date_add(F.trunc(day, "month"), 14)


def epoch_seconds(day: Column) -> Column:
    """Seconds from 1970-01-01 to midnight UTC of ``day``, as a 64-bit value."""
    return F.unix_date(day).cast("long") * F.lit(86400)


def epoch_millis(day: Column) -> Column:
    """Milliseconds from 1970-01-01 to midnight UTC of ``day``."""
    return F.unix_date(day).cast("long") * F.lit(86400000)


def iso_date(day: Column) -> Column:
    """``yyyy-MM-dd`` text of a date."""
    return F.date_format(day, "yyyy-MM-dd")
