"""Calendar keys of zone-free reading times.

All times are ``timestamp_ntz``: wall-clock local time with no zone.  Hours are
put together from the date and the hour of day, because Spark's truncation and
hour differences convert such times through the session time zone and would
move an hour that the zone skips.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_DAY = "1970-01-01"


def calendar_year(ts: Column) -> Column:
    """Calendar year of a reading time."""
    return F.year(ts).cast("int")


def iso_week(ts: Column) -> Column:
    """ISO week number 1-53 (weeks start on Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(ts).cast("int")


def iso_year(ts: Column) -> Column:
    """ISO week-numbering year, which differs from the calendar year around New Year."""
    return F.extract(F.lit("YEAROFWEEK"), ts).cast("int")


def day_of_year(ts: Column) -> Column:
    """Day of the year, 1-366."""
    return F.dayofyear(ts).cast("int")


def hour_of_day(ts: Column) -> Column:
    """Hour of the day, 0-23; sub-hourly reports fall in their hour."""
    return F.hour(ts).cast("int")


def _hours(n: Column) -> Column:
    return F.make_dt_interval(F.lit(0), n)


def clock_hour(ts: Column) -> Column:
    """Start of the clock hour holding ``ts``."""
    return F.to_date(ts).cast("timestamp_ntz") + _hours(F.hour(ts))


def hour_index(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00; consecutive clock hours differ by one."""
    return F.datediff(F.to_date(ts), F.lit(_EPOCH_DAY).cast("date")).cast("bigint") * 24 + F.hour(ts)


def hour_from_index(index: Column) -> Column:
    """Inverse of :func:`hour_index`."""
    day = F.date_add(F.lit(_EPOCH_DAY).cast("date"), F.floor(index / 24).cast("int"))
    return day.cast("timestamp_ntz") + _hours(F.pmod(index, F.lit(24)).cast("int"))


def calendar_date(ts: Column) -> Column:
    """Calendar date of a reading time."""
    return F.to_date(ts)


def year_range(ts: Column, year: int) -> Column:
    """``ts`` within calendar ``year``, as a range the Parquet reader can push down."""
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return (ts >= start) & (ts < end)


def hours_in_month(year: Column, month: Column) -> Column:
    """24 times the number of days of the calendar month."""
    first = F.make_date(year, month, F.lit(1))
    return (F.dayofmonth(F.last_day(first)) * F.lit(24)).cast("int")
