"""Calendar expressions: month and week starts, calendar age, local wall-clock time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Sorts after every real date, so NULL dates order last in ascending sequences.
LAST_DATE = dt.date(9999, 12, 31)


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")


def week_start(date: Column) -> Column:
    """The Monday on or before the date."""
    return F.trunc(date, "week")


def year_month(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM")


def weekday_name(date: Column) -> Column:
    """English day name blank-padded to nine characters ('Monday   ')."""
    return F.rpad(F.date_format(date, "EEEE"), 9, " ")


def parse_iso_date(text: Column) -> Column:
    """A real calendar date written exactly yyyy-MM-dd, else NULL."""
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))


def calendar_age_months(lo: Column, hi: Column) -> Column:
    """Calendar months from lo to hi plus leftover days / 30.4375.

    Whole months count only when hi's day of month reaches lo's; the leftover
    days then borrow the length of lo's month. 2025-01-31 to 2025-02-28 is
    0 months and 28 days; 2025-01-31 to 2025-03-01 is 1 month and 1 day.
    """
    borrow = F.when(F.dayofmonth(hi) < F.dayofmonth(lo), 1).otherwise(0)
    months = (12 * (F.year(hi) - F.year(lo)) + F.month(hi) - F.month(lo) - borrow)
    days = F.dayofmonth(hi) - F.dayofmonth(lo) + borrow * F.dayofmonth(F.last_day(lo))
    return months.cast("double") + days.cast("double") / F.lit(30.4375)


def add_fractional_days(date: Column, days: Column) -> Column:
    """Midnight of date plus a fractional number of days, to the microsecond."""
    micros = F.round(days * F.lit(MICROS_PER_DAY)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, date.cast("timestamp_ntz"))


def instant(value: dt.datetime) -> Column:
    """A timestamp literal for an instant; a naive datetime is taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((value - epoch) // dt.timedelta(microseconds=1)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def wall_clock(ts: Column, zone: str) -> Column:
    """Wall-clock time of an instant in ``zone`` as a timestamp without time zone.

    Works on epoch microseconds throughout, so the result does not depend on
    the session time zone.
    """
    local_micros = F.unix_micros(F.from_utc_timestamp(ts, zone))
    day = F.floor(local_micros / F.lit(MICROS_PER_DAY))
    midnight = F.date_from_unix_date(day.cast("int")).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", local_micros - day * F.lit(MICROS_PER_DAY), midnight)
