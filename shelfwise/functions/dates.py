"""Date expressions.

Timestamps in the tables are instants; the calendar day or hour of an instant is taken in
UTC by arithmetic on epoch microseconds, so the result does not depend on the session
time zone of whichever cluster runs the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(d: dt.date | str) -> Column:
    """A typed date literal."""
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    micros = F.unix_micros(col_or_name(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0..23) of an instant in UTC."""
    micros = F.unix_micros(col_or_name(ts))
    return F.pmod(F.floor(micros / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def parse_yyyymmdd(c: Column | str) -> Column:
    """Compact ``yyyyMMdd`` text to a date; malformed text gives NULL instead of an error."""
    return F.try_to_date(col_or_name(c), "yyyyMMdd")


def format_yyyymmdd(c: Column | str) -> Column:
    return F.date_format(col_or_name(c), "yyyyMMdd")


def iso_weekday(c: Column | str) -> Column:
    """ISO weekday, Monday = 1 … Sunday = 7."""
    return (F.weekday(col_or_name(c)) + F.lit(1)).cast("int")


def week_monday(c: Column | str) -> Column:
    """Monday of the ISO week holding the date."""
    return F.trunc(col_or_name(c), "week")


def date_trunc_unit(unit: str, c: Column | str) -> Column:
    """Truncate a date to the start of its week (Monday), month or year.

    Any other unit is rejected, as a planner would rather fail than silently get a day.
    """
    unit = unit.lower()
    if unit not in ("week", "month", "year"):
        raise ValueError(f"unsupported truncation unit: {unit}")
    return F.trunc(col_or_name(c), unit)


def week_on_sale(first: Column | str, as_of: dt.date) -> Column:
    """Week number since the first day: floor((D − Monday of first's week) ÷ 7) + 1."""
    days = F.datediff(lit_date(as_of), week_monday(first))
    return (F.floor(days / F.lit(7)) + F.lit(1)).cast("int")


def prior_year_same_weekday(d: dt.date) -> dt.date:
    """The date of the previous year with the same ISO week number and weekday.

    When that week does not exist in the previous ISO year, January dates map to January 1
    and December dates to December 31 of the previous calendar year.
    """
    year, week, weekday = d.isocalendar()
    try:
        return dt.date.fromisocalendar(year - 1, week, weekday)
    except ValueError:
        return dt.date(d.year - 1, 1, 1) if d.month == 1 else dt.date(d.year - 1, 12, 31)


def last_day_months_back(d: dt.date, months: int) -> dt.date:
    """Last day of the month ``months`` before d's month."""
    first = d.replace(day=1)
    year, month = first.year, first.month - months
    while month <= 0:
        month += 12
        year -= 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def prior_year_same_weekday_col(c: Column | str) -> Column:
    """Column form of ``prior_year_same_weekday``: same ISO week and weekday a year earlier,
    with January dates falling back to January 1 and December dates to December 31."""
    d = col_or_name(c)
    # Monday of ISO week 1 of the previous ISO year is the Monday of the week holding Jan 4
    prev_year = F.year(F.date_add(d, 3 - F.weekday(d))) - 1
    jan4 = F.make_date(prev_year, F.lit(1), F.lit(4))
    week1 = F.date_sub(jan4, F.weekday(jan4))
    week = F.weekofyear(d)
    candidate = F.date_add(week1, (week - 1) * 7 + F.weekday(d))
    fits = F.weekofyear(candidate) == week
    fallback = F.when(F.month(d) == 1, F.make_date(F.year(d) - 1, F.lit(1), F.lit(1))).otherwise(F.make_date(F.year(d) - 1, F.lit(12), F.lit(31)))
    return F.when(fits, candidate).otherwise(fallback)
