"""Date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from acrewatch.settings import JULY, SEASON_MONTHS

_SECONDS_PER_DAY = 86_400
_DAYS_IN_JULY = 31


def utc_date(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return the start of a UTC day as a timestamp literal, which allows predicate pushdown."""
    return F.lit(datetime.combine(day, time.min, UTC))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def calendar_parts(day: Column) -> list[Column]:
    """Extract ``year`` and ``month`` columns from a date."""
    return [F.year(day).alias("year"), F.month(day).alias("month")]


def in_july(day: Column) -> Column:
    return F.month(day) == JULY


def in_season(day: Column, months: tuple[int, int] = SEASON_MONTHS) -> Column:
    """Check whether a date falls within an inclusive range of months."""
    return F.month(day).between(*months)


def july_days_between(first: Column, last: Column) -> Column:
    """Count the July days, across all years, strictly between two dates."""

    def count_july_days_before(day: Column) -> Column:
        days_since_july_start = F.datediff(
            day, F.make_date(F.year(day), F.lit(JULY), F.lit(1))
        )
        july_days_this_year = F.least(
            F.greatest(days_since_july_start, F.lit(0)), F.lit(_DAYS_IN_JULY)
        )
        return F.year(day) * _DAYS_IN_JULY + july_days_this_year

    return count_july_days_before(last) - count_july_days_before(F.date_add(first, 1))
