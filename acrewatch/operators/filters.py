"""Predicates and row filters for observations, harvest records and model inputs."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatch.functions.dates import utc_midnight
from acrewatch.functions.numbers import finite_or_null, is_finite
from acrewatch.sources.yield_responses import CORN_YIELD


def in_period(start: date, end: date) -> Column:
    """Check whether ``ts`` is between midnight UTC on ``start`` (inclusive) and on ``end`` (exclusive)."""
    ts = F.col("ts")
    return (ts >= utc_midnight(start)) & (ts < utc_midnight(end))


def arrival_time_filters(
    df: DataFrame, column: str, num_intervals: int
) -> list[Column]:
    """Return predicates that split a table into equal-length arrival time intervals, oldest first."""
    min_ts, max_ts = df.agg(
        F.unix_micros(F.min(column)), F.unix_micros(F.max(column))
    ).first()
    if min_ts is None:
        return [F.lit(True)]
    bounds = [
        F.timestamp_micros(F.lit(min_ts + (max_ts + 1 - min_ts) * i // num_intervals))
        for i in range(num_intervals + 1)
    ]
    return [
        (F.col(column) >= start) & (F.col(column) < end)
        for start, end in pairwise(bounds)
    ]


def in_radar_mode(mode: str) -> Column:
    return F.col("instrument_mode") == mode


def all_finite(columns: Iterable[str]) -> Column:
    """Check that none of the columns is null, NaN or infinite. The result is never null."""
    return reduce(
        operator.and_, (F.isnotnull(name) & is_finite(F.col(name)) for name in columns)
    )


def is_positive(column: str) -> Column:
    """Check whether a value is finite and positive. A plain comparison would accept NaN."""
    return finite_or_null(F.col(column)) > 0


def filter_date_range(df: DataFrame, start: date, end: date) -> DataFrame:
    return df.where(in_period(start, end))


def filter_month(df: DataFrame, month: int, start: date, end: date) -> DataFrame:
    """Keep the given month of each year in a period, using ``ts`` ranges to allow predicate pushdown."""
    ranges = [
        in_period(date(year, month, 1), date(year + month // 12, month % 12 + 1, 1))
        for year in range(start.year, end.year + 1)
    ]
    return filter_date_range(df, start, end).where(reduce(operator.or_, ranges))


def filter_calendar(
    df: DataFrame, year: int | None = None, months: tuple[int, int] = (1, 12)
) -> DataFrame:
    """Keep rows whose ``date`` falls in a range of months, optionally restricted to one year."""
    filtered_df = df.where(F.month("date").between(*months))
    return filtered_df if year is None else filtered_df.where(F.year("date") == year)


def filter_cloud_cover(df: DataFrame, threshold: float) -> DataFrame:
    """Keep scenes with a known cloud cover below ``threshold``. Individual cloudy pixels are not masked."""
    return df.where(F.col("cloud_pct") < threshold)


def filter_yield_records(
    df: DataFrame,
    first_year: int,
    last_year: int,
    criteria: Mapping[str, str] = CORN_YIELD,
) -> DataFrame:
    """Keep records in the year range that match ``criteria`` and have non-null state and county names.

    ``criteria`` selects the crop, statistic and unit, and may include a ``state_name`` or ``county_name``.
    """
    predicates = [F.col(column) == value for column, value in criteria.items()]
    has_location = F.isnotnull("state_name") & F.isnotnull("county_name")
    return df.where(
        reduce(
            operator.and_,
            predicates,
            has_location & F.col("year").between(first_year, last_year),
        )
    )


def complete_cases(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.where(all_finite(columns))
