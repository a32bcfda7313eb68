"""Operators on time series with at most one row per key and ``date``.

Series length is bounded by the date range, so window partitions stay small regardless of a key's pixel
or scene count. Consecutive operators with the same keys share one shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from acrewatch.sources.workspace import ship_library


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def date_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("date")


def surrounding_values(column: str, keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a column's last non-null value at or before the current row, and its first non-null value after it.

    Both need a single pass in date order, and the running ``last`` of all columns shares one window frame.
    ``first`` over an unbounded following frame would be recomputed for every row.
    """
    window = date_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(column, ignorenulls=True).over(window), F.expr(
        f"lead(`{column}`) IGNORE NULLS"
    ).over(date_window(keys))


def interpolate(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Linearly interpolate nulls by row position rather than elapsed days, with no limit on gap length.

    For each key, leading nulls are preserved and trailing nulls are forward-filled.
    """

    def interpolate_group(table: pa.Table) -> pa.Table:
        return interpolate_rows(
            table.sort_by("date"), np.zeros(len(table), int), columns
        )

    ship_library(df.sparkSession)
    numeric_df = df.withColumns({name: F.col(name).cast("double") for name in columns})
    return numeric_df.groupBy(*keys).applyInArrow(interpolate_group, numeric_df.schema)


def interpolate_rows(
    table: pa.Table, series_ids: np.ndarray, columns: Sequence[str]
) -> pa.Table:
    """Apply :func:`interpolate` within a task. Rows with the same series ID must be contiguous and sorted by date."""
    for name in columns:
        values = np.array(table[name])
        is_valid = np.array(table[name].is_valid())
        valid_idx = np.flatnonzero(is_valid)
        null_idx = np.flatnonzero(~is_valid)
        if not len(valid_idx) or not len(null_idx):
            continue
        num_valid_before = null_idx - np.arange(len(null_idx))
        prev_idx = valid_idx.take(num_valid_before - 1, mode="clip")
        next_idx = valid_idx.take(num_valid_before, mode="clip")
        start = values[prev_idx]
        gap_series = series_ids[null_idx]
        with np.errstate(all="ignore"):
            interp = start + (values[next_idx] - start) / (next_idx - prev_idx) * (
                null_idx - prev_idx
            )
        values[null_idx] = np.where(
            (next_idx > null_idx)
            & (series_ids[next_idx] == gap_series)
            & np.isfinite(interp),
            interp,
            start,
        )
        is_valid[null_idx] = (prev_idx < null_idx) & (
            series_ids[prev_idx] == gap_series
        )
        table = table.set_column(
            table.column_names.index(name), name, pa.array(values, mask=~is_valid)
        )
    return table


def running_totals(
    series_ids: np.ndarray,
    day_idx: np.ndarray,
    values: np.ndarray,
    window_days: int | None = None,
) -> np.ndarray:
    """Compute each series' cumulative sum within a task, or its rolling sum over ``window_days`` calendar days.

    ``series_ids`` and ``day_idx`` are small zero-based indices. Each window is summed from scratch, because
    subtracting two cumulative sums would lose precision for small values that follow a very large one.
    """
    num_days = day_idx.max(initial=0) + 1
    padding = window_days - 1 if window_days else 0
    daily = np.zeros((series_ids.max(initial=0) + 1, padding + num_days))
    daily[series_ids, padding + day_idx] += values
    with np.errstate(all="ignore"):
        totals = (
            sum(daily[:, i : i + num_days] for i in range(window_days))
            if window_days
            else daily.cumsum(axis=1)
        )
    return totals[series_ids, day_idx]


def fill_calendar(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Resample each key to daily rows between its first and last date, interpolating by elapsed days.

    Adds ``observed`` and ``gap_days``, the number of days between the two observations used to interpolate.
    """
    window = date_window(keys)
    value = F.col(column)
    span = F.col("span")
    offset = F.col("offset")
    intervals = df.withColumns(
        {
            "span": F.coalesce(
                F.datediff(F.lead("date").over(window), "date"), F.lit(1)
            ),
            "rise": F.coalesce(F.lead(value).over(window) - value, F.lit(0.0)),
        }
    )
    return intervals.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), span - 1))
    ).select(
        *keys,
        F.date_add("date", offset).alias("date"),
        (value + F.col("rise") * offset / span).alias(column),
        (offset == 0).alias("observed"),
        F.when(offset == 0, 0).otherwise(span).alias("gap_days"),
    )


def upper_envelope(
    df: DataFrame, keys: Sequence[str], column: str, iterations: int
) -> DataFrame:
    """Add ``envelope``, an iterated three-row moving average bounded below by the observed value."""
    window = date_window(keys)
    envelope = F.col("envelope")
    # The moving average is null at both ends of a series, where ``greatest`` falls back to the observed value.
    smoothed = (
        F.lag(envelope).over(window) + envelope + F.lead(envelope).over(window)
    ) / 3
    df = df.withColumn("envelope", F.col(column))
    for _ in range(iterations):
        df = df.withColumn("envelope", F.greatest(column, smoothed))
    return df


def with_nearest(
    df: DataFrame,
    keys: Sequence[str],
    is_eligible: Column,
    columns: Sequence[str],
    max_days: int,
) -> DataFrame:
    """Add a ``nearest`` struct with the date and columns of the closest eligible row, preferring the earlier on ties.

    This is a two-sided as-of join, implemented with window functions to avoid a self-join.
    """
    with_candidates = df.withColumn(
        "_candidate", F.when(is_eligible, F.struct("date", *columns))
    )
    before, after = surrounding_values("_candidate", keys)
    with_neighbours = with_candidates.withColumns({"_before": before, "_after": after})
    days_before = F.datediff("date", "_before.date")
    days_after = F.datediff("_after.date", "date")
    min_days = F.least(days_before, days_after, F.lit(max_days))
    nearest = F.when(days_before == min_days, F.col("_before")).when(
        days_after == min_days, F.col("_after")
    )
    return with_neighbours.select(*df.columns, nearest.alias("nearest"))


def consecutive_date_runs(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return ``start_date``, ``end_date``, ``days`` and the given aggregates for each run of consecutive dates."""
    # Gaps and islands: date minus row number is constant within a run, so it serves as the run ID.
    runs = df.withColumn(
        "_run", F.unix_date("date") - F.row_number().over(date_window(keys))
    )
    bounds = [F.min("date").alias("start_date"), F.max("date").alias("end_date")]
    return (
        runs.groupBy(*keys, "_run")
        .agg(*bounds, F.count("*").cast("int").alias("days"), *agg_exprs)
        .drop("_run")
    )


def date_gaps(
    df: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, Column],
    threshold_days: int,
) -> DataFrame:
    """Find gaps longer than ``threshold_days`` between successive dates that satisfy each named condition.

    Returns the keys, the condition's ``name``, ``last_seen``, ``next_seen`` and ``gap_days``.
    """
    # No qualifying gap fits inside a bucket of this width, so only each bucket's first and last dates are shuffled.
    bucket = F.floor(F.unix_date("date") / (max(threshold_days, 0) + 1)).alias("_span")
    dates = [F.when(condition, F.col("date")) for condition in conditions.values()]
    bounds = [
        F.struct(F.min(day).alias("first"), F.max(day).alias("last")).alias(name)
        for name, day in zip(conditions, dates)
    ]
    buckets = df.groupBy(*keys, bucket).agg(*bounds)

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_interval(name: str) -> Column:
        last_seen = F.max(buckets[name]["last"]).over(preceding_window)
        next_seen = buckets[name]["first"]
        return F.struct(
            last_seen.alias("last_seen"), next_seen.alias("next_seen")
        ).alias(name)

    intervals = buckets.select(*keys, *map(build_interval, conditions)).unpivot(
        list(keys), list(conditions), "name", "_step"
    )
    gaps = intervals.select(*keys, "name", "_step.*").withColumn(
        "gap_days", F.datediff("next_seen", "last_seen")
    )
    return gaps.where(F.col("gap_days") > threshold_days)
