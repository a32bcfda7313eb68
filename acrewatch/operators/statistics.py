"""Scaling, correlations, trend lines and leave-one-out baselines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acrewatch.functions.numbers import finite_or_null, varies


class Trend(NamedTuple):
    """Aggregate expressions for a least-squares regression of ``y`` on ``x``, over rows where both are non-null."""

    n: Column
    correlation: Column
    slope: Column
    intercept: Column
    r2: Column

    @classmethod
    def of(cls, x: Column, y: Column) -> Trend:
        """Build the aggregates. All but ``n`` are null if either input is constant, where Spark's ``corr`` would raise."""
        paired_x = F.when(y.isNotNull(), x)
        paired_y = F.when(x.isNotNull(), y)
        both_vary = varies(F.min(paired_x), F.max(paired_x)) & varies(
            F.min(paired_y), F.max(paired_y)
        )
        covariance = F.when(both_vary, F.covar_pop(x, y))
        correlation = F.try_divide(
            covariance, F.sqrt(F.var_pop(paired_x) * F.var_pop(paired_y))
        )
        correlation = F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(
            correlation
        )
        slope = F.try_divide(covariance, F.var_pop(paired_x))
        intercept = F.avg(paired_y) - slope * F.avg(paired_x)
        return cls(
            F.count(paired_x), correlation, slope, intercept, correlation * correlation
        )

    def columns(self) -> list[Column]:
        return [column.alias(name) for name, column in self._asdict().items()]


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the :class:`Trend` of every ordered column pair ``measure_x``, ``measure_y`` in one pass.

    Uses pairwise deletion: each pair includes all rows where both values are finite, regardless of other columns.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    values = df.select(*(finite_or_null(F.col(name)).alias(name) for name in columns))
    # Append an all-null row so that every pair has a result even if the input is empty.
    values = values.unionByName(
        df.sparkSession.range(0, 1, 1, 1).drop("id"), allowMissingColumns=True
    )
    exploded = values.select(
        F.posexplode(F.array(*(F.array(*pair) for pair in pairs))).alias(
            "pair", "values"
        )
    )

    a, b = (F.lit([pair[i] for pair in pairs])[F.col("pair")] for i in (0, 1))
    value_a = F.col("values")[0]
    value_b = F.col("values")[1]
    trend_ab = Trend.of(value_a, value_b)
    trend_ba = Trend.of(value_b, value_a)
    # Reuse one coefficient for both orders so the matrix is exactly symmetric, and round the diagonal to exactly 1.
    correlation = F.when(a == b, F.rint(trend_ab.correlation)).otherwise(
        trend_ab.correlation
    )

    def build_entry(x: Column, y: Column, trend: Trend) -> Column:
        return F.struct(
            x.alias("measure_x"),
            y.alias("measure_y"),
            *trend._replace(correlation=correlation).columns(),
        )

    entries = exploded.groupBy("pair").agg(
        F.array(build_entry(a, b, trend_ab), build_entry(b, a, trend_ba)).alias("cells")
    )
    return entries.select(F.inline(F.array_distinct("cells")))


def standardize(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add z-scores using the sample standard deviation; ``columns`` maps input to output column names.

    Constant columns yield nulls. Means and standard deviations are collected as one row and inlined as literals.
    """
    stddev_exprs = [
        F.when(varies(F.min(name), F.max(name)), F.stddev_samp(name))
        for name in columns
    ]
    means, stddevs = df.agg(
        F.array(*map(F.avg, columns)), F.array(*stddev_exprs)
    ).first()
    return df.withColumns(
        {
            output_col: (F.col(input_col) - F.lit(mean).cast("double"))
            / F.lit(stddev).cast("double")
            for (input_col, output_col), mean, stddev in zip(
                columns.items(), means, stddevs
            )
        }
    )


def value_range(*columns: str) -> tuple[Column, Column]:
    """Return aggregate expressions for the overall minimum and maximum across several columns."""
    return F.min(F.least(*columns)), F.max(F.greatest(*columns))


def with_baseline(
    df: DataFrame, keys: Sequence[str | Column], order_by: str, column: str
) -> DataFrame:
    """Add the leave-one-out statistics ``others``, ``others_mean`` and ``others_stddev`` within each key.

    Intended for keys with one row per year. Statistics of the preceding and following rows are pooled, because
    subtracting an outlier from the key's totals would lose precision when the remaining variance is small.
    """
    window = Window.partitionBy(*keys).orderBy(order_by)
    frames = window.rowsBetween(Window.unboundedPreceding, -1), window.rowsBetween(
        1, Window.unboundedFollowing
    )
    partial_stats = {
        f"_{agg_fn.__name__}_{frame_idx}": F.coalesce(
            agg_fn(column).over(frame), F.lit(0)
        )
        for frame_idx, frame in enumerate(frames)
        for agg_fn in (F.count, F.avg, F.var_pop)
    }
    n1, mean1, variance1, n2, mean2, variance2 = map(F.col, partial_stats)
    n = n1 + n2
    sum_of_squares = (
        n1 * variance1
        + n2 * variance2
        + F.try_divide(n1 * n2, n) * (mean1 - mean2) ** 2
    )
    pooled_stats = {
        "others": n,
        "others_mean": F.try_divide(n1 * mean1 + n2 * mean2, n),
        "others_stddev": F.sqrt(F.try_divide(sum_of_squares, n - 1)),
    }
    return df.withColumns(partial_stats).withColumns(pooled_stats).drop(*partial_stats)
