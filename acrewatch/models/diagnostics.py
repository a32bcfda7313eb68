"""Normality and serial correlation tests for model residuals."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from acrewatch.models.linear import P_VALUE_DIGITS

# Each tree aggregation level merges segments whose 64-bit positions differ only in this many low bits.
_FOLD_BITS = (13, 17, 17, 16)

_POWER_SUM_COLUMNS = ("n", "sum_1", "sum_2", "sum_3", "sum_4")
_MIN_ROWS_FOR_OMNIBUS = 8


def residual_sums(residuals_df: DataFrame) -> DataFrame:
    """Aggregate ``(model, position, residual)`` rows into power sums and ``steps`` per model.

    ``steps`` is the sum of squared differences between consecutive residuals. To avoid sorting a model's
    rows in one task, a tree aggregation merges adjacent segments using their first and last residuals.
    Positions are unique within a model, which bounds the size of each window partition.
    """
    residual = F.col("residual")
    segments_df = residuals_df.select(
        "model",
        F.col("position").cast("long"),
        residual.alias("first"),
        residual.alias("last"),
        F.lit(0.0).alias("steps"),
        F.lit(1).alias("n"),
        *(
            math.prod([residual] * power).alias(f"sum_{power}")
            for power in (1, 2, 3, 4)
        ),
    )
    block_keys = [F.shiftright("position", bits) for bits in _FOLD_BITS[:-1]] + [
        F.lit(0)
    ]
    for block_key in block_keys:
        prev_residual = F.lag("last").over(
            Window.partitionBy("model", "block").orderBy("position")
        )
        boundary_sq_diff = F.coalesce((F.col("first") - prev_residual) ** 2, F.lit(0.0))
        segments_df = (
            segments_df.withColumn("block", block_key)
            .withColumn("steps", F.col("steps") + boundary_sq_diff)
            .groupBy("model", "block")
            .agg(
                F.min_by("first", "position").alias("first"),
                F.max_by("last", "position").alias("last"),
                *(F.sum(name).alias(name) for name in ("steps", *_POWER_SUM_COLUMNS)),
            )
            .withColumnRenamed("block", "position")
        )
    return segments_df.select("model", "steps", *_POWER_SUM_COLUMNS)


def residual_tests(sums: Row) -> dict:
    """Compute skew, kurtosis, Jarque-Bera, omnibus and Durbin-Watson from a :func:`residual_sums` row."""
    n = sums.n
    mean, raw_2, raw_3, raw_4 = (sums[name] / n for name in _POWER_SUM_COLUMNS[1:])
    variance = raw_2 - mean**2
    skew = (raw_3 - 3 * mean * raw_2 + 2 * mean**3) / variance**1.5
    kurtosis = (
        raw_4 - 4 * mean * raw_3 + 6 * mean**2 * raw_2 - 3 * mean**4
    ) / variance**2

    statistics = {"jarque_bera": n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)}
    if n >= _MIN_ROWS_FOR_OMNIBUS:
        statistics["omnibus"] = (
            _skew_score(skew, n) ** 2 + _kurtosis_score(kurtosis, n) ** 2
        )
    # Both statistics follow a chi-squared distribution with two degrees of freedom.
    p_values = {
        f"{name}_p": round(math.exp(-value / 2), P_VALUE_DIGITS)
        for name, value in statistics.items()
    }
    return (
        {"skew": skew, "kurtosis": kurtosis, "durbin_watson": sums.steps / sums.sum_2}
        | statistics
        | p_values
    )


def _skew_score(skew: float, n: int) -> float:
    """Convert sample skewness to a z-score (D'Agostino, Belanger and D'Agostino, 1990)."""
    scaled = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = math.sqrt(2 * (beta2 - 1)) - 1
    return math.asinh(scaled * math.sqrt((w_squared - 1) / 2)) / math.sqrt(
        math.log(w_squared) / 2
    )


def _kurtosis_score(kurtosis: float, n: int) -> float:
    """Convert sample kurtosis to a z-score (Anscombe and Glynn, 1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    scaled = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    skew = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    dof = 6 + 8 / skew * (2 / skew + math.sqrt(1 + 4 / skew**2))
    cube_root = math.cbrt((1 - 2 / dof) / (1 + scaled * math.sqrt(2 / (dof - 4))))
    return (1 - 2 / (9 * dof) - cube_root) / math.sqrt(2 / (9 * dof))
