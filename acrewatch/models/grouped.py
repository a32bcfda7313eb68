"""Per-group least-squares regression that scales to any number and size of groups."""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatch.functions.numbers import finite_or_null, varies
from acrewatch.models.linear import RELATIVE_TOLERANCE


def fit_groups(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    features: Sequence[str],
    *aggs: Column,
) -> DataFrame:
    """Fit OLS per group, returning the keys, ``n``, any extra ``aggs`` and ``fit`` (null without a unique solution).

    The ``fit`` struct holds ``intercept``, one slope named after each feature, ``r2`` and ``rmse``. Only
    partial aggregates are shuffled, and the normal equations are solved by Gaussian elimination in column
    expressions, so a group's rows never have to be in the same partition.
    """
    columns, k = [*features, target], len(features)

    def cov_name(i: int, j: int) -> str:
        return f"_cov_{i}_{j}"

    def iter_pairs(start: int) -> Iterator[tuple[int, int]]:
        return combinations_with_replacement(range(start, k + 1), 2)

    stats_df = df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        *aggs,
        *(
            F.covar_pop(columns[i], columns[j]).alias(cov_name(i, j))
            for i, j in iter_pairs(0)
        ),
        *(F.avg(name).alias(f"_mean_{i}") for i, name in enumerate(columns)),
        *(
            F.when(varies(F.min(c), F.max(c)), F.covar_pop(c, c)).alias(f"_var_{i}")
            for i, c in enumerate(columns)
        ),
    )
    output_cols = stats_df.columns[: len(keys) + 1 + len(aggs)]

    # Solve for the slopes by forward elimination, then back substitution.
    for p in range(k):
        ratios = {
            i: F.try_divide(cov_name(p, i), cov_name(p, p)) for i in range(p + 1, k + 1)
        }
        stats_df = stats_df.withColumns(
            {
                cov_name(i, j): F.col(cov_name(i, j))
                - ratios[i] * F.col(cov_name(p, j))
                for i, j in iter_pairs(p + 1)
            }
        )
    slopes = [F.col(f"_slope_{p}") for p in range(k)]
    for p in reversed(range(k)):
        solved_sum = sum(
            (F.col(cov_name(p, j)) * slopes[j] for j in range(p + 1, k)), F.lit(0.0)
        )
        stats_df = stats_df.withColumn(
            f"_slope_{p}",
            F.try_divide(F.col(cov_name(p, k)) - solved_sum, cov_name(p, p)),
        )

    # After elimination, the diagonal holds the variance not explained by the preceding features.
    unexplained = [
        finite_or_null(F.try_divide(cov_name(i, i), f"_var_{i}")) for i in range(k + 1)
    ]
    is_full_rank = reduce(
        operator.and_,
        (ratio > RELATIVE_TOLERANCE for ratio in unexplained[:-1]),
        F.col("n") > k,
    )
    intercept = F.col(f"_mean_{k}") - sum(
        slope * F.col(f"_mean_{i}") for i, slope in enumerate(slopes)
    )
    fit = F.struct(
        intercept.alias("intercept"),
        *(slope.alias(name) for slope, name in zip(slopes, features)),
        (1 - unexplained[-1]).alias("r2"),
        F.sqrt(F.greatest(cov_name(k, k), F.lit(0.0))).alias("rmse"),
    )
    return stats_df.select(*output_cols, F.when(is_full_rank, fit).alias("fit"))
