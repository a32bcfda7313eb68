"""Means and co-moments: the sufficient statistics for a least-squares fit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, cycle

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from acrewatch.functions.numbers import CONSTANT_TOLERANCE


@dataclass(frozen=True)
class Moments:
    """Summary statistics for rows with no missing values. ``scatter`` holds the centred cross-product sums.

    Unlike raw sums, centred sums retain precision when features are nearly collinear.
    """

    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def aggregate(columns: Sequence[str]) -> Column:
        """Build the aggregate expression whose result :meth:`from_row` parses."""
        covariances = (
            F.covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2)
        )
        column_stats = (
            F.array(*map(agg_fn, columns)) for agg_fn in (F.avg, F.min, F.max)
        )
        return F.struct(F.count("*"), F.array(*covariances), *column_stats)

    @classmethod
    def from_row(cls, row: Row, n_columns: int | None = None) -> Moments:
        """Parse an :meth:`aggregate` result, optionally keeping only the first ``n_columns`` columns."""
        n, *arrays = row
        covariances, mean, mins, maxs = (
            np.array(values, dtype=float) for values in arrays
        )
        scatter = n * build_symmetric_matrix(covariances, len(mean))
        return cls(
            n,
            mean[:n_columns],
            scatter[:n_columns, :n_columns],
            mins[:n_columns],
            maxs[:n_columns],
        )

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Moments:
        return cls.from_row(df.agg(cls.aggregate(columns)).first()[0])

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        mean = self.mean + delta * (other.n / n)
        return Moments(
            n,
            mean,
            scatter,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    @property
    def varies(self) -> np.ndarray:
        return self.high - self.low > CONSTANT_TOLERANCE * np.maximum(
            np.abs(self.low), np.abs(self.high)
        )

    @property
    def stddev(self) -> np.ndarray:
        """Sample standard deviations."""
        return np.sqrt(np.diag(self.scatter) / (self.n - 1))


def moments_by_variant(
    df: DataFrame,
    variants: Sequence[tuple[Sequence[str], Column]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute moments for several ``(columns, filter condition)`` variants in a single scan.

    Returns one row per key and ``variant`` index, with ``moments`` for :meth:`Moments.from_row`. Unpivoting
    the variants keeps the aggregation narrow; one over all their columns would be too wide for efficient codegen.
    """
    slots = [f"slot_{i}" for i in range(max(len(columns) for columns, _ in variants))]

    def build_struct(
        variant_idx: int, columns: Sequence[str], condition: Column
    ) -> Column:
        padded_cols = (
            F.col(name).alias(slot) for slot, name in zip(slots, cycle(columns))
        )
        return F.struct(F.when(condition, variant_idx).alias("variant"), *padded_cols)

    long_df = df.select(
        *keys,
        F.inline(
            F.array(*(build_struct(i, *variant) for i, variant in enumerate(variants)))
        ),
    )
    return (
        long_df.where("variant IS NOT NULL")
        .groupBy(*keys, "variant")
        .agg(Moments.aggregate(slots).alias("moments"))
    )


def build_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle in row-major order."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T
