"""Linear spline regression with pairwise feature interactions.

It captures optima and saturation about as well as boosted trees on a handful of smooth features, and is
trained in two passes over the data instead of hundreds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatch.models.linear import FitError, LinearModel

# Clip features at this quantile in both tails so that outliers neither distort the fit nor cause extrapolation.
_TAIL_QUANTILE = 0.001

# A small ridge penalty, per row, that keeps the solution unique when features are collinear.
_PENALTY = 0.5


@dataclass(frozen=True)
class SplineModel:
    """A fitted spline model: each feature's sorted knots, including its clipping bounds, and the basis weights."""

    knots: dict[str, list[float]]
    weights: LinearModel
    target_mean: float

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as the column ``output_col``."""
        return _with_basis(df, self.knots)[0].select(
            *df.columns, self.weights.predicted().alias(output_col)
        )


def fit_splines(
    df: DataFrame, target: str, features: Sequence[str], pieces: int = 6
) -> SplineModel:
    """Fit a spline model on complete rows, with knots that split each feature into equal-frequency bins."""
    probabilities = [
        _TAIL_QUANTILE,
        *(i / pieces for i in range(1, pieces)),
        1 - _TAIL_QUANTILE,
    ]
    n, target_mean, target_stddev, *quantiles = df.agg(
        F.count("*"),
        F.avg(target),
        F.stddev_pop(target),
        *(F.percentile_approx(name, probabilities) for name in features),
    ).first()
    if n == 0:
        raise FitError("There are no rows to learn from")
    knots = {name: sorted(set(values)) for name, values in zip(features, quantiles)}

    expanded_df, basis_cols = _with_basis(df, knots)
    assembled_df = VectorAssembler(
        inputCols=basis_cols, outputCol="features"
    ).transform(expanded_df)
    # MLlib divides its penalty by the standard deviation of the target.
    estimator = LinearRegression(
        labelCol=target, solver="normal", regParam=_PENALTY * target_stddev / n
    )
    model = estimator.fit(assembled_df.select("features", target))
    slopes = dict(zip(basis_cols, model.coefficients.toArray().tolist()))
    return SplineModel(knots, LinearModel(model.intercept, slopes), target_mean)


def _with_basis(
    df: DataFrame, knots: dict[str, list[float]]
) -> tuple[DataFrame, list[str]]:
    clipped = {
        f"_{name}": F.least(F.greatest(name, F.lit(points[0])), F.lit(points[-1]))
        for name, points in knots.items()
    }
    hinges: list[Column] = []
    centred: list[Column] = []
    for value, points in zip(map(F.col, clipped), knots.values()):
        hinges += [
            F.greatest(value - knot, F.lit(0.0)) for knot in points[:-1] or points
        ]
        centred.append(value - points[len(points) // 2])
    basis = {
        f"_basis_{i}": term
        for i, term in enumerate(
            [*hinges, *(a * b for a, b in combinations(centred, 2))]
        )
    }
    return df.withColumns(clipped).withColumns(basis), list(basis)
