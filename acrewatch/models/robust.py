"""Huber regression with a fixed threshold.

MLlib's Huber loss estimates a scale along with the coefficients. Yields have a natural unit, so the
threshold is given in that unit here.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatch.models.linear import FitError, LinearModel, OlsFit
from acrewatch.models.moments import build_symmetric_matrix

_MAX_ITERATIONS = 500

# Convergence tolerance for the gradient, relative to the Huber threshold. For very large weights it scales
# with the weights instead, to allow for floating-point error.
_GRADIENT_TOLERANCE = 1e-11


@dataclass(frozen=True)
class _LossState:
    """The mean loss, negative gradient, and inlier and outlier curvature matrices at the given weights."""

    weights: np.ndarray
    loss: float
    downhill: np.ndarray
    inner_curvature: np.ndarray
    outer_curvature: np.ndarray


def fit_huber(
    df: DataFrame, target: str, initial_fit: OlsFit, threshold: float
) -> tuple[LinearModel, float]:
    """Minimise the Huber loss, starting from the least-squares fit. Return the model and its mean loss.

    Each iteration runs one aggregation. The loss is piecewise quadratic, so Newton's method reaches the
    exact minimum in a few iterations. A step that overshoots is damped towards iteratively reweighted
    least squares (IRLS), which always reduces the loss.
    """
    features = list(initial_fit.model.slopes)
    moments = initial_fit.moments
    centre = moments.mean[:-1]
    scale = moments.stddev[:-1]
    terms = [
        F.lit(1.0),
        *(
            (F.col(name) - m) / s
            for name, m, s in zip(features, centre.tolist(), scale.tolist())
        ),
    ]
    weights = np.append(
        moments.mean[-1], np.array(list(initial_fit.model.slopes.values())) * scale
    )

    best = _evaluate_loss(df, target, terms, weights, threshold)
    damping = 1e-4
    for _ in range(_MAX_ITERATIONS):
        if np.abs(best.downhill).max() <= _GRADIENT_TOLERANCE * max(
            threshold, 1e-3 * np.abs(best.weights).max()
        ):
            reference_point = np.append(centre, best.weights[0])
            return (
                LinearModel.through(
                    reference_point, features, best.weights[1:] / scale
                ),
                best.loss,
            )
        step = np.linalg.lstsq(
            best.inner_curvature + damping * best.outer_curvature,
            best.downhill,
            rcond=None,
        )[0]
        candidate = _evaluate_loss(df, target, terms, best.weights + step, threshold)
        if damping >= 1 or candidate.loss <= best.loss * (1 + 1e-13):
            best = candidate
            damping = max(damping / 10, 1e-12)
        else:
            damping = min(damping * 100, 1.0)
    raise FitError(f"The robust fit did not settle within {_MAX_ITERATIONS} passes")


def _evaluate_loss(
    df: DataFrame,
    target: str,
    terms: list[Column],
    weights: np.ndarray,
    threshold: float,
) -> _LossState:
    term_names = [f"term_{i}" for i in range(len(terms))]
    scaled_df = df.select(
        F.col(target), *(term.alias(name) for term, name in zip(terms, term_names))
    )
    prediction = sum(
        F.col(name) * weight for name, weight in zip(term_names, weights.tolist())
    )
    residual = F.col("residual")
    clipped = F.least(F.greatest(residual, F.lit(-threshold)), F.lit(threshold))
    irls_weight = threshold / F.greatest(F.abs(residual), F.lit(threshold))
    columns = [F.col(name) for name in term_names]

    group_stats = (
        scaled_df.withColumn("residual", F.col(target) - prediction)
        .groupBy((F.abs(residual) <= threshold).alias("inner"))
        .agg(
            F.count("*").alias("n"),
            F.sum(clipped * (residual - clipped / 2)).alias("loss"),
            F.array(*(F.sum(clipped * term) for term in columns)).alias("downhill"),
            F.array(
                *(
                    F.sum(irls_weight * a * b)
                    for a, b in combinations_with_replacement(columns, 2)
                )
            ).alias("gram"),
        )
        .collect()
    )
    n = sum(row.n for row in group_stats)
    curvature = {
        row.inner: build_symmetric_matrix(row.gram, len(terms)) / n
        for row in group_stats
    }
    zero_matrix = np.zeros((len(terms), len(terms)))
    negative_gradient = np.sum([row.downhill for row in group_stats], axis=0) / n
    loss = sum(row.loss for row in group_stats) / n
    return _LossState(
        weights,
        loss,
        negative_gradient,
        curvature.get(True, zero_matrix),
        curvature.get(False, zero_matrix),
    )
