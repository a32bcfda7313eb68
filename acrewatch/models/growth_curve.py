"""Fit a double logistic curve to each season's NDVI time series (Beck et al., 2006).

    ndvi(day) = base + amplitude * (s(rise_rate * (day - rise_day)) - s(fall_rate * (day - fall_day)))

where ``s`` is the logistic function. Spark groups the observations, at most 366 per season, and each
task fits a whole Arrow batch of seasons at once with damped Gauss-Newton steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewatch.session import task_count
from acrewatch.sources.workspace import ship_library

CURVE_FIELDS = (
    "base",
    "amplitude",
    "rise_day",
    "rise_rate",
    "fall_day",
    "fall_rate",
    "peak_day",
    "rmse",
    "r2",
)

_SEASONS_PER_CHUNK = 250
_LEAST_DAMPING, _MOST_DAMPING = 1e-7, 1e7


@dataclass(frozen=True)
class CurveLimits:
    """Data requirements, parameter bounds and convergence criteria for curve fitting.

    Attributes:
        fewest_days: Minimum number of observations. Must exceed the number of parameters (six).
        shortest_span: Minimum number of days between the first and last observation.
        rise_days: Lower and upper bounds on the day of the rise.
        season_days: Lower and upper bounds on the number of days from rise to fall.
        rates: Lower and upper bounds on the rise and fall rates, per day.
        level_slack: Fraction by which base and amplitude may exceed the observed range. Without this bound, a
            huge amplitude with a rise and fall that nearly cancel fits as well as the true one.
        tolerance: A fit converges once a step's relative reduction in squared error falls to this value.
        most_steps: Maximum number of iterations before a fit is reported as not converged.
    """

    fewest_days: int = 8
    shortest_span: int = 120
    rise_days: tuple[float, float] = (1.0, 346.0)
    season_days: tuple[float, float] = (20.0, 300.0)
    rates: tuple[float, float] = (0.02, 0.5)
    level_slack: float = 0.25
    tolerance: float = 1e-10
    most_steps: int = 10_000


def fit_growth_curves(
    df: DataFrame, keys: Sequence[str], limits: CurveLimits = CurveLimits()
) -> DataFrame:
    """Fit daily ``date`` and ``ndvi`` rows, returning the ``observations`` count and curve per key and ``year``.

    Days are counted from 1 January. ``status`` is ``converged``, ``at_limit`` (converged, with the parameters
    listed in ``limited`` at a bound) or ``not_converged``. Skipped seasons have a null curve and the status
    ``too_few_days`` or ``too_short_a_span``.
    """

    def fit_seasons(days: pd.Series, ndvi: pd.Series) -> pd.DataFrame:
        return _fit_batch(days, ndvi, limits)

    ship_library(df.sparkSession)
    points = F.sort_array(
        F.collect_list(F.struct(F.dayofyear("date").alias("day"), "ndvi"))
    )
    # The data is small but CPU-intensive, so fix the partition count to prevent AQE from coalescing by size.
    partitioned_df = df.withColumn("year", F.year("date")).repartition(
        task_count(df.sparkSession), *keys, "year"
    )
    seasons_df = partitioned_df.groupBy(*keys, "year").agg(
        F.count("*").alias("observations"), points.alias("points")
    )
    schema = (
        ", ".join(f"{name} double" for name in CURVE_FIELDS)
        + ", status string, limited string"
    )
    fitted_df = seasons_df.withColumn(
        "curve", F.pandas_udf(fit_seasons, schema)("points.day", "points.ndvi")
    )
    return fitted_df.select(*keys, "year", "observations", "curve.*")


def _fit_batch(days: pd.Series, ndvi: pd.Series, limits: CurveLimits) -> pd.DataFrame:
    results = np.full((len(days), len(CURVE_FIELDS)), np.nan)
    limited_params = np.full(len(days), None)
    n_obs = np.array([len(d) for d in days])
    status = np.where(
        n_obs < limits.fewest_days, "too_few_days", "too_short_a_span"
    ).astype(object)
    valid_idx = np.flatnonzero(
        [
            len(d) >= limits.fewest_days and d[-1] - d[0] >= limits.shortest_span
            for d in days
        ]
    )
    # Sort seasons by observation count to minimise padding within each chunk.
    valid_idx = valid_idx[np.argsort(n_obs[valid_idx])]
    for start in range(0, len(valid_idx), _SEASONS_PER_CHUNK):
        chunk = valid_idx[start : start + _SEASONS_PER_CHUNK]
        mask = np.arange(n_obs[chunk].max()) < n_obs[chunk, None]
        t, y = np.zeros(mask.shape), np.zeros(mask.shape)
        t[mask], y[mask] = np.concatenate(days.iloc[chunk].tolist()), np.concatenate(
            ndvi.iloc[chunk].tolist()
        )
        results[chunk], converged, at_bound = _fit_padded(t, y, mask, limits)
        status[chunk] = np.select(
            [~converged, at_bound.any(axis=1)],
            ["not_converged", "at_limit"],
            "converged",
        )
        limited_params[chunk] = [
            ",".join(f for f, flag in zip(CURVE_FIELDS, row) if flag) or None
            for row in at_bound
        ]
    return pd.DataFrame(results, columns=CURVE_FIELDS).assign(
        status=status, limited=limited_params
    )


def _fit_padded(
    t: np.ndarray, y: np.ndarray, mask: np.ndarray, limits: CurveLimits
) -> tuple[np.ndarray, ...]:
    """Run a multi-start fit per season (row), and return the best curves, convergence flags and active bounds."""
    y_min = np.min(y, axis=1, where=mask, initial=1)
    y_max = np.max(y, axis=1, where=mask, initial=-1)
    slack = limits.level_slack * (y_max - y_min)
    lower, upper = zip(limits.rise_days, limits.rates, limits.season_days, limits.rates)
    bounds = np.stack(
        [
            _parameters(y_min - slack, 0, *lower),
            _parameters(y_max, y_max - y_min + slack, *upper),
        ]
    )

    # Initial guesses: a season spanning all days in the upper half of the NDVI range, and one centred on the peak.
    is_green = mask & (y >= ((y_min + y_max) / 2)[:, None])
    first_day = np.min(t, axis=1, where=is_green, initial=366)
    last_day = np.max(t, axis=1, where=is_green, initial=1)
    max_ndvi_day = np.min(t, axis=1, where=mask & (y == y_max[:, None]), initial=366)
    guesses = [(first_day - 5, last_day - first_day + 10), (max_ndvi_day - 45, 90)]
    initial_params = (
        _parameters(y_min, y_max - y_min, rise_day, 0.08, length, 0.08)
        for rise_day, length in guesses
    )

    results = [
        _levenberg_marquardt(np.clip(p0, *bounds), bounds, t, y, mask, limits)
        for p0 in initial_params
    ]
    fits, losses, converged = map(np.array, zip(*results))
    best_idx = np.argmin(losses, axis=0), np.arange(len(t))
    params = fits[best_idx]
    at_bound = (params == bounds).any(axis=0)
    peak_day = 1 + np.argmax(
        np.subtract(*_logistics(params, np.arange(1.0, 367.0))), axis=1
    )
    params[:, 4] += params[:, 2]
    mse = losses[best_idx] / mask.sum(axis=1)
    variance = np.var(y, axis=1, where=mask)
    r2 = 1 - mse / np.where(variance > 1e-18, variance, np.nan)
    return (
        np.column_stack([params, peak_day, np.sqrt(mse), r2]),
        converged[best_idx],
        at_bound,
    )


def _parameters(*values: np.ndarray | float) -> np.ndarray:
    """Stack base, amplitude, rise day, rise rate, days from rise to fall, and fall rate into a row per season."""
    return np.column_stack(np.broadcast_arrays(*values))


def _levenberg_marquardt(
    params: np.ndarray,
    bounds: np.ndarray,
    t: np.ndarray,
    y: np.ndarray,
    mask: np.ndarray,
    limits: CurveLimits,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run bounded Levenberg-Marquardt, and return the parameters, squared errors and convergence flags.

    Each season has its own damping, and stops when the loss plateaus or does not improve at maximum damping.
    """

    def compute_residuals(candidate: np.ndarray, idx: np.ndarray) -> np.ndarray:
        rising, falling = _logistics(candidate, t[idx])
        return (
            y[idx] - candidate[:, :1] - candidate[:, 1:2] * (rising - falling)
        ) * mask[idx]

    active = np.arange(len(t))
    converged = np.zeros(len(t), bool)
    residuals = compute_residuals(params, active)
    damping = np.full(len(t), 0.01)
    scale = np.full(params.shape, 1e-9)
    for _ in range(limits.most_steps):
        current, (lower, upper) = params[active], bounds[:, active]
        jacobian = _jacobian(current, t[active]) * mask[active, None, :]
        neg_grad = (jacobian @ residuals[active, :, None])[:, :, 0]
        is_free = ~(
            ((current <= lower) & (neg_grad < 0))
            | ((current >= upper) & (neg_grad > 0))
        )
        jacobian *= is_free[:, :, None]
        hessian = jacobian @ jacobian.transpose(0, 2, 1)
        # Moré's scaling prevents huge steps in parameters whose derivatives have become negligible.
        scale[active] = np.maximum(
            scale[active], np.diagonal(hessian, axis1=1, axis2=2)
        )
        hessian += (
            np.eye(params.shape[1])
            * damping[active, None, None]
            * scale[active, None, :]
        )
        trial = np.clip(
            current
            + np.linalg.solve(hessian, (neg_grad * is_free)[:, :, None])[:, :, 0],
            lower,
            upper,
        )
        trial_residuals = compute_residuals(trial, active)
        loss = (residuals[active] ** 2).sum(axis=1)
        reduction = loss - (trial_residuals**2).sum(axis=1)
        accepted = reduction > 0
        params[active[accepted]], residuals[active[accepted]] = (
            trial[accepted],
            trial_residuals[accepted],
        )
        converged[active] = np.where(
            accepted,
            reduction <= limits.tolerance * loss,
            damping[active] >= _MOST_DAMPING,
        )
        # A loss reduction far below the linear prediction means the step overshot, even if it was accepted.
        good_step = accepted & (
            reduction > ((trial - current) * neg_grad).sum(axis=1) / 4
        )
        damping[active] = np.maximum(
            np.where(good_step, damping[active] / 3, damping[active] * 4),
            _LEAST_DAMPING,
        )
        if not len(active := np.flatnonzero(~converged)):
            break
    return params, (residuals**2).sum(axis=1), converged


def _logistics(params: np.ndarray, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, _, rise_day, rise_rate, length, fall_rate = params.T[:, :, None]
    return 1 / (1 + np.exp(rise_rate * (rise_day - t))), 1 / (
        1 + np.exp(fall_rate * (rise_day + length - t))
    )


def _jacobian(params: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Return the curve's partial derivative for each parameter, with shape (seasons, parameters, days)."""
    _, amplitude, rise_day, rise_rate, length, fall_rate = params.T[:, :, None]
    rising, falling = _logistics(params, t)
    d_rising = amplitude * rising * (1 - rising)
    d_falling = amplitude * falling * (1 - falling)
    derivatives = [
        np.ones_like(t),
        rising - falling,
        d_falling * fall_rate - d_rising * rise_rate,
        d_rising * (t - rise_day),
        d_falling * fall_rate,
        d_falling * (rise_day + length - t),
    ]
    return np.stack(derivatives, axis=1)
