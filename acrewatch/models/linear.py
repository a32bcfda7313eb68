"""Least-squares regression with an intercept, solved from moments computed in one distributed pass."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatch.models.distributions import f_upper_tail, t_critical, t_two_sided
from acrewatch.models.moments import Moments
from acrewatch.sources.inputs import small_table
from acrewatch.sources.store import Store

INTERCEPT = "const"
CONFIDENCE = 0.95
P_VALUE_DIGITS = 6

# An unexplained variance ratio below this is treated as rounding error. It indicates collinearity for a
# feature, and a perfect fit for the target.
RELATIVE_TOLERANCE = 1e-12


class FitError(ValueError):
    """Raised when the model cannot be estimated from the data."""


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one slope per feature column."""

    intercept: float
    slopes: dict[str, float]

    @classmethod
    def through(
        cls, means: np.ndarray, features: Sequence[str], slopes: np.ndarray
    ) -> LinearModel:
        """Build a model with the given slopes that passes through ``means`` (features first, then target)."""
        return cls(
            float(means[-1] - slopes @ means[:-1]), dict(zip(features, slopes.tolist()))
        )

    @property
    def terms(self) -> dict[str, float]:
        return {INTERCEPT: self.intercept, **self.slopes}

    def predicted(self) -> Column:
        return sum(
            (F.col(name) * slope for name, slope in self.slopes.items()),
            F.lit(self.intercept),
        )

    def save(self, store: Store, table_name: str) -> None:
        rows = [
            {"position": i, "term": term, "estimate": value}
            for i, (term, value) in enumerate(self.terms.items())
        ]
        store.write(
            table_name,
            small_table(
                store.spark, rows, "position int, term string, estimate double"
            ),
        )

    @classmethod
    def load(cls, store: Store, table_name: str) -> LinearModel:
        terms = {
            row.term: row.estimate for row in sorted(store.read(table_name).collect())
        }
        return cls(terms.pop(INTERCEPT), terms)


def feature_correlations(
    moments: Moments, features: Sequence[str], min_rows: int
) -> np.ndarray:
    """Return the feature correlation matrix. Raises :class:`FitError` on too few rows or a constant feature."""
    if moments.n < min_rows:
        raise FitError(
            f"The model needs at least {min_rows} complete rows, but there are {moments.n}"
        )
    if constant_features := [
        name for name, varies in zip(features, moments.varies) if not varies
    ]:
        raise FitError(f"These features are constant: {', '.join(constant_features)}")
    norms = np.sqrt(np.diag(moments.scatter)[:-1])
    if not (np.isfinite(moments.scatter).all() and norms.all()):
        raise FitError("The values are too large or too small to be squared")
    return moments.scatter[:-1, :-1] / np.outer(norms, norms)


class OlsFit:
    """An ordinary least-squares fit with classical inference statistics.

    ``moments`` covers the features followed by the target. A ``standardized`` fit reports coefficients for
    z-scored features so that they are comparable; ``model`` always takes the unscaled columns.
    """

    def __init__(
        self,
        moments: Moments,
        features: Sequence[str],
        min_rows: int = 0,
        standardized: bool = False,
    ):
        correlations = feature_correlations(
            moments, features, max(min_rows, len(features) + 1)
        )
        if np.linalg.eigvalsh(correlations)[0] < RELATIVE_TOLERANCE:
            raise FitError(f"These features are collinear: {', '.join(features)}")
        norms = np.sqrt(np.diag(moments.scatter)[:-1])
        self._factor = np.linalg.cholesky(correlations) * norms[:, None]
        self._whitener = np.linalg.inv(self._factor)
        projection = self._whitener @ moments.scatter[:-1, -1]

        self.n = moments.n
        self.df_model = len(features)
        self.df_resid = moments.n - len(features) - 1
        self.moments = moments
        self.model = LinearModel.through(
            moments.mean, features, self._whitener.T @ projection
        )
        self._centre = moments.mean[:-1] if standardized else np.zeros(len(features))
        self._scale = moments.stddev[:-1] if standardized else np.ones(len(features))

        total_ss = float(moments.scatter[-1, -1]) if moments.varies[-1] else 0.0
        residual_ss = total_ss - float(projection @ projection)
        self.ssr = (
            residual_ss
            if self.df_resid > 0 and residual_ss > RELATIVE_TOLERANCE * total_ss
            else 0.0
        )
        self.r2 = 1 - self.ssr / total_ss if total_ss else None

    @property
    def is_perfect(self) -> bool:
        """Whether the residual sum of squares is zero, so uncertainty cannot be estimated."""
        return self.ssr == 0

    def coefficients(self) -> list[dict]:
        """Return each estimate and, unless the fit is perfect, its standard error, t-test and confidence interval."""
        slopes = np.array(list(self.model.slopes.values()))
        estimates = [
            self.model.intercept + slopes @ self._centre,
            *(slopes * self._scale),
        ]
        rows = [
            {"term": term, "n": self.n, "estimate": float(b)}
            for term, b in zip(self.model.terms, estimates)
        ]
        if self.is_perfect:
            return rows
        origin = self._whitener @ (self._centre - self.moments.mean[:-1])
        variance_factors = [
            1 / self.n + origin @ origin,
            *((self._whitener**2).sum(axis=0) * self._scale**2),
        ]
        critical_value = t_critical(CONFIDENCE, self.df_resid)
        for row, factor in zip(rows, variance_factors):
            std_error = math.sqrt(factor * self.ssr / self.df_resid)
            t_value = row["estimate"] / std_error
            row.update(
                std_error=std_error,
                t_value=t_value,
                p_value=round(t_two_sided(t_value, self.df_resid), P_VALUE_DIGITS),
                ci_low=row["estimate"] - critical_value * std_error,
                ci_high=row["estimate"] + critical_value * std_error,
            )
        return rows

    def statistics(self) -> dict:
        """Return R-squared and, unless the fit is perfect, the F-test and information criteria."""
        n, k = self.n, self.df_model + 1
        base_stats = {
            "n": n,
            "df_model": self.df_model,
            "df_resid": self.df_resid,
            "r2": self.r2,
        }
        if self.is_perfect:
            return base_stats
        f_value = (self.r2 / self.df_model) / ((1 - self.r2) / self.df_resid)
        log_likelihood = -n / 2 * (math.log(2 * math.pi * self.ssr / n) + 1)
        return base_stats | {
            "adj_r2": 1 - (1 - self.r2) * (n - 1) / self.df_resid,
            "f_value": f_value,
            "f_p_value": round(
                f_upper_tail(f_value, self.df_model, self.df_resid), P_VALUE_DIGITS
            ),
            "log_likelihood": log_likelihood,
            "aic": 2 * k - 2 * log_likelihood,
            "bic": k * math.log(n) - 2 * log_likelihood,
        }

    def condition_number(self) -> float:
        """Return the design matrix's condition number (with intercept) via a small factor of equal singular values."""
        means = (self.moments.mean[:-1] - self._centre) / self._scale
        lower_block = np.column_stack(
            [np.zeros(self.df_model), self._factor.T / self._scale]
        )
        return float(
            np.linalg.cond(
                np.vstack([math.sqrt(self.n) * np.append(1, means), lower_block])
            )
        )

    def margin(self, for_one_observation: bool) -> Column:
        """Return each row's prediction interval (one observation) or confidence interval (mean) half-width."""
        centred_cols = [
            F.col(name) - mean
            for name, mean in zip(self.model.slopes, self.moments.mean.tolist())
        ]
        whitened = (
            sum(col * weight for col, weight in zip(centred_cols, row))
            for row in self._whitener.tolist()
        )
        leverage = sum((value**2 for value in whitened), F.lit(1 / self.n))
        variance = (
            self.ssr
            / self.df_resid
            * (1 + leverage if for_one_observation else leverage)
        )
        return t_critical(CONFIDENCE, self.df_resid) * F.sqrt(variance)


def fit_ols(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    min_rows: int = 0,
    standardized: bool = False,
) -> OlsFit:
    """Fit OLS on data with no missing values. Raises :class:`FitError` if the model cannot be estimated."""
    return OlsFit(Moments.of(df, [*features, target]), features, min_rows, standardized)


def fit_ridge(
    moments: Moments, features: Sequence[str], penalty: float
) -> tuple[dict[str, float], float]:
    """Fit ridge regression on z-scored features, minimising MSE plus ``penalty`` times the sum of squared slopes.

    Returns the coefficients on that scale and the RMSE.
    """
    n = moments.n
    gram = feature_correlations(moments, features, len(features) + 1) * (n - 1) / n
    cov_xy = moments.scatter[:-1, -1] / moments.stddev[:-1] / n
    slopes = np.linalg.solve(gram + penalty * np.eye(len(features)), cov_xy)
    mse = moments.scatter[-1, -1] / n - 2 * slopes @ cov_xy + slopes @ gram @ slopes
    terms = {INTERCEPT: float(moments.mean[-1]), **dict(zip(features, slopes.tolist()))}
    return terms, math.sqrt(max(mse, 0.0))
