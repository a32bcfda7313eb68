"""Yield regression variants: per-state, ridge, Huber and cluster bootstrap."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.models.bootstrap import cluster_bootstrap
from acrewatch.models.grouped import fit_groups
from acrewatch.models.linear import CONFIDENCE, fit_ridge
from acrewatch.models.moments import Moments
from acrewatch.models.presets import (
    STANDARDIZED,
    SYNERGY,
    WATER_HEAT,
    YIELD,
    YieldModel,
)
from acrewatch.models.robust import fit_huber
from acrewatch.operators.yields import COUNTY_KEY
from acrewatch.sources.annual_table import ARCHIVE, read_annual
from acrewatch.sources.inputs import small_table
from acrewatch.sources.workspace import cached

STATE_MODEL = YieldModel("state", STANDARDIZED.features, green_only=True, min_rows=5)


def state_yield_models(
    spark: SparkSession, data_dir: str, *, table: str = ARCHIVE
) -> DataFrame:
    """Fit the July model per state to compare the effects of NDVI and temperature.

    States with insufficient data to determine the model are returned with null coefficients.
    """
    annual_df = read_annual(
        spark, data_dir, ["state_name", *STATE_MODEL.columns], table
    )
    train_df = STATE_MODEL.training_rows(annual_df).where("state_name IS NOT NULL")
    fit = F.when(F.col("n") >= STATE_MODEL.min_rows, F.col("fit"))
    return fit_groups(train_df, ["state_name"], YIELD, STATE_MODEL.features).select(
        "state_name",
        "n",
        fit["intercept"].alias("intercept"),
        *(
            fit[name].alias(f"{name.removeprefix('july_')}_coef")
            for name in STATE_MODEL.features
        ),
        fit["r2"].alias("r2"),
    )


def ridge_yield_path(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = ARCHIVE,
    powers: Sequence[int] = (-3, -2, -1, 0),
) -> DataFrame:
    """Return the synergy model's standardized ridge coefficients for each penalty ``10 ** power``.

    The radar index has low variance, so its interaction with NDVI is nearly collinear with NDVI itself.
    Without regularization, the two coefficients are large and have opposite signs.
    """
    train_df = SYNERGY.training_rows(
        read_annual(spark, data_dir, SYNERGY.columns, table)
    )
    moments = Moments.of(train_df, [*SYNERGY.features, YIELD])
    rows = []
    for power in powers:
        terms, rmse = fit_ridge(moments, SYNERGY.features, 10.0**power)
        rows += [
            {"penalty_power": power, "term": term, "estimate": b, "rmse": rmse}
            for term, b in terms.items()
        ]
    return small_table(
        spark, rows, "penalty_power int, term string, estimate double, rmse double"
    )


def robust_yield_model(
    spark: SparkSession, data_dir: str, *, table: str = ARCHIVE, threshold: float = 15.0
) -> DataFrame:
    """Fit the water and heat model with Huber loss to limit the influence of outliers such as hail losses.

    The loss is linear rather than quadratic for residuals beyond ``threshold`` bushels per acre.
    """
    with cached(
        WATER_HEAT.training_rows(
            read_annual(spark, data_dir, WATER_HEAT.columns, table)
        )
    ) as train_df:
        ols_fit = WATER_HEAT.fit(train_df)
        model, loss = fit_huber(train_df, YIELD, ols_fit, threshold)
    rows = [
        {"term": term, "estimate": b, "n": ols_fit.n, "mean_loss": loss}
        for term, b in model.terms.items()
    ]
    return small_table(
        spark, rows, "term string, estimate double, n bigint, mean_loss double"
    )


def bootstrap_model_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = ARCHIVE,
    replicates: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap standard errors and confidence intervals for the water and heat model, clustered by county.

    Sites in the same county share a yield value, so classical intervals, which assume independent
    observations, are too narrow.
    """
    annual_df = read_annual(spark, data_dir, [*COUNTY_KEY, *WATER_HEAT.columns], table)
    fit = WATER_HEAT.fit(annual_df)
    counties, refits = cluster_bootstrap(
        WATER_HEAT.training_rows(annual_df), COUNTY_KEY, YIELD, fit, replicates, seed
    )

    def estimate_uncertainty(term: str) -> dict:
        if len(refits) < 2:
            return {}
        estimates = [refit.terms[term] for refit in refits]
        ci_low, ci_high = np.quantile(
            estimates, [(1 - CONFIDENCE) / 2, (1 + CONFIDENCE) / 2]
        )
        return {
            "std_error": np.std(estimates, ddof=1),
            "ci_low": ci_low,
            "ci_high": ci_high,
        }

    rows = [
        {"term": t, "counties": counties, "estimate": b, **estimate_uncertainty(t)}
        for t, b in fit.model.terms.items()
    ]
    return small_table(
        spark,
        rows,
        "term string, counties bigint, estimate double, std_error double, ci_low double, ci_high double",
    )
