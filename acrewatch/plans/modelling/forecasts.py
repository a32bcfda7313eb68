"""Yield forecasts from the water and heat model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.models.linear import LinearModel
from acrewatch.models.presets import WATER_HEAT, YIELD
from acrewatch.operators.filters import all_finite
from acrewatch.plans.counties import SiteYields
from acrewatch.plans.modelling.report import ROW_KEY
from acrewatch.plans.observations import Observations
from acrewatch.settings import DEFAULT_STUDY, Study
from acrewatch.sources.annual_table import ARCHIVE, read_annual
from acrewatch.sources.store import Store

MODEL_TABLE = "water_heat_model"


def forecast_unreported_yields(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    table: str = ARCHIVE,
) -> DataFrame:
    """Write a forecast with a 95% prediction interval for every site-year that has features but no yield."""
    # A prediction interval needs at least one residual degree of freedom (one more row than model terms).
    model = replace(WATER_HEAT, min_rows=len(WATER_HEAT.features) + 2)
    annual = read_annual(spark, data_dir, [*ROW_KEY, *model.columns], table)
    fit = model.fit(annual)
    predicted = fit.model.predicted()
    margin = fit.margin(for_one_observation=True)
    forecasts = annual.where(model.can_score() & ~all_finite([YIELD])).select(
        *ROW_KEY,
        predicted.alias("predicted"),
        (predicted - margin).alias("pi_low"),
        (predicted + margin).alias("pi_high"),
    )
    return Store(spark, out_dir).write("unreported_yield_forecasts", forecasts)


def forecast_site_yields(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    table: str = ARCHIVE,
) -> DataFrame:
    """Train on the stored seasons, save the model, and write its forecast for every monitored site and year.

    Scoring reloads the model from the store, so the saved model is enough to reproduce the forecasts.
    """
    observations = Observations.read(spark, data_dir, study)
    yields = SiteYields.read(spark, data_dir, study)
    store = Store(spark, out_dir)
    WATER_HEAT.fit(read_annual(spark, data_dir, WATER_HEAT.columns, table)).model.save(
        store, MODEL_TABLE
    )
    site_years = yields.attach(observations.site_years())
    return store.write(
        "site_yield_forecasts",
        score_site_years(site_years, LinearModel.load(store, MODEL_TABLE)),
    )


def score_site_years(site_years: DataFrame, model: LinearModel) -> DataFrame:
    """Apply a saved water and heat model to rows of the annual table."""
    # Without weather data, July precipitation and degree days are placeholder zeros and must not be scored.
    predicted = F.when(
        WATER_HEAT.can_score() & F.isnotnull("max_temp"), model.predicted()
    )
    actual = F.col("yield")
    return site_years.select(
        "site_id",
        "year",
        actual.alias("actual"),
        predicted.alias("predicted"),
        (predicted - actual).alias("error"),
    )
