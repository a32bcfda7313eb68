"""Yield regressions with coefficient inference, fit statistics and residual diagnostics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.models import presets
from acrewatch.models.linear import OlsFit
from acrewatch.models.presets import (
    YIELD,
    YIELD_MODELS,
    YieldModel,
    get_model_columns,
    diagnose,
    fit_all,
)
from acrewatch.sources.annual_table import (
    ARCHIVE,
    normalize_annual_columns,
    find_missing_columns,
    read_annual,
    read_site_years,
)
from acrewatch.sources.inputs import small_table
from acrewatch.sources.store import Store

COEFFICIENTS_SCHEMA = (
    "term string, n bigint, estimate double, std_error double, t_value double, p_value double, "
    "ci_low double, ci_high double"
)
STATISTICS_SCHEMA = (
    "model string, n bigint, df_model bigint, df_resid bigint, r2 double, adj_r2 double, f_value double, "
    "f_p_value double, log_likelihood double, aic double, bic double"
)
DIAGNOSTICS_SCHEMA = (
    "model string, n bigint, skew double, kurtosis double, jarque_bera double, jarque_bera_p double, "
    "omnibus double, omnibus_p double, durbin_watson double, condition_number double"
)


def report_model(annual: DataFrame, model: YieldModel, store: Store) -> DataFrame:
    """Fit a model, write its coefficients, fit statistics and diagnostics, and return the coefficients."""
    spark = store.spark
    fits = {model: model.fit(annual)}
    store.write(f"{model.name}_model_statistics", _fit_statistics_table(spark, fits))
    store.write(
        f"{model.name}_model_diagnostics",
        small_table(spark, diagnose(annual, fits), DIAGNOSTICS_SCHEMA),
    )
    coefficients = small_table(spark, fits[model].coefficients(), COEFFICIENTS_SCHEMA)
    return store.write(f"{model.name}_model_coefficients", coefficients)


def _report_from_stored_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    model: YieldModel,
    out_dir: str | None,
) -> DataFrame:
    return report_model(
        read_annual(spark, data_dir, ["row_id", *model.columns], table),
        model,
        Store(spark, out_dir),
    )


def _read_for_all_models(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the table with missing feature columns set to null, so only the models that need them are skipped."""
    site_years = read_site_years(spark, data_dir, table)
    columns = get_model_columns(YIELD_MODELS)
    null_cols = {
        name: F.lit(None)
        for name in find_missing_columns(site_years, columns)
        if name != YIELD
    }
    return normalize_annual_columns(
        site_years.withColumns(null_cols), ["row_id", *columns]
    )


def _fit_statistics_table(
    spark: SparkSession, fits: Mapping[YieldModel, OlsFit]
) -> DataFrame:
    return small_table(
        spark,
        [{"model": m.name, **fit.statistics()} for m, fit in fits.items()],
        STATISTICS_SCHEMA,
    )


def peak_yield_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    table: str = ARCHIVE,
) -> DataFrame:
    """Regress yield on annual peak NDVI, RVI and temperature."""
    return _report_from_stored_table(spark, data_dir, table, presets.PEAK, out_dir)


def july_yield_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    table: str = ARCHIVE,
) -> DataFrame:
    """Regress yield on July mean NDVI, RVI and temperature."""
    return _report_from_stored_table(spark, data_dir, table, presets.JULY, out_dir)


def water_heat_yield_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    table: str = ARCHIVE,
) -> DataFrame:
    """Regress yield on July NDVI, RVI, precipitation and degree days, for years with July data."""
    return _report_from_stored_table(
        spark, data_dir, table, presets.WATER_HEAT, out_dir
    )


def synergy_yield_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    table: str = ARCHIVE,
) -> DataFrame:
    """Regress yield on July NDVI, RVI, their interaction term and degree days, for years with July data."""
    return _report_from_stored_table(spark, data_dir, table, presets.SYNERGY, out_dir)


def model_fit_statistics(
    spark: SparkSession, data_dir: str, *, table: str = ARCHIVE
) -> DataFrame:
    """Return the in-sample R-squared, F-test and information criteria for all six models."""
    return _fit_statistics_table(
        spark, fit_all(_read_for_all_models(spark, data_dir, table))
    )


def model_residual_diagnostics(
    spark: SparkSession, data_dir: str, *, table: str = ARCHIVE
) -> DataFrame:
    """Check all six models for non-normal residuals, serial correlation and ill-conditioned features."""
    annual = _read_for_all_models(spark, data_dir, table)
    return small_table(spark, diagnose(annual, fit_all(annual)), DIAGNOSTICS_SCHEMA)
