"""Yield modelling jobs that run on a stored site-year table.

Every job takes the name of that ``table`` and also accepts its legacy column names.
"""

from acrewatch.plans.modelling.analysis import (
    fusion_analysis,
    peak_analysis,
    yield_trend_bands,
)
from acrewatch.plans.modelling.backtest import in_season_backtest
from acrewatch.plans.modelling.forecasts import (
    forecast_site_yields,
    forecast_unreported_yields,
)
from acrewatch.plans.modelling.holdouts import (
    county_fold_validation,
    nonlinear_yield_model,
    year_out_validation,
)
from acrewatch.plans.modelling.regressions import (
    july_yield_model,
    model_fit_statistics,
    model_residual_diagnostics,
    peak_yield_model,
    synergy_yield_model,
    water_heat_yield_model,
)
from acrewatch.plans.modelling.report import (
    collected_yield_report,
    interaction_predictions,
    standardized_features,
    yield_report,
    yield_report_accuracy,
    yield_report_impact,
    yield_report_label_errors,
)
from acrewatch.plans.modelling.saved_reports import saved_csv_yield_report
from acrewatch.plans.modelling.variants import (
    bootstrap_model_intervals,
    ridge_yield_path,
    robust_yield_model,
    state_yield_models,
)

__all__ = [
    "bootstrap_model_intervals",
    "collected_yield_report",
    "county_fold_validation",
    "forecast_site_yields",
    "forecast_unreported_yields",
    "fusion_analysis",
    "in_season_backtest",
    "interaction_predictions",
    "july_yield_model",
    "model_fit_statistics",
    "model_residual_diagnostics",
    "nonlinear_yield_model",
    "peak_analysis",
    "peak_yield_model",
    "ridge_yield_path",
    "robust_yield_model",
    "saved_csv_yield_report",
    "standardized_features",
    "state_yield_models",
    "synergy_yield_model",
    "water_heat_yield_model",
    "year_out_validation",
    "yield_report",
    "yield_report_accuracy",
    "yield_report_impact",
    "yield_report_label_errors",
    "yield_trend_bands",
]
