"""The six yield model presets, each defined by its features and a row filter on the site-year table."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatch.functions.agronomy import fusion_index
from acrewatch.models.diagnostics import residual_sums, residual_tests
from acrewatch.models.linear import FitError, OlsFit, fit_ols
from acrewatch.models.moments import Moments, moments_by_variant
from acrewatch.operators.filters import all_finite, is_positive

log = logging.getLogger(__name__)

YIELD = "yield_bu_acre"
INTERACTION_COLUMN = "interaction"


def with_interaction_term(annual_df: DataFrame) -> DataFrame:
    """Add the product of July NDVI and RVI if both columns are present."""
    if not {"july_ndvi", "july_rvi"} <= set(annual_df.columns):
        return annual_df
    return annual_df.withColumn(
        INTERACTION_COLUMN, fusion_index(F.col("july_ndvi"), F.col("july_rvi"))
    )


@dataclass(frozen=True)
class YieldModel:
    """A regression of yield on features of the site-year table.

    Attributes:
        green_only: Keep only rows with positive July NDVI. Years without July data are zero-filled.
        standardized: Report coefficients for z-scored features.
        min_rows: Minimum number of training rows. Applies only if it exceeds the number of terms.
    """

    name: str
    features: tuple[str, ...]
    green_only: bool = False
    standardized: bool = False
    min_rows: int = 0

    @property
    def columns(self) -> tuple[str, ...]:
        """The stored columns that the model reads."""
        return (YIELD, *(name for name in self.features if name != INTERACTION_COLUMN))

    def can_score(self) -> Column:
        is_complete = all_finite(self.features)
        return (
            is_complete & is_positive("july_ndvi") if self.green_only else is_complete
        )

    def can_learn_from(self) -> Column:
        return self.can_score() & all_finite([YIELD])

    def training_rows(self, annual_df: DataFrame) -> DataFrame:
        return with_interaction_term(annual_df).where(self.can_learn_from())

    def fit(self, annual_df: DataFrame) -> OlsFit:
        return fit_ols(
            self.training_rows(annual_df),
            YIELD,
            self.features,
            self.min_rows,
            self.standardized,
        )


PEAK = YieldModel("peak", ("max_ndvi", "max_rvi", "max_temp"))
JULY = YieldModel("july", ("july_ndvi", "july_rvi", "july_temp"))
WATER_HEAT = YieldModel(
    "water_heat", ("july_ndvi", "july_rvi", "july_precip", "july_gdd"), green_only=True
)
SYNERGY = YieldModel(
    "synergy",
    ("july_ndvi", "july_rvi", INTERACTION_COLUMN, "july_gdd"),
    green_only=True,
)
INTERACTION = YieldModel("interaction", SYNERGY.features)
STANDARDIZED = YieldModel(
    "standardized", ("july_ndvi", "july_rvi", "july_gdd"), standardized=True, min_rows=5
)

YIELD_MODELS = (PEAK, JULY, WATER_HEAT, SYNERGY, INTERACTION, STANDARDIZED)


def get_model_columns(models: Sequence[YieldModel]) -> list[str]:
    return list(dict.fromkeys(name for model in models for name in model.columns))


def fit_all(
    annual_df: DataFrame, models: Sequence[YieldModel] = YIELD_MODELS
) -> dict[YieldModel, OlsFit]:
    """Fit each model on its own training rows in a single scan, skipping models that cannot be fitted."""
    variants = [([*model.features, YIELD], model.can_learn_from()) for model in models]
    summaries = dict(
        moments_by_variant(with_interaction_term(annual_df), variants).collect()
    )
    fits = {}
    for index, model in enumerate(models):
        try:
            if index not in summaries:
                raise FitError("There are no complete rows")
            moments = Moments.from_row(summaries[index], len(model.features) + 1)
            fits[model] = OlsFit(
                moments, model.features, model.min_rows, model.standardized
            )
        except FitError as error:
            log.warning("Leaving out the %s model: %s", model.name, error)
    return fits


def diagnose(annual_df: DataFrame, fits: Mapping[YieldModel, OlsFit]) -> list[dict]:
    """Compute each fit's residual tests and condition number in one scan, ordering residuals by ``row_id``."""

    def residual_column(model: YieldModel) -> Column:
        return F.when(
            model.can_learn_from(), F.col(YIELD) - fits[model].model.predicted()
        ).alias(model.name)

    test_results = {}
    if imperfect_models := [model for model, fit in fits.items() if not fit.is_perfect]:
        wide_df = with_interaction_term(annual_df).select(
            F.col("row_id").alias("position"), *map(residual_column, imperfect_models)
        )
        residuals_df = wide_df.unpivot("position", None, "model", "residual").where(
            "residual IS NOT NULL"
        )
        test_results = {
            sums.model: residual_tests(sums)
            for sums in residual_sums(residuals_df).collect()
        }
    return [
        {
            "model": model.name,
            "n": fit.n,
            "condition_number": fit.condition_number(),
            **test_results.get(model.name, {}),
        }
        for model, fit in fits.items()
    ]
