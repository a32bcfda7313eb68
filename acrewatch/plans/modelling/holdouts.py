"""Evaluation of the yield models on held-out years and counties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.models.presets import (
    JULY,
    PEAK,
    SYNERGY,
    WATER_HEAT,
    YIELD,
    get_model_columns,
    with_interaction_term,
)
from acrewatch.models.splines import fit_splines
from acrewatch.models.validation import cross_validate
from acrewatch.operators.filters import complete_cases, is_positive
from acrewatch.operators.joins import broadcast_if_small
from acrewatch.operators.yields import COUNTY_KEY
from acrewatch.sources.annual_table import ARCHIVE, read_annual
from acrewatch.sources.numbering import with_global_row_number

CANDIDATE_MODELS = (PEAK, JULY, WATER_HEAT, SYNERGY)


def year_out_validation(
    spark: SparkSession, data_dir: str, *, table: str = ARCHIVE
) -> DataFrame:
    """Run leave-one-year-out cross-validation of the water and heat model, and return its error per year."""
    samples = WATER_HEAT.training_rows(
        read_annual(spark, data_dir, ["crop_year", *WATER_HEAT.columns], table)
    )
    return cross_validate(
        samples, "crop_year", YIELD, {WATER_HEAT.name: WATER_HEAT.features}
    ).drop("model")


def county_fold_validation(
    spark: SparkSession, data_dir: str, *, table: str = ARCHIVE, folds: int = 5
) -> DataFrame:
    """Compare four models on the same rows using k-fold cross-validation grouped by county.

    Counties are assigned to folds round-robin in name order. A county is never split across folds,
    because its locations share a yield that would leak into the test set.
    """
    columns = get_model_columns(CANDIDATE_MODELS)
    annual = read_annual(spark, data_dir, [*COUNTY_KEY, *columns], table).dropna(
        subset=COUNTY_KEY
    )
    samples = with_interaction_term(
        complete_cases(annual, columns).where(is_positive("july_ndvi"))
    )
    numbered_counties = with_global_row_number(
        samples.select(*COUNTY_KEY).distinct(), COUNTY_KEY
    )
    county_folds = numbered_counties.select(
        *COUNTY_KEY, (F.col("number") % folds).cast("int").alias("fold")
    )
    samples_with_fold = samples.join(
        broadcast_if_small(county_folds, numbered_counties.count()), COUNTY_KEY
    )
    errors = cross_validate(
        samples_with_fold,
        "fold",
        YIELD,
        {model.name: model.features for model in CANDIDATE_MODELS},
    )
    return errors.drop("train_rows", "bias")


def nonlinear_yield_model(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = ARCHIVE,
    last_training_year: int = 2021,
) -> DataFrame:
    """Return spline and linear model predictions for the years after ``last_training_year``.

    Heat and rain improve yield only up to a point, which a linear model cannot capture.
    """
    samples = WATER_HEAT.training_rows(
        read_annual(
            spark, data_dir, ["row_id", "crop_year", *WATER_HEAT.columns], table
        )
    )
    is_training = F.col("crop_year") <= last_training_year
    linear_model = WATER_HEAT.fit(samples.where(is_training)).model
    spline_model = fit_splines(samples.where(is_training), YIELD, WATER_HEAT.features)
    return spline_model.predict(samples.where(~is_training), "predicted").select(
        "row_id",
        F.col(YIELD).alias("actual"),
        linear_model.predicted().alias("linear_predicted"),
        "predicted",
    )
