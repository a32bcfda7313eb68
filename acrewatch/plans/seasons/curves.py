"""NDVI models: harmonic regression, growth curves, profile clustering and prediction from radar."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.functions.dates import calendar_parts
from acrewatch.models.clustering import assign_clusters
from acrewatch.models.grouped import fit_groups
from acrewatch.models.growth_curve import CurveLimits, fit_growth_curves
from acrewatch.models.splines import fit_splines
from acrewatch.operators.zonal import ZONE
from acrewatch.plans.observations import Observations
from acrewatch.plans.seasons.greenness import optical_radar_matchups
from acrewatch.settings import DEFAULT_STUDY, Study
from acrewatch.sources.workspace import materialize

# The harmonic model measures time in years since this epoch and requires a full year of observations.
HARMONIC_EPOCH = date(2015, 1, 1)
DAYS_PER_YEAR = 365.25
FEWEST_WAVE_DAYS, SHORTEST_WAVE_SPAN = 12, 365

SEASON_PROFILE = {
    5: "ndvi_may",
    6: "ndvi_jun",
    7: "ndvi_jul",
    8: "ndvi_aug",
    9: "ndvi_sep",
}


def seasonal_ndvi_models(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Fit an annual harmonic and linear trend to each site's NDVI to separate long-term change from seasonality."""
    obs = Observations.read(spark, data_dir, study, ["optical"])
    years = F.datediff("date", F.lit(HARMONIC_EPOCH)) / DAYS_PER_YEAR
    terms = {
        "trend": years,
        "cosine": F.cos(math.tau * years),
        "sine": F.sin(math.tau * years),
    }
    span = F.datediff(F.max("date"), F.min("date")).alias("span")
    fits_df = fit_groups(
        obs.green_days().withColumns(terms), [ZONE], "ndvi", list(terms), span
    )

    fit = F.when(
        (F.col("n") >= FEWEST_WAVE_DAYS) & (F.col("span") >= SHORTEST_WAVE_SPAN),
        F.col("fit"),
    )
    amplitude = F.hypot("fit.cosine", "fit.sine").alias("amplitude")
    harmonics_df = fits_df.withColumn("fit", fit).select(
        ZONE, "n", "fit.intercept", "fit.trend", amplitude, "fit.rmse"
    )
    return obs.to_sites(harmonics_df)


def growth_curve_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    limits: CurveLimits = CurveLimits(),
) -> DataFrame:
    """Fit a double sigmoid curve to the observed NDVI of each site and year.

    ``base`` is the bare-soil level and ``amplitude`` is the crop's contribution above it. ``rise_day`` and
    ``fall_day`` are the inflection points as days of the year, and the rates are per day.
    ``status`` reports whether the fit converged, or why a season has no curve.
    """
    obs = Observations.read(spark, data_dir, study, ["optical"])
    return obs.to_sites(fit_growth_curves(obs.green_days(), [ZONE], limits))


def growth_pattern_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    clusters: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster site-years by monthly NDVI from May to September, with cluster labels ordered by July NDVI.

    The profiles distinguish late, dense crops such as corn from early grain and pasture.
    """
    obs = Observations.read(spark, data_dir, study)
    month_aggs = (
        F.avg(F.when(F.col("month") == m, F.col("ndvi"))).alias(name)
        for m, name in SEASON_PROFILE.items()
    )
    daily_df = obs.series().select(ZONE, "ndvi", *calendar_parts(F.col("date")))
    profiles_df = materialize(
        obs.to_sites(daily_df.groupBy(ZONE, "year").agg(*month_aggs).dropna())
    )
    return assign_clusters(
        profiles_df, list(SEASON_PROFILE.values()), clusters, "ndvi_jul", seed
    )


def ndvi_from_radar(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    test_from: date = date(2022, 1, 1),
) -> DataFrame:
    """Predict NDVI from radar, which is unaffected by clouds, for dates on or after ``test_from``.

    The model is trained on earlier dates. ``baseline`` is the training set's mean NDVI, for comparison.
    """
    matched_df = optical_radar_matchups(spark, data_dir, study=study).where(
        "radar_date IS NOT NULL"
    )
    pairs_df = materialize(matched_df.withColumn("day", F.dayofyear("date")))
    train_df = pairs_df.where(F.col("date") < test_from)
    test_df = pairs_df.where(F.col("date") >= test_from)
    model = fit_splines(train_df, "ndvi", ["vv", "vh", "rvi", "day"], pieces=8)
    return model.predict(test_df, "predicted").select(
        "site_id",
        "date",
        "ndvi",
        F.lit(model.target_mean).alias("baseline"),
        F.least(F.greatest("predicted", F.lit(-1.0)), F.lit(1.0)).alias("predicted"),
    )
