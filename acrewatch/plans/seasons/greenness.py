"""Per-site NDVI time series: resampling, smoothing, phenology and radar matchups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acrewatch.functions.agronomy import rvi
from acrewatch.functions.dates import july_days_between
from acrewatch.operators.features import PEAK_TOLERANCE, first_date_at, with_year
from acrewatch.operators.series import (
    date_gaps,
    fill_calendar,
    upper_envelope,
    with_nearest,
)
from acrewatch.operators.zonal import ZONE
from acrewatch.plans.observations import Observations
from acrewatch.settings import DEFAULT_STUDY, Study


def calendar_ndvi(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Resample each site's NDVI to daily frequency, including the length of each interpolated gap."""
    obs = Observations.read(spark, data_dir, study, ["optical"])
    return obs.to_sites(fill_calendar(obs.green_days(), [ZONE], "ndvi"))


def crop_phenology(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute green-up, peak and senescence dates and the season's integrated NDVI per site and year.

    The season spans the first to the last day with NDVI at or above the midpoint of the annual minimum
    and maximum, so a mid-season dip does not end it.
    """
    obs = Observations.read(spark, data_dir, study, ["optical"])
    year_window = Window.partitionBy(ZONE, "year")
    date = F.col("date")
    ndvi = F.col("ndvi")
    green_date = F.when(ndvi >= F.col("threshold") - PEAK_TOLERANCE, date)
    seasons_df = (
        with_year(fill_calendar(obs.green_days(), [ZONE], "ndvi"))
        .withColumns(
            {
                "trough": F.min(ndvi).over(year_window),
                "peak": F.max(ndvi).over(year_window),
            }
        )
        .withColumn("threshold", (F.col("trough") + F.col("peak")) / 2)
        .withColumns(
            {
                "first": F.min(green_date).over(year_window),
                "last": F.max(green_date).over(year_window),
            }
        )
        .groupBy(ZONE, "year")
        .agg(
            F.count("*").alias("days"),
            F.max("threshold").alias("threshold"),
            F.max("first").alias("green_up"),
            first_date_at("ndvi", F.col("peak")).alias("peak_date"),
            F.max("last").alias("fade"),
            F.sum(F.when(date.between(F.col("first"), F.col("last")), ndvi)).alias(
                "season_ndvi"
            ),
        )
    )
    return obs.to_sites(seasons_df)


def ndvi_upper_envelope(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY, passes: int = 5
) -> DataFrame:
    """Compute the upper envelope of each site's observed NDVI to correct dips caused by unmasked clouds."""
    obs = Observations.read(spark, data_dir, study, ["optical"])
    return obs.to_sites(upper_envelope(obs.green_days(), [ZONE], "ndvi", passes))


def observation_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    longer_than: int = 30,
) -> DataFrame:
    """Find long gaps per site and sensor that interpolation silently fills, and count their days in July."""
    obs = Observations.read(spark, data_dir, study)
    is_observed = {
        "optical": F.isnotnull("ndvi"),
        "radar": F.isnotnull("vv") & F.isnotnull("vh"),
        "weather": F.isnotnull("temp_c"),
    }
    gaps_df = date_gaps(obs.days(), [ZONE], is_observed, longer_than).withColumnRenamed(
        "name", "sensor"
    )
    return obs.to_sites(
        gaps_df.withColumn(
            "july_days", july_days_between(F.col("last_seen"), F.col("next_seen"))
        )
    )


def optical_radar_matchups(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    max_days: int = 6,
) -> DataFrame:
    """Match each NDVI observation to the site's nearest valid radar observation within ``max_days``, if any."""
    obs = Observations.read(spark, data_dir, study, ["optical", "radar"])
    has_valid_radar = (F.col("vv") < 0) & (F.col("vh") < 0)
    matched_df = with_nearest(
        obs.days(), [ZONE], has_valid_radar, ["vv", "vh"], max_days
    ).where("ndvi IS NOT NULL")
    vv, vh = F.col("nearest.vv"), F.col("nearest.vh")
    radar_cols = [
        F.col("nearest.date").alias("radar_date"),
        vv,
        vh,
        rvi(vv, vh).alias("rvi"),
    ]
    return obs.to_sites(matched_df.select(ZONE, "date", "ndvi", *radar_cols))
