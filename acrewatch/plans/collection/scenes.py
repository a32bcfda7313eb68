"""Zonal means per sensor, scene and site bounding box. Duplicate and redelivered pixels are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.plans.observations import Observations
from acrewatch.settings import DEFAULT_STUDY, Study


def optical_scene_means(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return mean NDVI per site and scene, for scenes below the cloud cover threshold.

    NDVI is computed per pixel and then averaged. ``valid_pixels`` counts pixels with a non-null NDVI.
    """
    obs = Observations.read(spark, data_dir, study, ["optical"])
    return obs.to_sites(
        obs.scene_means("pixels", F.col("ndvi_weight").alias("valid_pixels"))
    )


def radar_scene_means(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return mean backscatter in decibels per site and radar scene, for all instrument modes."""
    obs = Observations.read(spark, data_dir, study, ["radar"])
    return obs.to_sites(obs.scene_means("pixels"))


def weather_scene_means(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return mean temperature in Celsius and precipitation in millimetres per site and daily weather grid."""
    obs = Observations.read(spark, data_dir, study, ["weather"])
    return obs.to_sites(obs.scene_means(F.col("pixels").alias("cells")))
