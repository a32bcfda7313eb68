"""Alternative zonal aggregations over site bounding boxes, for evaluating and tuning the default method."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.functions.agronomy import decibels_to_power, rvi
from acrewatch.functions.dates import in_july
from acrewatch.functions.geometry import BoundingBox
from acrewatch.operators.features import with_year
from acrewatch.operators.filters import (
    complete_cases,
    filter_month,
    in_radar_mode,
    is_positive,
)
from acrewatch.operators.quantiles import exact_quantiles
from acrewatch.operators.zonal import (
    SCENE_KEY,
    ZONE,
    merge_totals,
    zonal_mean,
    zonal_totals,
)
from acrewatch.plans.observations import Observations, clear_pixels, select_readings
from acrewatch.settings import DEFAULT_STUDY, JULY, Study


def weighted_scene_ndvi(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return mean NDVI per site and scene, weighting each pixel by its coverage fraction."""
    obs = Observations.read(spark, data_dir, study, ["optical"])
    pixels = clear_pixels(obs.feeds["optical"], study).where(is_positive("coverage"))
    totals = zonal_totals(obs.match(pixels), ["ndvi"], weight="coverage")
    return obs.to_sites(
        totals.select(
            *SCENE_KEY, F.col("ndvi_weight").alias("total_weight"), zonal_mean("ndvi")
        )
    )


def iw_radar_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    mode: str = "IW",
) -> DataFrame:
    """Return daily backscatter and RVI for a single instrument mode, since modes differ in resolution."""
    obs = Observations.read(spark, data_dir, study, ["radar"])
    daily = obs.where(in_radar_mode(mode)).days()
    return obs.to_sites(
        daily.withColumnRenamed("radar_scenes", "scenes").withColumn(
            "rvi", rvi(daily.vv, daily.vh)
        )
    )


def radar_power_rvi(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return RVI per site and scene from both decibels (as stored) and linear power (the standard definition)."""
    obs = Observations.read(spark, data_dir, study, ["radar"])
    power_cols = {
        f"{band}_power": decibels_to_power(F.col(band)) for band in ("vv", "vh")
    }
    pixels = select_readings(
        "radar", complete_cases(obs.feeds["radar"], ["vv", "vh"]), study
    ).withColumns(power_cols)
    scene_rvi = zonal_totals(obs.match(pixels), ["vv", "vh", *power_cols]).select(
        *SCENE_KEY,
        "pixels",
        rvi(zonal_mean("vv"), zonal_mean("vh")).alias("rvi_db"),
        rvi(zonal_mean("vv_power"), zonal_mean("vh_power")).alias("rvi_power"),
    )
    return obs.to_sites(scene_rvi)


def july_ndvi_spread(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the exact p10, median and p90 of July pixel NDVI per site and year, to measure crop variability."""
    obs = Observations.read(spark, data_dir, study, ["optical"])
    pixels = clear_pixels(
        filter_month(obs.feeds["optical"], JULY, study.start, study.end), study
    )
    quantiles = exact_quantiles(
        obs.zones.match(pixels),
        [ZONE, "year"],
        "ndvi",
        {"p10": 0.1, "median": 0.5, "p90": 0.9},
    )
    return obs.to_sites(quantiles.withColumnRenamed("n", "pixels"))


def box_size_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    small_half_width: float = 0.01,
) -> DataFrame:
    """Compare peak and July NDVI per site and year between small and standard bounding boxes in a single pass.

    A large difference indicates that the standard box includes land outside the field at its centre.
    """
    if small_half_width > study.half_width:
        raise ValueError("The small box must fit inside the study's box")
    obs = Observations.read(spark, data_dir, study, ["optical"])
    in_small_box = BoundingBox.around(
        F.col("zone_lon"), F.col("zone_lat"), small_half_width
    ).holds(F.col("lon"), F.col("lat"))
    ndvi_by_box = {
        "small": F.when(in_small_box, F.col("ndvi")),
        "standard": F.col("ndvi"),
    }
    scene_totals = zonal_totals(
        obs.match(clear_pixels(obs.feeds["optical"], study)).withColumns(ndvi_by_box),
        list(ndvi_by_box),
    )
    daily = scene_totals.groupBy(ZONE, "date").agg(
        *(F.avg(zonal_mean(box)).alias(box) for box in ndvi_by_box)
    )
    long_df = daily.unpivot([ZONE, "date"], list(ndvi_by_box), "box", "ndvi").where(
        "ndvi IS NOT NULL"
    )
    return obs.to_sites(_annual_ndvi_stats(long_df, "box").drop("july_days"))


def cloud_limit_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    limits: Sequence[int] = (10, 30, 50, 70, 90),
) -> DataFrame:
    """Return observed day counts and July NDVI per site, year and cloud cover threshold.

    Each pixel is aggregated once, under the lowest threshold it passes. Only these partial aggregates are
    replicated for the higher thresholds.
    """
    obs = Observations.read(spark, data_dir, study, ["optical"])
    min_passing_limit = F.coalesce(
        *(F.when(F.col("cloud_pct") < limit, limit) for limit in sorted(limits))
    )
    pixels = clear_pixels(obs.feeds["optical"], replace(study, cloud_limit=max(limits)))
    matched_pixels = obs.match(pixels.withColumn("strictest", min_passing_limit))
    totals = zonal_totals(matched_pixels, ["ndvi"], keys=[*SCENE_KEY, "strictest"])
    totals_by_limit = totals.withColumn(
        "cloud_limit", F.explode(F.lit(sorted(set(limits))))
    ).where("cloud_limit >= strictest")
    scene_totals = merge_totals(
        totals_by_limit.drop("strictest"), [*SCENE_KEY, "cloud_limit"]
    )
    daily = scene_totals.groupBy(ZONE, "date", "cloud_limit").agg(
        F.avg(zonal_mean("ndvi")).alias("ndvi")
    )
    return obs.to_sites(_annual_ndvi_stats(daily, "cloud_limit").drop("max_ndvi"))


def _annual_ndvi_stats(daily: DataFrame, variant_col: str) -> DataFrame:
    july_ndvi = F.when(in_july(F.col("date")), F.col("ndvi"))
    return (
        with_year(daily)
        .groupBy(ZONE, "year", variant_col)
        .agg(
            F.count("*").alias("days"),
            F.count(july_ndvi).alias("july_days"),
            F.max("ndvi").alias("max_ndvi"),
            F.avg(july_ndvi).alias("july_ndvi"),
        )
    )
