"""Maps computed over the full imagery extent, independent of sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.functions.agronomy import fusion_index, rvi
from acrewatch.functions.dates import month_start, utc_date
from acrewatch.operators.features import with_year
from acrewatch.operators.filters import complete_cases, filter_month
from acrewatch.operators.joins import prepare_for_skew_join
from acrewatch.operators.polygons import locate_points, with_cell_county
from acrewatch.plans.observations import clear_pixels, select_readings
from acrewatch.settings import DEFAULT_STUDY, JULY, Study
from acrewatch.sources.inputs import read_feeds, read_input
from acrewatch.sources.workspace import materialize


def county_monthly_ndvi(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    cells_per_degree: int = 64,
) -> DataFrame:
    """Return monthly mean NDVI per county, the grain at which yields are reported.

    Pixels are scanned once. Those in grid cells fully inside a county are aggregated directly, and only
    coordinates in border cells need a point-in-polygon test. Grid resolution does not affect the result.
    """
    boundaries = read_input(spark, data_dir, "boundaries")
    pixels = clear_pixels(read_input(spark, data_dir, "optical_pixels"), study)
    is_border_cell = F.isnull("county_id")
    border_coords = [
        F.when(is_border_cell, F.col(axis)).alias(axis) for axis in ("lon", "lat")
    ]
    partial_sums = materialize(
        with_cell_county(pixels, boundaries, 1 / cells_per_degree)
        .groupBy(
            "county_id",
            *border_coords,
            month_start(F.col("date")).alias("month"),
            "scene_id",
        )
        .agg(F.count("*").alias("rows"), F.sum("ndvi").alias("ndvi_sum"))
    )
    border_sums = partial_sums.where(is_border_cell).drop("county_id")
    border_with_county = border_sums.join(
        prepare_for_skew_join(locate_points(border_sums, boundaries)), ["lon", "lat"]
    )
    return (
        partial_sums.where(~is_border_cell)
        .unionByName(border_with_county)
        .groupBy("county_id", "month")
        .agg(
            F.sum("rows").alias("pixels"),
            F.count_distinct("scene_id").alias("scenes"),
            (F.sum("ndvi_sum") / F.sum("rows")).alias("ndvi"),
        )
    )


def greenest_pixel_composite(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the maximum NDVI per pixel location and year, with the earliest scene that recorded it.

    Clouds reduce NDVI, so the observation with the highest NDVI is also the least cloudy.
    """
    group_cols = ["lon", "lat", "year"]
    pixels = clear_pixels(read_input(spark, data_dir, "optical_pixels"), study)
    sort_key = F.struct((-F.col("ndvi")).alias("paleness"), "ts", "scene_id")
    scene_peaks = pixels.groupBy(*group_cols, "scene_id").agg(
        F.min(sort_key).alias("view")
    )
    composite = scene_peaks.groupBy(*group_cols).agg(
        F.min("view").alias("view"), F.count("*").alias("clear_scenes")
    )
    return composite.select(
        *group_cols,
        (-F.col("view.paleness")).alias("max_ndvi"),
        utc_date(F.col("view.ts")).alias("peak_date"),
        "view.scene_id",
        "clear_scenes",
    )


def july_fusion_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    cells_per_degree: int = 100,
) -> DataFrame:
    """Return July NDVI, RVI and their product per year on a common grid.

    Optical and radar pixels are not aligned, so each feed is averaged per grid cell before the join.
    """
    july_feeds = {
        sensor: filter_month(feed, JULY, study.start, study.end)
        for sensor, feed in read_feeds(spark, data_dir, ["optical", "radar"]).items()
    }
    cell_cols = [
        F.floor(F.col(axis) * cells_per_degree).alias(name)
        for axis, name in (("lon", "cell_x"), ("lat", "cell_y"))
    ]
    optical = clear_pixels(july_feeds["optical"], study).groupBy(*cell_cols, "year")
    radar = with_year(
        select_readings(
            "radar", complete_cases(july_feeds["radar"], ["vv", "vh"]), study
        )
    ).groupBy(*cell_cols, "year")

    join_keys = ["cell_x", "cell_y", "year"]
    ndvi_grid = optical.agg(
        F.count("*").alias("optical_rows"), F.avg("ndvi").alias("ndvi")
    )
    rvi_grid = radar.agg(
        F.count("*").alias("radar_rows"), rvi(F.avg("vv"), F.avg("vh")).alias("rvi")
    )
    fusion = fusion_index(F.col("ndvi"), F.col("rvi")).alias("fusion")
    return ndvi_grid.join(rvi_grid, join_keys).select(
        *join_keys, "optical_rows", "radar_rows", "ndvi", "rvi", fusion
    )
