"""Spatial lookups for each site's county, scenes, nearest weather point and overlapping sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.functions.dates import utc_date
from acrewatch.functions.geometry import BOUNDS, BoundingBox, has_position
from acrewatch.operators.filters import complete_cases, filter_date_range
from acrewatch.operators.graph import connected_components
from acrewatch.operators.grid import overlap_join
from acrewatch.operators.joins import prepare_for_skew_join
from acrewatch.operators.proximity import nearest_points, overlap_weights
from acrewatch.plans.counties import read_located_sites
from acrewatch.settings import DEFAULT_STUDY, Study
from acrewatch.sources.inputs import read_input
from acrewatch.sources.workspace import materialize

_COORDINATE_COLUMNS = ["lon", "lat"]


def site_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's county and state, using the lowest ``county_id`` where county polygons overlap."""
    return read_located_sites(spark, data_dir).drop(*_COORDINATE_COLUMNS)


def site_scenes(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the study's catalogued scenes that intersect each site's bounding box, flagging full coverage."""
    catalog = complete_cases(
        filter_date_range(
            read_input(spark, data_dir, "scenes"), study.start, study.end
        ),
        BOUNDS,
    )
    usable_scenes = catalog.where(
        (F.col("sensor") != "optical") | (F.col("cloud_pct") < study.cloud_limit)
    )
    scenes = usable_scenes.select(
        "scene_id", "sensor", utc_date(F.col("ts")).alias("date"), *BOUNDS
    ).distinct()

    lon, lat = F.col("lon"), F.col("lat")
    footprint = BoundingBox.named()
    site_bbox = BoundingBox.around(lon, lat, study.half_width)
    sites = read_input(spark, data_dir, "sites").where(has_position(lon, lat))
    pairs = overlap_join(scenes, footprint, sites, site_bbox, 2 * study.half_width)
    return pairs.select(
        "site_id",
        "scene_id",
        "sensor",
        "date",
        footprint.covers(site_bbox).alias("covers_box"),
    )


def nearest_weather_point(
    spark: SparkSession, data_dir: str, *, radius: float = 0.25
) -> DataFrame:
    """Return each site's nearest weather grid point within ``radius`` degrees.

    This is useful for sites whose bounding box contains no grid point.
    """
    sites = read_input(spark, data_dir, "sites")
    points = materialize(
        read_input(spark, data_dir, "weather_cells")
        .select(*_COORDINATE_COLUMNS)
        .distinct()
    )
    return sites.join(
        prepare_for_skew_join(nearest_points(sites, points, radius)),
        _COORDINATE_COLUMNS,
        "left",
    ).drop(*_COORDINATE_COLUMNS)


def site_overlap_groups(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Group sites whose bounding boxes overlap, directly or transitively, and so are not independent samples.

    ``links`` counts a site's direct overlaps. Connected components are computed over grid cells rather than
    sites, so the graph stays sparse regardless of site density. ``group_id`` is the group's lowest ``site_id``.
    """
    is_in_bounds = BoundingBox.around(
        F.col("lon"), F.col("lat"), study.half_width
    ).on_map()
    sites = read_input(spark, data_dir, "sites").where(is_in_bounds)
    points = sites.groupBy(*_COORDINATE_COLUMNS).agg(F.count("*").alias("weight"))
    overlaps = materialize(overlap_weights(points, study.half_width))

    components = connected_components(
        overlaps.select("own_cell", "other_cell")
    ).withColumnRenamed("node", "own_cell")
    overlap_counts = overlaps.groupBy(*_COORDINATE_COLUMNS, "own_cell").agg(
        (F.sum("weight") - 1).alias("links")
    )
    members = sites.join(
        prepare_for_skew_join(overlap_counts.join(components, "own_cell", "left")),
        _COORDINATE_COLUMNS,
    ).select("site_id", "links", F.coalesce("root", "own_cell").alias("root"))
    groups = members.groupBy("root").agg(
        F.min("site_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return members.join(prepare_for_skew_join(groups), "root").drop("root")
