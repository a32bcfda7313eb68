"""Validation of the site list and county boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.functions.geometry import (
    BoundingBox,
    close_ring,
    has_position,
    has_three_distinct_vertices,
    is_closed,
)
from acrewatch.functions.labels import county_key, location_key
from acrewatch.operators.joins import prepare_for_skew_join
from acrewatch.operators.series import union_all
from acrewatch.settings import DEFAULT_STUDY, Study
from acrewatch.sources.inputs import read_input
from acrewatch.sources.store import Store


def load_sites(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write valid sites with their bounding boxes, quarantine the rest, and return every site's status.

    ``first_site_id`` is the lowest site ID with the same coordinates, which identifies duplicates.
    """
    lon, lat = F.col("lon"), F.col("lat")
    bbox = BoundingBox.around(lon, lat, study.half_width)
    status = (
        F.when(bbox.on_map(), "ok")
        .when(has_position(lon, lat), "out_of_range")
        .otherwise("missing_coordinate")
    )
    sites = read_input(spark, data_dir, "sites").withColumn("status", status)

    valid_sites = sites.where("status = 'ok'")
    first_site_ids = valid_sites.groupBy("lon", "lat").agg(
        F.min("site_id").alias("first_site_id")
    )
    enriched = valid_sites.join(
        prepare_for_skew_join(first_site_ids), ["lon", "lat"]
    ).select(
        *sites.columns,
        location_key(lon, lat).alias("location"),
        *bbox.columns(),
        "first_site_id",
    )
    store = Store(spark, out_dir)
    stored = [
        store.write("usable_sites", enriched),
        store.write("quarantined_sites", sites.where("status != 'ok'")),
    ]
    return union_all(stored).drop("lon", "lat")


def load_boundaries(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write valid county boundaries with closed rings and bounding boxes, and quarantine the rest.

    Unclosed rings are repaired. A boundary with no vertices, or with a ring of fewer than three
    distinct vertices, is quarantined. Returns every county's status and geometry statistics.
    """
    vertices = F.flatten("rings")
    vertex_count = F.coalesce(F.array_size(vertices), F.lit(0))
    status = (
        F.when(vertex_count == 0, "no_geometry")
        .when(
            F.exists("rings", lambda ring: ~has_three_distinct_vertices(ring)),
            "degenerate",
        )
        .when(~F.forall("rings", is_closed), "unclosed")
        .otherwise("ok")
    )
    counties = read_input(spark, data_dir, "boundaries").select(
        "county_id",
        F.upper("state_name").alias("state_name"),
        county_key(F.col("county_name")).alias("county_name"),
        status.alias("status"),
        F.coalesce(F.array_size("rings"), F.lit(0)).alias("ring_count"),
        vertex_count.alias("vertex_count"),
        *BoundingBox.enclosing(vertices).columns(),
        "rings",
    )
    is_usable = F.col("status").isin("ok", "unclosed")
    valid_boundaries = counties.where(is_usable).withColumn(
        "rings", F.transform("rings", close_ring)
    )
    store = Store(spark, out_dir)
    quarantined = store.write("quarantined_boundaries", counties.where(~is_usable))
    return (
        store.write("usable_boundaries", valid_boundaries)
        .unionByName(quarantined)
        .drop("rings")
    )
