"""County adjacency based on shared borders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acrewatch.operators.joins import lookup_join, profile_keys
from acrewatch.operators.polygons import outline_edges, shared_borders
from acrewatch.sources.inputs import read_input
from acrewatch.sources.workspace import materialize


def county_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of adjacent counties with the count and total length of their shared edges."""
    counties = materialize(
        outline_edges(
            read_input(spark, data_dir, "boundaries").select("county_id", "rings")
        )
    )
    county_lookup = counties.select("outline", "county_id")
    key_profile = profile_keys(county_lookup, ["outline"])
    pairs = shared_borders(counties)
    for outline_col, county_col in (("outline", "county_a"), ("other", "county_b")):
        pairs = lookup_join(
            pairs,
            county_lookup.toDF(outline_col, county_col),
            [outline_col],
            key_profile,
        )
    return pairs.where("county_a < county_b").select(
        "county_a", "county_b", "shared_edges", "border_length"
    )
