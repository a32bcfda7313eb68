"""Select one yield record per county and year, and join it to sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewatch.functions.labels import county_key
from acrewatch.operators.joins import prepare_for_skew_join
from acrewatch.operators.polygons import locate_points

COUNTY_KEY = ["state_name", "county_name"]
COUNTY_YEAR_KEY = [*COUNTY_KEY, "year"]


def select_latest_yields(records: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the ``yield`` and ``response_id`` of the first record in the latest response per county-year.

    Records are deduplicated regardless of their value, so a withheld value gives a null yield instead of
    falling back to a stale record or another farming practice. ``extra_keys`` are additional grouping
    columns. Also supports streaming DataFrames.
    """
    sort_key = F.struct(
        "response_id", (-F.col("record_idx")).alias("earliness"), "value_number"
    )
    latest = records.groupBy(*COUNTY_YEAR_KEY, *extra_keys).agg(
        F.max(sort_key).alias("record")
    )
    return latest.select(
        *COUNTY_YEAR_KEY,
        *extra_keys,
        F.col("record.value_number").alias("yield"),
        "record.response_id",
    )


def locate_sites(sites: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add each site's ``county_id``, plus state and county names normalized to match the harvest statistics."""
    county_names = boundaries.select("county_id", *COUNTY_KEY)
    # Join the county names first, so that sites outside every county do not cause skew on a null join key.
    point_counties = locate_points(sites, boundaries).join(county_names, "county_id")
    return sites.join(point_counties, ["lon", "lat"], "left").select(
        *sites.columns,
        "county_id",
        F.upper("state_name").alias("state_name"),
        county_key(F.col("county_name")).alias("county_name"),
    )


def join_county_yield(
    site_years: DataFrame, located_sites: DataFrame, yields: DataFrame
) -> DataFrame:
    """Join each site-year to its location and county ``yield``, which is null if there is no match."""
    return site_years.join(located_sites, "site_id").join(
        prepare_for_skew_join(yields), COUNTY_YEAR_KEY, "left"
    )
