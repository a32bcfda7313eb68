"""Spatial joins between sites, counties, scenes and weather grid points."""

from acrewatch.plans.geography.borders import county_neighbours
from acrewatch.plans.geography.sites import (
    nearest_weather_point,
    site_counties,
    site_overlap_groups,
    site_scenes,
)

__all__ = [
    "county_neighbours",
    "nearest_weather_point",
    "site_counties",
    "site_overlap_groups",
    "site_scenes",
]
