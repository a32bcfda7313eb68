"""County yield analysis and site-level comparisons."""

from acrewatch.plans.harvest.county import (
    county_yield_trends,
    county_yields,
    neighbour_yield_fill,
)
from acrewatch.plans.harvest.regional import (
    month_yield_correlations,
    regional_crop_summary,
    site_yields,
    weakest_sites,
)
from acrewatch.plans.harvest.statistics import site_crop_statistics

__all__ = [
    "county_yield_trends",
    "county_yields",
    "month_yield_correlations",
    "neighbour_yield_fill",
    "regional_crop_summary",
    "site_crop_statistics",
    "site_yields",
    "weakest_sites",
]
