"""Build daily, monthly and annual tables for each site from raw imagery, weather and harvest statistics."""

from acrewatch.plans.collection.daily import (
    daily_observations,
    daily_series,
    dashboard_series,
    skipped_sites,
)
from acrewatch.plans.collection.refresh import refresh_annual_summary
from acrewatch.plans.collection.reports import (
    annual_peak_report,
    annual_summary,
    monthly_report,
)
from acrewatch.plans.collection.run import collection_run
from acrewatch.plans.collection.scenes import (
    optical_scene_means,
    radar_scene_means,
    weather_scene_means,
)

__all__ = [
    "annual_peak_report",
    "annual_summary",
    "collection_run",
    "daily_observations",
    "daily_series",
    "dashboard_series",
    "monthly_report",
    "optical_scene_means",
    "radar_scene_means",
    "refresh_annual_summary",
    "skipped_sites",
    "weather_scene_means",
]
