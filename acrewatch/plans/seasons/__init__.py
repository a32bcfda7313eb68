"""Growing season metrics and models for temperature, precipitation and NDVI."""

from acrewatch.plans.seasons.climate import (
    dry_spells,
    month_features,
    monthly_anomalies,
    season_gdd,
    season_progress,
)
from acrewatch.plans.seasons.curves import (
    growth_curve_fit,
    growth_pattern_clusters,
    ndvi_from_radar,
    seasonal_ndvi_models,
)
from acrewatch.plans.seasons.greenness import (
    calendar_ndvi,
    crop_phenology,
    ndvi_upper_envelope,
    observation_gaps,
    optical_radar_matchups,
)

__all__ = [
    "calendar_ndvi",
    "crop_phenology",
    "dry_spells",
    "growth_curve_fit",
    "growth_pattern_clusters",
    "month_features",
    "monthly_anomalies",
    "ndvi_from_radar",
    "ndvi_upper_envelope",
    "observation_gaps",
    "optical_radar_matchups",
    "season_gdd",
    "season_progress",
    "seasonal_ndvi_models",
]
