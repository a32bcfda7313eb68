"""Maps, summaries and comparisons computed from pixel-level data."""

from acrewatch.plans.imagery.boxes import (
    box_size_comparison,
    cloud_limit_sweep,
    iw_radar_daily,
    july_ndvi_spread,
    radar_power_rvi,
    weighted_scene_ndvi,
)
from acrewatch.plans.imagery.maps import (
    county_monthly_ndvi,
    greenest_pixel_composite,
    july_fusion_grid,
)
from acrewatch.plans.imagery.tiles import (
    approx_clear_coverage,
    approx_ndvi_percentiles,
    sampled_tile_ndvi,
)

__all__ = [
    "approx_clear_coverage",
    "approx_ndvi_percentiles",
    "box_size_comparison",
    "cloud_limit_sweep",
    "county_monthly_ndvi",
    "greenest_pixel_composite",
    "iw_radar_daily",
    "july_fusion_grid",
    "july_ndvi_spread",
    "radar_power_rvi",
    "sampled_tile_ndvi",
    "weighted_scene_ndvi",
]
