"""Streaming jobs that incrementally update stored tables as new data arrives.

By default a job replays the stored history in a few batches, which backfills a new table. With
``replay_batches=0`` it ingests only the files added since its last run. The underlying job
classes can also run continuously; see :class:`acrewatch.streaming.job.StreamJob`.
"""

from acrewatch.streaming.feeds import (
    stream_delivery_monitor,
    stream_fusion_pairs,
    stream_radar_landing,
    stream_season_weather,
)
from acrewatch.streaming.sites import (
    stream_daily_ndvi,
    stream_monthly_report,
    stream_site_status,
)
from acrewatch.streaming.yields import stream_county_yields

__all__ = [
    "stream_county_yields",
    "stream_daily_ndvi",
    "stream_delivery_monitor",
    "stream_fusion_pairs",
    "stream_monthly_report",
    "stream_radar_landing",
    "stream_season_weather",
    "stream_site_status",
]
