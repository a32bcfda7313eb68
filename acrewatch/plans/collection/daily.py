"""Jobs that build per-site daily tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.operators.joins import broadcast_if_small
from acrewatch.operators.zonal import ZONE
from acrewatch.plans.counties import read_located_sites
from acrewatch.plans.observations import REQUIRED_SENSORS, Observations
from acrewatch.settings import DEFAULT_STUDY, Study
from acrewatch.sources.store import Store
from acrewatch.sources.workspace import materialized

DAILY_TABLE = "raw_combined_data"
SKIPPED_TABLE = "skipped_sites"

# Maps column names to dashboard panel labels.
PANELS = {
    "ndvi": "NDVI",
    "rvi": "RVI",
    "vh": "VH",
    "temp_c": "Temp_C",
    "precip_mm": "Precip_mm",
}


def store_daily(obs: Observations, store: Store) -> DataFrame:
    """Write the daily time series and skipped sites tables, and return the daily table.

    Scene counts for sites with no time series are computed in a separate scan, which is much cheaper
    than caching the daily observations for all sites.
    """
    daily = store.write(DAILY_TABLE, obs.to_sites(obs.series()))
    with materialized(
        obs.sites.join(daily.select("site_id").distinct(), "site_id", "left_anti")
    ) as missing_sites:
        skipped_obs = Observations(
            missing_sites,
            {sensor: obs.feeds[sensor] for sensor in REQUIRED_SENSORS},
            obs.study,
        )
        store.write(
            SKIPPED_TABLE,
            skipped_obs.skipped(skipped_obs.scene_counts(skipped_obs.days())),
        )
    return daily


def daily_observations(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return daily observations from all three sensors for each site, without gap filling."""
    obs = Observations.read(spark, data_dir, study)
    return obs.to_sites(obs.days())


def daily_series(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write a gap-filled time series of NDVI, backscatter and weather for each site.

    The output has one row per site and day with an observation from any sensor. Sites missing either
    optical or radar scenes are written to ``skipped_sites`` instead.
    """
    return store_daily(Observations.read(spark, data_dir, study), Store(spark, out_dir))


def skipped_sites(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return sites with no time series and whether they are missing optical scenes, radar scenes or both."""
    obs = Observations.read(spark, data_dir, study, REQUIRED_SENSORS)
    return obs.skipped(obs.scene_counts(obs.days()))


def dashboard_series(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Unpivot the daily series for charting into one row per site, day and measure, with the county name."""
    obs = Observations.read(spark, data_dir, study)
    # A zone's ID is the site_id of one of its sites, and all sites in a zone share a county.
    zone_counties = read_located_sites(spark, data_dir).select(
        F.col("site_id").alias(ZONE), "county_name"
    )
    id_cols = ["site_id", "county_name", "date"]
    series_with_county = obs.series().join(
        broadcast_if_small(zone_counties, obs.sites.count()), ZONE
    )
    wide = (
        obs.to_sites(series_with_county)
        .select(*id_cols, *PANELS)
        .toDF(*id_cols, *PANELS.values())
    )
    return wide.unpivot(id_cols, list(PANELS.values()), "measure", "value")
