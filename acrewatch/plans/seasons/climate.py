"""Growing degree days, precipitation and monthly anomalies per site."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.functions.agronomy import gdd_values
from acrewatch.operators.features import features_by_month, monthly_means, season_heat
from acrewatch.operators.filters import filter_calendar
from acrewatch.operators.series import consecutive_date_runs, running_totals
from acrewatch.operators.statistics import with_baseline
from acrewatch.operators.zonal import ZONE
from acrewatch.plans.observations import Observations, filled_bundle
from acrewatch.settings import DEFAULT_STUDY, SEASON_MONTHS, Study

RECENT_DAYS = 30
PROGRESS_COLUMNS = ("gdd_to_date", "precip_to_date", "precip_30d")

# A z-score requires enough baseline years and a standard deviation above the noise floor.
MIN_BASELINE_YEARS = 3
MIN_BASELINE_STDDEV = 1e-5


def season_gdd(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Sum each site's growing degree days (heat available for crop development) from May to September."""
    obs = Observations.read(spark, data_dir, study)
    return obs.to_sites(season_heat(obs.series(), [ZONE]))


def month_features(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the yield models' July features for every month of the growing season."""
    obs = Observations.read(spark, data_dir, study)
    return obs.to_sites(features_by_month(obs.series(), [ZONE]))


def season_progress(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute GDD and precipitation since 1 May, and 30-day rolling precipitation, per site and season day."""
    obs = Observations.read(spark, data_dir, study)
    daily_df = obs.series(
        lambda totals: _with_progress(filled_bundle(totals)), PROGRESS_COLUMNS
    )
    return obs.to_sites(daily_df.select(ZONE, "date", *PROGRESS_COLUMNS))


def _with_progress(filled: pa.Table) -> pa.Table:
    """Return a bundle's in-season rows with ``PROGRESS_COLUMNS``. Input is presorted, avoiding a shuffle and sort."""
    first_month, last_month = SEASON_MONTHS
    month = pc.month(filled["date"]).to_numpy()
    # The month before the season is only used as lookback for rolling precipitation.
    in_range = (month >= first_month - 1) & (month <= last_month)
    daily = filled.filter(in_range)
    in_season = month[in_range] >= first_month

    zone = pc.index_in(daily[ZONE], pc.unique(daily[ZONE])).to_numpy()
    year, day = (
        pc.year(daily["date"]).to_numpy(),
        daily["date"].cast(pa.int32()).to_numpy(),
    )
    is_group_start = (np.diff(zone, prepend=-1) != 0) | (np.diff(year, prepend=0) != 0)
    group_id = np.cumsum(is_group_start) - 1
    day = day - day[is_group_start][group_id]

    gdd = np.nan_to_num(gdd_values(daily["temp_c"].to_numpy()))
    precip = daily["precip_mm"].fill_null(0.0).to_numpy()
    cumulative = [
        running_totals(group_id, day, np.where(in_season, values, 0.0))
        for values in (gdd, precip)
    ]
    for name, totals in zip(
        PROGRESS_COLUMNS,
        [*cumulative, running_totals(group_id, day, precip, RECENT_DAYS)],
    ):
        daily = daily.append_column(name, pa.array(totals))
    return daily.filter(in_season)


def dry_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    wet_mm: float = 1.0,
    min_days: int = 10,
) -> DataFrame:
    """Find each site's in-season runs of at least ``min_days`` dry days, with their maximum temperature.

    Only days observed to be dry count, so a missing day ends a spell just as a wet day does.
    """
    obs = Observations.read(spark, data_dir, study, ["weather"])
    dry_days_df = filter_calendar(obs.days(), months=SEASON_MONTHS).where(
        F.col("precip_mm") < wet_mm
    )
    spells_df = consecutive_date_runs(
        dry_days_df, [ZONE], F.max("temp_c").alias("max_temp_c")
    )
    return obs.to_sites(spells_df.where(F.col("days") >= min_days))


def monthly_anomalies(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute NDVI, temperature and precipitation z-scores against the same month in the site's other years."""
    obs = Observations.read(spark, data_dir, study)
    monthly_df = monthly_means(obs.series(), [ZONE])
    long_df = monthly_df.unpivot(
        [ZONE, "date"], ["ndvi", "temp_c", "precip_mm"], "measure", "value"
    )
    non_null_df = long_df.where("value IS NOT NULL").withColumn(
        "month", F.month("date")
    )
    has_baseline = (F.col("others") >= MIN_BASELINE_YEARS) & (
        F.col("others_stddev") >= MIN_BASELINE_STDDEV
    )
    anomalies_df = with_baseline(
        non_null_df, [ZONE, "measure", "month"], "date", "value"
    ).select(
        *long_df.columns,
        F.col("others").alias("baseline_years"),
        F.col("others_mean").alias("baseline_mean"),
        F.when(
            has_baseline,
            (F.col("value") - F.col("others_mean")) / F.col("others_stddev"),
        ).alias("z_score"),
    )
    return obs.to_sites(anomalies_df)
