"""Point-in-time backtesting of yield forecasts for past seasons."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.functions.dates import utc_midnight
from acrewatch.models.linear import FitError, OlsFit
from acrewatch.models.moments import Moments
from acrewatch.models.presets import WATER_HEAT, YIELD
from acrewatch.operators.features import annual_features
from acrewatch.operators.zonal import ZONE
from acrewatch.plans.counties import SiteYields
from acrewatch.plans.observations import (
    Observations,
    union_readings,
    fill_series,
    filled_bundle,
    scene_totals,
)
from acrewatch.settings import DEFAULT_STUDY, Study
from acrewatch.sources.annual_table import ARCHIVE, read_annual


def in_season_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    table: str = ARCHIVE,
    first_season: int = 2016,
    last_season: int = 2024,
    cut_off: str = "08-15",
) -> DataFrame:
    """Backtest each season's yield forecast as of its ``cut_off`` date against the actual yield.

    To prevent data leakage, a season's July features use only rows both observed and ingested before that
    date, and its water and heat model is trained only on earlier seasons. Errors thus reflect a real forecast.
    """
    if first_season > last_season:
        raise ValueError("The first season must not come after the last")
    cut_offs = {
        year: date.fromisoformat(f"{year}-{cut_off}")
        for year in range(first_season, last_season + 1)
    }
    observations = Observations.read(spark, data_dir, study)
    yields = SiteYields.read(spark, data_dir, study)
    forecast = _forecast(
        read_annual(spark, data_dir, ["crop_year", *WATER_HEAT.columns], table),
        list(cut_offs),
    )
    # Without weather data, July precipitation and degree days are placeholder zeros and must not be scored.
    predicted = F.when(WATER_HEAT.can_score() & F.isnotnull("max_temp"), forecast)
    scored = yields.attach(
        observations.to_sites(_features_as_of(observations, cut_offs))
    ).withColumn("predicted", predicted)
    eval_cols = F.col("yield").alias("actual"), (
        F.col("predicted") - F.col("yield")
    ).alias("error")
    return scored.select(
        "site_id", "year", *WATER_HEAT.features, "predicted", *eval_cols
    )


def _features_as_of(observations: Observations, cut_offs: dict[int, date]) -> DataFrame:
    """Compute point-in-time annual features per zone and season in one pass over the pixels.

    Pixels are summed by the first season in which they are available, and the sums are shuffled once. Each bundle's
    task then gap-fills the series as of each season's cut-off, including earlier years, and emits that season's days.
    """
    available_at = F.greatest("ts", "ingested_at")
    known_from = F.coalesce(
        *(
            F.when(available_at < utc_midnight(day), year)
            for year, day in cut_offs.items()
        )
    )
    readings = union_readings(
        observations.feeds, observations.study, known_from.alias("known_from")
    ).dropna(subset="known_from")

    def fill_as_of_season(totals: pa.Table, season: int) -> pa.Table:
        daily_series = filled_bundle(
            totals.filter(pc.less_equal(totals["known_from"], season))
        )
        return daily_series.filter(
            pc.greater_equal(daily_series["date"], date(season, 1, 1))
        )

    def fill_all_seasons(totals: pa.Table) -> pa.Table:
        return pa.concat_tables(
            fill_as_of_season(totals, season) for season in cut_offs
        )

    return annual_features(
        fill_series(
            scene_totals(
                observations.match(readings), observations.feeds, "known_from"
            ),
            fill_all_seasons,
        ),
        [ZONE],
    )


def _forecast(archive: DataFrame, seasons: list[int]) -> Column:
    """Predict each row with a model trained on all years before its ``year``; null if no model can be fitted."""
    train_df = WATER_HEAT.training_rows(archive).where(F.col("crop_year") < seasons[-1])
    known_from = F.greatest(F.col("crop_year") + 1, F.lit(seasons[0]))
    moments_by_season = dict(
        train_df.groupBy(known_from)
        .agg(Moments.aggregate([*WATER_HEAT.features, YIELD]))
        .collect()
    )
    forecast = F.lit(None).cast("double")
    cumulative_moments = None
    for season in seasons:
        if season in moments_by_season:
            season_moments = Moments.from_row(moments_by_season[season])
            cumulative_moments = (
                cumulative_moments + season_moments
                if cumulative_moments
                else season_moments
            )
        if cumulative_moments:
            with suppress(FitError):
                model = OlsFit(cumulative_moments, WATER_HEAT.features).model
                forecast = F.when(F.col("year") == season, model.predicted()).otherwise(
                    forecast
                )
    return forecast
