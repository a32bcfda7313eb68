"""Tests that time series are computed per bundle, so no job shuffles one row per site and day."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from acrewatch.jobs import JOBS
from acrewatch.operators import zonal
from acrewatch.plans.observations import Observations, align_days
from acrewatch.settings import DEFAULT_STUDY
from tests.support import (
    assert_matches_reference_sql,
    optical,
    radar,
    collect_sorted_rows,
    site,
    weather,
    write_inputs,
)
from tests.test_plan_shapes import get_executed_plan, collect_shuffle_stats

SITES, DAYS = 20, 730

SERIES_JOBS = [
    "refresh_annual_summary",
    "daily_series",
    "collection_run",
    "dashboard_series",
    "monthly_json_export",
    "monthly_report",
    "collected_yield_report",
    "annual_summary",
    "forecast_site_yields",
    "month_yield_correlations",
    "month_features",
    "season_progress",
    "monthly_anomalies",
    "daily_observations",
]


@pytest.fixture(scope="module")
def farm(tmp_path_factory) -> str:
    """Write inputs for distinct sites that share one weather cell with daily readings."""
    days = [(date(2019, 1, 1) + timedelta(days=i)).isoformat() for i in range(DAYS)]
    return write_inputs(
        tmp_path_factory.mktemp("farm"),
        sites=[site(i, 10 + i / 1000) for i in range(SITES)],
        optical_pixels=[optical(days[0], 0.2), optical(days[-1], 0.8)],
        radar_pixels=[radar(days[0]), radar(days[-1], -15.0)],
        weather_cells=[weather(day, i % 101 / 3, i % 7) for i, day in enumerate(days)],
    )


def max_shuffle_rows(df) -> int:
    return max(row_count for _, row_count in collect_shuffle_stats(df))


def test_backtest_does_not_reshuffle_history_per_season(spark, farm):
    backtest_df = JOBS["in_season_backtest"](spark, farm)
    assert (
        collect_sorted_rows(backtest_df, "year", "july_ndvi")
        == [(2019, 0.2)] * SITES + [(2020, 0.2)] * SITES
    )
    assert max_shuffle_rows(backtest_df) == DAYS + 4


def test_partial_scene_aggregates_are_merged_before_averaging_scenes(spark, tmp_path):
    pixels = [
        *[optical("2020-07-01", 0.1)] * 3,
        optical("2020-07-01", 0.5, lon=10.01),
        optical("2020-07-01T12", 0.8),
    ]
    observations = Observations.read(
        spark,
        write_inputs(tmp_path, sites=[site(1)], optical_pixels=pixels),
        DEFAULT_STUDY,
    )
    partials_df = (
        observations.where("lon = 10")
        .bundled()
        .union(observations.where("lon > 10").bundled())
    )
    assert collect_sorted_rows(
        align_days(partials_df, observations.feeds),
        "optical_scenes",
        "radar_scenes",
        "ndvi",
        "vv",
    ) == [(2, 0, 0.5, None)]


def test_splitting_dense_grid_cell_into_bundles_preserves_results(
    spark, farm, monkeypatch
):
    monkeypatch.setattr(zonal, "ZONES_PER_BUNDLE", 3)
    observations = Observations.read(spark, farm, DEFAULT_STUDY)
    assert observations.bundled().select(zonal.BUNDLE).distinct().count() == 7
    assert_matches_reference_sql(
        observations.to_sites(observations.series()), farm, "daily_series"
    )


@pytest.mark.parametrize("name", SERIES_JOBS)
def test_jobs_do_not_shuffle_or_cache_one_row_per_site_and_scene(
    spark, tiny, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_executed_plan(JOBS[name](spark, tiny)))
    plan_text = re.sub(r"#\d+L?", "", "\n".join(plans))
    assert "Exchange hashpartitioning(bundle_id" in plan_text
    assert {
        "packed" in node for node in re.findall(r"MapInArrow add_up.*", plan_text)
    } == {True}
    assert not re.search(
        r"Exchange hashpartitioning\([\w, ]*zone_id, (scene_id, )?date|InMemoryTableScan",
        plan_text,
    )


def test_bundle_with_many_scenes_is_shuffled_as_one_row(spark, farm):
    observations = Observations.read(spark, farm, DEFAULT_STUDY)
    series_df = observations.to_sites(observations.series())
    assert [
        row_count
        for columns, row_count in collect_shuffle_stats(series_df)
        if "scene_id" in columns
    ] == [1 + 4]
    assert_matches_reference_sql(series_df, farm, "daily_series")


def test_season_progress_aggregates_without_shuffling_daily_rows(spark, farm):
    progress_df = JOBS["season_progress"](spark, farm)
    assert max_shuffle_rows(progress_df) < DAYS
    assert_matches_reference_sql(progress_df, farm, "season_progress")


def test_rolling_rainfall_uses_calendar_days_and_recovers_from_extreme_outlier(
    spark, tmp_path
):
    def make_scenes(make_pixel) -> list[dict]:
        return [make_pixel("2020-01-05"), make_pixel("2020-01-05", lon=20.0)]

    # The first rainfall value is a synthetic outlier that dominates any sum. Site 2 has only winter observations.
    readings = [
        ("2020-04-02", 25.0, 1e30),
        ("2020-04-03", 25.0, 1.0),
        ("2020-05-02", 35.0, 2.0),
        ("2021-05-01", 5.0, 4.0),
    ]
    tables = {
        "optical_pixels": make_scenes(optical),
        "radar_pixels": make_scenes(radar),
    }
    data_dir = write_inputs(
        tmp_path,
        sites=[site(1), site(2, 20.0)],
        weather_cells=[weather(*r) for r in readings],
        **tables
    )
    assert collect_sorted_rows(JOBS["season_progress"](spark, data_dir)) == [
        (1, "2020-05-02", 20, 2, 3),
        (1, "2021-05-01", 0, 4, 4),
    ]


def test_pixel_shared_by_many_zones_produces_one_joined_row(spark, farm):
    observations = Observations.read(spark, farm, DEFAULT_STUDY)
    matched_df = observations.zones.match_bundles(observations.feeds["weather"])
    assert collect_sorted_rows(matched_df, zonal.ZONE) == [(list(range(SITES)),)] * DAYS


def test_spatial_join_includes_box_edges_and_excludes_pixels_between_boxes(
    spark, tmp_path
):
    between_boxes = {"lon": 10.035, "lat": 50.005}
    data_dir = write_inputs(
        tmp_path,
        sites=[site(1, 10.0, 50.0), site(2, 10.06, 50.06)],
        optical_pixels=[
            optical("2020-07-01", 0.2, lon=10.0 + 0.03),
            optical("2020-07-01", 0.8, **between_boxes),
        ],
        weather_cells=[weather("2020-07-02", **between_boxes)],
    )
    assert collect_sorted_rows(
        JOBS["daily_observations"](spark, data_dir), "site_id", "date", "ndvi"
    ) == [(1, "2020-07-01", 0.2)]
