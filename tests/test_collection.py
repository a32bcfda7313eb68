"""Tests for the collection jobs, using a dataset small enough to verify by hand."""

from datetime import date
from pathlib import Path

import pytest

from acrewatch import Study
from acrewatch.plans import collection
from acrewatch.plans.collection import run
from acrewatch.sources.inputs import InputError
from acrewatch.sources.store import Store
from tests.support import (
    county,
    optical,
    radar,
    record,
    response,
    collect_sorted_rows,
    site,
    square,
    weather,
    write_inputs,
)

# Site 1 has all sensors, site 2 has no weather or valid pixels, site 3 has no radar and site 4 has no longitude.
INPUT_ROWS = {
    "sites": [site(1), site(2, 20.0), site(3, 30.0), site(4, None)],
    "optical_pixels": [
        optical("2020-07-01", 0.4),
        optical("2020-07-11", 0.8),
        optical("2020-07-20", 0.1, cloud_pct=50.0),
        optical("2020-07-05", lon=20.0, b4=None),
        optical("2020-07-05", lon=30.0),
    ],
    "radar_pixels": [
        radar("2020-06-30T23:59:00", -10, -20),
        radar("2020-07-11", -16, -20),
        radar("2020-07-05", None, None, lon=20.0),
    ],
    "weather_cells": [
        weather("2020-07-01", 8, 2),
        weather("2020-07-02", 20, None),
        weather("2020-07-11", 35, 6),
        weather("2021-01-05", 25, 1),
    ],
    "boundaries": [county(1, [square(9.5, 49.5)])],
    "yield_responses": [
        response(1, [record("171"), record("(D)", 2021), record("180", 2021)]),
        response(2, "<html>"),
    ],
}


@pytest.fixture(scope="module")
def world(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("world"), **INPUT_ROWS)


@pytest.fixture(scope="module")
def store(spark, world, tmp_path_factory) -> Store:
    """Return the store after an interrupted run with different settings, followed by a complete run."""
    store = Store(spark, tmp_path_factory.mktemp("store"))
    store.write(
        "annual_summary", spark.sql("SELECT 'of an earlier version' AS leftover")
    )

    def interrupt_run(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(run, "store_annual", interrupt_run)
        collection.collection_run(
            spark,
            world,
            out_dir=store.root,
            study=Study(cloud_limit=100, half_width=15),
        )
    collection.collection_run(spark, world, out_dir=store.root)
    return store


def read_csv_lines(csv_dir: str) -> list[str]:
    """Return the CSV header followed by the data lines of all part files, in order."""
    parts = [
        path.read_text().splitlines() for path in sorted(Path(csv_dir).glob("part-*"))
    ]
    return [parts[0][0], *(line for part in parts for line in part[1:])]


def test_missing_values_are_interpolated_by_row_position(store):
    assert collect_sorted_rows(store.read("raw_combined_data")) == [
        (1, "2020-06-30", None, -10, -20, None, 0, 2.666667),
        (1, "2020-07-01", 0.4, -12, -20, 8, 2, 2.5),
        (1, "2020-07-02", 0.6, -14, -20, 20, 4, 2.352941),
        (1, "2020-07-11", 0.8, -16, -20, 35, 6, 2.222222),
        (1, "2021-01-05", 0.8, -16, -20, 25, 1, 2.222222),
        (2, "2020-07-05", None, None, None, None, 0, None),
    ]


def test_july_means_are_zero_without_rows_and_null_without_valid_values(store):
    assert collect_sorted_rows(store.read("annual_summary")) == [
        (1, "10.0_50.0", 2020, 171, 0.6, 2.358388, 12, 30, 0.8, 2.666667, 35),
        (1, "10.0_50.0", 2021, None, 0, 0, 0, 0, 0.8, 2.222222, 25),
        (2, "20.0_50.0", 2020, None, None, None, 0, 0, None, None, None),
    ]


def test_skipped_sites_are_reported(store):
    assert collect_sorted_rows(store.read("skipped_sites")) == [
        (3, 1, 0, "no_radar"),
        (4, 0, 0, "neither"),
    ]


def test_csv_exports_have_headers_sorted_rows_and_empty_fields_for_nulls(store):
    annual = read_csv_lines(f"{store.root}/annual_summary.csv")
    monthly = read_csv_lines(f"{store.root}/monthly_data.csv")
    assert (
        annual[0]
        == "Location,Year,Yield,July_NDVI,July_RVI,July_Precip,July_GDD,Max_NDVI,Max_RVI,Max_Temp"
    )
    assert [line[:14] for line in annual[1:3]] == ["10.0_50.0,2020", "10.0_50.0,2021"]
    assert annual[3:] == ["20.0_50.0,2020,,,,0.0,0.0,,,"]
    assert monthly[0] == "site_id,date,Temp_C,Precip_mm,NDVI,RVI,VH"
    assert [line[:12] for line in monthly[1:]] == [
        "1,2020-06-01",
        "1,2020-07-01",
        "1,2021-01-01",
        "2,2020-07-01",
    ]


def test_standalone_annual_summary_matches_full_run_and_can_add_july_temp(
    spark, world, store, tmp_path
):
    annual_df = collection.annual_summary(
        spark, world, out_dir=str(tmp_path), july_temp=True
    )
    assert collect_sorted_rows(annual_df.drop("july_temp")) == collect_sorted_rows(
        store.read("annual_summary")
    )
    assert collect_sorted_rows(annual_df, "site_id", "year", "july_temp") == [
        (1, 2020, 21),
        (1, 2021, None),
        (2, 2020, None),
    ]
    assert collect_sorted_rows(
        Store(spark, tmp_path).read("skipped_sites")
    ) == collect_sorted_rows(store.read("skipped_sites"))


def test_peak_report_includes_peak_dates(spark, world, tmp_path):
    peaks_df = collection.annual_peak_report(spark, world, out_dir=str(tmp_path))
    assert collect_sorted_rows(peaks_df)[0] == (
        1,
        2020,
        171,
        0.8,
        "2020-07-11",
        2.666667,
        35,
        "2020-07-11",
    )
    lines = read_csv_lines(f"{tmp_path}/annual_peak_report.csv")
    assert (
        lines[0]
        == "site_id,Year,USDA_Yield_bu_acre,Max_NDVI,Max_NDVI_Date,Max_RVI,Max_Temp_C,Max_Temp_Date"
    )
    assert lines[-1] == "2,2020,,,,,,"


def test_daily_ndvi_is_averaged_over_pixels_then_scenes(spark, tmp_path):
    pixels = [
        optical("2020-07-01", b8=3.0, b4=1.0),
        optical("2020-07-01", b8=4.0, b4=4.0, lon=10.01),
        *[optical("2020-07-02T09:00", 0.2)] * 3,
        optical("2020-07-02T15:00", 0.8),
    ]
    data_dir = write_inputs(tmp_path, sites=[site(1)], optical_pixels=pixels)
    assert collect_sorted_rows(
        collection.daily_observations(spark, data_dir), "optical_scenes", "ndvi"
    ) == [(1, 0.25), (2, 0.5)]


def test_pixel_at_negative_zero_matches_box_edge_at_zero(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        sites=[site(1, 0.03)],
        optical_pixels=[optical("2020-07-01", lon=-0.0)],
    )
    assert collect_sorted_rows(
        collection.optical_scene_means(spark, data_dir), "pixels"
    ) == [(1,)]


def test_study_sets_date_range_bounding_box_and_cloud_limit(spark, world):
    study = Study(
        start=date(2020, 7, 2), end=date(2020, 8, 1), half_width=10.0, cloud_limit=60
    )
    means_df = collection.optical_scene_means(spark, world, study=study).where(
        "site_id = 1"
    )
    assert collect_sorted_rows(means_df, "date", "ndvi") == [
        ("2020-07-05", None),
        ("2020-07-11", 0.8),
        ("2020-07-20", 0.1),
    ]


@pytest.mark.parametrize(
    "settings",
    [{"half_width": 0}, {"end": date(2000, 1, 1)}, {"cloud_limit": float("nan")}],
)
def test_invalid_study_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        Study(**settings)


def test_input_schema_mismatch_fails_before_writing(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", **INPUT_ROWS)
    Store(spark, data_dir).write("yield_responses", spark.range(1))
    with pytest.raises(InputError, match="yield_responses"):
        collection.collection_run(spark, data_dir, out_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_refresh_is_idempotent_and_updates_only_sites_with_late_data(spark, tmp_path):
    late_arrival = {"arrived": "2024-12-01"}
    data_dir = write_inputs(
        tmp_path / "in",
        sites=[site(1), site(2, 20.0), site(3, 30.0)],
        optical_pixels=[
            *(optical("2020-07-01", 0.4, lon=lon) for lon in (10.0, 20.0, 30.0)),
            optical("2020-07-03", 0.8, **late_arrival),
            optical("2020-07-03", 0.8, lon=20.0, cloud_pct=90.0, **late_arrival),
        ],
        radar_pixels=[
            radar("2020-07-01"),
            radar("2020-07-01", lon=20.0),
            radar("2020-07-01", lon=30.0, **late_arrival),
        ],
    )
    for _ in range(2):
        refreshed_df = collection.refresh_annual_summary(
            spark, data_dir, out_dir=str(tmp_path / "out")
        )
        expected = [(1, 0.6, True), (2, 0.4, False), (3, 0.4, True)]
        assert (
            collect_sorted_rows(refreshed_df, "site_id", "july_ndvi", "refreshed")
            == expected
        )
