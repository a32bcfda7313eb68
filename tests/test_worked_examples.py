"""Small test cases with hand-calculated expected results. All test data is synthetic."""

from datetime import date, timedelta

import pytest

from acrewatch.jobs import JOBS
from tests.support import (
    county,
    utc_timestamp,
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


@pytest.fixture
def result(spark, tmp_path):
    """Run a job on the given tables and return its sorted rows, using the default site unless sites are given."""

    def run_job(job_name: str, **tables) -> list[tuple]:
        return collect_sorted_rows(
            JOBS[job_name](
                spark, write_inputs(tmp_path, **{"sites": [site(1)]} | tables)
            )
        )

    return run_job


def days(start_date: str, count: int) -> list[str]:
    return [
        str(date.fromisoformat(start_date) + timedelta(offset))
        for offset in range(count)
    ]


def test_dry_spells_are_clipped_to_season_and_end_on_wet_or_missing_day(result):
    cells = [
        weather(day, 20 + offset, 0.9)
        for offset, day in enumerate(days("2020-04-28", 14))
    ]
    cells += [
        weather("2020-05-12", mm=1.0),
        *map(weather, days("2020-05-13", 9) + days("2020-05-23", 9)),
    ]
    assert result("dry_spells", weather_cells=cells) == [
        (1, "2020-05-01", "2020-05-11", 11, 33)
    ]


def test_calendar_ndvi_interpolates_by_elapsed_days(result):
    pixels = [
        optical("2019-12-31", 0.1),
        optical("2019-12-31T12:00", 0.3),
        optical("2020-01-03", 0.8),
    ]
    assert result("calendar_ndvi", optical_pixels=pixels) == [
        (1, "2019-12-31", 0.2, True, 0),
        (1, "2020-01-01", 0.4, False, 3),
        (1, "2020-01-02", 0.6, False, 3),
        (1, "2020-01-03", 0.8, True, 0),
    ]


def test_temporary_ndvi_dip_does_not_end_growing_season(result):
    pixels = list(map(optical, days("2020-06-01", 6), [0.2, 0.5, 0.8, 0.3, 0.8, 0.4]))
    assert result("crop_phenology", optical_pixels=pixels) == [
        (1, 2020, 6, 0.5, "2020-06-02", "2020-06-03", "2020-06-05", 2.4)
    ]


def test_season_progress_includes_april_only_in_rolling_30_day_window(result):
    cells = [
        weather("2020-04-02", 25, 4),
        weather("2020-05-01", 35, 2),
        weather("2020-05-31", 5, 1),
    ]
    tables = {
        "optical_pixels": [optical("2020-05-01")],
        "radar_pixels": [radar("2020-05-01")],
        "weather_cells": cells,
    }
    assert result("season_progress", **tables) == [
        (1, "2020-05-01", 20, 2, 6),
        (1, "2020-05-31", 20, 3, 1),
    ]


def test_upper_envelope_reduces_dip_by_factor_of_243_in_five_iterations(result):
    pixels = [
        optical("2020-06-01", 0.743),
        optical("2020-06-02", 0.5),
        optical("2021-06-01", 0.743),
    ]
    assert [
        row[2:] for row in result("ndvi_upper_envelope", optical_pixels=pixels)
    ] == [
        (0.743, 0.743),
        (0.5, 0.742),
        (0.743, 0.743),
    ]


def make_july_inputs(ndvi_by_lon: dict[float, list[float]]) -> dict:
    """Build a site per longitude with one July observation per year from 2020, plus two counties in one state."""
    observations = [
        (f"{2020 + n}-07-01", ndvi, lon)
        for lon, values in ndvi_by_lon.items()
        for n, ndvi in enumerate(values)
    ]
    return {
        "sites": [
            site(site_id, lon) for site_id, lon in enumerate(ndvi_by_lon, start=1)
        ],
        "optical_pixels": [
            optical(day, ndvi, lon=lon) for day, ndvi, lon in observations
        ],
        "radar_pixels": [radar(day, lon=lon) for day, _, lon in observations],
        "boundaries": [
            county(1, [square(9.5, 49.5)]),
            county(2, [square(10.5, 49.5)], "Oak"),
        ],
    }


def test_regional_mean_yield_counts_each_county_once(result):
    responses = [response(1, [record("100"), record("200", county_name="OAK")])]
    tables = make_july_inputs({10.0: [0.2], 10.2: [-0.1], 11.0: [0.6], 30.0: [0.7]})
    assert result("regional_crop_summary", yield_responses=responses, **tables) == [
        (2020, "all", "ALL", "ALL", 4, 0.5, 2, 150),
        (2020, "county", "UNKNOWN", "UNKNOWN", 1, 0.7, 0, None),
        (2020, "county", "WESTLAND", "ELM", 2, 0.2, 1, 100),
        (2020, "county", "WESTLAND", "OAK", 1, 0.6, 1, 200),
        (2020, "state", "UNKNOWN", "ALL", 1, 0.7, 0, None),
        (2020, "state", "WESTLAND", "ALL", 3, 0.4, 2, 150),
    ]


def test_weakest_sites_are_ranked_against_leave_one_year_out_baseline(result):
    actual = result(
        "weakest_sites",
        **make_july_inputs(
            {10.0: [0.2] * 4, 11.0: [0.3, 0.5, 0.6, 0.7], 10.2: [0.1, 0.9, 0.9]}
        ),
    )
    assert len(actual) == 8
    assert actual[:2] == [
        ("WESTLAND", 2020, 1, 2, 0.3, 0.6, 0.5),
        ("WESTLAND", 2020, 2, 1, 0.2, 0.2, 1),
    ]


THREE_YEAR_YIELD_RESPONSES = [
    response(
        1,
        [
            record("100"),
            record("140", 2021),
            record("120", 2022),
            record("9", county_name="OAK"),
        ],
    )
]


def test_yield_trend_requires_three_years(result):
    assert [
        row[1:]
        for row in result(
            "county_yield_trends", yield_responses=THREE_YEAR_YIELD_RESPONSES
        )
    ] == [
        ("ELM", 2020, 100, 3, 10, 110, 0.909091),
        ("ELM", 2021, 140, 3, 10, 120, 1.166667),
        ("ELM", 2022, 120, 3, 10, 130, 0.923077),
        ("OAK", 2020, 9, 1, None, None, None),
    ]


def test_monthly_correlations_have_one_row_per_month_and_measure(result):
    actual = result(
        "month_yield_correlations",
        yield_responses=THREE_YEAR_YIELD_RESPONSES,
        **make_july_inputs({10.0: [0.1, 0.2, 0.3]}),
    )
    assert len(actual) == 60
    assert {
        (7, "ndvi", 3, 0.5, 100),
        (7, "rvi", 3, None, None),
        (6, "ndvi", 0, None, None),
    } <= set(actual)


def test_small_bbox_includes_only_nearest_pixels(result):
    pixels = [
        optical("2020-07-01", 0.2),
        optical("2020-07-01", 0.6, lon=10.02),
        optical("2020-08-01", 0.9, lon=10.02),
    ]
    expected = [(1, 2020, "small", 1, 0.2, 0.2), (1, 2020, "standard", 2, 0.9, 0.4)]
    assert result("box_size_comparison", optical_pixels=pixels) == expected


def test_scene_ndvi_is_weighted_by_pixel_coverage(result):
    samples = (0.2, 1), (0.8, 0.5), (0.9, 0), (0.9, None)
    pixels = [
        optical("2020-07-01", ndvi, coverage=coverage) for ndvi, coverage in samples
    ]
    assert result("weighted_scene_ndvi", optical_pixels=pixels) == [
        (1, "O_2020-07-01", "2020-07-01", 1.5, 0.4)
    ]


def test_radar_power_is_converted_from_db_to_linear_before_averaging(result):
    pixels = [
        radar("2020-07-01", 0, -10),
        radar("2020-07-01", -10, -10),
        radar("2020-07-01", -3, None),
    ]
    assert result("radar_power_rvi", radar_pixels=pixels) == [
        (1, "R_2020-07-01", "2020-07-01", 2, 2.666667, 0.615385)
    ]


def test_fusion_grid_floors_coordinates_and_requires_both_sensors(result):
    pixels = [
        optical("2020-07-01", 0.2, lon=-0.001),
        optical("2020-07-31", 0.4, lon=-0.009),
    ]
    pixels += [
        optical("2020-08-01", 0.9, lon=-0.001),
        optical("2020-07-01", 0.9, lon=0.001),
    ]
    actual = result(
        "july_fusion_grid",
        optical_pixels=pixels,
        radar_pixels=[radar("2020-07-09", -10, -30, lon=-0.005)],
    )
    assert actual == [(-1, 5000, 2020, 2, 1, 0.3, 3, 0.9)]


def test_greenest_pixel_composite_breaks_ties_by_earliest_observation(result):
    pixels = [
        optical("2020-06-01", 0.25),
        optical("2020-08-01", 0.75),
        optical("2020-09-01", 1.0, cloud_pct=50.0),
    ]
    pixels += [optical("2020-07-01", 0.75, scene_id=scene_id) for scene_id in "bab"]
    assert result("greenest_pixel_composite", optical_pixels=pixels) == [
        (10, 50, 2020, 0.75, "2020-07-01", "a", 4)
    ]


def make_catalog_scene(
    scene_id: str,
    xmin: float = 9.0,
    sensor: str = "optical",
    cloud_pct: float | None = 5.0,
) -> dict:
    footprint = {"tile": "T1", "xmin": xmin, "ymin": 49.0, "xmax": 11.0, "ymax": 51.0}
    return {
        "scene_id": scene_id,
        "sensor": sensor,
        "ts": utc_timestamp("2020-07-01"),
        "cloud_pct": cloud_pct,
    } | footprint


def test_site_scenes_includes_footprint_touching_bbox_edge(result):
    scenes = [
        *[make_catalog_scene("whole")] * 2,
        make_catalog_scene("edge", 10.0 + 0.03, "radar", None),
    ]
    scenes += [
        make_catalog_scene("beside", 10.031),
        make_catalog_scene("cloudy", cloud_pct=50.0),
    ]
    expected = [
        (1, "edge", "radar", "2020-07-01", False),
        (1, "whole", "optical", "2020-07-01", True),
    ]
    assert result("site_scenes", scenes=scenes) == expected


def test_delivery_audit_counts_rows_positions_and_deliveries_separately(result):
    variants = {}, {"lon": 10.1}, {"arrived": "2021-01-01"}
    pixels = [
        optical("2020-07-01", scene_id="a", **overrides) for overrides in variants
    ]
    tables = {
        "optical_pixels": pixels,
        "radar_pixels": [radar("2020-07-01", scene_id="a")],
    }
    assert result(
        "scene_delivery_audit",
        scenes=[
            make_catalog_scene("a"),
            make_catalog_scene("a"),
            make_catalog_scene("b"),
        ],
        **tables,
    ) == [
        ("optical", "a", "delivered", 3, 2, 2, "2020-07-02", "2021-01-01"),
        ("optical", "b", "not_delivered", 0, 0, 0, None, None),
        ("radar", "a", "not_listed", 1, 1, 1, "2020-07-02", "2020-07-02"),
    ]


def test_report_schema_audit_matches_column_names_exactly(result):
    texts = [
        "\ufeffUSDA_Yield_bu_acre,Max_Temp_C,Max_Temp,max_ndvi,Max_RVI\r\n1,2,3,4,5\r\n\r\n1,2",
        None,
    ]
    files = [
        {"file_id": file_id, "csv_text": text} for file_id, text in enumerate(texts)
    ]
    assert result("report_schema_audit", report_files=files) == [
        (0, "USDA_Yield_bu_acre", "Max_Temp", "NDVI", 2, 1),
        (1, None, None, "Yield,NDVI,RVI,Temp", 0, 0),
    ]


def test_weather_upsert_merges_runs_idempotently(spark, tmp_path):
    initial_dir = write_inputs(
        tmp_path / "a",
        weather_cells=[weather("2020-07-01", 20, lon=lon) for lon in (1.0, 2.0, 3.0)],
    )
    revised_dir = write_inputs(
        tmp_path / "b",
        weather_cells=[weather("2020-07-01", 25, lon=1.0, arrived="2021-01-01")],
    )
    JOBS["merge_weather_revisions"](spark, initial_dir, out_dir=str(tmp_path / "out"))
    for input_dir in (revised_dir, initial_dir, revised_dir):
        current_df = JOBS["merge_weather_revisions"](
            spark, input_dir, out_dir=str(tmp_path / "out"), loads=1
        )
        assert collect_sorted_rows(current_df, "lon", "temperature_2m", "versions") == [
            (1, 298.15, 2),
            (2, 293.15, 1),
            (3, 293.15, 1),
        ]
