"""Tests for streaming jobs with late, duplicate and revised data, and for recovery after a failure."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from acrewatch import streaming
from acrewatch.session import session_settings
from acrewatch.sources import incremental
from acrewatch.sources.inputs import InputError, site_table
from acrewatch.sources.store import Store
from acrewatch.streaming.feeds import (
    DeliveryMonitor,
    FusionPairs,
    RadarLanding,
    SeasonWeather,
)
from acrewatch.streaming.job import BATCH_BYTES_SETTING, StreamJob
from acrewatch.streaming.sites import DailyNdvi, MonthlyReport, SiteStatus
from acrewatch.streaming.yields import CountyYields
from tests.support import (
    INF,
    write_delivery,
    optical,
    radar,
    record,
    response,
    collect_sorted_rows,
    weather,
    write_inputs,
)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture
def one_site(spark):
    return site_table(spark, [(10.0, 50.0)])


@pytest.fixture
def feed(tmp_path, monkeypatch):
    """Run a job on new rows. With ``fail_once``, fail between writing and committing the batch to force a retry."""

    def run_batch(job: StreamJob, fail_once: bool = False, **tables):
        source_dir = write_delivery(
            tmp_path / "inbox", **{name: tables.get(name, []) for name in job.inputs}
        )
        if fail_once:
            original_apply = job.apply

            def apply_and_fail(rows, batch_id):
                original_apply(rows, batch_id)
                raise OSError("stopped before the batch was committed")

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped before"
            ):
                patch.setattr(job, "apply", apply_and_fail)
                job.catch_up(source_dir)
        job.catch_up(source_dir)
        return job.result()

    return run_batch


def test_late_pixels_update_daily_ndvi_exactly_once(store, one_site, feed):
    job = DailyNdvi(store, one_site)
    initial_pixels = [optical("2020-07-01", 0.2), optical("2022-07-01", 0.9)]
    assert collect_sorted_rows(feed(job, optical_pixels=initial_pixels)) == [
        (1, "2020-07-01", 1, 1, 0.2),
        (1, "2022-07-01", 1, 1, 0.9),
    ]
    late_pixels = [
        optical("2020-07-01", 0.4, arrived="2023-01-01"),
        optical("2020-07-01T18:00", 0.7, arrived="2023-01-01"),
    ]
    updated_df = feed(job, fail_once=True, optical_pixels=late_pixels)
    assert collect_sorted_rows(updated_df) == [
        (1, "2020-07-01", 2, 3, 0.5),
        (1, "2022-07-01", 1, 1, 0.9),
    ]
    assert (
        len(
            collect_sorted_rows(
                feed(job, optical_pixels=[optical("2021-07-01", lon=0.0)])
            )
        )
        == 2
    )


def test_out_of_order_scene_does_not_replace_latest_observation(store, one_site, feed):
    job = SiteStatus(store, one_site)
    columns = ("observations", "latest_date", "latest_ndvi", "previous_ndvi", "fading")
    status_df = feed(job, optical_pixels=[optical("2020-08-01", 0.7)])
    assert collect_sorted_rows(status_df, *columns) == [
        (1, "2020-08-01", 0.7, None, False)
    ]
    late_pixels = [
        optical("2020-07-01", 0.75),
        optical("2020-06-01", 0.1),
        optical("2020-08-01", 0.3, lon=10.01),
    ]
    assert collect_sorted_rows(
        feed(job, fail_once=True, optical_pixels=late_pixels), *columns
    ) == [(3, "2020-08-01", 0.5, 0.75, True)]


def test_monthly_report_requires_both_sensors_and_updates_past_months(
    store, one_site, feed
):
    job = MonthlyReport(store, one_site)
    assert (
        collect_sorted_rows(
            feed(
                job,
                optical_pixels=[optical("2018-07-01", 0.2)],
                weather_cells=[weather("2019-01-15")],
            )
        )
        == []
    )
    monthly_df = feed(job, radar_pixels=[radar("2018-07-01")])
    assert collect_sorted_rows(monthly_df, "date", "ndvi") == [
        ("2018-07-01", 0.2),
        ("2019-01-01", 0.2),
    ]
    monthly_df = feed(job, fail_once=True, optical_pixels=[optical("2022-07-01", 0.8)])
    assert collect_sorted_rows(monthly_df, "date", "ndvi") == [
        ("2018-07-01", 0.2),
        ("2019-01-01", 0.5),
        ("2022-07-01", 0.8),
    ]


def test_radar_landing_deduplicates_pixels_keeping_first_delivery(store, feed):
    job = RadarLanding(store)
    feed(
        job,
        radar_pixels=[
            radar("2020-07-01", -1, arrived="2020-07-05"),
            *[radar("2020-07-01", INF)] * 2,
        ],
    )
    late_pixels = [
        radar("2020-07-01", -2, arrived="2022-01-01"),
        radar("2020-07-01", -3, lon=11.0, arrived="2022-01-01"),
    ]
    ingested_df = feed(job, fail_once=True, radar_pixels=late_pixels)
    assert collect_sorted_rows(ingested_df, "lon", "vv", "ingested_at") == [
        (10, None, "2020-07-02"),
        (11, -3, "2022-01-01"),
    ]


def test_fusion_pair_is_emitted_once_when_late_match_arrives(store, feed):
    job = FusionPairs(store)
    assert (
        collect_sorted_rows(
            feed(
                job,
                optical_pixels=[
                    optical("2020-07-04"),
                    optical("2020-07-05", cloud_pct=50.0),
                ],
            )
        )
        == []
    )
    late = {"arrived": "2022-01-01"}
    scenes = [
        radar("2020-07-01", **late),
        radar("2020-07-07T00:00:01", **late),
        radar("2020-07-04", tile="T2", **late),
    ]
    pairs_df = feed(
        job,
        fail_once=True,
        radar_pixels=scenes,
        optical_pixels=[optical("2020-07-04", arrived="2023-01-01")],
    )
    assert collect_sorted_rows(pairs_df, "optical_ts", "radar_ts", "ready_at") == [
        ("2020-07-04", "2020-07-01", "2022-01-01")
    ]


def test_weather_revisions_replace_previous_values_in_season_totals(store, feed):
    job = SeasonWeather(store)
    initial_cells = [
        weather("2020-07-01", 40, 1e36),
        weather("2020-07-02", 15, 2),
        weather("2019-09-30", scene_id="misdated"),
    ]
    assert collect_sorted_rows(
        feed(job, weather_cells=initial_cells), "year", "days", "gdd"
    ) == [(2019, 1, 10), (2020, 2, 25)]
    revised_cells = [
        weather("2020-07-01", None, 1, arrived="2021-01-01"),
        weather("2019-10-01", scene_id="misdated"),
    ]
    assert collect_sorted_rows(
        feed(job, fail_once=True, weather_cells=revised_cells)
    ) == [(10, 50, 2020, 2, 5, 3)]


def test_stale_response_does_not_restore_retracted_yield(store, feed):
    job = CountyYields(store)
    columns = ("year", "yield", "response_id")
    feed(job, yield_responses=[response(1, [record("150"), record("160", 2021)])])
    updated_df = feed(
        job,
        fail_once=True,
        yield_responses=[response(5, [record("(D)"), record("165", 2021)])],
    )
    assert collect_sorted_rows(updated_df, *columns) == [(2021, 165, 5)]
    late_responses = [
        response(3, [record("155"), record("161", 2021), record("170", 2022)]),
        response(9, "{"),
    ]
    assert collect_sorted_rows(feed(job, yield_responses=late_responses), *columns) == [
        (2021, 165, 5),
        (2022, 170, 3),
    ]


def test_weeks_start_on_monday_and_retried_batch_is_counted_once(store, feed):
    job = DeliveryMonitor(store)
    sunday = radar("2020-07-01", arrived="2020-07-05T23:59:59")
    monday = radar("2020-06-29", arrived="2020-07-06")
    feed(job, radar_pixels=[sunday, monday])
    weekly_df = feed(
        job,
        fail_once=True,
        radar_pixels=[radar("2020-06-29", None, arrived="2020-07-06T00:00:01")],
    )
    assert collect_sorted_rows(weekly_df) == [
        ("radar", "2020-06-29", 1, 0, 0, "2020-07-01"),
        ("radar", "2020-07-06", 2, 1, 1, "2020-06-29"),
    ]


def test_replay_is_idempotent_and_rejects_changed_input(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in", radar_pixels=[radar("2019-07-01"), radar("2020-07-01")]
    )
    for _ in range(2):
        weekly_df = streaming.stream_delivery_monitor(
            spark, input_dir, out_dir=str(tmp_path / "out"), replay_batches=2
        )
        assert collect_sorted_rows(weekly_df, "row_count") == [(1,), (1,)]
    appended_dir = write_inputs(
        tmp_path / "grown",
        radar_pixels=[radar("2019-07-01"), *[radar("2020-07-01")] * 2],
    )
    revised_dir = write_inputs(
        tmp_path / "revised",
        radar_pixels=[radar("2019-07-01"), radar("2020-07-01", vv=None)],
    )
    for changed_dir in (appended_dir, revised_dir):
        with pytest.raises(InputError, match="other input"):
            streaming.stream_delivery_monitor(
                spark, changed_dir, out_dir=str(tmp_path / "out"), replay_batches=2
            )


def test_streams_directly_from_input_dir_when_replay_is_disabled(spark, tmp_path):
    for expected_count, day in enumerate(["2020-07-01", "2020-07-13"], start=1):
        source_dir = write_delivery(tmp_path / "in", radar_pixels=[radar(day)])
        ingested_df = streaming.stream_radar_landing(
            spark, source_dir, out_dir=str(tmp_path / "out"), replay_batches=0
        )
        assert ingested_df.count() == expected_count


@pytest.fixture
def parts_used(store, monkeypatch):
    """Track which month and region partitions of the store are read or written during a call."""

    def get_accessed_partitions(action) -> set[str]:
        paths_before = set(Path(store.root).rglob("*.parquet"))
        opened_paths = []
        original_read_paths = incremental._read_paths

        def read_paths_spy(store, root, paths, *args):
            opened_paths.extend(map(Path, paths))
            return original_read_paths(store, root, paths, *args)

        with monkeypatch.context() as patch:
            patch.setattr(incremental, "_read_paths", read_paths_spy)
            action()
        paths = [
            *opened_paths,
            *paths_before.symmetric_difference(Path(store.root).rglob("*.parquet")),
        ]
        return {
            name
            for path in paths
            for name in path.parts
            if name.startswith(("period_of", "region_of"))
        }

    return get_accessed_partitions


def month_partitions_2020(*months: int) -> set[str]:
    return {f"period_of_1={2020 * 12 + month - 1}" for month in months}


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (DailyNdvi, month_partitions_2020(7)),
        (SiteStatus, {"region_of_1=100050"}),
        (MonthlyReport, {"region_of_1=100050"}),
        (RadarLanding, month_partitions_2020(7)),
        (FusionPairs, month_partitions_2020(7)),
        # Season totals are stored in the January partition, and recomputing them reads June's monthly aggregates.
        (SeasonWeather, month_partitions_2020(1, 6, 7)),
    ],
)
def test_late_data_for_one_site_and_day_accesses_only_affected_partitions(
    spark, store, feed, parts_used, tmp_path, kind, expected
):
    sites_df = site_table(spark, [(10.0, 50.0), (20.0, 50.0), (30.0, 50.0)])
    job = (
        kind(store, sites_df)
        if kind in (DailyNdvi, SiteStatus, MonthlyReport)
        else kind(store)
    )
    row_factories = {
        "optical_pixels": optical,
        "radar_pixels": radar,
        "weather_cells": weather,
    }
    history = [
        (day, lon)
        for day in ("2019-07-15", "2020-06-15", "2020-07-15", "2021-07-15")
        for lon in (10, 20, 30)
    ]
    feed(
        job,
        **{
            name: [make_row(day, lon=float(lon)) for day, lon in history]
            for name, make_row in row_factories.items()
        },
    )
    source_dir = write_delivery(
        tmp_path / "inbox",
        **{name: [row_factories[name]("2020-07-15", lon=10.01)] for name in job.inputs},
    )
    assert parts_used(lambda: job.catch_up(source_dir)) == expected


def test_backlog_is_split_into_micro_batches_without_data_loss(
    spark, store, one_site, tmp_path
):
    for ndvi in (0.1, 0.2, 0.6):
        source_dir = write_delivery(
            tmp_path / "inbox", optical_pixels=[optical("2020-07-01", ndvi)]
        )
    job = DailyNdvi(store, one_site)
    with session_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        job.catch_up(source_dir)
    assert collect_sorted_rows(job.result()) == [(1, "2020-07-01", 1, 3, 0.3)]
    assert collect_sorted_rows(store.read("daily_ndvi_scene_totals"), "batch") == [(2,)]
