"""Tests for jobs that read CSV and JSON files. All test data is synthetic."""

import json

import numpy as np
import pytest

from acrewatch import Study, cli
from acrewatch.plans import collection, exports, harvest, modelling
from acrewatch.sources import workspace
from acrewatch.sources.store import Store
from tests.support import (
    county,
    write_delivery,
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


def test_multi_crop_statistics_from_csv_sites_and_json_responses(spark, tmp_path):
    input_dir = write_delivery(tmp_path, boundaries=[county(1, [square(9.5, 49.5)])])
    soy = {"commodity_desc": "SOYBEANS"}
    (tmp_path / "sites.csv").write_text(
        "site_id,lon,lat\n1,10.0,50.0\n2,,50\n3,west,NaN\n4,0,0\n"
    )
    production = record("1,200,000", statisticcat_desc="PRODUCTION", unit_desc="BU")
    revised = [
        record("160"),
        record("170"),
        record("(D)", 2021, **soy),
        record("1", 2024),
    ]
    payloads = {
        9: json.dumps(
            {
                "data": [
                    record("150"),
                    record("50", **soy),
                    record("51", 2021, **soy),
                    production,
                ]
            }
        ),
        10: json.dumps({"data": revised}, indent=2),
        11: '{"data": [',
    }
    (tmp_path / "yield_responses").mkdir()
    for response_id, payload in payloads.items():
        (tmp_path / "yield_responses" / f"{response_id}.json").write_text(payload)

    assert collect_sorted_rows(harvest.site_crop_statistics(spark, input_dir)) == [
        (1, "WESTLAND", "ELM", "CORN", "PRODUCTION", "BU", 2020, 1_200_000),
        (1, "WESTLAND", "ELM", "CORN", "YIELD", "BU / ACRE", 2020, 160),
        (1, "WESTLAND", "ELM", "SOYBEANS", "YIELD", "BU / ACRE", 2020, 50),
    ]
    options = {
        "points": (0.0, 0.0, 10.2, 50.2),
        "choices": ["CORN:YIELD:BU / ACRE"],
        "last_year": 2024,
    }
    assert collect_sorted_rows(
        harvest.site_crop_statistics(spark, input_dir, **options), "site_id", "value"
    ) == [(2, 1), (2, 160)]
    assert collect_sorted_rows(
        harvest.county_yields(spark, input_dir, study=Study(crop="SOYBEANS")), "yield"
    ) == [(50,)]


def test_csv_yield_report_handles_mixed_headers_and_overwrites_stale_output(
    spark, tmp_path
):
    values = np.random.default_rng(0).uniform(1, 9, (7, 4)).round(2)
    out_dir = str(tmp_path / "out")
    current_rows = "".join(
        f"2020,{y},{ndvi},{rvi},{gdd}\n" for y, ndvi, rvi, gdd in values[:4]
    )
    legacy_rows = "".join(
        f"{gdd},{rvi},{ndvi},{y},2019\r\n" for y, ndvi, rvi, gdd in values[4:]
    )
    (tmp_path / "few").mkdir()
    (tmp_path / "few" / "1.csv").write_text(
        f"Year,Yield,July_NDVI,July_RVI,July_GDD\n{current_rows}2021,,1,1,1\n2022,1"
    )
    (tmp_path / "2.csv").write_text(
        f"\ufeffJuly_GDD,July_RVI,July_NDVI,USDA_Yield_bu_acre,Year\r\n{legacy_rows}"
    )
    (tmp_path / "3.csv").write_text("Year,July_NDVI\n2020,0.5\n")

    actual = collect_sorted_rows(
        modelling.saved_csv_yield_report(spark, str(tmp_path), out_dir=out_dir),
        "file_id",
        "line_no",
        "error",
    )
    design_matrix = np.column_stack([np.ones(7), values[:, 1:]])
    expected_errors = (
        design_matrix @ np.linalg.lstsq(design_matrix, values[:, 0])[0] - values[:, 0]
    )
    assert actual.pop(4) == (1, 6, None)
    assert [row[2] for row in actual] == pytest.approx(expected_errors, abs=1e-6)
    store = Store(spark, out_dir)
    assert collect_sorted_rows(store.read("refused_reports"), "file_id", "absent") == [
        (3, ["yield: Yield or USDA_Yield_bu_acre"])
    ]
    assert collect_sorted_rows(store.read("yield_report_accuracy"), "n") == [(7,)]

    unfitted_df = modelling.saved_csv_yield_report(
        spark, str(tmp_path / "few"), out_dir=out_dir
    )
    assert collect_sorted_rows(unfitted_df, "error") == [(None,)] * 5
    assert (
        "at least 5 complete rows" in store.read("yield_report_status").first().problem
    )
    assert store.read("yield_report_accuracy").isEmpty()


def test_refresh_models_and_exports_share_annual_table_and_csv(
    spark, tmp_path, monkeypatch
):
    def observation_kwargs(year_offset: int, **overrides) -> dict:
        return {
            "ts": f"{2016 + year_offset}-07-01",
            "arrived": "2024-12-05" if year_offset == 6 else "2024-01-01",
        } | overrides

    input_dir = tmp_path / "in"
    out_dir = str(tmp_path / "out")
    for num_years in (6, 7):
        write_inputs(
            input_dir,
            sites=[site(2**62)],
            boundaries=[county(1, [square(9.5, 49.5)])],
            yield_responses=[
                response(1, [record(str(100 + 10 * n), 2016 + n) for n in range(7)])
            ],
            optical_pixels=[
                optical(**observation_kwargs(n, ndvi=0.1 + n / 10))
                for n in range(num_years)
            ],
            radar_pixels=[
                radar(**observation_kwargs(n, vv=-10.0 - n * n))
                for n in range(num_years)
            ],
            weather_cells=[
                weather(**observation_kwargs(n, celsius=15 + n % 3))
                for n in range(num_years)
            ],
        )
        if num_years == 6:
            collection.annual_summary(
                spark, str(input_dir), out_dir=out_dir, july_temp=True
            )
    collection.refresh_annual_summary(spark, str(input_dir), out_dir=out_dir)

    exported_df = exports.annual_json_export(spark, out_dir, table="annual_summary")
    records = [json.loads(row.record) for row in exported_df.collect()]
    assert sorted((row["row_id"], row["year"]) for row in records) == [
        (n, 2016 + n) for n in range(7)
    ]
    assert list(records[0])[-3:] == ["max_temp", "july_temp", "row_id"]

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    # Use an isolated directory because other sessions may be using the configured one.
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(tmp_path / "shared"))
    for table in ("annual_summary", "annual_summary.csv"):
        assert (
            cli.main(
                [
                    "yield_report",
                    "--input",
                    out_dir,
                    "--table",
                    table,
                    "--output",
                    out_dir,
                    "--show",
                    "0",
                ]
            )
            == 0
        )
        predictions = collect_sorted_rows(
            Store(spark, out_dir).read("yield_report"),
            "row_id",
            "crop_year",
            "predicted",
        )
        assert predictions == [(n, 2016 + n, 100 + 10 * n) for n in range(7)]
    assert list((tmp_path / "shared" / "acrewatch").iterdir()) == []
    assert (
        collect_sorted_rows(
            modelling.saved_csv_yield_report(spark, f"{out_dir}/annual_summary.csv"),
            "error",
        )
        == [(0,)] * 7
    )


def test_csv_export_preserves_newlines_quotes_and_commas(spark, tmp_path):
    key = 'two\nlines, "quoted"'
    row = {
        "row_id": 1,
        "location_key": key,
        "crop_year": 2020,
        "yield_bu_acre": 150.5,
        "max_ndvi": float("inf"),
    }
    exported_df = exports.annual_csv_export(
        spark, write_inputs(tmp_path, annual_archive=[row])
    )
    assert collect_sorted_rows(exported_df) == [(key, 2020, 150.5, *[None] * 7)]
