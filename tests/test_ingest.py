"""Tests for the tables that ingestion jobs write in addition to the rows they return."""

from acrewatch.plans import ingest
from acrewatch.plans.ingest.weather import WeatherRevisions
from acrewatch.sources.store import Store
from tests.support import (
    NAN,
    as_arrow,
    assert_same_rows,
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


def load(spark, tmp_path, job, **tables) -> Store:
    job(spark, write_inputs(tmp_path / "in", **tables), out_dir=str(tmp_path / "out"))
    return Store(spark, tmp_path / "out")


def test_invalid_sites_are_quarantined_with_coordinates(spark, tmp_path):
    store = load(
        spark,
        tmp_path,
        ingest.load_sites,
        sites=[site(2), site(1), site(3, 179.99), site(4, None)],
    )
    assert collect_sorted_rows(
        store.read("usable_sites"), "site_id", "xmin", "first_site_id"
    ) == [(1, 9.97, 1), (2, 9.97, 1)]
    quarantined = collect_sorted_rows(store.read("quarantined_sites"))
    assert quarantined == [
        (3, 179.99, 50, "out_of_range"),
        (4, None, 50, "missing_coordinate"),
    ]


def test_stored_rings_are_closed(spark, tmp_path):
    boundaries = [
        county(1, [square(0, 0)[:-1], square(5, 5)]),
        county(2, [square(0, 0)[:2]]),
        county(3, None),
    ]
    store = load(spark, tmp_path, ingest.load_boundaries, boundaries=boundaries)
    assert store.read("usable_boundaries").select("rings").collect() == [
        ([square(0, 0), square(5, 5)],)
    ]
    quarantined = collect_sorted_rows(
        store.read("quarantined_boundaries"), "county_id", "status"
    )
    assert quarantined == [(2, "degenerate"), (3, "no_geometry")]


def test_observations_are_partitioned_unchanged_and_overwritten_on_reload(
    spark, tmp_path
):
    load(
        spark,
        tmp_path,
        ingest.load_observations,
        radar_pixels=[radar("2019-07-01"), radar("2019-07-01", NAN)],
    )
    valid_pixel = optical("2020-12-31T23:00")
    store = load(
        spark,
        tmp_path,
        ingest.load_observations,
        optical_pixels=[valid_pixel, valid_pixel, optical("2021-07-01", b4=-1.0)],
    )

    root = tmp_path / "out" / "observations.parquet"
    partition_dirs = sorted(str(path.relative_to(root)) for path in root.glob("*/*/*"))
    assert partition_dirs == [
        "shelf=accepted/sensor=optical/year=2020",
        "shelf=quarantined/sensor=optical/year=2021",
    ]
    expected = as_arrow("optical_pixels", [valid_pixel, valid_pixel])
    assert_same_rows(
        store.read("observations")
        .where("shelf = 'accepted'")
        .select(*expected.column_names),
        expected,
    )


def test_unparseable_responses_are_quarantined(spark, tmp_path):
    # The failed responses are synthetic test data.
    bodies = [[record("1")], [], None, '{"data": [{"year": 20', '{"error": ["busy"]}']
    responses = [response(i, body) for i, body in enumerate(bodies)]
    store = load(spark, tmp_path, ingest.load_yield_records, yield_responses=responses)
    assert collect_sorted_rows(store.read("yield_records"), "response_id") == [(0,)]
    quarantined = collect_sorted_rows(
        store.read("unreadable_responses"), "response_id", "outcome"
    )
    assert quarantined == [(2, "no_body"), (3, "malformed"), (4, "no_data")]


def test_rejected_reports_and_lines_include_reason(spark, tmp_path):
    header = "Year,Yield,Max_NDVI,Max_RVI,Max_Temp"
    # The malformed reports are synthetic test data.
    csv_texts = [
        f"{header}\n2020,1,2,3,4\n\n{header}\n2021,1,2",
        "Year,Max_NDVI,Max_RVI,Max_Temp\n2020,1,2,3",
    ]
    files = [
        {"file_id": i, "csv_text": text, "saved_at": utc_timestamp("2024-01-01")}
        for i, text in enumerate(csv_texts)
    ]
    store = load(spark, tmp_path, ingest.load_report_files, report_files=files)
    assert collect_sorted_rows(store.read("stacked_reports")) == [
        (0, 2, None, 2020, 1, 2, 3, 4)
    ]
    assert collect_sorted_rows(store.read("rejected_report_lines")) == [
        (0, 4, header, "no_year"),
        (0, 5, "2021,1,2", "ragged"),
    ]
    assert collect_sorted_rows(store.read("refused_reports"), "file_id", "absent") == [
        (1, ["yield: Yield or USDA_Yield_bu_acre"])
    ]


def test_weather_revisions_handle_out_of_order_and_replayed_batches(spark, tmp_path):
    original = weather("2020-12-31", 5, scene_id="day")
    unrelated = weather("2020-12-30", 7)
    revised = weather("2021-01-01", NAN, scene_id="day", arrived="2021-06-01")
    revisions = WeatherRevisions(Store(spark, tmp_path))
    for batch_id, rows in [
        (0, [original, original, unrelated]),
        (1, [revised]),
        (0, [original, original, unrelated]),
        (2, [original]),
    ]:
        revisions.apply(
            spark.createDataFrame(as_arrow("weather_cells", rows)), batch_id
        )
    current = collect_sorted_rows(
        revisions.current.read(), "ts", "temperature_2m", "versions"
    )
    assert current == [("2020-12-30", 280.15, 1), ("2021-01-01", None, 2)]
