"""Tests for shuffle behaviour in the weather upsert."""

from acrewatch.plans.ingest.weather import WeatherRevisions
from acrewatch.sources.store import Store
from tests.support import as_arrow, collect_sorted_rows, weather
from tests.test_plan_shapes import collect_shuffle_stats


def test_upsert_selects_latest_record_and_counts_versions_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    original = weather("2020-07-01", 10, lon=0.0)
    revised = weather("2020-07-01", 20, lon=-0.0, arrived="2021-01-01")
    revisions = WeatherRevisions(Store(spark, tmp_path))
    upserts = []
    monkeypatch.setattr(
        revisions.current, "replace", lambda scope, on, df: upserts.append(df)
    )
    revisions.apply(
        spark.createDataFrame(
            as_arrow("weather_cells", [original, revised, original, revised])
        ),
        0,
    )
    (latest_df,) = upserts
    assert collect_sorted_rows(
        latest_df.selectExpr("string(lon)", "temperature_2m", "versions")
    ) == [("0.0", 293.15, 2)]
    assert (
        len(
            [
                columns
                for columns, _ in collect_shuffle_stats(latest_df)
                if "lon#" in columns
            ]
        )
        == 1
    )
