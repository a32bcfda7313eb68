"""Tests for jobs without an exact expected output, using error bounds, holdout accuracy or a brute-force fit."""

import numpy as np
import pandas as pd
import pytest

from acrewatch.plans import imagery, seasons
from acrewatch.session import session_settings
from acrewatch.sources.store import Store
from tests.support import (
    assert_same_rows,
    write_delivery,
    optical,
    collect_sorted_rows,
    run_reference_sql,
    write_inputs,
)


@pytest.fixture(scope="module")
def pixels(odd) -> pd.DataFrame:
    return run_reference_sql(odd, "clear_pixels")


@pytest.fixture(scope="module")
def green_days(odd) -> pd.DataFrame:
    return run_reference_sql(odd, "green_days").astype({"date": "datetime64[s]"})


def collect_by_key(df, *key_columns: str) -> dict:
    return {tuple(row[name] for name in key_columns): row for row in df.collect()}


def test_percentile_rank_error_is_within_half_a_percent(spark, odd, pixels):
    actual = collect_by_key(imagery.approx_ndvi_percentiles(spark, odd), "tile", "year")
    groups = (
        pd.concat([pixels, pixels.assign(tile="ALL")]).groupby(["tile", "year"]).ndvi
    )
    assert {key: row.pixels for key, row in actual.items()} == groups.size().to_dict()
    for key, values in groups:
        for name, quantile in [("p10", 0.1), ("p50", 0.5), ("p90", 0.9)]:
            low = values.quantile(quantile - 0.005, "lower")
            high = values.quantile(quantile + 0.005, "higher")
            assert low <= actual[key][name] <= high


def test_distinct_counts_are_within_three_percent(spark, odd, pixels):
    actual = collect_by_key(imagery.approx_clear_coverage(spark, odd), "tile", "year")
    grouping_sets = [
        pixels,
        pixels.assign(tile="ALL"),
        pixels.assign(year=0),
        pixels.assign(tile="ALL", year=0),
    ]
    groups = pd.concat(grouping_sets).groupby(["tile", "year"])
    assert {
        key: row.row_count for key, row in actual.items()
    } == groups.size().to_dict()
    for key, group in groups:
        exact_counts = [
            len(group.drop_duplicates(columns))
            for columns in (["lon", "lat"], ["lon", "lat", "date"])
        ]
        assert [actual[key].positions, actual[key].pixel_days] == pytest.approx(
            exact_counts, rel=0.03
        )


def test_stratified_samples_are_balanced_accurate_and_independent_of_partitioning(
    spark, odd, pixels, tmp_path
):
    summary_df = imagery.sampled_tile_ndvi(spark, odd, out_dir=str(tmp_path))
    actual = collect_by_key(summary_df, "tile", "year")
    groups = pixels.groupby(["tile", "year"]).ndvi
    assert {key: row.pixels for key, row in actual.items()} == groups.size().to_dict()
    for key, values in groups:
        assert actual[key].sample_size == min(len(values), 200)
        assert abs(actual[key].sample_ndvi - values.mean()) <= (
            values.std() / 3 if len(values) > 200 else 1e-12
        )
    assert Store(spark, tmp_path).read("pixel_sample").count() == sum(
        row.sample_size for row in actual.values()
    )
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.files.maxPartitionBytes": "100k",
        },
    ):
        assert_same_rows(imagery.sampled_tile_ndvi(spark, odd), summary_df)


def test_sample_is_independent_of_file_names_and_row_order(spark, tmp_path):
    rows = [optical("2020-07-01", i / 1000, lon=10.0 + i % 90) for i in range(1000)]
    write_delivery(tmp_path / "split", optical_pixels=rows[:400:-1])
    data_dirs = write_inputs(tmp_path, optical_pixels=rows), write_delivery(
        tmp_path / "split", optical_pixels=rows[:401]
    )
    assert_same_rows(
        *(imagery.sampled_tile_ndvi(spark, data_dir) for data_dir in data_dirs)
    )


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    bare_pixel = optical("2020-07-01", 0.0)
    vegetated_pixel = optical("2020-07-02", 1.0)
    data_dir = write_inputs(
        tmp_path, optical_pixels=[bare_pixel] * 3000 + [vegetated_pixel] * 1000
    )
    means = [
        collect_sorted_rows(
            imagery.sampled_tile_ndvi(spark, data_dir, seed=seed), "sample_ndvi"
        )[0][0]
        for seed in (1, 2)
    ]
    assert means[0] != means[1]
    assert means == pytest.approx([0.25, 0.25], abs=0.1)


def test_harmonic_regression_matches_numpy_least_squares(spark, odd, green_days):
    actual = collect_by_key(seasons.seasonal_ndvi_models(spark, odd), "site_id")
    assert len(actual) == green_days.site_id.nunique()
    for key, group in green_days.groupby(["site_id"]):
        days = (group.date - pd.Timestamp("2015-01-01")).dt.days.to_numpy()
        t = days / 365.25
        design_matrix = np.column_stack(
            [np.ones(len(t)), t, np.cos(2 * np.pi * t), np.sin(2 * np.pi * t)]
        )
        coef = np.linalg.lstsq(design_matrix, group.ndvi, rcond=None)[0]
        fit = [
            coef[0],
            coef[1],
            np.hypot(coef[2], coef[3]),
            (design_matrix @ coef - group.ndvi).std(ddof=0),
        ]
        expected = fit if len(t) >= 12 and np.ptp(days) >= 365 else [None] * 4
        assert actual[key][1:] == pytest.approx((len(t), *expected), abs=1e-10)


def test_growth_curves_fit_observed_ndvi(spark, odd, green_days):
    curves = (
        seasons.growth_curve_fit(spark, odd)
        .toArrow()
        .to_pandas()
        .set_index(["site_id", "year"])
        .sort_index()
    )
    daily_ndvi = green_days.assign(
        year=green_days.date.dt.year, day=green_days.date.dt.dayofyear
    )
    assert (
        curves.observations.to_dict()
        == daily_ndvi.groupby(["site_id", "year"]).size().to_dict()
    )

    fitted = curves.dropna(subset="rmse")
    joined = daily_ndvi.join(fitted, on=["site_id", "year"], how="inner")
    rising = 1 / (1 + np.exp(joined.rise_rate * (joined.rise_day - joined.day)))
    falling = 1 / (1 + np.exp(joined.fall_rate * (joined.fall_day - joined.day)))
    squared_errors = (
        joined.base + joined.amplitude * (rising - falling) - joined.ndvi
    ) ** 2
    np.testing.assert_allclose(
        fitted.rmse,
        np.sqrt(squared_errors.groupby([joined.site_id, joined.year]).mean()),
        atol=1e-10,
    )
    assert len(fitted) > 0.85 * len(curves)
    assert set(fitted.status) == {"converged", "at_limit"}
    assert set(curves.drop(fitted.index).status) <= {"too_few_days", "too_short_a_span"}
    assert fitted.r2.median() > 0.85
    assert (fitted.rise_day < fitted.fall_day).all()


def test_clustering_converges_with_low_within_cluster_variance(spark, odd):
    monthly = run_reference_sql(odd, "monthly_report").astype({"date": "datetime64[s]"})
    ndvi_by_month = monthly.set_index(
        ["site_id", monthly.date.dt.year, monthly.date.dt.month.rename("month")]
    ).ndvi.unstack()
    actual = (
        seasons.growth_pattern_clusters(spark, odd)
        .toArrow()
        .to_pandas()
        .sort_values(["site_id", "year"])
    )
    features = actual.filter(like="ndvi_")
    np.testing.assert_allclose(
        features, ndvi_by_month[[5, 6, 7, 8, 9]].dropna(), atol=1e-10
    )

    centroids = features.groupby(actual.cluster).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.sort_values("ndvi_jul").index) == [0, 1, 2, 3]
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(actual)), actual.cluster], atol=1e-10
    )
    assert (actual.distance - distances.min(axis=1)).max() <= 0.002
    assert (actual.distance**2).sum() < 0.5 * (
        (features - features.mean()) ** 2
    ).to_numpy().sum()


def test_ndvi_from_radar_outperforms_mean_baseline(spark, small):
    pairs = (
        run_reference_sql(small, "optical_radar_matchups")
        .dropna(subset="radar_date")
        .astype({"date": "datetime64[s]"})
    )
    is_training = pairs.date < "2022-01-01"
    actual = (
        seasons.ndvi_from_radar(spark, small)
        .toArrow()
        .to_pandas()
        .sort_values(["site_id", "date"])
    )
    np.testing.assert_allclose(
        actual.ndvi, pairs[~is_training].sort_values(["site_id", "date"]).ndvi
    )
    np.testing.assert_allclose(actual.baseline, pairs[is_training].ndvi.mean())
    assert actual.predicted.between(-1, 1).all()
    assert np.linalg.norm(actual.predicted - actual.ndvi) < 0.6 * np.linalg.norm(
        actual.baseline - actual.ndvi
    )
