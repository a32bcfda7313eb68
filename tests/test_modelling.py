"""Test the modelling jobs against in-memory NumPy reference implementations."""

import math

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from acrewatch.models.distributions import t_critical, t_two_sided
from acrewatch.models.linear import FitError
from acrewatch.plans import modelling
from acrewatch.sources.inputs import InputError, table_path
from acrewatch.sources.schemas import INPUT_SCHEMAS, SENSOR_TABLES
from acrewatch.sources.store import Store
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    collect_sorted_rows,
    run_reference_sql,
    write_inputs,
)

YIELD = "yield_bu_acre"
WATER_HEAT = ["july_ndvi", "july_rvi", "july_precip", "july_gdd"]
INTERACTION_FEATURES = ["july_ndvi", "july_rvi", "interaction", "july_gdd"]

# Model name -> (features, whether to filter to positive July NDVI).
MODELS = {
    "peak": (["max_ndvi", "max_rvi", "max_temp"], False),
    "july": (["july_ndvi", "july_rvi", "july_temp"], False),
    "water_heat": (WATER_HEAT, True),
    "synergy": (INTERACTION_FEATURES, True),
    "interaction": (INTERACTION_FEATURES, False),
    "standardized": (["july_ndvi", "july_rvi", "july_gdd"], False),
}


@pytest.fixture(scope="module")
def archive(odd) -> pd.DataFrame:
    pdf = pd.read_parquet(table_path(odd, "annual_archive")).replace(
        [np.inf, -np.inf], np.nan
    )
    return pdf.assign(interaction=pdf.july_ndvi * pdf.july_rvi).sort_values("row_id")


def filter_usable_rows(
    pdf: pd.DataFrame, features: list[str], green_only: bool
) -> pd.DataFrame:
    pdf = pdf.dropna(subset=[YIELD, *features])
    return pdf[pdf.july_ndvi > 0] if green_only else pdf


def design_matrix(
    pdf: pd.DataFrame, features: list[str], scaled: bool = False
) -> np.ndarray:
    values = (
        (pdf[features] - pdf[features].mean()) / pdf[features].std()
        if scaled
        else pdf[features]
    )
    return np.column_stack([np.ones(len(pdf)), values])


def fit_least_squares(pdf: pd.DataFrame, features: list[str]) -> np.ndarray:
    return np.linalg.lstsq(design_matrix(pdf, features), pdf[YIELD], rcond=None)[0]


def errors(train: pd.DataFrame, test: pd.DataFrame, features: list[str]) -> np.ndarray:
    return (
        design_matrix(test, features) @ fit_least_squares(train, features)
        - test[YIELD].to_numpy()
    )


def covariance(pdf: pd.DataFrame, features: list[str]) -> tuple[np.ndarray, float, int]:
    """Return the coefficient covariance matrix, residual variance and residual degrees of freedom."""
    dof = len(pdf) - len(features) - 1
    variance = (errors(pdf, pdf, features) ** 2).sum() / dof
    pseudoinverse = np.linalg.pinv(design_matrix(pdf, features))
    return variance * pseudoinverse @ pseudoinverse.T, variance, dof


def rms(values) -> float:
    return math.sqrt(np.mean(np.square(values)))


def to_indexed_pandas(df, key: str | list[str]) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(key, verify_integrity=True).sort_index()


def close(actual, expected, tolerance: float = 1e-8) -> None:
    np.testing.assert_allclose(
        np.asarray(actual, float), np.asarray(expected, float), tolerance, tolerance
    )


@pytest.mark.parametrize("name", ["peak", "july", "water_heat", "synergy"])
def test_coefficients_and_inference_match_numpy(spark, odd, archive, tmp_path, name):
    features = MODELS[name][0]
    pdf = filter_usable_rows(archive, *MODELS[name])
    result_df = getattr(modelling, f"{name}_yield_model")(
        spark, odd, out_dir=str(tmp_path)
    )
    result = to_indexed_pandas(result_df, "term").loc[["const", *features]]

    estimates, (cov_matrix, _, dof) = fit_least_squares(pdf, features), covariance(
        pdf, features
    )
    std_errors = np.sqrt(np.diag(cov_matrix))
    margins = t_critical(0.95, dof) * std_errors
    t_values = estimates / std_errors
    p_values = [round(t_two_sided(t, dof), 6) for t in t_values]
    assert set(result.n) == {len(pdf)}
    close(
        result.iloc[:, 1:].T,
        [
            estimates,
            std_errors,
            t_values,
            p_values,
            estimates - margins,
            estimates + margins,
        ],
    )
    for suffix in ("statistics", "diagnostics"):
        assert collect_sorted_rows(
            Store(spark, tmp_path).read(f"{name}_model_{suffix}"), "model", "n"
        ) == [(name, len(pdf))]


def test_fit_statistics_and_diagnostics_of_all_models(spark, odd, archive):
    statistics = to_indexed_pandas(modelling.model_fit_statistics(spark, odd), "model")
    diagnostics = to_indexed_pandas(
        modelling.model_residual_diagnostics(spark, odd), "model"
    )
    assert list(statistics.index) == list(diagnostics.index) == sorted(MODELS)
    for name, (features, green_only) in MODELS.items():
        pdf = filter_usable_rows(archive, features, green_only)
        residuals, n, k = -errors(pdf, pdf, features), len(pdf), len(features) + 1
        ssr = (residuals**2).sum()
        tss = pdf[YIELD].var() * (n - 1)
        log_likelihood = np.sum(
            -(residuals**2) / (2 * ssr / n) - math.log(2 * math.pi * ssr / n) / 2
        )
        expected = [
            n,
            k - 1,
            n - k,
            1 - ssr / tss,
            1 - ssr / (n - k) / pdf[YIELD].var(),
        ]
        expected += [(tss - ssr) / (k - 1) / (ssr / (n - k)), 0, log_likelihood]
        close(
            statistics.loc[name],
            [
                *expected,
                2 * k - 2 * log_likelihood,
                k * math.log(n) - 2 * log_likelihood,
            ],
        )

        skew, kurtosis = (
            np.mean((residuals / residuals.std()) ** power) for power in (3, 4)
        )
        sum_squared_diffs = (np.diff(residuals) ** 2).sum()
        condition_number = np.linalg.cond(
            design_matrix(pdf, features, scaled=name == "standardized")
        )
        close(
            diagnostics.loc[
                name,
                [
                    "n",
                    "skew",
                    "kurtosis",
                    "jarque_bera",
                    "durbin_watson",
                    "condition_number",
                ],
            ],
            [
                n,
                skew,
                kurtosis,
                n * (skew**2 / 6 + (kurtosis - 3) ** 2 / 24),
                sum_squared_diffs / ssr,
                condition_number,
            ],
        )


def test_weak_fit_p_values_match_closed_forms(spark, tmp_path):
    # Use residuals with a published omnibus statistic of 13.034263, and features orthogonal to them.
    residuals = (
        np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]) - 172.0
    )
    basis = np.linalg.qr(
        np.column_stack(
            [np.ones(11), residuals, np.random.default_rng(0).normal(size=(11, 4))]
        )
    )[0]
    pdf = pd.DataFrame(basis[:, 2:] + 2, columns=WATER_HEAT).assign(row_id=range(11))
    pdf[YIELD] = 150 + residuals + np.linalg.norm(residuals) * basis[:, 2] / 2
    input_dir = write_inputs(tmp_path, annual_archive=pdf.to_dict("records"))

    # With 4 and 6 degrees of freedom, the F-test p-value is (1 - R^2)^3 (1 + 3 R^2).
    statistics = to_indexed_pandas(
        modelling.model_fit_statistics(spark, input_dir), "model"
    ).loc["water_heat"]
    close(statistics[["r2", "f_p_value"]], [0.2, 0.8**3 * 1.6])
    diagnostics = to_indexed_pandas(
        modelling.model_residual_diagnostics(spark, input_dir), "model"
    ).loc["water_heat"]
    close(diagnostics[["omnibus", "omnibus_p"]], [13.034263, 0.001478], 1e-6)
    close(diagnostics[["jarque_bera", "jarque_bera_p"]], [6.982848, 0.030457], 1e-6)


def test_backtest_matches_full_recompute_as_of_each_cutoff(
    spark, odd, archive, tmp_path
):
    result = to_indexed_pandas(
        modelling.in_season_backtest(spark, odd), ["year", "site_id"]
    )
    assert list(result.index.unique("year")) == list(range(2016, 2025))
    for year in (2016, 2020, 2024):
        cutoff = utc_timestamp(f"{year}-08-15")
        as_of_filter = (pc.field("ts") < cutoff) & (pc.field("ingested_at") < cutoff)
        for name in INPUT_SCHEMAS:
            table = pq.read_table(
                table_path(odd, name),
                filters=as_of_filter if name in SENSOR_TABLES.values() else None,
            )
            pq.write_table(table, table_path(tmp_path, name))
        annual = (
            run_reference_sql(str(tmp_path), "annual_summary")
            .query(f"year == {year}")
            .set_index("site_id")
            .sort_index()
        )
        estimates = fit_least_squares(
            filter_usable_rows(archive[archive.crop_year < year], WATER_HEAT, True),
            WATER_HEAT,
        )
        can_score = (annual.july_ndvi > 0) & annual.max_temp.notna()
        actual = annual["yield"]
        predicted = np.where(
            can_score, design_matrix(annual, WATER_HEAT) @ estimates, np.nan
        )
        assert list(result.loc[year].index) == list(annual.index)
        close(
            result.loc[year],
            np.column_stack(
                [annual[WATER_HEAT], predicted, actual, predicted - actual]
            ),
        )


def test_too_few_rows_fail_job_and_exclude_model_from_comparison(
    spark, archive, tmp_path
):
    four_rows = (
        archive.dropna().query("july_ndvi > 0").drop_duplicates("max_ndvi").iloc[5:9]
    )
    input_dir = write_inputs(tmp_path, annual_archive=four_rows.to_dict("records"))
    with pytest.raises(FitError, match="at least 5 complete rows, but there are 4"):
        modelling.yield_report(spark, input_dir)
    assert (
        collect_sorted_rows(
            modelling.peak_yield_model(spark, input_dir), "n", "std_error", "ci_high"
        )
        == [(4, None, None)] * 4
    )
    statistics = modelling.model_fit_statistics(spark, input_dir)
    assert collect_sorted_rows(statistics, "model", "r2", "aic") == [
        ("july", 1, None),
        ("peak", 1, None),
    ]
    diagnostics = modelling.model_residual_diagnostics(spark, input_dir)
    assert collect_sorted_rows(diagnostics, "model", "skew") == [
        ("july", None),
        ("peak", None),
    ]


def test_report_raises_input_error_for_unreadable_table(spark, tmp_path):
    with pytest.raises(InputError, match="Cannot read the table 'annual_archive'"):
        modelling.yield_report(spark, str(tmp_path))


@pytest.mark.parametrize("job", [modelling.peak_yield_model, modelling.fusion_analysis])
def test_accepts_legacy_column_names(spark, tiny, tmp_path, job):
    legacy_names = {
        YIELD: "USDA_Yield_bu_acre",
        "max_ndvi": "Max_NDVI",
        "max_rvi": "Max_RVI",
        "max_temp": "Max_Temp_C",
    }
    pdf = pd.read_parquet(
        table_path(tiny, "annual_archive"), columns=list(legacy_names)
    )
    pdf.rename(columns=legacy_names).to_parquet(table_path(tmp_path, "old"))
    assert_same_rows(job(spark, str(tmp_path), table="old"), job(spark, tiny))


def test_comparison_skips_models_with_missing_feature_column(spark, tiny, tmp_path):
    pdf = pd.read_parquet(table_path(tiny, "annual_archive"))
    pdf.drop(columns="july_temp").to_parquet(table_path(tmp_path, "annual_archive"))
    expected = modelling.model_fit_statistics(spark, tiny).where("model != 'july'")
    assert_same_rows(modelling.model_fit_statistics(spark, str(tmp_path)), expected)


def test_report_writes_all_four_tables(spark, tiny, tmp_path):
    modelling.yield_report(spark, tiny, out_dir=str(tmp_path))
    for name in (
        "yield_report",
        "yield_report_accuracy",
        "yield_report_impact",
        "yield_report_label_errors",
    ):
        assert_same_rows(
            Store(spark, tmp_path).read(name), getattr(modelling, name)(spark, tiny)
        )


def test_collected_yield_report(spark, small):
    features = MODELS["standardized"][0]
    annual = (
        run_reference_sql(small, "annual_summary")
        .rename(columns={"yield": YIELD})
        .sort_values(["site_id", "year"])
    )
    pdf = filter_usable_rows(annual, features, green_only=False)
    result = to_indexed_pandas(modelling.collected_yield_report(spark, small), "row_id")
    assert list(zip(result.location_key, result.crop_year)) == list(
        zip(pdf.location, pdf.year)
    )
    close(result.error, errors(pdf, pdf, features))


def test_interaction_predictions(spark, odd, archive):
    pdf = filter_usable_rows(archive, INTERACTION_FEATURES, green_only=False)
    predicted = pdf[YIELD] + errors(pdf, pdf, INTERACTION_FEATURES)
    all_yields = pd.concat([pdf[YIELD], predicted])
    result = to_indexed_pandas(modelling.interaction_predictions(spark, odd), "row_id")
    close(result[["actual", "predicted"]].T, [pdf[YIELD], predicted])
    close(
        result.iloc[:, 2:].drop_duplicates(),
        [[predicted.var() / pdf[YIELD].var(), all_yields.min(), all_yields.max()]],
    )


def test_trend_bands(spark, odd, archive):
    result = to_indexed_pandas(
        modelling.yield_trend_bands(spark, odd), ["measure", "step"]
    )
    for measure in ("max_ndvi", "max_rvi", "max_temp", "fusion"):
        pdf = filter_usable_rows(
            archive.assign(fusion=archive.max_ndvi * archive.max_rvi),
            [measure],
            green_only=False,
        )
        grid = np.column_stack(
            [np.ones(21), np.linspace(pdf[measure].min(), pdf[measure].max(), 21)]
        )
        fitted, (cov_matrix, _, dof) = grid @ fit_least_squares(
            pdf, [measure]
        ), covariance(pdf, [measure])
        margin = t_critical(0.95, dof) * np.sqrt(np.diag(grid @ cov_matrix @ grid.T))
        close(
            result.loc[measure].T,
            [grid[:, 1], fitted, fitted - margin, fitted + margin],
        )


def test_state_models(spark, odd, archive):
    features = MODELS["standardized"][0]
    result = to_indexed_pandas(modelling.state_yield_models(spark, odd), "state_name")
    states = filter_usable_rows(archive, features, green_only=True).groupby(
        "state_name"
    )
    assert result.n.to_dict() == states.size().to_dict()
    for state, pdf in states:
        if len(pdf) < 5:
            assert result.loc[state].iloc[1:].isna().all()
        else:
            r2 = 1 - errors(pdf, pdf, features).var() / pdf[YIELD].var(ddof=0)
            close(result.loc[state].iloc[1:], [*fit_least_squares(pdf, features), r2])


def test_ridge_path(spark, odd, archive):
    pdf = filter_usable_rows(archive, INTERACTION_FEATURES, green_only=True)
    scaled = design_matrix(pdf, INTERACTION_FEATURES, scaled=True)
    result = to_indexed_pandas(
        modelling.ridge_yield_path(spark, odd), ["penalty_power", "term"]
    )
    assert len(result) == 20
    for power in range(-3, 1):
        penalty_rows = math.sqrt(len(pdf) * 10.0**power) * np.eye(5)[1:]
        estimates = np.linalg.lstsq(
            np.vstack([scaled, penalty_rows]), [*pdf[YIELD], 0, 0, 0, 0], rcond=None
        )[0]
        rmse = rms(scaled @ estimates - pdf[YIELD])
        close(
            result.loc[power].loc[["const", *INTERACTION_FEATURES]].T,
            [estimates, [rmse] * 5],
        )


def test_robust_model_matches_iteratively_reweighted_least_squares(spark, odd, archive):
    pdf = filter_usable_rows(archive, WATER_HEAT, green_only=True)
    x = design_matrix(pdf, WATER_HEAT)
    y = pdf[YIELD].to_numpy()
    estimates = fit_least_squares(pdf, WATER_HEAT)
    for _ in range(200):
        sqrt_weights = np.sqrt(15 / np.maximum(np.abs(y - x @ estimates), 15))
        estimates = np.linalg.lstsq(
            x * sqrt_weights[:, None], y * sqrt_weights, rcond=None
        )[0]
    abs_residuals = np.abs(y - x @ estimates)
    loss = np.where(
        abs_residuals <= 15, abs_residuals**2 / 2, 15 * (abs_residuals - 7.5)
    ).mean()
    result = to_indexed_pandas(modelling.robust_yield_model(spark, odd), "term").loc[
        ["const", *WATER_HEAT]
    ]
    close(result.T, [estimates, [len(pdf)] * 5, [loss] * 5])


def test_bootstrap_intervals_match_reference_with_more_replicates(spark, odd, archive):
    pdf = filter_usable_rows(archive, WATER_HEAT, green_only=True)
    x = design_matrix(pdf, WATER_HEAT)
    y = pdf[YIELD].to_numpy()
    county_ids = (
        pdf.groupby(["state_name", "county_name"], dropna=False).ngroup().to_numpy()
    )
    n_counties = county_ids.max() + 1
    sqrt_weights = np.sqrt(
        np.random.default_rng(0).multinomial(
            n_counties, np.full(n_counties, 1 / n_counties), 4000
        )
    )[:, county_ids]
    replicates = np.array(
        [np.linalg.lstsq(x * w[:, None], y * w, rcond=None)[0] for w in sqrt_weights]
    )

    result = to_indexed_pandas(
        modelling.bootstrap_model_intervals(spark, odd), "term"
    ).loc[["const", *WATER_HEAT]]
    close(
        result[["counties", "estimate"]].T,
        [[n_counties] * 5, fit_least_squares(pdf, WATER_HEAT)],
    )
    np.testing.assert_allclose(result.std_error, replicates.std(axis=0), rtol=0.15)
    ci_errors = result[["ci_low", "ci_high"]].T - np.percentile(
        replicates, [2.5, 97.5], axis=0
    )
    assert (ci_errors.abs() < 0.6 * replicates.std(axis=0)).all(axis=None)


def test_leave_one_year_out_validation(spark, odd, archive):
    pdf = filter_usable_rows(archive, WATER_HEAT, green_only=True)
    expected = []
    for year, test in pdf.groupby("crop_year"):
        error = errors(pdf[pdf.crop_year != year], test, WATER_HEAT)
        expected.append(
            [
                year,
                len(pdf) - len(test),
                len(test),
                error.mean(),
                np.abs(error).mean(),
                rms(error),
            ]
        )
    close(
        to_indexed_pandas(
            modelling.year_out_validation(spark, odd), "crop_year"
        ).reset_index(),
        expected,
    )


def test_county_fold_validation(spark, odd, archive):
    pdf = archive.dropna().query("july_ndvi > 0")
    folds = pdf.groupby(["state_name", "county_name"]).ngroup() % 5
    result = to_indexed_pandas(
        modelling.county_fold_validation(spark, odd), ["model", "fold"]
    )
    assert len(result) == 20
    for (name, fold), metrics in result.iterrows():
        error = errors(pdf[folds != fold], pdf[folds == fold], MODELS[name][0])
        close(metrics, [len(error), np.abs(error).mean(), rms(error)])


def test_nonlinear_model_outperforms_linear_on_holdout_years(spark, odd, archive):
    pdf = filter_usable_rows(archive, WATER_HEAT, green_only=True)
    linear_errors = errors(
        pdf[pdf.crop_year <= 2021], pdf[pdf.crop_year > 2021], WATER_HEAT
    )
    result = to_indexed_pandas(modelling.nonlinear_yield_model(spark, odd), "row_id")
    close(result.linear_predicted - result.actual, linear_errors)
    assert rms((result.predicted - result.actual).to_numpy()) < 0.8 * rms(linear_errors)


def test_holdout_yields_do_not_leak_into_nonlinear_model(spark, tiny, tmp_path):
    pdf = pd.read_parquet(table_path(tiny, "annual_archive"))
    pdf.loc[pdf.crop_year > 2021, YIELD] *= 10
    pdf.to_parquet(table_path(tmp_path, "annual_archive"))
    before, after = (
        modelling.nonlinear_yield_model(spark, str(input_dir)).drop("actual")
        for input_dir in (tiny, tmp_path)
    )
    assert_same_rows(after, before)


def test_forecasts_of_unreported_yields(spark, odd, archive):
    pdf = filter_usable_rows(archive, WATER_HEAT, green_only=True)
    unreported = archive[archive[YIELD].isna() & (archive.july_ndvi > 0)].dropna(
        subset=WATER_HEAT
    )
    x, (cov_matrix, variance, dof) = design_matrix(unreported, WATER_HEAT), covariance(
        pdf, WATER_HEAT
    )
    predicted = x @ fit_least_squares(pdf, WATER_HEAT)
    margin = t_critical(0.95, dof) * np.sqrt(variance + np.diag(x @ cov_matrix @ x.T))
    result = to_indexed_pandas(
        modelling.forecast_unreported_yields(spark, odd), "row_id"
    )
    assert list(result.index) == list(unreported.row_id)
    close(
        result[["predicted", "pi_low", "pi_high"]].T,
        [predicted, predicted - margin, predicted + margin],
    )


def test_forecasts_for_monitored_sites(spark, odd, archive):
    annual = run_reference_sql(odd, "annual_summary").sort_values(["site_id", "year"])
    raw_predictions = design_matrix(annual, WATER_HEAT) @ fit_least_squares(
        filter_usable_rows(archive, WATER_HEAT, green_only=True), WATER_HEAT
    )
    predicted = np.where(
        (annual.july_ndvi > 0) & annual.max_temp.notna(), raw_predictions, np.nan
    )
    result = to_indexed_pandas(
        modelling.forecast_site_yields(spark, odd), ["site_id", "year"]
    )
    close(result.T, [annual["yield"], predicted, predicted - annual["yield"]])
