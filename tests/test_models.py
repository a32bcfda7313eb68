"""Test the model fitting routines on small datasets with known results."""

import math
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from acrewatch.models.clustering import assign_clusters
from acrewatch.models.diagnostics import residual_sums, residual_tests
from acrewatch.models.distributions import f_upper_tail, t_critical, t_two_sided
from acrewatch.models.grouped import fit_groups
from acrewatch.models.growth_curve import CurveLimits, fit_growth_curves
from acrewatch.models.linear import FitError, LinearModel, fit_ols
from acrewatch.models.robust import fit_huber
from acrewatch.models.splines import fit_splines
from acrewatch.models.validation import cross_validate
from acrewatch.sources.store import Store
from tests.support import collect_sorted_rows

X = [1.0, 2.0, 3.0, 4.0, 5.0]
Y = [2.0, 4.0, 5.0, 4.0, 5.0]


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def power_sums(values: np.ndarray) -> Row:
    return Row(
        n=len(values),
        steps=0.0,
        **{f"sum_{p}": float((values**p).sum()) for p in (1, 2, 3, 4)},
    )


@pytest.mark.parametrize("t", [0.0, 0.01, 1.0, 2.5, 400.0])
def test_tail_probabilities_match_closed_forms(t):
    assert t_two_sided(t, 1) == pytest.approx(1 - 2 * math.atan(t) / math.pi, abs=1e-13)
    assert t_two_sided(-t, 2) == pytest.approx(1 - t / math.sqrt(2 + t * t), abs=1e-13)
    assert t_two_sided(t, 1e12) == pytest.approx(math.erfc(t / math.sqrt(2)), abs=1e-7)
    assert f_upper_tail(t, 2, 20_000) == pytest.approx(
        (1 + t / 10_000) ** -10_000, abs=1e-10
    )


def test_critical_values_match_t_table():
    result = [t_critical(0.95, dof) for dof in (1, 3, 30, 1e9)]
    assert result == pytest.approx([12.706205, 3.182446, 2.042272, 1.959964], abs=1e-6)


def test_large_degrees_of_freedom_are_not_capped():
    z_critical = 1.959963984540054
    assert t_critical(0.95, 1e10) == pytest.approx(z_critical, abs=1e-9)
    for dof in (1e6, 1e8, 1e10):
        assert (t_critical(0.95, dof) - z_critical) * dof == pytest.approx(
            (z_critical**3 + z_critical) / 4, rel=1e-3
        )


def test_ols_matches_textbook_example(spark):
    df = make_df(spark, position=[-(2**63), -1, 0, 2**40, 2**63 - 1], x=X, y=Y)
    fit = fit_ols(df, "y", ["x"])
    stat_names = ("estimate", "std_error", "t_value", "p_value", "ci_low")
    inference = [[term[name] for name in stat_names] for term in fit.coefficients()]
    assert inference[0] == pytest.approx(
        [2.2, 0.938083, 2.345208, 0.100743, -0.785399], abs=1e-6
    )
    assert inference[1] == pytest.approx(
        [0.6, 0.282843, 2.121320, 0.124027, -0.300132], abs=1e-6
    )
    assert list(fit.statistics().values()) == pytest.approx(
        [5, 1, 3, 0.6, 0.466667, 4.5, 0.124027, -5.259770, 14.519539, 13.738415],
        abs=1e-6,
    )
    residuals = df.withColumns(
        {"model": F.lit("m"), "residual": F.col("y") - fit.model.predicted()}
    )
    expected = {
        "skew": 0.288675,
        "kurtosis": 1.45,
        "durbin_watson": 2.016667,
        "jarque_bera": 0.569965,
    }
    diagnostics = residual_tests(residual_sums(residuals).first())
    assert diagnostics == pytest.approx(
        expected | {"jarque_bera_p": 0.752027}, abs=1e-6
    )


def test_omnibus_statistic_matches_published_example_and_null_distribution():
    weights = np.array(
        [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236], dtype=float
    )
    assert residual_tests(power_sums(weights))["omnibus"] == pytest.approx(
        13.034263, abs=1e-5
    )
    samples = np.random.default_rng(0).normal(size=(4000, 200))
    assert np.mean(
        [residual_tests(power_sums(sample))["omnibus"] for sample in samples]
    ) == pytest.approx(2, abs=0.1)


@pytest.mark.parametrize(
    ("second", "min_rows", "complaint"),
    [
        ([0.1] * 5, 0, "constant"),
        ([0.1 * x + 7 for x in X], 0, "collinear"),
        (Y[::-1], 6, "at least 6"),
    ],
)
def test_ols_rejects_rank_deficient_or_insufficient_data(
    spark, second, min_rows, complaint
):
    with pytest.raises(FitError, match=complaint):
        fit_ols(make_df(spark, x=X, z=second, y=Y), "y", ["x", "z"], min_rows)


@pytest.mark.parametrize(
    ("y", "r2"), [([0.3 * x - 0.1 for x in X], 1.0), ([0.7] * 5, None), (Y[:2], 1.0)]
)
def test_perfect_fit_omits_inference_statistics(spark, y, r2):
    fit = fit_ols(make_df(spark, x=X[: len(y)], y=y), "y", ["x"])
    assert fit.r2 == r2
    assert "aic" not in fit.statistics()
    assert set(fit.coefficients()[1]) == {"term", "n", "estimate"}


def test_model_save_load_round_trip(spark, tmp_path):
    model = LinearModel(0.1 + 0.2, {"z": -1e-9, "a": math.pi})
    model.save(Store(spark, tmp_path), "model")
    assert list(
        LinearModel.load(Store(spark, tmp_path), "model").terms.items()
    ) == list(model.terms.items())


def test_rank_deficient_groups_return_null_fit(spark):
    z = [1.0, 0.0, 2.0, 0.0, 5.0]
    groups = {
        "exact": (X, z, [1 + 2 * a - 3 * b for a, b in zip(X, z)]),
        "flat": (X, z, [4.0] * 5),
        "collinear": (X, [0.3 * a for a in X], Y),
        "constant": ([0.1] * 5, z, Y),
        "short": (X[:2], z[:2], Y[:2]),
    }
    rows = [
        (name, *values) for name, columns in groups.items() for values in zip(*columns)
    ]
    fits = fit_groups(
        make_df(spark, **dict(zip(["key", "x", "z", "y"], zip(*rows)))),
        ["key"],
        "y",
        ["x", "z"],
    )
    assert collect_sorted_rows(
        fits, "key", "n", "fit.intercept", "fit.x", "fit.z", "fit.r2"
    ) == [
        ("collinear", 5, None, None, None, None),
        ("constant", 5, None, None, None, None),
        ("exact", 5, 1, 2, -3, 1),
        ("flat", 5, 4, 0, 0, None),
        ("short", 2, None, None, None, None),
    ]


def test_fold_metrics_are_null_when_training_data_is_rank_deficient(spark):
    folds = pa.array([0, 0, 0, 1, 1], pa.int32())
    df = make_df(
        spark, fold=folds, x=[1.0, 2.0, 3.0, 7.0, 7.0], y=[1.0, 2.0, 3.0, 5.0, 8.0]
    )
    metrics = cross_validate(df, "fold", "y", {"line": ["x"]})
    assert collect_sorted_rows(metrics) == [
        ("line", 0, 2, 3, None, None, None),
        ("line", 1, 3, 2, 0.5, 1.5, 1.581139),
    ]
    single_fold_metrics = cross_validate(
        df.where("fold = 0"), "fold", "y", {"line": ["x"]}
    )
    assert collect_sorted_rows(single_fold_metrics, "train_rows", "mae") == [(0, None)]


def test_cross_validation_with_10001_folds_matches_leave_one_out_errors(spark):
    x, y = np.random.default_rng(5).normal(size=(2, 10_001))
    df = make_df(spark, fold=np.arange(10_001, dtype=np.int32), x=x, y=y)
    result = cross_validate(df, "fold", "y", {"line": ["x"]}).toArrow().sort_by("fold")
    leverage = (1 + (x - x.mean()) ** 2 / x.var()) / len(x)
    np.testing.assert_allclose(
        result["bias"],
        (np.polyval(np.polyfit(x, y, 1), x) - y) / (1 - leverage),
        atol=1e-10,
    )


def test_huber_fit_converges_when_all_initial_residuals_exceed_threshold(spark):
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 10, 200)
    y = 3 + 2 * x + rng.normal(0, 0.5, 200) + 1e4 * (np.arange(200) % 10 == 0)
    df = make_df(spark, x=x, y=y)
    model, _ = fit_huber(df, "y", fit_ols(df, "y", ["x"]), threshold=1.0)
    clipped_residuals = np.clip(y - model.intercept - model.slopes["x"] * x, -1, 1)
    assert [clipped_residuals.mean(), (clipped_residuals * x).mean()] == pytest.approx(
        [0, 0], abs=1e-9
    )
    assert list(model.terms.values()) == pytest.approx([3, 2], abs=0.3)


def test_splines_fit_parabola_with_collinear_and_constant_features(spark):
    x = np.linspace(-1, 1, 400)
    df = make_df(spark, x=x, twin=2 * x, flat=np.ones(400), y=1 - x**2)
    model = fit_splines(df, "y", ["x", "twin", "flat"])
    assert (
        model.predict(df, "guess")
        .agg(F.max(F.abs(F.col("guess") - F.col("y"))))
        .first()[0]
        < 0.05
    )
    out_of_range_df = make_df(spark, x=[1e9], twin=[2e9], flat=[5.0])
    assert model.predict(out_of_range_df, "guess").first().guess == pytest.approx(
        0, abs=0.05
    )


@pytest.mark.parametrize(("distinct", "clusters"), [(1, 1), (3, 3), (4, 4)])
def test_distinct_points_get_separate_clusters_up_to_k(spark, distinct, clusters):
    values = [0.1] * 500 + [0.1 + 1e-5 * i for i in range(1, distinct)]
    clustered_df = assign_clusters(
        make_df(spark, x=values, y=values), ["x", "y"], 4, "x", seed=0
    )
    assert sorted(
        set(collect_sorted_rows(clustered_df, "x", "cluster", "distance"))
    ) == [(round(0.1 + 1e-5 * i, 6), i, 0) for i in range(clusters)]


def test_growth_curve_fit_recovers_true_parameters(spark):
    def double_logistic(day, base, amplitude, rise_day, rise_rate, fall_day, fall_rate):
        rising = 1 / (1 + math.exp(rise_rate * (rise_day - day)))
        falling = 1 / (1 + math.exp(fall_rate * (fall_day - day)))
        return base + amplitude * (rising - falling)

    corn = (0.15, 0.65, 165, 0.1, 270, 0.07)
    grain = (0.2, 0.4, 95, 0.06, 180, 0.15)
    seasons = [
        (corn, range(3, 365, 9)),
        (grain, range(1, 365, 14)),
        (corn, range(1, 365, 60)),
        (corn, range(150, 200)),
    ]
    seasons.append(((0.3, 0.0, 165, 0.1, 270, 0.1), range(1, 365, 10)))
    base_date = date(2020, 12, 31)
    rows = [
        (i, base_date + timedelta(day), double_logistic(day, *params))
        for i, (params, days) in enumerate(seasons)
        for day in days
    ]
    observations_df = make_df(spark, **dict(zip(["key", "date", "ndvi"], zip(*rows))))
    fits = sorted(fit_growth_curves(observations_df, ["key"]).collect())
    assert [fit.status for fit in fits] == [
        "converged",
        "converged",
        "too_few_days",
        "too_short_a_span",
        "at_limit",
    ]
    bounded_fit, max_iter_fit = (
        fit_growth_curves(observations_df.where("key = 1"), ["key"], limits).first()
        for limits in (CurveLimits(rates=(0.02, 0.12)), CurveLimits(most_steps=2))
    )
    assert (bounded_fit.status, bounded_fit.limited, max_iter_fit.status) == (
        "at_limit",
        "fall_rate",
        "not_converged",
    )

    assert fits[0][3:9] == pytest.approx(corn, rel=1e-4)
    assert fits[1][3:9] == pytest.approx(grain, rel=1e-4)
    assert fits[0].peak_day == max(
        range(1, 366), key=lambda day: double_logistic(day, *corn)
    )
    assert [(fit.observations, fit.base, fit.rmse) for fit in fits[2:4]] == [
        (7, None, None),
        (50, None, None),
    ]
    assert (fits[4].base, fits[4].amplitude, fits[4].r2) == (0.3, 0.0, None)
