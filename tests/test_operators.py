from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from acrewatch.operators import filters, quantiles
from acrewatch.operators.series import interpolate, with_nearest
from acrewatch.operators.statistics import (
    correlation_matrix,
    standardize,
    with_baseline,
)
from acrewatch.session import session_settings
from acrewatch.sources.yield_responses import CORN_YIELD, explode_records
from acrewatch.sources.numbering import with_global_row_number
from tests.support import (
    INF,
    NAN,
    as_arrow,
    assert_same_rows,
    optical,
    record,
    response,
    collect_sorted_rows,
)


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def days(*offsets: int) -> list[date]:
    return [date(2020, 1, 1) + timedelta(offset) for offset in offsets]


series_with_nulls = st.lists(
    st.one_of(st.none(), st.floats(-100, 100)), min_size=1, max_size=15
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(series_with_nulls, min_size=10, max_size=30))
def test_interpolation_matches_pandas_and_ignores_elapsed_days(spark, series):
    rows = [
        (key, *days(i * i), value)
        for key, values in enumerate(series)
        for i, value in enumerate(values)
    ]
    pdf = pd.DataFrame(rows, columns=["key", "date", "x"]).astype({"x": float})
    expected = pdf.assign(x=pdf.groupby("key").x.transform(pd.Series.interpolate))
    shuffled = pa.Table.from_pandas(
        pdf.sample(frac=1, random_state=0), preserve_index=False
    )
    assert_same_rows(
        interpolate(spark.createDataFrame(shuffled), ["key"], ["x"]),
        pa.Table.from_pandas(expected),
    )


def test_with_nearest_prefers_earlier_row_on_tie_and_respects_max_days(spark):
    df = make_df(
        spark,
        key=[1] * 6,
        date=days(0, 2, 3, 4, 7, 8),
        x=[1.0, None, None, 2.0, None, None],
    )
    matched_df = with_nearest(df, ["key"], F.isnotnull("x"), ["x"], max_days=3)
    assert [x for _, x in collect_sorted_rows(matched_df, "date", "nearest.x")] == [
        1.0,
        1.0,
        2.0,
        2.0,
        2.0,
        None,
    ]


def test_date_range_month_and_cloud_filter_boundaries(spark):
    timestamps = [
        "2019-11-30T23:59:59",
        "2019-12-01",
        "2019-12-31T23:59:59",
        "2020-01-01",
    ]
    pixels = [
        optical(ts, cloud_pct=cloud_pct)
        for ts, cloud_pct in zip(timestamps, [49.9, 50.0, None, NAN])
    ]
    df = spark.createDataFrame(as_arrow("optical_pixels", pixels))
    december = [("2019-12-01",), ("2019-12-31",)]
    assert (
        collect_sorted_rows(
            filters.filter_date_range(df, date(2019, 12, 1), date(2020, 1, 1)), "ts"
        )
        == december
    )
    assert (
        collect_sorted_rows(
            filters.filter_month(df, 12, date(2018, 1, 1), date(2021, 1, 1)), "ts"
        )
        == december
    )
    assert collect_sorted_rows(filters.filter_cloud_cover(df, 50), "cloud_pct") == [
        (49.9,)
    ]


def test_calendar_and_value_filters(spark):
    df = make_df(spark, date=days(0, 190, 200, 555, 556), x=[1.0, 0.0, NAN, INF, None])
    assert collect_sorted_rows(filters.filter_calendar(df, 2020, (7, 7)), "date") == [
        ("2020-07-09",),
        ("2020-07-19",),
    ]
    assert collect_sorted_rows(filters.complete_cases(df, ["x"]), "x") == [
        (0.0,),
        (1.0,),
    ]
    assert collect_sorted_rows(df.where(filters.is_positive("x")), "x") == [(1.0,)]


def test_filters_yield_records_by_crop_and_county(spark):
    soy = {"commodity_desc": "SOYBEANS"}
    body = [
        record("1"),
        record("2", **soy),
        record("3", county_name="ASH", **soy),
        record("4", 2021, **soy),
    ]
    records_df = explode_records(
        spark.createDataFrame(as_arrow("yield_responses", [response(1, body)]))
    )
    filtered_df = filters.filter_yield_records(
        records_df, 2019, 2020, CORN_YIELD | soy | {"county_name": "ELM"}
    )
    assert collect_sorted_rows(filtered_df, "value_number") == [(2.0,)]


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    words = [f"{'aZÉ😀～'[i % 5]}{i}" for i in range(500)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_global_row_number(make_df(spark, word=words), ["word"])
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df, "number", "word") == list(
        enumerate(sorted(words))
    )


def test_quantiles_of_large_groups_are_exact(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "IN_MEMORY_ROWS", 50)
    rng = np.random.default_rng(0)
    groups = [
        rng.normal(size=5001),
        np.append(0.5 + rng.uniform(0, 1e-9, 3000), [-1, 1]),
        rng.integers(0, 3, 1000).astype(float),
        np.full(100, 0.25),
        rng.normal(size=7),
        np.array([4.0]),
    ]
    df = make_df(
        spark,
        key=np.repeat(range(len(groups)), list(map(len, groups))),
        x=np.concatenate(groups),
    )
    probabilities = {"least": 0.0, "p10": 0.1, "median": 0.5, "most": 1.0}
    expected = [
        {
            "key": key,
            "n": len(group),
            **{name: np.quantile(group, q) for name, q in probabilities.items()},
        }
        for key, group in enumerate(groups)
    ]
    assert_same_rows(
        quantiles.exact_quantiles(df, ["key"], "x", probabilities),
        pa.Table.from_pylist(expected),
        1e-14,
    )


def test_correlations_are_pairwise_and_null_for_constants(spark):
    df = make_df(
        spark,
        a=[1.0, 2.0, 3.0, None, INF],
        b=[2.0, 4.0, 6.0, 100.0, 5.0],
        c=[7.0, 7.0, 7.0, 1.0, NAN],
    )
    matrix = {
        (x, y): stats
        for x, y, *stats in collect_sorted_rows(correlation_matrix(df, ["a", "b", "c"]))
    }
    assert len(matrix) == 9
    assert matrix["a", "b"] == [3, 1.0, 2.0, 0.0, 1.0]
    assert matrix["b", "a"] == [3, 1.0, 0.5, 0.0, 1.0]
    assert matrix["a", "c"] == matrix["c", "a"] == [3, None, None, None, None]
    assert matrix["c", "c"][:2] == [4, 1.0]
    assert (
        collect_sorted_rows(
            correlation_matrix(df.limit(0), ["a", "b"]), "n", "correlation"
        )
        == [(0, None)] * 4
    )


def test_z_scores_use_sample_standard_deviation(spark):
    scaled_df = standardize(
        make_df(spark, a=[1.0, 2.0, 3.0], b=[0.1] * 3), {"a": "za", "b": "zb"}
    )
    assert collect_sorted_rows(scaled_df, "za", "zb") == [
        (-1.0, None),
        (0.0, None),
        (1.0, None),
    ]


def test_baseline_stddev_is_numerically_stable_with_outlier(spark):
    values = [5.0, 5.000001, 1e9, 5.000002]
    df = make_df(spark, key=[1, 1, 1, 1, 2], year=range(5), x=[*values, 3.0])
    result = sorted(with_baseline(df, ["key"], "year", "x").collect())
    for row in result[:4]:
        baseline_values = np.delete(values, row.year)
        assert row[3:] == pytest.approx(
            (3, baseline_values.mean(), baseline_values.std(ddof=1)), rel=1e-6
        )
    assert result[4][3:] == (0, None, None)
