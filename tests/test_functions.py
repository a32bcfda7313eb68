from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from acrewatch.functions import agronomy, dates, labels, numbers
from acrewatch.functions.geometry import BoundingBox
from tests.support import INF, NAN, utc_timestamp


def evaluate(spark, function, *columns) -> list:
    """Apply a column function to lists of values."""
    df = spark.createDataFrame(
        pa.table({f"c{i}": values for i, values in enumerate(columns)})
    )
    return (
        df.select(function(*map(F.col, df.columns)).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def test_ndvi_requires_two_valid_bands(spark):
    nir = [3.0, 4.0, 0.0, 0.0, -1.0, NAN, INF, None]
    red = [1.0, 4.0, 2.0, 0.0, 5.0, 1.0, 1.0, 1.0]
    assert evaluate(spark, agronomy.ndvi, nir, red) == [
        0.5,
        0.0,
        -1.0,
        None,
        None,
        None,
        None,
        None,
    ]


def test_rvi_is_null_when_bands_sum_to_zero(spark):
    assert evaluate(
        spark, agronomy.rvi, [-12.0, 5.0, 0.0, None], [-20.0, -5.0, 0.0, -1.0]
    ) == [2.5, None, None, None]


def test_gdd_is_clamped_and_propagates_nulls(spark):
    assert evaluate(spark, agronomy.gdd, [5.0, 10.0, 20.0, 30.0, 35.0, None]) == [
        0,
        0,
        10,
        20,
        20,
        None,
    ]


def test_unit_conversions(spark):
    assert evaluate(spark, agronomy.kelvin_to_celsius, [273.15]) == [0.0]
    assert evaluate(spark, agronomy.metres_to_mm, [0.002]) == [2.0]
    assert evaluate(spark, agronomy.decibels_to_power, [-10.0, 0.0]) == [0.1, 1.0]


def test_bounding_box_includes_edges(spark):
    box = BoundingBox.around(F.lit(0.0), F.lit(0.0), 0.03)
    assert evaluate(
        spark, box.holds, [0.03, np.nextafter(0.03, 1), NAN], [-0.03, 0.0, 0.0]
    ) == [True, False, False]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        utc_timestamp("2020-06-30T23:59:59.999999"),
        utc_timestamp("2020-07-01"),
        utc_timestamp("1969-12-31T23:59:59.5"),
    ]
    assert evaluate(spark, dates.utc_date, timestamps) == [
        date(2020, 6, 30),
        date(2020, 7, 1),
        date(1969, 12, 31),
    ]


def test_july_days_between_matches_brute_force_count(spark):
    pairs = [
        (date(2019, 6, 25) + timedelta(offset), gap)
        for offset in range(0, 45, 3)
        for gap in (1, 2, 20, 350, 372, 800)
    ]
    expected = [
        sum((start + timedelta(d)).month == 7 for d in range(1, gap))
        for start, gap in pairs
    ]
    start_dates = [start for start, _ in pairs]
    end_dates = [start + timedelta(gap) for start, gap in pairs]
    assert evaluate(spark, dates.july_days_between, start_dates, end_dates) == expected


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    valid = {"1,234.5": 1234.5, " 171\n": 171.0, "\u00a0-.5": -0.5, "+1.E2": 100.0}
    invalid = [
        "(D)",
        "",
        " ",
        None,
        "nan",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1 2",
        "١٢",
        ".",
    ]
    assert evaluate(spark, numbers.parse_number, list(valid)) == list(valid.values())
    assert evaluate(spark, numbers.parse_number, invalid) == [None] * len(invalid)


def test_display_rounding_matches_pandas(spark):
    midpoints = [i / 1000 + 0.0005 for i in range(-500, 1000)]
    assert (
        evaluate(spark, lambda x: numbers.round_display(x, 3), midpoints)
        == pd.Series(midpoints).round(3).tolist()
    )
    assert evaluate(
        spark, lambda x: numbers.round_display(x, 1), [0.25, 0.35, 1e308]
    ) == [0.2, 0.4, 1e308]


def test_decimal_text_handles_special_values(spark):
    values = [171.0, -0.0, 1e-4, -1.25e-7, 1e7, 2e23, 123456789.125, NAN, -INF, None]
    expected = [
        "171.0",
        "0.0",
        "0.0001",
        "-0.000000125",
        "10000000.0",
        "2" + "0" * 23 + ".0",
        "123456789.125",
    ]
    assert evaluate(spark, numbers.decimal_text, values) == [
        *expected,
        None,
        None,
        None,
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False).filter(bool),
        min_size=100,
        max_size=200,
    )
)
def test_decimal_text_is_shortest_round_trip_representation(spark, values):
    assert evaluate(spark, numbers.decimal_text, values) == [
        np.format_float_positional(v, trim="0") for v in values
    ]


def test_decimal_text_handles_all_magnitudes(spark):
    rng = np.random.default_rng(0)
    values = [*10 ** rng.uniform(-30, 30, 3000), *2.0 ** np.arange(-1074, 1024, 7)]
    assert evaluate(spark, numbers.decimal_text, values) == [
        np.format_float_positional(v, trim="0") for v in values
    ]


def test_labels(spark):
    assert evaluate(spark, labels.location_key, [-97.5, 0.0001], [40.0, 1.0]) == [
        "-97.5_40.0",
        "0.0001_1.0",
    ]
    assert evaluate(spark, labels.county_key, ["Öst d'Or ", None]) == [
        "ÖST D'OR ",
        "UNKNOWN",
    ]
    short_labels = evaluate(
        spark, labels.year_location_label, [2020] * 2, ["-100.2_41.0", "1_2"]
    )
    assert short_labels == ["2020 (-100.)", "2020 (1_2)"]
    assert evaluate(spark, labels.label_missing, ["", None]) == ["", labels.NO_DATA]
    assert evaluate(spark, labels.impact_direction, [0.1, 0.0]) == [
        "positive",
        "non_positive",
    ]
