import json
import math

import numpy as np
import pyarrow.parquet as pq

from acrewatch.functions.labels import NO_DATA
from acrewatch.plans import exports
from acrewatch.plans.exports.display import format_for_display
from acrewatch.sources.inputs import table_path
from tests.support import assert_matches_reference_sql, collect_sorted_rows


def parse_strict_json(text: str) -> dict:
    def reject_constant(constant):
        raise AssertionError(f"{constant} is not standard JSON")

    return json.loads(text, parse_constant=reject_constant)


def read_finite_archive(data_dir: str) -> dict[int, dict]:
    rows = pq.read_table(table_path(data_dir, "annual_archive")).to_pylist()
    return {
        row["row_id"]: {
            k: None if isinstance(v, float) and not math.isfinite(v) else v
            for k, v in row.items()
        }
        for row in rows
    }


def test_annual_json_export_round_trips_and_overwrites_previous_export(
    spark, tiny, odd, tmp_path
):
    exports.annual_json_export(spark, tiny, out_dir=str(tmp_path))
    exported = exports.annual_json_export(spark, odd, out_dir=str(tmp_path)).collect()
    expected = read_finite_archive(odd)
    assert sorted(row.row_id for row in exported) == sorted(expected)
    for row in exported:
        assert list(parse_strict_json(row.record).items()) == list(
            expected[row.row_id].items()
        )
        assert row.null_members == list(expected[row.row_id].values()).count(None)


def test_monthly_json_export_matches_monthly_report(spark, odd):
    exported_df = exports.monthly_json_export(spark, odd)
    assert_matches_reference_sql(exported_df.drop("record"), odd, "monthly_report")
    for row in exported_df.toArrow().to_pylist():
        parsed_record = parse_strict_json(row.pop("record"))
        assert list(parsed_record.items()) == list(
            (row | {"date": row["date"].isoformat()}).items()
        )


def test_display_table_formats_every_cell(spark, odd):
    def format_cell(column: str, value):
        if not isinstance(value, float):
            return NO_DATA if value is None else value
        if digits := {"max_ndvi": 3, "max_temp": 1}.get(column):
            value = np.round(value, digits)
        return np.format_float_positional(value + 0.0, trim="0")

    expected = {
        key: {c: format_cell(c, v) for c, v in row.items()}
        for key, row in read_finite_archive(odd).items()
    }
    assert {
        row.row_id: row.asDict()
        for row in exports.annual_display_table(spark, odd).collect()
    } == expected


def test_display_rounding_skips_missing_columns(spark):
    legacy_df = spark.sql(
        "SELECT 2020 AS Year, 27.25d AS Max_Temp_C, 2.59646d AS Max_RVI, date(NULL) AS Max_NDVI_Date"
    )
    assert collect_sorted_rows(format_for_display(legacy_df)) == [
        (2020, "27.2", "2.59646", NO_DATA)
    ]
