"""Tests that a job fails before writing output when just one of a table's files is missing a column."""

import pyarrow.parquet as pq
import pytest

from acrewatch import streaming
from acrewatch.plans import collection, ingest
from acrewatch.sources.inputs import InputError
from acrewatch.sources.schemas import INPUT_SCHEMAS
from tests.support import as_arrow, write_delivery, optical, radar, site


def inputs_with_renamed_column(data_dir, table: str, column: str) -> str:
    rows_by_table = {
        "sites": [site(1)],
        "optical_pixels": [optical("2020-07-01")],
        "radar_pixels": [radar("2020-07-01")],
    }
    write_delivery(
        data_dir, **{name: rows_by_table.get(name, []) for name in INPUT_SCHEMAS}
    )
    renamed = as_arrow(table, rows_by_table[table]).rename_columns({column: "renamed"})
    pq.write_table(renamed, data_dir / f"{table}.parquet" / "second.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "table", "column", "options"),
    [
        (ingest.load_observations, "optical_pixels", "b8", {}),
        (collection.collection_run, "optical_pixels", "b8", {}),
        (streaming.stream_radar_landing, "radar_pixels", "vh", {"replay_batches": 0}),
        (streaming.stream_daily_ndvi, "optical_pixels", "ts", {"replay_batches": 0}),
        (
            streaming.stream_delivery_monitor,
            "optical_pixels",
            "tile",
            {"replay_batches": 0},
        ),
    ],
)
def test_schema_error_reports_file_and_missing_column(
    spark, tmp_path, job, table, column, options
):
    data_dir = inputs_with_renamed_column(tmp_path / "in", table, column)
    with pytest.raises(
        InputError,
        match=f"'{table}' does not match .*second.parquet: {column} .*is absent",
    ):
        job(spark, data_dir, out_dir=str(tmp_path / "out"), **options)
    assert not list((tmp_path / "out").rglob("part-*"))
