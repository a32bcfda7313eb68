"""Helpers for building test input tables and comparing results."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from acrewatch.plain_sql import plain_sql
from acrewatch.sources.inputs import table_path
from acrewatch.sources.schemas import INPUT_SCHEMAS

NAN, INF = float("nan"), float("inf")


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def site(site_id: int, lon: float | None = 10.0, lat: float | None = 50.0) -> dict:
    return {"site_id": site_id, "lon": lon, "lat": lat}


def _pixel(prefix: str, ts: str, values: dict, changes: dict) -> dict:
    ingested_at = (
        utc_timestamp(changes.pop("arrived"))
        if "arrived" in changes
        else utc_timestamp(ts) + timedelta(days=1)
    )
    defaults = {"scene_id": f"{prefix}_{ts}", "tile": "T1", "lon": 10.0, "lat": 50.0}
    return (
        defaults
        | {"ts": utc_timestamp(ts), "ingested_at": ingested_at}
        | values
        | changes
    )


def optical(ts: str, ndvi: float = 0.5, **changes) -> dict:
    """Build a clear optical pixel at the default site, with bands that produce the given NDVI."""
    values = {
        "cloud_pct": 5.0,
        "b4": 1000 * (1 - ndvi),
        "b8": 1000 * (1 + ndvi),
        "coverage": 1.0,
    }
    return _pixel("O", ts, values, changes)


def radar(
    ts: str, vv: float | None = -10.0, vh: float | None = -20.0, **changes
) -> dict:
    return _pixel("R", ts, {"instrument_mode": "IW", "vv": vv, "vh": vh}, changes)


def weather(
    ts: str, celsius: float | None = 20.0, mm: float | None = 0.0, **changes
) -> dict:
    values = {
        "temperature_2m": None if celsius is None else celsius + 273.15,
        "total_precipitation_sum": None if mm is None else mm / 1000,
    }
    return _pixel("W", ts, values, changes)


def square(x: float, y: float, size: float = 1.0) -> list[tuple[float, float]]:
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


def county(
    county_id: int, rings, name: str | None = "Elm", state: str | None = "Westland"
) -> dict:
    geometry = (
        None
        if rings is None
        else [[{"lon": lon, "lat": lat} for lon, lat in ring] for ring in rings]
    )
    return {
        "county_id": county_id,
        "state_name": state,
        "county_name": name,
        "rings": geometry,
    }


def record(value: str | None, year: int = 2020, **changes) -> dict:
    """Build a corn yield record for the default county."""
    descriptors = {
        "commodity_desc": "CORN",
        "statisticcat_desc": "YIELD",
        "unit_desc": "BU / ACRE",
    }
    return (
        {"state_name": "WESTLAND", "county_name": "ELM", "year": year, "Value": value}
        | descriptors
        | changes
    )


def response(response_id: int, body: Sequence | str | None, **changes) -> dict:
    """Build a saved API response from a sequence of records or a raw body."""
    payload = (
        body if body is None or isinstance(body, str) else json.dumps({"data": body})
    )
    metadata = {
        "state_name": "WESTLAND",
        "county_name": "ELM",
        "crop_year": 2020,
        "http_status": 200,
    }
    fetched_at = utc_timestamp("2024-01-01") + timedelta(days=response_id)
    return (
        {"response_id": response_id, "fetched_at": fetched_at, "payload": payload}
        | metadata
        | changes
    )


def as_arrow(name: str, rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name]))


def write_inputs(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(as_arrow(name, tables.pop(name, [])), table_path(data_dir, name))
    assert not tables
    return str(data_dir)


def write_delivery(source_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Append one Parquet file to each given table in a streaming job's source directory."""
    for name, rows in tables.items():
        table_dir = Path(table_path(source_dir, name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            as_arrow(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(source_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def run_reference_sql(data_dir: str, query_name: str) -> pd.DataFrame:
    """Run the named reference query in DuckDB and return a pandas DataFrame."""
    return run_sql(data_dir, plain_sql(query_name)).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Null and NaN are distinct."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, str(f.type)) for f in actual.schema] == [
        (f.name, str(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    approx_columns = [
        f.name
        for f in actual.schema
        if pa.types.is_floating(f.type) and f.name not in ("lon", "lat")
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=approx_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if name in approx_columns:
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"The nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, (a, b) in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if a != b
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, data_dir: str, query_name: str
) -> None:
    assert_same_rows(result, run_sql(data_dir, plain_sql(query_name)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted tuples for comparison with literals, with floats rounded to 6 places and dates as ISO strings."""

    def normalize_value(value):
        if isinstance(value, float):
            return round(value, 6)
        return value.isoformat()[:10] if hasattr(value, "isoformat") else value

    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(map(normalize_value, row.values())) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
