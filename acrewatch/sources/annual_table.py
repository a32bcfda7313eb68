"""Readers for stored site-year tables, with support for legacy column names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.sources.inputs import InputError, read_table, reading
from acrewatch.sources.numbering import with_global_row_number
from acrewatch.sources.schemas import INPUT_SCHEMAS

ARCHIVE = "annual_archive"

# Alternative names for each column, in order of preference.
COLUMN_ALIASES = {
    "location_key": ("Location",),
    "crop_year": ("Year",),
    "yield_bu_acre": ("Yield", "USDA_Yield_bu_acre"),
    "max_temp": ("Max_Temp_C",),
}


def resolve_columns(
    df: DataFrame, candidates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Select the first existing candidate for each target column name, matching case-insensitively."""
    existing_cols = {name.lower() for name in df.columns}
    matches = {
        name: [c for c in aliases if c.lower() in existing_cols]
        for name, aliases in candidates.items()
    }
    missing = [
        f"'{name}' (looked for {', '.join(candidates[name])})"
        for name in matches
        if not matches[name]
    ]
    if missing:
        raise InputError(
            f"No column for {' or '.join(missing)} among {', '.join(df.columns)}"
        )
    return df.select(
        *(F.col(aliases[0]).alias(name) for name, aliases in matches.items())
    )


def with_row_id(annual_df: DataFrame) -> DataFrame:
    """Add a ``row_id`` if missing, ordered by site and year when available and by storage order otherwise."""
    existing_cols = {name.lower() for name in annual_df.columns}
    if "row_id" in existing_cols:
        return annual_df
    if {"site_id", "year"} <= existing_cols:
        return with_global_row_number(annual_df, ["site_id", "year"]).withColumnRenamed(
            "number", "row_id"
        )
    return annual_df.withColumn("row_id", F.monotonically_increasing_id())


def find_missing_columns(annual_df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the requested archive columns that are not found under their own name or any alias."""
    existing_cols = {name.lower() for name in annual_df.columns}
    return [
        name
        for name in columns
        if existing_cols.isdisjoint(map(str.lower, _candidate_names(name)))
    ]


def _candidate_names(column: str) -> tuple[str, ...]:
    return (column, *COLUMN_ALIASES.get(column, ()))


def normalize_annual_columns(annual_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns from any version of the site-year table, renamed and cast to match the archive schema."""
    if "row_id" in columns:
        annual_df = with_row_id(annual_df)
    resolved_df = resolve_columns(
        annual_df, {name: _candidate_names(name) for name in columns}
    )
    schema = INPUT_SCHEMAS[ARCHIVE]
    return resolved_df.select(
        *(F.col(name).try_cast(schema[name].dataType) for name in resolved_df.columns)
    )


def read_site_years(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a site-year table without normalizing it. A ``.csv`` suffix denotes a CSV file or directory."""
    if not table.endswith(".csv"):
        return read_table(spark, data_dir, table)
    path = f"{str(data_dir).rstrip('/')}/{table}"
    with reading(table, path):
        df = spark.read.csv(
            path,
            header=True,
            inferSchema=True,
            enforceSchema=False,
            multiLine=True,
            escape='"',
        )
    sort_keys = {
        "_file": F.col("_metadata.file_path"),
        "_line": F.monotonically_increasing_id(),
    }
    numbered_df = with_global_row_number(
        df.withColumns(sort_keys), list(sort_keys)
    ).drop(*sort_keys)
    return numbered_df.withColumn("row_id", F.col("number")).drop("number")


def read_annual(
    spark: SparkSession, data_dir: str, columns: Sequence[str], table: str = ARCHIVE
) -> DataFrame:
    """Read the given columns of a stored site-year table; see :func:`normalize_annual_columns`."""
    return normalize_annual_columns(read_site_years(spark, data_dir, table), columns)
