"""CSV and JSON exports of the stored tables for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.functions.numbers import finite_or_null
from acrewatch.plans.collection.reports import ANNUAL_CSV, MONTHLY_TABLE
from acrewatch.plans.observations import Observations
from acrewatch.settings import DEFAULT_STUDY, Study
from acrewatch.sources.annual_table import (
    ARCHIVE,
    read_annual,
    read_site_years,
    with_row_id,
)
from acrewatch.sources.store import Store

# Maps annual CSV columns to their archive column names, where the two differ.
_ARCHIVE_NAMES = {
    "location": "location_key",
    "year": "crop_year",
    "yield": "yield_bu_acre",
}


def annual_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    table: str = ARCHIVE,
) -> DataFrame:
    """Export a site-year table to CSV with the current headers, and return the data read back from the export.

    Row order is preserved. Null and non-finite numbers are written as empty fields.
    """
    header = {
        _ARCHIVE_NAMES.get(column, column): label
        for column, label in ANNUAL_CSV.items()
    }
    annual = read_annual(spark, data_dir, ["row_id", *header], table)
    finite_cols = {
        name: finite_or_null(F.col(name))
        for name, dtype in annual.dtypes
        if dtype == "double"
    }
    path = Store(spark, out_dir).write_csv(
        table, annual.withColumns(finite_cols), ["row_id"], header
    )
    return spark.read.csv(
        path, annual.select(*header).schema, header=True, multiLine=True, escape='"'
    )


def annual_json_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    table: str = ARCHIVE,
) -> DataFrame:
    """Export a site-year table as JSON Lines, and return each written record with its null field count."""
    records = Store(spark, out_dir).write_json(
        table, with_row_id(read_site_years(spark, data_dir, table))
    )
    json_fields = F.col("members")
    return records.withColumn(
        "members", F.from_json("record", "map<string, string>")
    ).select(
        json_fields["row_id"].cast("long").alias("row_id"),
        "record",
        F.size(F.filter(F.map_values(json_fields), F.isnull)).alias("null_members"),
    )


def monthly_json_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the monthly table, export it as JSON Lines, and return each written record with its parsed fields."""
    obs = Observations.read(spark, data_dir, study)
    store = Store(spark, out_dir)
    store.write(MONTHLY_TABLE, obs.site_months())
    monthly = store.read(MONTHLY_TABLE)
    records = store.write_json(MONTHLY_TABLE, monthly)
    return records.withColumn("members", F.from_json("record", monthly.schema)).select(
        "members.*", "record"
    )
