"""Ingestion and schema auditing of annual CSV reports written by different program versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.sources.inputs import read_input
from acrewatch.sources.report_files import (
    MEASURES,
    REQUIRED_COLUMNS,
    missing_header_columns,
    resolve_header_name,
    parse_lines,
    split_fields,
    split_reports,
)
from acrewatch.sources.store import Store

# Maps the peak model's input columns to the labels the audit uses when they are missing.
MODEL_INPUTS = {
    "yield": "Yield",
    "max_ndvi": "NDVI",
    "max_rvi": "RVI",
    "max_temp": "Temp",
}


def load_report_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Combine the yields and peak values of all saved reports into one table with normalized column names.

    Files missing a required column go to ``refused_reports`` with the expected names. Lines with the
    wrong field count or no year go to ``rejected_report_lines``.
    """
    files = read_input(spark, data_dir, "report_files")
    store = Store(spark, out_dir)
    return store.write(
        "stacked_reports",
        validate_report_lines(files, store, REQUIRED_COLUMNS, MEASURES),
    )


def validate_report_lines(
    files: DataFrame, store: Store, required: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return valid lines from files with the ``required`` columns, and quarantine the rest with a reason."""
    reports = split_reports(files).withColumn(
        "absent", missing_header_columns(required)
    )
    has_missing_columns = F.size("absent") > 0
    lines = parse_lines(reports.where(~has_missing_columns), measures)
    store.write(
        "refused_reports",
        reports.where(has_missing_columns).select("file_id", "header", "absent"),
    )
    store.write(
        "rejected_report_lines",
        lines.where("fault IS NOT NULL").select("file_id", "line_no", "line", "fault"),
    )
    return lines.where("fault IS NULL").drop("line", "fault")


def report_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each saved report's yield and temperature column names and its missing peak model inputs."""
    data_lines = F.array_remove("lines", "")
    ragged_lines = F.filter(
        data_lines, lambda line: F.size(split_fields(line)) != F.size("header")
    )
    missing = (
        F.when(resolve_header_name(column).isNull(), label)
        for column, label in MODEL_INPUTS.items()
    )
    return split_reports(read_input(spark, data_dir, "report_files")).select(
        "file_id",
        resolve_header_name("yield").alias("yield_column"),
        resolve_header_name("max_temp").alias("temp_column"),
        F.concat_ws(",", *missing).alias("missing"),
        F.size(data_lines).cast("long").alias("data_lines"),
        F.size(ragged_lines).cast("long").alias("ragged_lines"),
    )
