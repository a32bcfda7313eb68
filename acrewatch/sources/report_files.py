"""Parsing of annual reports stored as raw CSV text, each with its own header.

Spark's CSV reader applies one header to all files, so this module resolves columns per file.
Quoting is not supported: every comma is a delimiter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatch.functions.numbers import parse_decimal

# Accepted header names for each column, in order of preference.
HEADER_ALIASES = {
    "location": ("Location",),
    "year": ("Year",),
    "yield": ("Yield", "USDA_Yield_bu_acre"),
    "july_ndvi": ("July_NDVI",),
    "july_rvi": ("July_RVI",),
    "july_precip": ("July_Precip",),
    "july_gdd": ("July_GDD",),
    "july_temp": ("July_Temp",),
    "max_ndvi": ("Max_NDVI",),
    "max_rvi": ("Max_RVI",),
    "max_temp": ("Max_Temp", "Max_Temp_C"),
}
MEASURES = ("yield", "max_ndvi", "max_rvi", "max_temp")
REQUIRED_COLUMNS = ("year", *MEASURES)
ALL_MEASURES = tuple(
    name for name in HEADER_ALIASES if name not in ("location", "year")
)


def split_fields(line: Column) -> Column:
    return F.split(line, ",")


def split_reports(files: DataFrame) -> DataFrame:
    """Split each file into ``header`` names and data ``lines``, keyed by ``file_id``. Null text is treated as empty."""
    text = F.regexp_replace(F.coalesce("csv_text", F.lit("")), "\\A\ufeff", "")
    lines = F.col("lines")
    return files.select("file_id", F.split(text, r"\r?\n").alias("lines")).select(
        "file_id",
        split_fields(lines[0]).alias("header"),
        F.slice(lines, 2, F.size(lines)).alias("lines"),
    )


def resolve_header_name(column: str) -> Column:
    """Return the first alias of ``column`` that is present in a file's ``header``, or null."""
    return F.coalesce(
        *(
            F.when(F.array_contains("header", name), name)
            for name in HEADER_ALIASES[column]
        )
    )


def missing_header_columns(required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return the required columns missing from ``header``, each with its accepted aliases."""
    messages = [
        F.when(
            resolve_header_name(column).isNull(),
            f"{column}: {' or '.join(HEADER_ALIASES[column])}",
        )
        for column in required
    ]
    return F.array_compact(F.array(*messages))


def parse_lines(reports: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Parse each non-empty data line into a typed row, with the raw ``line`` and a ``fault`` code if it is invalid."""
    positions = [
        F.array_position("header", resolve_header_name(c)).cast("int").alias(c)
        for c in HEADER_ALIASES
    ]
    files = reports.select(
        "file_id",
        "lines",
        F.size("header").alias("width"),
        F.struct(*positions).alias("at"),
    )
    lines = (
        files.select(
            "file_id", "width", "at", F.posexplode("lines").alias("index", "line")
        )
        .where(F.col("line") != "")
        .withColumn("fields", split_fields(F.col("line")))
    )

    def get_field(column: str) -> Column:
        return F.trim(F.try_element_at("fields", F.col("at")[column]))

    is_valid_year = get_field("year").rlike(r"\A[0-9]{4}\z")
    return lines.select(
        "file_id",
        (F.col("index") + 2).alias("line_no"),
        F.nullif(get_field("location"), F.lit("")).alias("location"),
        get_field("year").try_cast("int").alias("year"),
        *(parse_decimal(get_field(column)).alias(column) for column in measures),
        "line",
        F.when(F.size("fields") != F.col("width"), "ragged")
        .when(~is_valid_year, "no_year")
        .alias("fault"),
    )
