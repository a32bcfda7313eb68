"""Display formatting for the annual table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructField

from acrewatch.functions.labels import label_missing
from acrewatch.functions.numbers import decimal_text, round_display
from acrewatch.sources.annual_table import ARCHIVE
from acrewatch.sources.annual_table import read_site_years

# Decimal places for rounded columns. Peak temperature has been stored under both names.
DISPLAY_DIGITS = {"max_ndvi": 3, "max_temp": 1, "max_temp_c": 1}


def format_for_display(annual: DataFrame) -> DataFrame:
    """Format non-integer columns as strings, rounding peak values and using a placeholder for missing values."""

    def format_column(field: StructField) -> Column:
        column = annual[f"`{field.name}`"]
        if isinstance(field.dataType, IntegralType):
            return column
        if isinstance(field.dataType, (DoubleType, FloatType)):
            digits = DISPLAY_DIGITS.get(field.name.lower())
            column = decimal_text(
                column if digits is None else round_display(column, digits)
            )
        return label_missing(column).alias(field.name)

    return annual.select(*map(format_column, annual.schema))


def annual_display_table(
    spark: SparkSession, data_dir: str, *, table: str = ARCHIVE
) -> DataFrame:
    """Read a site-year table of any schema version and format it for display."""
    return format_for_display(read_site_years(spark, data_dir, table))
