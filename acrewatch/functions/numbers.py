"""Numeric cleaning, parsing, rounding and formatting."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_PADDED_WORD = r"(?U)\A\s*+(\S*+)\s*+\z"

# Relative tolerance within which differences are treated as floating-point summation error.
CONSTANT_TOLERANCE = 1e-13


def is_finite(x: Column) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so one comparison rejects both."""
    return F.abs(x) < math.inf


def finite_or_null(x: Column) -> Column:
    """Replace NaN and infinite values with null, the only missing value that aggregates skip."""
    return F.when(is_finite(x), x)


def nested_finite_or_null(x: Column, data_type: DataType) -> Column:
    """Apply :func:`finite_or_null` recursively through arrays, map values and structs."""
    match data_type:
        case DoubleType() | FloatType():
            return finite_or_null(x)
        case ArrayType():
            return F.transform(
                x, lambda item: nested_finite_or_null(item, data_type.elementType)
            )
        case MapType():
            return F.transform_values(
                x, lambda _, item: nested_finite_or_null(item, data_type.valueType)
            )
        case StructType():
            fields = [
                nested_finite_or_null(x[f.name], f.dataType).alias(f.name)
                for f in data_type
            ]
            return F.when(x.isNotNull(), F.struct(*fields))
    return x


def varies(min_value: Column, max_value: Column) -> Column:
    """Check whether the minimum and maximum differ by more than floating-point error."""
    return max_value - min_value > CONSTANT_TOLERANCE * F.greatest(
        F.abs(min_value), F.abs(max_value)
    )


def total(x: Column) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(x), F.lit(0))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number. Unlike a cast, this rejects ``nan``, ``inf``, ``1d`` and hexadecimal."""
    return finite_or_null(F.when(text.rlike(_DECIMAL), text.try_cast("double")))


def parse_number(text: Column) -> Column:
    """Parse a number, ignoring commas and surrounding whitespace; placeholders such as ``(D)`` become null."""
    return parse_decimal(F.regexp_extract(F.replace(text, F.lit(",")), _PADDED_WORD, 1))


def round_display(x: Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimal places by scaling and unscaling in double precision."""
    scale = 10.0**digits
    return F.coalesce(finite_or_null(F.rint(x * scale) / scale), x)


def decimal_text(x: Column) -> Column:
    """Format ``x`` as the shortest round-trip decimal string, with a decimal point and no exponent.

    Negative zero becomes ``0.0``; NaN and infinite values become null.
    """
    magnitude = F.abs(x)
    plain_decimal = F.transform(
        F.array(_format_shortest_scientific(magnitude)), _scientific_to_decimal
    )[0]
    return (
        F.when(x == 0, "0.0")
        # In this range a cast already produces the required format.
        .when((magnitude >= 1e-3) & (magnitude < 1e7), x.cast("string")).when(
            is_finite(x), F.concat(F.when(x < 0, "-").otherwise(""), plain_decimal)
        )
    )


def _format_shortest_scientific(magnitude: Column) -> Column:
    """Format in scientific notation using Jackson, as casts and format strings emit extra digits before Java 19."""
    single_digit = F.format_string("%.0E", magnitude)
    multi_digit = F.reflect(
        F.lit("com.fasterxml.jackson.core.io.NumberOutput"),
        F.lit("toString"),
        magnitude,
        F.lit(True),
    )
    return F.when(single_digit.try_cast("double") == magnitude, single_digit).otherwise(
        multi_digit
    )


def _scientific_to_decimal(scientific: Column) -> Column:
    digits = F.replace(F.substring_index(scientific, "E", 1), F.lit("."))
    point_position = F.substring_index(scientific, "E", -1).cast("int") + 1
    fraction = F.when(
        F.length(digits) > point_position, F.substr(digits, point_position + 1)
    ).otherwise("0")
    text_below_one = F.concat(
        F.lit("0."), F.repeat(F.lit("0"), -point_position), digits
    )
    text_at_least_one = F.concat(
        F.rpad(digits, point_position, "0"), F.lit("."), fraction
    )
    return F.when(point_position <= 0, text_below_one).otherwise(text_at_least_one)
