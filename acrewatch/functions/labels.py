"""Keys and display labels for locations, years and impacts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from acrewatch.functions.numbers import decimal_text

# Labels for an unnamed location, a total across all locations, and a missing value ("no data").
UNKNOWN = "UNKNOWN"
ALL = "ALL"
NO_DATA = "データなし"


def county_key(name: Column) -> Column:
    """Uppercase a county name to match the harvest statistics; null becomes ``UNKNOWN``."""
    return F.coalesce(F.upper(name), F.lit(UNKNOWN))


def location_key(lon: Column, lat: Column) -> Column:
    """Format a point as a string key, such as ``-97.5_40.0``."""
    return F.concat(decimal_text(lon), F.lit("_"), decimal_text(lat))


def year_location_label(year: Column, location: Column, width: int = 5) -> Column:
    """Build a short chart label such as ``2019 (-97.5)``. Nearby locations collide, so do not use it as a key."""
    return F.concat(
        year.cast("string"), F.lit(" ("), F.substring(location, 1, width), F.lit(")")
    )


def label_missing(text: Column, label: str = NO_DATA) -> Column:
    return F.coalesce(text.cast("string"), F.lit(label))


def impact_direction(impact: Column) -> Column:
    return F.when(impact > 0, "positive").otherwise("non_positive")
