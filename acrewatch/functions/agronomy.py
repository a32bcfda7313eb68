"""Vegetation indices, growing degree days and unit conversions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from acrewatch.functions.numbers import finite_or_null, is_finite

ZERO_CELSIUS_IN_KELVIN = 273.15

# Corn starts to grow at 10 degrees Celsius and grows no faster above 30.
CORN_BASE_TEMP = 10.0
CORN_CAP_TEMP = 30.0


def has_valid_reflectances(nir: Column, red: Column) -> Column:
    """Check that both reflectances are finite and non-negative, and at least one is nonzero."""
    return (nir >= 0) & (red >= 0) & is_finite(nir) & is_finite(red) & (nir + red > 0)


def ndvi(nir: Column, red: Column) -> Column:
    """Compute the normalised difference vegetation index (-1 to 1) from near-infrared and red reflectance."""
    return F.when(has_valid_reflectances(nir, red), F.try_divide(nir - red, nir + red))


def rvi(vv: Column, vh: Column) -> Column:
    """Compute the radar vegetation index, a measure of canopy volume; null if the bands sum to 0.

    The stored tables and the yield models pass in decibels, which gives values around 2.4. The
    standard definition uses linear power instead; see :func:`decibels_to_power`.
    """
    return finite_or_null(F.try_divide(4 * vh, vv + vh))


def fusion_index(optical_index: Column, radar_index: Column) -> Column:
    """Multiply the optical and radar indices. The result is high only where a crop is both green and dense."""
    return optical_index * radar_index


def gdd(
    temp_c: Column, base: float = CORN_BASE_TEMP, cap: float = CORN_CAP_TEMP
) -> Column:
    """Compute daily growing degree days; null if the temperature is missing."""
    return (
        F.when(temp_c < base, 0.0)
        .when(temp_c > cap, cap - base)
        .otherwise(temp_c - base)
    )


def gdd_values(
    temp_c: np.ndarray, base: float = CORN_BASE_TEMP, cap: float = CORN_CAP_TEMP
) -> np.ndarray:
    """Compute :func:`gdd` on a NumPy array inside a task; NaN if the temperature is missing."""
    return np.clip(temp_c, base, cap) - base


def kelvin_to_celsius(kelvin: Column) -> Column:
    return kelvin - ZERO_CELSIUS_IN_KELVIN


def metres_to_mm(metres: Column) -> Column:
    return metres * 1000


def decibels_to_power(decibels: Column) -> Column:
    return F.pow(10.0, decibels / 10)
