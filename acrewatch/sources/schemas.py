"""The declared schema of every input table."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_NUMBER = DoubleType()
_INT = IntegerType()
_ID = LongType()
_INSTANT = TimestampType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INPUT_SCHEMAS = {
    "sites": _struct(site_id=_ID, lon=_NUMBER, lat=_NUMBER),
    "optical_pixels": _struct(
        scene_id=_TEXT,
        tile=_TEXT,
        ts=_INSTANT,
        lon=_NUMBER,
        lat=_NUMBER,
        cloud_pct=_NUMBER,
        b4=_NUMBER,
        b8=_NUMBER,
        coverage=_NUMBER,
        ingested_at=_INSTANT,
    ),
    "radar_pixels": _struct(
        scene_id=_TEXT,
        tile=_TEXT,
        ts=_INSTANT,
        lon=_NUMBER,
        lat=_NUMBER,
        instrument_mode=_TEXT,
        vv=_NUMBER,
        vh=_NUMBER,
        ingested_at=_INSTANT,
    ),
    "weather_cells": _struct(
        scene_id=_TEXT,
        ts=_INSTANT,
        lon=_NUMBER,
        lat=_NUMBER,
        temperature_2m=_NUMBER,
        total_precipitation_sum=_NUMBER,
        ingested_at=_INSTANT,
    ),
    "scenes": _struct(
        scene_id=_TEXT,
        sensor=_TEXT,
        tile=_TEXT,
        ts=_INSTANT,
        xmin=_NUMBER,
        ymin=_NUMBER,
        xmax=_NUMBER,
        ymax=_NUMBER,
        cloud_pct=_NUMBER,
        instrument_mode=_TEXT,
    ),
    "boundaries": _struct(
        county_id=_ID,
        state_name=_TEXT,
        county_name=_TEXT,
        rings=ArrayType(ArrayType(_struct(lon=_NUMBER, lat=_NUMBER))),
    ),
    "yield_responses": _struct(
        response_id=_ID,
        state_name=_TEXT,
        county_name=_TEXT,
        crop_year=_INT,
        fetched_at=_INSTANT,
        http_status=_INT,
        payload=_TEXT,
    ),
    "annual_archive": _struct(
        row_id=_ID,
        location_key=_TEXT,
        crop_year=_INT,
        state_name=_TEXT,
        county_name=_TEXT,
        yield_bu_acre=_NUMBER,
        july_ndvi=_NUMBER,
        july_rvi=_NUMBER,
        july_temp=_NUMBER,
        july_precip=_NUMBER,
        july_gdd=_NUMBER,
        max_ndvi=_NUMBER,
        max_rvi=_NUMBER,
        max_temp=_NUMBER,
    ),
    "report_files": _struct(
        file_id=_ID, file_name=_TEXT, saved_at=_INSTANT, csv_text=_TEXT
    ),
}

# Each sensor's input table and its two raw measure columns.
SENSOR_TABLES = {
    "optical": "optical_pixels",
    "radar": "radar_pixels",
    "weather": "weather_cells",
}
SENSOR_BANDS = {
    "optical": ("b4", "b8"),
    "radar": ("vv", "vh"),
    "weather": ("temperature_2m", "total_precipitation_sum"),
}

# Natural key that identifies a pixel across deliveries.
PIXEL_KEY = ["scene_id", "lon", "lat"]
