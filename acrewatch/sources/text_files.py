"""Readers for text inputs: CSV site lists, JSON responses and CSV reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session settings for actions that read many small files. Spark's default file open cost is 4 MB,
# which results in a task for every few dozen files.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "32k"}


def read_site_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with the header ``site_id,lon,lat`` as the ``sites`` table.

    Non-numeric coordinates become null, and rows without an integer ID are dropped.
    """
    raw_df = spark.read.csv(path, header=True, enforceSchema=False, escape='"')
    types = {"site_id": "bigint", "lon": "double", "lat": "double"}
    return raw_df.select(
        *(F.col(name).try_cast(dtype) for name, dtype in types.items())
    ).dropna(subset="site_id")


def read_response_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of JSON files, one response each, as the ``yield_responses`` table.

    A numeric file name is used as the ``response_id``. Other files fall back to their modification time,
    so that the latest response still takes precedence. The request parameters are unknown and set to null.
    """
    modified_at = F.col("_metadata.file_modification_time")
    null_value = F.lit(None)
    return _read_whole_text_files(spark, path, "json").select(
        F.coalesce(_id_from_file_name(), F.unix_micros(modified_at)).alias(
            "response_id"
        ),
        null_value.cast("string").alias("state_name"),
        null_value.cast("string").alias("county_name"),
        null_value.cast("int").alias("crop_year"),
        modified_at.alias("fetched_at"),
        null_value.cast("int").alias("http_status"),
        F.col("value").alias("payload"),
    )


def read_report_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files under a directory as the ``report_files`` table. Zero-byte files are skipped.

    A numeric file name is used as the ``file_id``. Other files fall back to a hash of their path.
    """
    return _read_whole_text_files(spark, path, "csv").select(
        F.coalesce(_id_from_file_name(), F.xxhash64("_metadata.file_path")).alias(
            "file_id"
        ),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("saved_at"),
        F.col("value").alias("csv_text"),
    )


def _read_whole_text_files(spark: SparkSession, path: str, extension: str) -> DataFrame:
    return spark.read.text(
        path, wholetext=True, pathGlobFilter=f"*.{extension}", recursiveFileLookup=True
    )


def _id_from_file_name() -> Column:
    return F.regexp_extract("_metadata.file_name", r"\A(-?[0-9]+)\.\w+\z", 1).try_cast(
        "bigint"
    )


# Input tables with a text fallback, mapped to the file or directory name and its reader.
TEXT_SOURCES = {
    "sites": ("sites.csv", read_site_list),
    "yield_responses": ("yield_responses", read_response_folder),
    "report_files": ("report_files", read_report_folder),
}
