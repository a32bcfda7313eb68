"""Detect the distinct schemas among a table's Parquet files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from acrewatch.sources.workspace import ship_library, task_file_system

_FILES_PER_TASK = 500


def one_file_per_schema(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """Read all Parquet footers on the executors and return one file path per distinct schema.

    A file the executors cannot open is treated as having a unique schema, so it is never skipped.
    """
    ship_library(spark)
    files_df = spark.createDataFrame(pa.table({"file": files})).coalesce(
        len(files) // _FILES_PER_TASK + 1
    )
    schemas_df = files_df.mapInArrow(_with_file_schemas, "file string, layout string")
    return sorted(
        file for _, file in schemas_df.groupBy("layout").agg(F.min("file")).collect()
    )


def _with_file_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "layout",
            pa.array(map(_read_file_schema, batch["file"].to_pylist()), pa.string()),
        )


def _read_file_schema(file: str) -> str:
    try:
        filesystem, path = task_file_system(file)
        schema = pq.read_metadata(path, filesystem=filesystem).schema
    except (OSError, pa.ArrowException):
        return file
    return "; ".join(
        f"{column.path} {column.physical_type} {column.logical_type}"
        for column in schema
    )
