"""Readers for the input tables. Table ``name`` is the Parquet file or directory ``<base_dir>/<name>.parquet``.

If that path does not exist, sites, responses and reports fall back to text files; see :mod:`.text_files`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from acrewatch.session import session_settings
from acrewatch.sources.footers import one_file_per_schema
from acrewatch.sources.schemas import INPUT_SCHEMAS, SENSOR_TABLES
from acrewatch.sources.text_files import TEXT_SOURCES
from acrewatch.sources.workspace import SharedPath, scratch_folder, escape_glob

SCHEMA_MISMATCH_MESSAGE = "does not match its declared schema"

# Prefix of the session setting that overrides a table's input directory. The table name is the suffix.
_SUBSTITUTE_SETTING = "spark.acrewatch.substitute."

# Matches the internal partition column of an incremental table, which is not part of its logical schema.
_PARTITION_COLUMN_PATTERN = re.compile(r"(bucket|period|region)_of_[0-9]+")

# Per-type sentinel values that never occur in a feed. Streaming reads use them to detect missing columns.
_MISSING_COLUMN_SENTINELS = {
    "string": "'<no such column in this file>'",
    "double": "-1.2345678912345E-300D",
    "int": "-2139062143",
    "bigint": "-9187201950435737471L",
    "timestamp": "TIMESTAMP '9876-05-04 03:02:01.234567Z'",
}


class InputError(ValueError):
    """Raised when a table is missing, is unreadable, or does not match its declared schema."""


def table_path(base_dir: str, name: str) -> str:
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


@contextmanager
def reading(name: str, path: str) -> Iterator[None]:
    """Re-raise Spark read errors as an :class:`InputError` with a clear message."""
    try:
        yield
    except AnalysisException as error:
        raise InputError(
            f"Cannot read the table '{name}' at {path}: {error.getCondition()}"
        ) from error
    except Py4JJavaError as error:
        raise InputError(
            f"Cannot read the table '{name}' at {path}: a file is damaged or out of reach"
        ) from error


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored table with its inferred schema, dropping internal partition columns."""
    path = table_path(base_dir, name)
    with reading(name, path):
        df = spark.read.parquet(path)
    return df.drop(*filter(_PARTITION_COLUMN_PATTERN.fullmatch, df.columns))


def check_schema(
    name: str, actual: StructType, expected: StructType, file: str
) -> None:
    """Raise :class:`InputError` if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise InputError(
            f"The table '{name}' {SCHEMA_MISMATCH_MESSAGE} in {file}: {'; '.join(mismatches)}"
        )


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read an input table with exactly its declared columns.

    Every file's schema is validated first, because Spark reads a column missing from a file as null,
    which would be indistinguishable from missing observations.
    """
    base_dir = spark.conf.get(_SUBSTITUTE_SETTING + name, None) or base_dir
    expected = INPUT_SCHEMAS[name]
    path = table_path(base_dir, name)
    if name in TEXT_SOURCES and not SharedPath(spark, path).exists():
        text_name, read_text = TEXT_SOURCES[name]
        if SharedPath(
            spark, text_path := f"{str(base_dir).rstrip('/')}/{text_name}"
        ).exists():
            with reading(name, text_path):
                return read_text(spark, text_path)
    with reading(name, path):
        df = spark.read.schema(expected).parquet(path)
    if not (files := df.inputFiles()):
        raise InputError(f"Cannot read the table '{name}' at {path}: it has no files")
    for file in map(
        unquote, one_file_per_schema(spark, files) if len(files) > 1 else files
    ):
        with reading(name, file):
            actual = spark.read.parquet(escape_glob(file)).schema
        check_schema(
            name,
            actual,
            StructType([field for field in expected if f"/{field.name}=" not in file]),
            file,
        )
    return df.select(*expected.names)


@contextmanager
def substitute_input(name: str, rows: DataFrame) -> Iterator[None]:
    """Temporarily override an input table with ``rows``. Write or show results before the context exits."""
    spark = rows.sparkSession
    with scratch_folder(spark) as scratch_dir, session_settings(
        spark, {_SUBSTITUTE_SETTING + name: scratch_dir}
    ):
        rows.write.parquet(table_path(scratch_dir, name))
        yield


def read_feeds(
    spark: SparkSession, base_dir: str, sensors: Iterable[str] = SENSOR_TABLES
) -> dict[str, DataFrame]:
    """Read the raw observations for each sensor."""
    return {
        sensor: read_input(spark, base_dir, SENSOR_TABLES[sensor]) for sensor in sensors
    }


def read_input_stream(
    spark: SparkSession, base_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream files arriving anywhere under an input table's directory, ``batch_bytes`` per micro-batch.

    A file missing a declared column fails its batch with an error naming the file. To detect this, each
    column has a sentinel default value, which Spark applies only when a file does not contain the column.
    """
    sentinels = {
        field.name: _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        for field in INPUT_SCHEMAS[name]
    }
    fields = [
        StructField(f.name, f.dataType, metadata={"EXISTS_DEFAULT": sentinels[f.name]})
        for f in INPUT_SCHEMAS[name]
    ]
    reader = spark.readStream.schema(StructType(fields)).option(
        "recursiveFileLookup", True
    )
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    stream = reader.parquet(table_path(base_dir, name))
    missing_col = F.coalesce(
        *(
            F.when(F.col(column) == F.expr(value), column)
            for column, value in sentinels.items()
        )
    )
    error_message = F.format_string(
        f"The table '{name}' {SCHEMA_MISMATCH_MESSAGE} in %s: %s is absent",
        "_metadata.file_path",
        missing_col,
    )
    validated = stream.where(
        F.assert_true(missing_col.isNull(), error_message).isNull()
    )
    return validated.select(
        *(
            F.col(column).alias(column, metadata={"checked": True})
            for column in sentinels
        )
    )


def small_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few Python records; missing fields are null. Uses Arrow to avoid a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def site_table(spark: SparkSession, points: Iterable[tuple[float, float]]) -> DataFrame:
    """Create a ``sites`` DataFrame from ``(lon, lat)`` pairs, assigning IDs from 1 in input order."""
    rows = [
        {"site_id": site_id, "lon": lon, "lat": lat}
        for site_id, (lon, lat) in enumerate(points, start=1)
    ]
    return small_table(spark, rows, INPUT_SCHEMAS["sites"])
