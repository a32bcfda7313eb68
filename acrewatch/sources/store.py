"""Storage for named result tables and their CSV and JSON exports."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.functions.numbers import nested_finite_or_null
from acrewatch.sources.inputs import read_table, table_path
from acrewatch.sources.workspace import new_folder

log = logging.getLogger(__name__)

# Tables of daily or monthly means are mostly doubles, which Spark's default codec compresses poorly.
CODEC_SETTING = "spark.sql.parquet.compression.codec"
DEFAULT_CODEC = "zstd"


def json_records(df: DataFrame) -> DataFrame:
    """Serialize each row as a standard JSON object in the column ``record``.

    Standard JSON cannot represent NaN or infinity, so they become null like any other missing value.
    """
    fields = [
        nested_finite_or_null(df[f"`{f.name}`"], f.dataType).alias(f.name)
        for f in df.schema
    ]
    options = {"ignoreNullFields": "false", "timeZone": "UTC"}
    return df.select(F.to_json(F.struct(*fields), options).alias("record"))


class Store:
    """A job's output directory. Every write overwrites both the data and the schema of the named table.

    Tables use the same layout as inputs, so one job's store can be another's input directory. If
    ``root`` is omitted, the store uses a new directory on the session's shared storage.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_folder(spark, "results")

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads it back from storage."""
        rows = df.coalesce(1) if df.isLocal() else df
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        codec = self.spark.conf.get(CODEC_SETTING, None) or DEFAULT_CODEC
        writer.parquet(
            self.path(name), partitionBy=list(partition_by) or None, compression=codec
        )
        log.info("Stored %s", self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def write_csv(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[str],
        header: Mapping[str, str],
    ) -> str:
        """Overwrite a CSV export and return its directory. Rows are sorted across part files in file name order.

        ``header`` maps the columns to export to their header names. Nulls become empty fields.
        """
        path = f"{self.root}/{name}.csv"
        rows = df.orderBy(*order_by).select(
            *(F.col(column).alias(label) for column, label in header.items())
        )
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        rows.write.mode("overwrite").csv(
            path, header=True, nullValue="", escape='"', **whitespace_options
        )
        log.info("Exported %s", path)
        return path

    def write_json(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a JSON Lines export and read it back, with one ``record`` per line."""
        path = f"{self.root}/{name}.jsonl"
        json_records(df).write.mode("overwrite").text(path)
        log.info("Exported %s", path)
        return self.spark.read.text(path).withColumnRenamed("value", "record")
