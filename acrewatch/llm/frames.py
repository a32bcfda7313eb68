"""DataFrame helpers for processing Arrow batches in Python and materializing intermediate results."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from acrewatch.llm.arrays import mark_run_starts, slice_by_weight, segment_sums
from acrewatch.session import session_settings
from acrewatch.sources.workspace import materialize, ship_library

_STEP_SETTINGS = {
    # Shuffle files are as large as the corpus and are never read again once a step is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = "8m"

# Fixed overhead added to each row's size, so that batches of empty texts are also bounded.
_ROW_BYTES = 64

Batches = Iterator[pa.RecordBatch]


def stored(df: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage so that it is computed once and survives executor loss."""
    with session_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df, parent_dir)


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for name in (f"_{prefix}{index}" for index in itertools.count())
        if name not in existing_names
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. Spark otherwise re-evaluates each use in a lambda."""
    return F.transform(F.array(value), body)[0]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Return the key that identifies and sorts documents: ``doc_id`` (nulls last), then a text hash to break ties."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return F.struct(rank.alias("rank"), F.xxhash64(text_or_empty()).alias("text_hash"))


def generate_unique_ids() -> Iterator[int]:
    """Generate IDs that are unique across this stage's tasks. They are stable only once the stage is materialized."""
    return itertools.count(TaskContext.get().partitionId() << 32)


def _estimate_row_sizes(
    content: pa.Array, row_overhead: int = _ROW_BYTES
) -> np.ndarray:
    return (
        pc.binary_length(content).fill_null(0).to_numpy().astype(np.int64)
        + row_overhead
    )


def split_batches(
    batches: Batches,
    content_col: str,
    target_bytes: int,
    row_overhead: int = _ROW_BYTES,
) -> Batches:
    """Split batches at row boundaries into chunks with about ``target_bytes`` of data in ``content_col``."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_weight(
            _estimate_row_sizes(batch[content_col], row_overhead), target_bytes
        )
    )


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and set a small Arrow batch size unless one is already configured.

    Executors hold several off-heap copies of each batch. The setting is not restored, because Spark reads
    it only when the caller executes the returned plan.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def _record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema_ddl: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields its output columns as plain NumPy or Arrow arrays."""
    _prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return df.mapInArrow(
        lambda batches: (
            _record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema_ddl,
    )


def with_computed_columns(
    df: DataFrame,
    content_col: Column,
    func: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    target_bytes: int,
    row_overhead: int = _ROW_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``content_col``, in batches of about ``target_bytes``.

    Existing columns with the same names are replaced. All other columns stay in the JVM.
    """
    _prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for rows in slice_by_weight(
                _estimate_row_sizes(array, row_overhead), target_bytes
            ):
                yield _record_batch(func(array[rows]), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so that filtering on its result does not make Spark evaluate it twice.
    udf = F.arrow_udf(process_batches, spark_schema).asNondeterministic()
    result_col = unique_column_name(df, "result")
    computed_df = df.withColumn(result_col, udf(content_col))
    return computed_df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_groups(
    df: DataFrame,
    key: str,
    content_col: str,
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema_ddl: str,
    target_bytes: int,
) -> DataFrame:
    """Repartition by ``key`` and apply ``func`` to batches of complete groups with about ``target_bytes`` of content.

    Unlike ``applyInArrow``, this processes thousands of small groups per call. Callers must bound group sizes.
    """

    def process_batches(batches):
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            group_starts = np.flatnonzero(mark_run_starts(batch[key].to_numpy()))
            for groups in slice_by_weight(
                segment_sums(_estimate_row_sizes(batch[content_col]), group_starts),
                target_bytes,
            ):
                yield from func(
                    batch[group_starts[groups.start] : group_starts[groups.stop]]
                )
            pending = [batch[start:] for start in group_starts[-1:]]
        for batch in pending:
            yield from func(batch)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_batches, schema_ddl
    )


def map_cogroups(
    left: DataFrame,
    left_key: str,
    right: DataFrame,
    right_key: str,
    func: Callable[[pa.Table, pa.Table], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each cogroup. It returns columns as in :func:`map_batches`. Callers must bound group sizes."""
    _prepare_workers(left.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    cogrouped = left.groupBy(left_key).cogroup(right.groupBy(right_key))
    return cogrouped.applyInArrow(
        lambda left_rows, right_rows: pa.table(
            _record_batch(func(left_rows, right_rows), arrow_schema)
        ),
        schema_ddl,
    )
