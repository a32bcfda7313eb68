"""Incrementally updated Parquet tables with idempotent writes: retrying a batch never loses or duplicates rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence, Set

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from acrewatch.functions.dates import utc_date
from acrewatch.functions.geometry import grid_index
from acrewatch.session import session_settings, task_count
from acrewatch.sources.inputs import small_table
from acrewatch.sources.store import Store
from acrewatch.sources.workspace import SharedPath

BATCH = "batch"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Session settings for partition granularity. Smaller partitions make small updates cheaper but produce
# more files. These settings cannot be changed for an existing table.
BUCKETS_SETTING = "spark.acrewatch.table.buckets"
DEFAULT_BUCKETS = 16
MONTHS_SETTING = "spark.acrewatch.table.monthsPerPart"
DEFAULT_MONTHS = 1
DEGREES_SETTING = "spark.acrewatch.table.degreesPerPart"
DEFAULT_DEGREES = 1

# A partitioning scheme returns the partition column name and the expression for a row's partition ID.
# The name includes the granularity, so that a changed setting can be detected.
Partitioning = Callable[[SparkSession], tuple[str, Column]]


def _partitioning(
    kind: str, config_key: str, default: int, number: Callable[[int], Column]
) -> Partitioning:
    def build_partition_column(spark: SparkSession) -> tuple[str, Column]:
        granularity = int(spark.conf.get(config_key, str(default)))
        return f"{kind}_of_{granularity}", number(granularity).cast("int")

    return build_partition_column


def hashed(*columns: str) -> Partitioning:
    return _partitioning(
        "bucket",
        BUCKETS_SETTING,
        DEFAULT_BUCKETS,
        lambda count: F.pmod(F.xxhash64(*columns), count),
    )


def partition_by_date(day: Column) -> Partitioning:
    month_index = F.year(day) * 12 + F.month(day) - 1
    return _partitioning(
        "period",
        MONTHS_SETTING,
        DEFAULT_MONTHS,
        lambda months: F.floor(month_index / months),
    )


def partition_by_region(lon: Column, lat: Column) -> Partitioning:
    """Partition by lon/lat grid cell. A delivery touches few cells, and the cell count scales with the area."""

    def grid_cell_id(degrees: int) -> Column:
        return grid_index(lon, degrees) * 10_000 + grid_index(lat, degrees)

    return _partitioning("region", DEGREES_SETTING, DEFAULT_DEGREES, grid_cell_id)


def _collect_partition_ids(rows: DataFrame, number: Column) -> set[int]:
    return {
        partition_id for (partition_id,) in rows.select(number).distinct().collect()
    }


def _write_parts(rows: DataFrame, path: str, mode: str, *folders: str) -> None:
    """Overwrite the table (``static``) or the partitions in ``rows`` (``dynamic``), with few files per partition."""
    writer = (
        rows.hint("rebalance", *folders)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
    )
    # Opening a small file costs more than writing it, so spread even small partitions across the cores.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"},
    ):
        writer.parquet(path, partitionBy=list(folders))


def _copy_partitions(rows: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite partitions without a shuffle, from rows whose files are already partitioned the same way."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    # Concurrent output writers also let a task that reads large partitions skip the sort.
    with session_settings(
        rows.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "16"}
    ):
        writer.parquet(path, partitionBy=partition_column)


def _list_partition_values(store: Store, path: str, column_name: str) -> set[int]:
    """List the values of the partition column ``column_name`` that have a directory under ``path``."""
    partition_specs = [
        child.split("=")
        for child in SharedPath(store.spark, path).children()
        if "=" in child
    ]
    if unexpected_columns := {column for column, _ in partition_specs} - {column_name}:
        raise ValueError(
            f"{path} is partitioned by {', '.join(sorted(unexpected_columns))}, not by {column_name}"
        )
    return {int(value) for _, value in partition_specs}


def _read_paths(
    store: Store,
    root: str,
    paths: Sequence[str],
    schema: StructType,
    *folder_columns: str,
) -> DataFrame:
    full_schema = StructType(
        [*schema, *(StructField(name, IntegerType()) for name in folder_columns)]
    )
    if not paths:
        return small_table(store.spark, [], full_schema)
    # Cap listing parallelism: by default Spark runs one task per directory, and task startup dominates.
    with session_settings(store.spark, {_LISTING_TASKS: str(task_count(store.spark))}):
        return (
            store.spark.read.schema(full_schema)
            .option("basePath", root)
            .parquet(*paths)
        )


def _distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return distinct join keys to filter by. Rebalancing gives accurate size statistics and enables skew handling."""
    return df.select(*keys).distinct().hint("rebalance")


class PartitionedLog:
    """An append-only table, partitioned so that a batch reads only the partitions it needs.

    Each partition has one subdirectory per batch that wrote to it. Retrying a batch overwrites that subdirectory.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType | str,
        partitioning: Partitioning,
    ) -> None:
        self._store, self._path = store, store.path(name)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._part, self.part_value = partitioning(store.spark)

    def batches(self) -> set[int]:
        return {batch for _, batch in self._folders()}

    def append(self, rows: DataFrame, batch: int) -> DataFrame:
        """Write a batch and return a DataFrame that reads it back from storage."""
        _list_partition_values(self._store, self._path, self._part)
        batch_df = rows.select(
            *self._schema.names,
            self.part_value.alias(self._part),
            F.lit(batch).alias(BATCH),
        )
        _write_parts(batch_df, self._path, "dynamic", self._part, BATCH)
        return self.read(self._folders(batch=batch))

    def read(self, folders: Iterable[tuple[int, int]] | None = None) -> DataFrame:
        """Read the given ``(partition, batch)`` pairs, or all of them by default, including the ``batch`` column."""
        selected = sorted(self._folders() if folders is None else folders)
        paths = [
            f"{self._path}/{self._part}={partition}/{BATCH}={batch}"
            for partition, batch in selected
        ]
        return _read_paths(
            self._store, self._path, paths, self._schema, self._part, BATCH
        ).drop(self._part)

    def others_near(self, rows: DataFrame, batch: int) -> DataFrame:
        """Read the rows that other batches wrote to the partitions touched by ``rows``."""
        partitions = _collect_partition_ids(
            rows, self.part_value
        ) & _list_partition_values(self._store, self._path, self._part)
        return self.read(
            spec
            for partition in partitions
            for spec in self._folders(partition)
            if spec[1] != batch
        )

    def _folders(
        self, partition: int | str = "*", batch: int | str = "*"
    ) -> list[tuple[int, int]]:
        matches = SharedPath(self._store.spark, self._path).matches(
            f"{self._part}={partition}/{BATCH}={batch}"
        )
        return [
            tuple(int(segment.partition("=")[2]) for segment in segments)
            for segments in matches
        ]


class SceneLog(PartitionedLog):
    """A pixel log partitioned by acquisition month, with an index from each scene to its directories.

    Duplicates and revisions can arrive arbitrarily late, so a watermark cannot bound the lookup of a pixel's
    other deliveries. The index prunes the scan instead: only directories containing the same scene are read.
    """

    def __init__(self, store: Store, name: str, schema: StructType | str) -> None:
        super().__init__(store, name, schema, partition_by_date(utc_date(F.col("ts"))))
        self._index = PartitionedLog(
            store, f"{name}_scenes", "scene_id string, part int", hashed("scene_id")
        )

    def append(self, rows: DataFrame, batch: int) -> DataFrame:
        stored = super().append(rows, batch)
        self._index.append(
            stored.select("scene_id", self.part_value.alias("part")).distinct(), batch
        )
        return stored

    def same_scenes(self, rows: DataFrame, batch: int) -> DataFrame:
        """Read the rows that other batches wrote for the scenes in ``rows``."""
        entries = self._index.others_near(rows, batch).join(
            _distinct_keys(rows, ["scene_id"]), "scene_id", "left_semi"
        )
        partition_specs = entries.select("part", BATCH).distinct().collect()
        return self.read(partition_specs).join(
            _distinct_keys(entries, ["scene_id"]), "scene_id", "left_semi"
        )


class KeyedTable:
    """A partitioned Parquet table with upserts and deletes that rewrite only the affected partitions.

    Spark cannot overwrite partitions it is reading, or overwrite several atomically. New partitions are
    therefore staged next to the table and marked ready before the table is modified. If the job fails during
    the overwrite, the next update first completes it from the staged copy. Until then, reads use the
    staged partitions. Concurrent writers are not supported.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType | str,
        partitioning: Partitioning,
    ) -> None:
        self._store = store
        self._path = store.path(name)
        self._staging = f"{store.root}/{name}.staging"
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._part, self._part_value = partitioning(store.spark)
        self._built = SharedPath(store.spark, f"{self._path}/_BUILT")

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Collect the partition IDs of ``rows``. Pass them to later calls to avoid rescanning the rows."""
        return _collect_partition_ids(rows, self._part_value)

    def read(self, near: DataFrame | Set[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to ``near``: partition IDs, or a DataFrame to derive them from."""
        step, is_pending = self._last_step()
        stored = self._parts(self._path)
        staged = self._parts(self._staged(step)) if is_pending else set()
        selected = stored | staged
        if selected and near is not None:
            selected &= self.parts_of(near) if isinstance(near, DataFrame) else near
        rows = self._read(self._path, selected - staged)
        return (
            rows.union(self._read(self._staged(step), selected & staged))
            if staged
            else rows
        ).drop(self._part)

    def is_built(self) -> bool:
        """Return whether an :meth:`overwrite` has completed and nothing else has replaced the table since."""
        return self._built.exists()

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table, including its schema and partitioning."""
        step, is_pending = self._last_step()
        _write_parts(self._with_part(rows), self._path, "static", self._part)
        if not self._parts(self._path):
            self._write_empty(0)
        if is_pending:
            self._marker(f"{step}.published").touch()
        self._built.touch()

    def replace(
        self,
        scope: DataFrame,
        on: Sequence[str],
        rows: DataFrame,
        partitions: Set[int] | None = None,
    ) -> None:
        """Delete the stored rows that match ``scope`` on the join keys ``on``, and insert ``rows``.

        Keys present in both are upserted, and keys present only in ``scope`` are deleted. ``scope`` must
        include every key in ``rows``. Only the ``partitions`` touched by ``scope`` are searched for matches. If
        they are omitted, ``scope`` must have the columns the table is partitioned by, and is scanned twice.
        """
        last_step, is_pending = self._last_step()
        if is_pending:
            self._publish(last_step)
        if not (
            affected_partitions := (
                self.parts_of(scope) if partitions is None else partitions
            )
        ):
            return
        step = last_step + 1
        new_rows = self._with_part(rows)
        if not (existing_partitions := affected_partitions & self._parts(self._path)):
            _write_parts(new_rows, self._path, "dynamic", self._part)
            return
        unmatched = self._read(self._path, existing_partitions).join(
            _distinct_keys(scope, on), list(on), "left_anti"
        )
        _write_parts(
            new_rows.unionByName(unmatched), self._staged(step), "static", self._part
        )
        for empty_partition in affected_partitions - self._parts(self._staged(step)):
            SharedPath(
                self._store.spark,
                f"{self._staged(step)}/{self._part}={empty_partition}",
            ).make_folder()
        self._marker(f"{step}.ready").touch()
        self._publish(step)
        SharedPath(self._store.spark, self._staged(step)).remove()

    def _last_step(self) -> tuple[int, bool]:
        """Return the number of the last staged step and whether it is still unpublished."""
        names = SharedPath(self._store.spark, self._staging).children()
        step = max(
            (
                int(name.removesuffix(".ready"))
                for name in names
                if name.endswith(".ready")
            ),
            default=0,
        )
        return step, step > 0 and f"{step}.published" not in names

    def _publish(self, step: int) -> None:
        staging_path = self._staged(step)
        spark = self._store.spark
        partitions = self._parts(staging_path)
        _copy_partitions(self._read(staging_path, partitions), self._path, self._part)
        # Dynamic overwrite skips partitions that are now empty, so clear them explicitly.
        non_empty_dirs = {
            directory
            for directory, _ in SharedPath(spark, staging_path).matches(
                f"{self._part}=*/*"
            )
        }
        for partition in partitions:
            if f"{self._part}={partition}" not in non_empty_dirs:
                self._write_empty(partition)
        self._marker(f"{step}.published").touch()

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self._schema.names, self._part_value.alias(self._part))

    def _write_empty(self, partition: int) -> None:
        empty_df = small_table(self._store.spark, [], self._schema)
        empty_df.write.mode("overwrite").parquet(
            f"{self._path}/{self._part}={partition}"
        )

    def _read(self, path: str, partitions: Iterable[int]) -> DataFrame:
        paths = [f"{path}/{self._part}={partition}" for partition in sorted(partitions)]
        return _read_paths(self._store, path, paths, self._schema, self._part)

    def _parts(self, path: str) -> set[int]:
        return _list_partition_values(self._store, path, self._part)

    def _staged(self, step: int) -> str:
        return f"{self._staging}/{step}"

    def _marker(self, name: str) -> SharedPath:
        return SharedPath(self._store.spark, f"{self._staging}/{name}")
