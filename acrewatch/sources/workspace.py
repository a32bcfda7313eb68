"""Working directories on storage shared by all executors.

Intermediate results are written there as Parquet. This truncates their lineage, protects them from
executor loss, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import io
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from acrewatch.session import session_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_RUN_FOLDER_SETTING = "spark.acrewatch.runFolder"
_SHIP_LIBRARY_LOCK = threading.Lock()


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class SharedPath:
    """A path on any Hadoop-compatible file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including its scheme."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def matches(self, pattern: str) -> list[list[str]]:
        """Return the paths under this directory that match a glob, each as a list of relative path segments."""
        entries = (
            self._fs.globStatus(
                self._path_type(f"{escape_glob(self._path.toString())}/{pattern}")
            )
            or []
        )
        return [
            entry.getPath().toString().split("/")[-pattern.count("/") - 1 :]
            for entry in entries
        ]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def touch(self) -> None:
        self.write(b"")

    def write(self, content: bytes) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories the caller created."""
        self._fs.delete(self._path, True)


def task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path, for use by Python code inside a task."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without one."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="acrewatch-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/acrewatch/{purpose}-{uuid.uuid4().hex}"


def step_folder(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table, inside the active :func:`run_folder` if there is one."""
    run_dir = spark.conf.get(_RUN_FOLDER_SETTING, None)
    return f"{run_dir}/{uuid.uuid4().hex}" if run_dir else new_folder(spark, "step")


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, using a :func:`scratch_folder` if one is given."""
    spark = df.sparkSession
    path = f"{scratch_dir}/{uuid.uuid4().hex}" if scratch_dir else step_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory path that is deleted recursively on exit."""
    scratch_dir = new_folder(spark, "scratch")
    try:
        yield scratch_dir
    finally:
        SharedPath(spark, scratch_dir).remove()


@contextmanager
def run_folder(spark: SparkSession) -> Iterator[None]:
    """Delete all intermediate tables created in this context on exit. Write or show results before then."""
    with scratch_folder(spark) as run_dir, session_settings(
        spark, {_RUN_FOLDER_SETTING: run_dir}
    ):
        yield


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the context exits."""
    with scratch_folder(df.sparkSession) as scratch_dir:
        yield materialize(df, scratch_dir)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    context = spark.sparkContext
    package = Path(__file__).parents[1]
    name = f"{package.name}-library.zip"
    with _SHIP_LIBRARY_LOCK:
        if not package.is_dir() or any(
            file.endswith(name) for file in context.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package.rglob("*.py"):
                archive.write(module, module.relative_to(package.parent))
        path = f"{new_folder(spark, 'library')}/{name}"
        SharedPath(spark, path).write(buffer.getvalue())
        context.addPyFile(path)
