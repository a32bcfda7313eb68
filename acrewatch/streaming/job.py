"""Base class for streaming jobs: reading an inbox, resuming from a checkpoint, and replaying history."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from acrewatch.operators.filters import arrival_time_filters
from acrewatch.operators.series import union_all
from acrewatch.session import SHUFFLE_PARTITIONS, session_settings, task_count
from acrewatch.sources.inputs import (
    SCHEMA_MISMATCH_MESSAGE,
    InputError,
    read_input,
    read_input_stream,
    table_path,
)
from acrewatch.sources.store import Store
from acrewatch.sources.workspace import SharedPath

REPLAY_BATCHES = 3

# Session config for the maximum bytes per table that a live micro-batch reads from a backlog.
BATCH_BYTES_SETTING = "spark.acrewatch.stream.bytesPerBatch"
DEFAULT_BATCH_BYTES = 64 << 30


class StreamJob(ABC):
    """Incrementally updates a stored table from the files that arrive in an inbox.

    An inbox is laid out like an input directory, with one subdirectory of Parquet files per table.
    Spark may rerun the last micro-batch after a restart, so :meth:`apply` must be idempotent.

    Attributes:
        name: The name of the stored table and of the job's checkpoint.
        inputs: The tables that are read as streams.
        arrival: The arrival timestamp column of the input tables.
    """

    name: str
    inputs: tuple[str, ...]
    arrival = "ingested_at"
    output_mode = "append"

    def __init__(self, store: Store) -> None:
        self.store = store

    @abstractmethod
    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        """Build the streaming DataFrame from the input streams."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Apply one micro-batch of :meth:`transform`'s output to the stored table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the stored table."""

    def start(
        self, inbox: str, whole_backlog: bool = False, **trigger
    ) -> StreamingQuery:
        """Start or resume the query, with a trigger such as ``processingTime="10 minutes"``.

        A backlog is processed in size-limited batches, oldest files first, unless ``whole_backlog`` is set.
        """
        spark = self.store.spark
        max_bytes = (
            None
            if whole_backlog
            else int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))
        )
        stream_df = self.transform(
            {
                name: read_input_stream(spark, inbox, name, max_bytes)
                for name in self.inputs
            }
        )
        writer = stream_df.writeStream.outputMode(self.output_mode).foreachBatch(
            self.apply
        )
        if trigger:
            writer = writer.trigger(**trigger)
        # This setting permanently fixes the number of state partitions when the query first starts.
        with session_settings(spark, {SHUFFLE_PARTITIONS: str(task_count(spark))}):
            return writer.start(
                checkpointLocation=f"{self.store.root}/{self.name}.checkpoint"
            )

    def catch_up(self, inbox: str, whole_backlog: bool = False) -> None:
        """Process all files that have arrived since the last run, then stop."""
        try:
            self.start(inbox, whole_backlog, availableNow=True).awaitTermination()
        except StreamingQueryException as error:
            if schema_error := re.search(
                rf"The table '\w+' {SCHEMA_MISMATCH_MESSAGE} in \S+: \w+ is absent",
                str(error),
            ):
                raise InputError(schema_error[0]) from error
            raise

    def replay(self, data_dir: str, num_batches: int) -> None:
        """Backfill the table by delivering historical data to a dedicated inbox in arrival order.

        The query resumes from its checkpoint for each delivery. An interrupted replay can be rerun
        on the same input; completed deliveries are skipped.
        """
        spark = self.store.spark
        inbox = f"{self.store.root}/{self.name}.inbox"
        history = {name: read_input(spark, data_dir, name) for name in self.inputs}
        batch_filters = arrival_time_filters(
            union_all(history.values()), self.arrival, num_batches
        )
        for delivery_id, batch_filter in enumerate(batch_filters, start=1):
            written = [
                _write_delivery_if_absent(
                    history[name].where(batch_filter),
                    f"{table_path(inbox, name)}/{delivery_id}",
                )
                for name in history
            ]
            # The query must not run until any partially written delivery has been overwritten.
            if any(written) or delivery_id == len(batch_filters):
                # Files within a delivery are unordered, so process them as a single batch.
                self.catch_up(inbox, whole_backlog=True)

    def run(self, data_dir: str, replay_batches: int) -> DataFrame:
        """Replay ``data_dir`` in ``replay_batches`` batches, or use it as the inbox if ``replay_batches`` is 0."""
        if replay_batches:
            self.replay(data_dir, replay_batches)
        else:
            self.catch_up(data_dir)
        return self.result()


def _write_delivery_if_absent(df: DataFrame, path: str) -> bool:
    """Write one replay delivery unless an earlier run completed it. Return whether it was written."""
    spark = df.sparkSession
    if not SharedPath(spark, f"{path}/_SUCCESS").exists():
        df.write.mode("overwrite").parquet(path)
        return True
    if _digest(spark.read.parquet(path)) != _digest(df):
        raise InputError(
            f"{path} is left from a replay of other input; choose a new output folder"
        )
    return False


def _digest(df: DataFrame) -> Row:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return df.agg(F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first()
