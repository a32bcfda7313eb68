"""Streaming updates to the county yield table from harvest statistics service responses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from acrewatch.operators.yields import COUNTY_KEY, COUNTY_YEAR_KEY
from acrewatch.plans.counties import latest_corn_yields
from acrewatch.settings import DEFAULT_STUDY, Study
from acrewatch.sources.incremental import KeyedTable, hashed
from acrewatch.sources.store import Store
from acrewatch.sources.workspace import materialized
from acrewatch.streaming.job import REPLAY_BATCHES, StreamJob


class CountyYields(StreamJob):
    """Runs the batch job's aggregation as a stream, with one row of state per county-year.

    A withdrawn yield is deleted from the table but kept in state as a tombstone, so an older response
    cannot restore it.
    """

    name = "county_yields"
    inputs = ("yield_responses",)
    arrival = "fetched_at"
    output_mode = "update"

    def __init__(self, store: Store, study: Study = DEFAULT_STUDY) -> None:
        super().__init__(store)
        self._study = study
        schema = "state_name string, county_name string, year int, yield double, response_id bigint"
        self._table = KeyedTable(store, self.name, schema, hashed(*COUNTY_KEY))

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return latest_corn_yields(streams["yield_responses"], self._study)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        # Materialize the batch, because each further action on it would update the state again.
        with materialized(batch_df) as changes:
            self._table.replace(
                changes, COUNTY_YEAR_KEY, changes.where("yield IS NOT NULL")
            )

    def result(self) -> DataFrame:
        return self._table.read()


def stream_county_yields(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    replay_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Upsert the latest corn yield per county and year, handling revisions and withdrawals in any arrival order."""
    return CountyYields(Store(spark, out_dir), study).run(data_dir, replay_batches)
