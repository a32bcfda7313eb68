"""Incremental upserts into the current weather table, where revised values replace preliminary ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acrewatch.functions.dates import utc_date
from acrewatch.functions.numbers import finite_or_null
from acrewatch.operators.filters import arrival_time_filters
from acrewatch.sources.incremental import KeyedTable, SceneLog, partition_by_date
from acrewatch.sources.inputs import read_input
from acrewatch.sources.schemas import INPUT_SCHEMAS, PIXEL_KEY, SENSOR_BANDS
from acrewatch.sources.store import Store

CURRENT_SCHEMA = (
    "scene_id string, lon double, lat double, ts timestamp, temperature_2m double, "
    "total_precipitation_sum double, ingested_at timestamp, versions bigint"
)


def select_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest record for each day and grid point, with its count of distinct ``versions``.

    Revisions are rare, so aggregation would barely reduce the row count. A window shuffles the raw rows once.
    """
    window = Window.partitionBy(*PIXEL_KEY).orderBy("ingested_at")
    window_cols = {
        "versions": F.dense_rank().over(window).cast("long"),
        "_next": F.lead(F.lit(True)).over(window),
    }
    bands = {band: finite_or_null(F.col(band)) for band in SENSOR_BANDS["weather"]}
    # Adding 0 normalizes -0.0 to 0.0, so coordinates do not depend on which delivery came last.
    coords = {axis: F.col(axis) + 0.0 for axis in ("lon", "lat")}
    return (
        deliveries.withColumns(window_cols)
        .where(F.isnull("_next"))
        .drop("_next")
        .withColumns(bands | coords)
    )


class WeatherRevisions:
    """Maintains the weather delivery ``history`` and the ``current`` value for each day and grid point."""

    def __init__(self, store: Store, name: str = "weather") -> None:
        self.history = SceneLog(
            store, f"{name}_history", INPUT_SCHEMAS["weather_cells"]
        )
        self.current = KeyedTable(
            store,
            f"{name}_current",
            CURRENT_SCHEMA,
            partition_by_date(utc_date(F.col("ts"))),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch and return the full delivery history of the scenes it contains.

        Affected scenes are recomputed from the history rather than patched, so batches may arrive out of
        order, overlap, or be replayed. A ``batch_id`` must not be reused for different rows.
        """
        new_rows = self.history.append(batch_df, batch_id)
        versions = new_rows.unionByName(self.history.same_scenes(new_rows, batch_id))
        # A revision may also change the date, so older versions are needed to find all affected partitions.
        self.current.replace(versions, ["scene_id"], select_latest_versions(versions))
        return versions


def merge_weather_revisions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert the weather deliveries, oldest first, into a table of the latest value per day and grid point.

    The latest delivery takes precedence even if it nulls a value. ``versions`` counts the deliveries seen.
    Later runs on the same ``out_dir`` are incremental, and reprocessing a delivery is idempotent.
    """
    cells = read_input(spark, data_dir, "weather_cells")
    revisions = WeatherRevisions(Store(spark, out_dir))
    next_batch_id = max(revisions.history.batches(), default=-1) + 1
    for batch_id, batch_filter in enumerate(
        arrival_time_filters(cells, "ingested_at", loads), start=next_batch_id
    ):
        revisions.apply(cells.where(batch_filter), batch_id)
    return revisions.current.read()
