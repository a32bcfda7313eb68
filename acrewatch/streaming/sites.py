"""Site tables that are updated incrementally as imagery arrives.

Pixels of one scene may arrive over a year apart and none may be dropped, so no watermark could ever close
a window. State is therefore kept in a table rather than a state store: running sums per zone and scene,
partitioned by month or by region. A batch reads and rewrites only the partitions that it affects, and old
pixels are never read again.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.functions.geometry import grid_index
from acrewatch.operators.bundles import build_totals_schema
from acrewatch.operators.features import monthly_means
from acrewatch.operators.joins import broadcast_if_small, prepare_for_skew_join
from acrewatch.operators.ranking import top_n
from acrewatch.operators.series import union_all
from acrewatch.operators.zonal import (
    BUNDLE,
    BUNDLE_DEGREES,
    SCENE_KEY,
    ZONE,
    zonal_mean,
    zonal_totals,
)
from acrewatch.plans.observations import (
    MEASURES,
    SENSOR_SCENE_KEY,
    Observations,
    union_readings,
    fill_series,
    get_sensor_measures,
    scene_totals,
)
from acrewatch.settings import DEFAULT_STUDY, Study
from acrewatch.sources.incremental import (
    BATCH,
    KeyedTable,
    partition_by_date,
    partition_by_region,
)
from acrewatch.sources.inputs import read_input, small_table
from acrewatch.sources.schemas import SENSOR_TABLES
from acrewatch.sources.store import Store
from acrewatch.sources.workspace import (
    SharedPath,
    materialize,
    materialized,
    scratch_folder,
)
from acrewatch.streaming.job import REPLAY_BATCHES, StreamJob

# A crop is flagged as fading when its NDVI drops by more than this between two observations.
NDVI_DROP_THRESHOLD = 0.1

_ZONE_COORDINATES = ("zone_lon", "zone_lat")

# The monthly report writes batches round-robin to this many partial-sum tables. Each batch rewrites only
# a fraction of a region's history, and the file count per region stays low however long the stream runs.
_SUM_TABLES = 8


class SiteStream(StreamJob):
    """Maintains a table derived from scene totals. The site list must stay fixed for the table's lifetime.

    Attributes:
        sensors: The sensor feeds to read.
        schema: The schema of the output table.
        by_day: Whether a new scene affects only its own day, rather than all of its site's rows.
    """

    sensors: tuple[str, ...]
    schema: str
    by_day = False

    def __init__(
        self, store: Store, sites: DataFrame, study: Study = DEFAULT_STUDY
    ) -> None:
        super().__init__(store)
        self.inputs = tuple(SENSOR_TABLES[sensor] for sensor in self.sensors)
        self._seen = Observations(sites, {}, study)
        self._seen.zones.freeze()
        self._partitioning = (
            partition_by_date(F.col("date"))
            if self.by_day
            else partition_by_region(*map(F.col, _ZONE_COORDINATES))
        )
        self._table = KeyedTable(store, self.name, self.schema, self._partitioning)

    @abstractmethod
    def summarise(self, totals: DataFrame) -> DataFrame:
        """Compute per-zone output rows from the complete scene totals of the keys that a batch affects."""

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return union_readings(
            {sensor: streams[SENSOR_TABLES[sensor]] for sensor in self.sensors},
            self._seen.study,
        )

    def result(self) -> DataFrame:
        return self._table.read()


class SceneStream(SiteStream):
    """A site stream that keeps one row of running sums for each zone and scene."""

    def __init__(
        self, store: Store, sites: DataFrame, study: Study = DEFAULT_STUDY
    ) -> None:
        super().__init__(store, sites, study)
        self._measures = get_sensor_measures(self.sensors)
        sums_schema = ", ".join(
            f"{name}_sum double, {name}_weight bigint" for name in self._measures
        )
        key_schema = f"sensor_id int, {ZONE} bigint, scene_id string, date date, zone_lon double, zone_lat double"
        schema = f"{key_schema}, pixels bigint, {sums_schema}, {BATCH} int"
        self._totals = KeyedTable(
            store, f"{self.name}_scene_totals", schema, self._partitioning
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        date_key = ["date"] if self.by_day else []
        sums = zonal_totals(
            self._seen.match(batch_df),
            self._measures,
            keys=(*SENSOR_SCENE_KEY, *_ZONE_COORDINATES),
        )
        with materialized(sums) as batch_totals:
            # The totals table and the output table share the same partitioning.
            if not (partitions := self._totals.parts_of(batch_totals)):
                return
            self._totals.replace(
                batch_totals,
                SENSOR_SCENE_KEY,
                _merge_batch_totals(self._totals.read(partitions), batch_totals, batch),
                partitions,
            )
            affected = batch_totals.select(
                ZONE, *date_key, *_ZONE_COORDINATES
            ).distinct()
            totals = self._totals.read(partitions).join(
                prepare_for_skew_join(affected), [ZONE, *date_key], "left_semi"
            )
            # Repartition by scene so that a zone with very many scenes does not skew one task after the join.
            summary = self.summarise(totals.repartition(*SENSOR_SCENE_KEY)).join(
                affected, [ZONE, *date_key]
            )
            self._table.replace(
                self._seen.to_sites(affected),
                ["site_id", *date_key],
                self._seen.to_sites(summary),
                partitions,
            )


def _merge_batch_totals(
    stored_totals: DataFrame, batch_totals: DataFrame, batch: int
) -> DataFrame:
    """Return updated totals for a batch's scenes. Each row records its last batch id, so retries are idempotent."""
    sum_columns = [
        name
        for name in batch_totals.columns
        if name not in (*SENSOR_SCENE_KEY, *_ZONE_COORDINATES)
    ]
    previous_totals = stored_totals.select(
        *SENSOR_SCENE_KEY, F.struct(*sum_columns, BATCH).alias("old")
    )
    old = F.col("old")
    merged_sums = {
        name: F.when(old[BATCH] == batch, old[name]).otherwise(
            F.coalesce(old[name] + F.col(name), old[name], name)
        )
        for name in sum_columns
    }
    return batch_totals.join(
        previous_totals, list(SENSOR_SCENE_KEY), "left"
    ).withColumns(merged_sums | {BATCH: F.lit(batch)})


class DailyNdvi(SceneStream):
    """Maintains each site's mean NDVI per observation date."""

    name = "daily_ndvi"
    sensors = ("optical",)
    schema = "site_id bigint, date date, scenes bigint, pixels bigint, ndvi double"
    by_day = True

    def summarise(self, totals: DataFrame) -> DataFrame:
        return totals.groupBy(ZONE, "date").agg(
            F.count("*").alias("scenes"),
            F.sum("pixels").alias("pixels"),
            F.avg(zonal_mean("ndvi")).alias("ndvi"),
        )


class SiteStatus(SceneStream):
    """Maintains each site's two latest NDVI observations."""

    name = "site_status"
    sensors = ("optical",)
    schema = (
        "site_id bigint, observations bigint, latest_scene_id string, latest_date date, latest_ndvi double, "
        "previous_date date, previous_ndvi double, fading boolean"
    )

    def summarise(self, totals: DataFrame) -> DataFrame:
        def value_at_rank(rank: int, column: str) -> Column:
            return F.max(F.when(F.col("place") == rank, F.col(column)))

        scenes = totals.select(*SCENE_KEY, zonal_mean("ndvi")).where("ndvi IS NOT NULL")
        latest = (
            top_n(scenes, [ZONE], [F.desc("date"), F.desc("scene_id")], 2)
            .groupBy(ZONE)
            .agg(
                *(
                    value_at_rank(1, column).alias(f"latest_{column}")
                    for column in ("scene_id", "date", "ndvi")
                ),
                *(
                    value_at_rank(2, column).alias(f"previous_{column}")
                    for column in ("date", "ndvi")
                ),
                F.coalesce(
                    value_at_rank(2, "ndvi") - value_at_rank(1, "ndvi")
                    > NDVI_DROP_THRESHOLD,
                    F.lit(False),
                ).alias("fading"),
            )
        )
        return (
            scenes.groupBy(ZONE)
            .agg(F.count("*").alias("observations"))
            .join(latest, ZONE)
        )


class MonthlyReport(SiteStream):
    """Maintains each site's gap-filled monthly report. Sums are stored by bundle because daily weather produces many."""

    name = "monthly_current"
    sensors = tuple(MEASURES)
    schema = "site_id bigint, date date, temp_c double, precip_mm double, ndvi double, rvi double, vh double"

    def __init__(
        self, store: Store, sites: DataFrame, study: Study = DEFAULT_STUDY
    ) -> None:
        if SharedPath(
            store.spark, legacy_path := store.path(f"{self.name}_scene_totals")
        ).exists():
            raise ValueError(
                f"{legacy_path} holds sums in an earlier layout; replay the feeds into a new output folder"
            )
        super().__init__(store, sites, study)
        key_schema = f"{BUNDLE} bigint, sensor_id int, scene_id string, date date, zone_lon bigint, zone_lat bigint"
        schema = f"{key_schema}, {build_totals_schema(max(map(len, MEASURES.values())))}, {BATCH} int"
        table_names = (f"{self.name}_sums_{shard}" for shard in range(_SUM_TABLES))
        self._sums = [
            KeyedTable(store, name, schema, self._partitioning) for name in table_names
        ]

    def summarise(self, totals: DataFrame) -> DataFrame:
        return monthly_means(fill_series(totals), [ZONE])

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        # Snap coordinates to the corner of the bundle's grid cell so that all of its zones share a partition.
        cell_corners = {
            name: grid_index(F.col(name), BUNDLE_DEGREES) * BUNDLE_DEGREES
            for name in _ZONE_COORDINATES
        }
        sums = scene_totals(
            self._seen.match(batch_df).withColumns(cell_corners),
            self.sensors,
            *_ZONE_COORDINATES,
        )
        with scratch_folder(self.store.spark) as scratch_dir:
            batch_totals = materialize(sums, scratch_dir).withColumn(
                BATCH, F.lit(batch)
            )
            affected = materialize(
                batch_totals.select(
                    BUNDLE, F.explode(ZONE).alias(ZONE), *_ZONE_COORDINATES
                ).distinct(),
                scratch_dir,
            )
            if not (partitions := self._table.parts_of(affected)):
                return
            # Replace by batch id so that retries are idempotent.
            batch_key_df = small_table(
                self.store.spark, [{BATCH: batch}], f"{BATCH} int"
            )
            self._sums[batch % _SUM_TABLES].replace(
                batch_key_df, [BATCH], batch_totals, partitions
            )

            zone_count = affected.count()
            stored_totals = union_all(table.read(partitions) for table in self._sums)
            totals = stored_totals.join(
                broadcast_if_small(affected.select(BUNDLE).distinct(), zone_count),
                BUNDLE,
                "left_semi",
            )
            summary = self.summarise(totals).join(
                broadcast_if_small(affected, zone_count), ZONE
            )
            self._table.replace(
                self._seen.to_sites(affected),
                ["site_id"],
                self._seen.to_sites(summary),
                partitions,
            )


def _run(
    job: type[SiteStream],
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    study: Study,
    batches: int,
) -> DataFrame:
    return job(Store(spark, out_dir), read_input(spark, data_dir, "sites"), study).run(
        data_dir, batches
    )


def stream_daily_ndvi(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    replay_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Incrementally update each site's daily NDVI. Late pixels update the row for their observation date."""
    return _run(DailyNdvi, spark, data_dir, out_dir, study, replay_batches)


def stream_site_status(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    replay_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Track each site's two latest NDVI observations and flag fading crops.

    Observations are ranked by scene date, so a late-arriving older scene does not replace a newer one.
    """
    return _run(SiteStatus, spark, data_dir, out_dir, study, replay_batches)


def stream_monthly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    replay_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Incrementally update the monthly report to match a batch run over the rows read so far.

    A new scene changes every gap-filled day back to the previous scene. That gap is unbounded, so all
    months of an affected site are rewritten.
    """
    return _run(MonthlyReport, spark, data_dir, out_dir, study, replay_batches)
