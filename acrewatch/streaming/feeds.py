"""Streaming jobs over the raw feeds: landing, scene pairing, seasonal aggregates and monitoring."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.functions.agronomy import gdd, kelvin_to_celsius, metres_to_mm
from acrewatch.functions.dates import in_season, month_start, utc_date
from acrewatch.functions.numbers import finite_or_null, total
from acrewatch.operators.filters import all_finite, filter_cloud_cover
from acrewatch.operators.joins import lookup_join, profile_keys
from acrewatch.operators.ranking import top_n
from acrewatch.operators.series import union_all
from acrewatch.plans.ingest.weather import WeatherRevisions
from acrewatch.plans.observations import union_feeds
from acrewatch.settings import DEFAULT_STUDY, SEASON_MONTHS, Study
from acrewatch.sources.incremental import (
    BATCH,
    KeyedTable,
    PartitionedLog,
    SceneLog,
    partition_by_date,
)
from acrewatch.sources.schemas import (
    INPUT_SCHEMAS,
    PIXEL_KEY,
    SENSOR_BANDS,
    SENSOR_TABLES,
)
from acrewatch.sources.store import Store
from acrewatch.sources.workspace import materialized
from acrewatch.streaming.job import REPLAY_BATCHES, StreamJob

_MICROS_PER_HOUR = 3_600_000_000

# Maximum gap between two scenes that still show the same crop state.
FUSION_HOURS = 72
_FUSION_MICROS = FUSION_HOURS * _MICROS_PER_HOUR

# Rows ingested more than this many hours after their event time have missed the weekly run.
LATE_HOURS = 168


class RadarLanding(StreamJob):
    """Deduplicates radar pixels, keeping the first delivery. Files must arrive in ``ingested_at`` order."""

    name = "landed_radar"
    inputs = ("radar_pixels",)

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        self._landed = SceneLog(store, self.name, INPUT_SCHEMAS["radar_pixels"])

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        bands = {band: finite_or_null(F.col(band)) for band in SENSOR_BANDS["radar"]}
        return streams["radar_pixels"].withColumns(bands)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        deduplicated = top_n(batch_df, PIXEL_KEY, ["ingested_at"], 1)
        self._landed.append(
            deduplicated.join(
                self._landed.same_scenes(batch_df, batch), PIXEL_KEY, "left_anti"
            ),
            batch,
        )

    def result(self) -> DataFrame:
        return self._landed.read().drop(BATCH)


class FusionPairs(StreamJob):
    """Pairs a tile's optical and radar scenes within ``FUSION_HOURS``. Each feed must arrive in order."""

    name = "fusion_pairs"
    inputs = ("optical_pixels", "radar_pixels")
    _scene = ["sensor", "scene_id", "tile", "ts"]

    def __init__(self, store: Store, study: Study = DEFAULT_STUDY) -> None:
        super().__init__(store)
        self._cloud_limit = study.cloud_limit
        scene_schema = "sensor string, scene_id string, tile string, ts timestamp, arrived timestamp"
        self._scenes = PartitionedLog(
            store,
            "fusion_scenes",
            scene_schema,
            partition_by_date(utc_date(F.col("ts"))),
        )
        pair_schema = (
            "tile string, optical_scene_id string, optical_ts timestamp, radar_scene_id string, "
            "radar_ts timestamp, ready_at timestamp"
        )
        self._pairs = PartitionedLog(
            store,
            self.name,
            pair_schema,
            partition_by_date(utc_date(F.col("ready_at"))),
        )

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        clear_pixels = filter_cloud_cover(streams["optical_pixels"], self._cloud_limit)
        return union_feeds(
            {"optical": clear_pixels, "radar": streams["radar_pixels"]}
        ).select(*self._scene, "ingested_at")

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        with materialized(
            batch_df.groupBy(*self._scene).agg(F.min("ingested_at").alias("arrived"))
        ) as scenes:
            bounds = (
                F.timestamp_micros(F.unix_micros("ts") + sign * _FUSION_MICROS)
                for sign in (-1, 1)
            )
            existing = self._scenes.others_near(
                scenes.select(F.explode(F.array(*bounds)).alias("ts")), batch
            )
            new = self._scenes.append(
                scenes.join(existing, self._scene, "left_anti"), batch
            )
        # Each pair is emitted by the batch in which its second scene arrives.
        pairs = pair_scenes_by_time(new, existing.unionByName(new)).unionByName(
            pair_scenes_by_time(existing, new)
        )
        self._pairs.append(pairs, batch)

    def result(self) -> DataFrame:
        return self._pairs.read().drop(BATCH)


def pair_scenes_by_time(
    optical_source: DataFrame, radar_source: DataFrame
) -> DataFrame:
    """Range join the optical scenes of one DataFrame to the radar scenes of another, by tile and time.

    The join key includes a time bucket to avoid comparing all pairs of scenes in a high-volume tile.
    Buckets with very many radar scenes are salted to mitigate skew.
    """
    time_bucket = F.floor(F.unix_micros("ts") / _FUSION_MICROS)

    def select_sensor_scenes(
        scenes: DataFrame, sensor: str, buckets: Column
    ) -> DataFrame:
        prefixed_columns = (
            F.col(column).alias(f"{sensor}_{column}")
            for column in ("scene_id", "ts", "arrived")
        )
        return scenes.where(F.col("sensor") == sensor).select(
            "tile", buckets.alias("slot"), *prefixed_columns
        )

    optical = select_sensor_scenes(
        optical_source,
        "optical",
        F.explode(F.sequence(time_bucket - 1, time_bucket + 1)),
    )
    radar = select_sensor_scenes(radar_source, "radar", time_bucket)
    join_key = ["tile", "slot"]
    candidates = lookup_join(optical, radar, join_key, profile_keys(radar, join_key))
    pairs = candidates.where(
        F.abs(F.unix_micros("optical_ts") - F.unix_micros("radar_ts")) <= _FUSION_MICROS
    )
    return pairs.withColumn("ready_at", F.greatest("optical_arrived", "radar_arrived"))


class SeasonWeather(StreamJob):
    """Sums degree days and precipitation per weather point and growing season, using each day's latest revision."""

    name = "season_weather"
    inputs = ("weather_cells",)
    _key = ["lon", "lat", "year"]

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        self._days = WeatherRevisions(store, self.name)
        sums_schema = "days bigint, gdd double, precip_mm double"
        by_month = partition_by_date(F.col("month"))
        by_year = partition_by_date(F.make_date("year", F.lit(1), F.lit(1)))
        self._months = KeyedTable(
            store,
            f"{self.name}_months",
            f"lon double, lat double, month date, {sums_schema}",
            by_month,
        )
        self._totals = KeyedTable(
            store,
            self.name,
            f"lon double, lat double, year int, {sums_schema}",
            by_year,
        )

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return streams["weather_cells"]

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        day = utc_date(F.col("ts"))

        def filter_to_season(cells: DataFrame) -> DataFrame:
            return cells.where(in_season(day)).withColumns(
                {"month": month_start(day), "year": F.year(day)}
            )

        # Recompute the affected months, then roll them up into seasons. Subtracting a bad value from
        # a running sum would leave its rounding error behind.
        month_key = ["lon", "lat", "month"]
        with materialized(
            filter_to_season(self._days.apply(batch_df, batch))
            .select(*month_key, "year")
            .distinct()
        ) as affected:
            month_starts = affected.select(
                F.timestamp_seconds(F.unix_date("month").cast("long") * 86_400).alias(
                    "ts"
                )
            )
            monthly_totals = (
                filter_to_season(self._days.current.read(near=month_starts))
                .groupBy(*month_key)
                .agg(
                    F.count("*").alias("days"),
                    total(gdd(kelvin_to_celsius(F.col("temperature_2m")))).alias("gdd"),
                    total(metres_to_mm(F.col("total_precipitation_sum"))).alias(
                        "precip_mm"
                    ),
                )
            )
            self._months.replace(
                affected,
                month_key,
                monthly_totals.join(affected, month_key, "left_semi"),
            )

            season_months = affected.select(
                "year",
                F.explode(F.sequence(*map(F.lit, SEASON_MONTHS))).alias("number"),
            )
            stored_months = self._months.read(
                near=season_months.withColumn(
                    "month", F.make_date("year", "number", F.lit(1))
                )
            )
            sum_exprs = (
                F.sum(name).alias(name) for name in ("days", "gdd", "precip_mm")
            )
            season_totals = (
                stored_months.withColumn("year", F.year("month"))
                .groupBy(*self._key)
                .agg(*sum_exprs)
            )
            self._totals.replace(
                affected,
                self._key,
                season_totals.join(affected, self._key, "left_semi"),
            )

    def result(self) -> DataFrame:
        return self._totals.read()


class DeliveryMonitor(StreamJob):
    """Counts rows per feed and week. State grows by only three rows a week, so there is no watermark to drop late rows."""

    name = "delivery_monitor"
    inputs = tuple(SENSOR_TABLES.values())
    output_mode = "complete"

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        readings = union_all(
            streams[table].select(
                F.lit(sensor).alias("sensor"),
                "ts",
                "ingested_at",
                all_finite(SENSOR_BANDS[sensor]).alias("whole"),
            )
            for sensor, table in SENSOR_TABLES.items()
        )
        is_late = (
            F.unix_micros("ingested_at") - F.unix_micros("ts")
            > LATE_HOURS * _MICROS_PER_HOUR
        )
        return readings.groupBy(
            "sensor",
            F.trunc(utc_date(F.col("ingested_at")), "week").alias("week_start"),
        ).agg(
            F.count("*").alias("row_count"),
            F.count_if(~F.col("whole")).alias("missing_rows"),
            F.count_if(is_late).alias("late_rows"),
            F.min("ts").alias("oldest_ts"),
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self.store.write(self.name, batch_df)

    def result(self) -> DataFrame:
        return self.store.read(self.name)


def stream_radar_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    replay_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Land each radar pixel exactly once, no matter how late a duplicate arrives."""
    return RadarLanding(Store(spark, out_dir)).run(data_dir, replay_batches)


def stream_fusion_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    replay_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Emit each fusion pair (a clear optical scene and a radar scene of one tile) once, when both have arrived."""
    return FusionPairs(Store(spark, out_dir), study).run(data_dir, replay_batches)


def stream_season_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    replay_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Update each weather point's seasonal degree days and precipitation as daily readings and revisions arrive."""
    return SeasonWeather(Store(spark, out_dir)).run(data_dir, replay_batches)


def stream_delivery_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    replay_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Monitor each feed's weekly volume, missing values and late rows that require a refresh."""
    return DeliveryMonitor(Store(spark, out_dir)).run(data_dir, replay_batches)
