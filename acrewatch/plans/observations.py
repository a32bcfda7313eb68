"""The pipeline shared by most jobs: pixels -> scene means -> daily means -> gap-filled series.

Pixels are pre-aggregated by zone and scene on the map side. For daily means and series, these partial
aggregates are shuffled once by bundle of neighboring zones, and all later steps run within that task.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.functions.agronomy import (
    has_valid_reflectances,
    kelvin_to_celsius,
    metres_to_mm,
    ndvi,
    rvi,
)
from acrewatch.functions.dates import utc_date
from acrewatch.functions.numbers import finite_or_null
from acrewatch.operators.bundles import (
    Sensor,
    bundle_totals,
    compute_daily_means,
    map_bundles,
)
from acrewatch.operators.features import annual_features, monthly_means
from acrewatch.operators.filters import filter_cloud_cover, filter_date_range
from acrewatch.operators.series import interpolate_rows, union_all
from acrewatch.operators.zonal import SCENE_KEY, ZONE, Zones, zonal_mean, zonal_totals
from acrewatch.settings import DEFAULT_STUDY, Study
from acrewatch.sources.inputs import read_feeds, read_input

# Each sensor's measure columns, and the ID that identifies its rows after a union.
MEASURES = {
    "optical": ("ndvi",),
    "radar": ("vv", "vh"),
    "weather": ("temp_c", "precip_mm"),
}
SENSOR_IDS = {"optical": 1, "radar": 2, "weather": 3}
SENSOR_SCENE_KEY = ("sensor_id", *SCENE_KEY)

# A site needs at least one scene from each of these sensors to get a series. Weather is optional.
REQUIRED_SENSORS = ("optical", "radar")
SCENE_COUNTS = [f"{sensor}_scenes" for sensor in REQUIRED_SENSORS]

# Maps one bundle's scene totals to its gap-filled daily rows.
FillFunction = Callable[[pa.Table], pa.Table]


def get_sensor_measures(sensors: Iterable[str]) -> list[str]:
    return [name for sensor in sensors for name in MEASURES[sensor]]


def _measure_values(sensor: str) -> list[Column]:
    match sensor:
        case "optical":
            return [ndvi(F.col("b8"), F.col("b4"))]
        case "radar":
            return [finite_or_null(F.col("vv")), finite_or_null(F.col("vh"))]
        case "weather":
            converted = kelvin_to_celsius(F.col("temperature_2m")), metres_to_mm(
                F.col("total_precipitation_sum")
            )
            return [finite_or_null(value) for value in converted]
    raise ValueError(f"Unknown sensor '{sensor}'")


def select_readings(sensor: str, raw_df: DataFrame, study: Study) -> DataFrame:
    """Apply the study's filters to a feed and add the UTC ``date`` and the sensor's measure columns."""
    df = filter_date_range(raw_df, study.start, study.end)
    if sensor == "optical":
        df = filter_cloud_cover(df, study.cloud_limit)
    return df.withColumns(
        {
            "date": utc_date(F.col("ts")),
            **dict(zip(MEASURES[sensor], _measure_values(sensor))),
        }
    )


def union_readings(
    feeds: Mapping[str, DataFrame], study: Study, *extra_cols: Column
) -> DataFrame:
    """Union the :func:`select_readings` output of several feeds so they share one join and one shuffle."""
    return union_all(
        select_readings(sensor, raw_df, study).select(
            F.lit(SENSOR_IDS[sensor]).alias("sensor_id"),
            "scene_id",
            "date",
            "lon",
            "lat",
            *MEASURES[sensor],
            *extra_cols,
        )
        for sensor, raw_df in feeds.items()
    )


def clear_pixels(optical_df: DataFrame, study: Study) -> DataFrame:
    """Return the optical rows from :func:`select_readings` with a valid ``ndvi``, adding a ``year`` column."""
    valid_df = optical_df.where(has_valid_reflectances(F.col("b8"), F.col("b4")))
    return select_readings("optical", valid_df, study).withColumn(
        "year", F.year("date")
    )


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the feeds as is, adding a ``sensor`` column that identifies each row's source."""
    return union_all(
        df.withColumn("sensor", F.lit(sensor)) for sensor, df in feeds.items()
    )


def scene_totals(
    matched_df: DataFrame, sensors: Iterable[str], *extra_keys: str, pack: bool = False
) -> DataFrame:
    """Compute :func:`bundle_totals` for matched readings. Each row has one sensor, so sensors share the arrays."""
    measure_slots = zip_longest(*(MEASURES[sensor] for sensor in sensors))
    return bundle_totals(
        matched_df,
        [F.coalesce(*filter(None, names)) for names in measure_slots],
        extra_keys,
        pack,
    )


def _sensor_specs(sensors: Iterable[str]) -> list[Sensor]:
    return [
        Sensor(SENSOR_IDS[sensor], f"{sensor}_scenes", MEASURES[sensor])
        for sensor in sensors
    ]


def _day_schema(counts: Iterable[str], sensors: Iterable[str]) -> str:
    columns = [
        *(f"{name} bigint" for name in counts),
        *(f"{name} double" for name in get_sensor_measures(sensors)),
    ]
    return ", ".join([f"{ZONE} bigint", "date date", *columns])


def align_days(totals: DataFrame, sensors: Collection[str]) -> DataFrame:
    """Aggregate :func:`scene_totals` to one row per zone and date observed by any of the sensors.

    Each row has a ``<sensor>_scenes`` count per sensor and the unweighted mean of its scene means, so
    scenes count equally regardless of pixel count. A single aggregation avoids full outer joins.
    """
    sensor_specs = _sensor_specs(sensors)
    schema = _day_schema([sensor.scenes for sensor in sensor_specs], sensors)
    return map_bundles(
        totals, lambda bundle: compute_daily_means(bundle, sensor_specs), schema
    )


def filled_bundle(totals: pa.Table) -> pa.Table:
    """Compute one bundle's daily means, interpolate missing values and add zone-level ``SCENE_COUNTS``."""
    daily = compute_daily_means(totals, _sensor_specs(MEASURES))
    measures = get_sensor_measures(MEASURES)
    zone = (
        daily[ZONE]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )
    counts = {
        name: np.bincount(zone, daily[name].to_numpy()).astype(np.int64)[zone]
        for name in SCENE_COUNTS
    }
    filled = interpolate_rows(daily, zone, measures)
    return pa.table(
        {
            ZONE: daily[ZONE],
            "date": daily["date"],
            **counts,
            **{name: filled[name] for name in measures},
        }
    )


def fill_days(
    totals: DataFrame,
    fill_fn: FillFunction = filled_bundle,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of :func:`align_days` with gaps filled and zone-level ``SCENE_COUNTS``.

    Null precipitation is set to 0 after interpolation, so only days before the first record default to
    dry. The radar index is computed last, from the filled bands. ``fill_fn`` may wrap
    :func:`filled_bundle` to filter its input or to compute the measures in ``extra_cols``.
    """
    schema = ", ".join(
        [
            _day_schema(SCENE_COUNTS, MEASURES),
            *(f"{name} double" for name in extra_cols),
        ]
    )
    filled_df = map_bundles(totals, fill_fn, schema).fillna({"precip_mm": 0.0})
    return filled_df.withColumn("rvi", rvi(F.col("vv"), F.col("vh")))


def drop_skipped_zones(df: DataFrame) -> DataFrame:
    """Filter out zones that lack a required sensor, then drop the ``SCENE_COUNTS`` columns."""
    return df.where(F.least(*SCENE_COUNTS) > 0).drop(*SCENE_COUNTS)


def fill_series(
    totals: DataFrame,
    fill_fn: FillFunction = filled_bundle,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the gap-filled series for zones that have all required sensors."""
    return drop_skipped_zones(fill_days(totals, fill_fn, extra_cols))


class Observations:
    """Sites and their raw sensor feeds. Results are keyed by zone until mapped with :meth:`to_sites`."""

    def __init__(
        self,
        sites: DataFrame,
        feeds: Mapping[str, DataFrame],
        study: Study = DEFAULT_STUDY,
    ) -> None:
        self.sites = sites
        self.feeds = feeds
        self.study = study
        self.zones = Zones(sites, study.half_width)

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        study: Study,
        sensors: Iterable[str] = MEASURES,
    ) -> Observations:
        return cls(
            read_input(spark, data_dir, "sites"),
            read_feeds(spark, data_dir, sensors),
            study,
        )

    def where(self, condition: Column) -> Observations:
        """Return a copy with the same sites and each raw feed filtered by ``condition``."""
        filtered = copy.copy(self)
        filtered.feeds = {
            sensor: raw_df.where(condition) for sensor, raw_df in self.feeds.items()
        }
        return filtered

    def to_sites(self, zone_df: DataFrame) -> DataFrame:
        return self.zones.to_sites(zone_df)

    def match(self, df: DataFrame) -> DataFrame:
        """Spatially join rows to zones, returning each row once per zone that contains it."""
        return self.zones.match(df)

    def totals(self) -> DataFrame:
        """Sum the readings of all feeds by zone and scene."""
        matched_df = self.match(union_readings(self.feeds, self.study))
        return zonal_totals(
            matched_df, get_sensor_measures(self.feeds), keys=SENSOR_SCENE_KEY
        )

    def scene_means(self, *count_cols: Column | str) -> DataFrame:
        return self.totals().select(
            *SCENE_KEY, *count_cols, *map(zonal_mean, get_sensor_measures(self.feeds))
        )

    def bundled(self) -> DataFrame:
        """Return the :func:`scene_totals` of all feeds, packed for the shuffle."""
        return scene_totals(
            self.zones.match_bundles(union_readings(self.feeds, self.study)),
            self.feeds,
            pack=True,
        )

    def days(self) -> DataFrame:
        """Return the observed daily means without gap filling; see :func:`align_days`."""
        return align_days(self.bundled(), self.feeds)

    def green_days(self) -> DataFrame:
        """Return the days with an observed ``ndvi``."""
        return self.days().where("ndvi IS NOT NULL").select(ZONE, "date", "ndvi")

    def series(
        self, fill_fn: FillFunction = filled_bundle, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        return fill_series(self.bundled(), fill_fn, extra_cols)

    def site_months(self) -> DataFrame:
        return self.to_sites(monthly_means(self.series(), [ZONE]))

    def site_years(self) -> DataFrame:
        return self.to_sites(annual_features(self.series(), [ZONE]))

    def scene_counts(self, daily_df: DataFrame) -> DataFrame:
        """Return the total ``SCENE_COUNTS`` for each site whose zone appears in the daily observations."""
        return self.to_sites(
            daily_df.groupBy(ZONE).agg(
                *(F.sum(name).alias(name) for name in SCENE_COUNTS)
            )
        )

    def skipped(self, counts_df: DataFrame) -> DataFrame:
        """Return the sites that have no series, with their scene counts and the ``reason``."""
        all_sites_df = (
            self.sites.select("site_id")
            .join(counts_df, "site_id", "left")
            .fillna(0, SCENE_COUNTS)
        )
        no_optical = F.col("optical_scenes") == 0
        no_radar = F.col("radar_scenes") == 0
        reason = (
            F.when(no_optical & no_radar, "neither")
            .when(no_optical, "no_optical")
            .otherwise("no_radar")
        )
        return all_sites_df.where(no_optical | no_radar).withColumn("reason", reason)
