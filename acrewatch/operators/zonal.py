"""Zonal statistics: aggregate pixels over the bounding box around each site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acrewatch.functions.geometry import BoundingBox, grid_index, has_position
from acrewatch.operators.grid import (
    CELL_KEY,
    explode_to_cells,
    filter_to_occupied_cells,
    point_cell,
)
from acrewatch.operators.joins import (
    KeyProfile,
    can_broadcast,
    find_hot_keys,
    lookup_join,
    profile_keys,
    prepare_for_skew_join,
)
from acrewatch.sources.workspace import materialize

ZONE = "zone_id"
SCENE_KEY = (ZONE, "scene_id", "date")

# A bundle is a small batch of neighbouring zones in one grid tile, whose time series are computed together.
BUNDLE = "bundle_id"
BUNDLE_DEGREES = 1
ZONES_PER_BUNDLE = 64

# Keeps cell indices within 32 bits however small the boxes are.
_MIN_CELL_SIZE = 1e-6

# Cells are slightly wider than boxes, so a box spans at most two cells per axis even with rounding error.
_CELL_PER_HALF_WIDTH = 2.01
_MAX_CELLS_PER_BOX = 4


def _literal_box(bounds: Sequence[float | None]) -> BoundingBox:
    """Build a literal box for predicate pushdown. The bounds are padded because Parquet sorts -0.0 below 0.0."""
    return BoundingBox(*(F.lit(bound or 0.0) for bound in bounds)).widened(
        _MIN_CELL_SIZE
    )


def _bundle_id(lon: Column, lat: Column) -> Column:
    """Compute a zone's bundle ID. A hash collision is harmless, as it only merges two bundles."""
    tile_key = [grid_index(lon, BUNDLE_DEGREES), grid_index(lat, BUNDLE_DEGREES)]
    row_index = F.row_number().over(Window.partitionBy(*tile_key).orderBy(lon, lat)) - 1
    return F.xxhash64(*tile_key, F.floor(row_index / ZONES_PER_BUNDLE))


class Zones:
    """A grid index over the distinct bounding boxes of a site list.

    Sites with identical coordinates are deduplicated into one zone, so each location is processed only
    once. Jobs compute per ``zone_id`` and call :meth:`to_sites` on their final, smallest table.
    Sites without finite coordinates have no zone.
    """

    def __init__(self, sites: DataFrame, half_width: float) -> None:
        lon, lat = F.col("zone_lon"), F.col("zone_lat")
        centre_cols = ["zone_lon", "zone_lat"]
        valid_sites = (
            sites.select("site_id", "lon", "lat")
            .toDF("site_id", *centre_cols)
            .where(has_position(lon, lat))
        )
        zones = valid_sites.groupBy(*centre_cols).agg(F.min("site_id").alias(ZONE))

        self._half_width = half_width
        self._box = BoundingBox.around(lon, lat, half_width)
        self._cell_size = max(_CELL_PER_HALF_WIDTH * half_width, _MIN_CELL_SIZE)
        self._cells = explode_to_cells(
            zones.withColumn(BUNDLE, _bundle_id(lon, lat)), self._box, self._cell_size
        )
        self._members = valid_sites.join(
            prepare_for_skew_join(zones), centre_cols
        ).select(ZONE, "site_id")

        cell_stats = valid_sites.groupBy(*point_cell(lon, lat, self._cell_size)).agg(
            F.count("*").alias("sites"), *self._box.union().columns()
        )
        site_count, max_per_cell, *extent = cell_stats.agg(
            F.sum("sites"), F.max("sites"), *BoundingBox.named().union()
        ).first()
        self._extent = self._crowded_extent = _literal_box(extent)
        if site_count and not KeyProfile(site_count, max_per_cell).is_crowded:
            self._cell_profile = KeyProfile(
                site_count * _MAX_CELLS_PER_BOX, max_per_cell
            )
            self._member_profile = KeyProfile(site_count, max_per_cell)
        else:
            self._members = materialize(self._members)
            # Dense distinct locations skew the pixel join, while duplicate locations skew the join back to sites.
            self._cell_profile = profile_keys(self._cells, CELL_KEY)
            self._member_profile = profile_keys(self._members, [ZONE])
            hot_cells = self._cells.join(
                find_hot_keys(self._cells, CELL_KEY), list(CELL_KEY), "left_semi"
            )
            self._crowded_extent = _literal_box(
                hot_cells.agg(*self._box.union()).first()
            )

    def freeze(self) -> None:
        """Materialize the index, so that jobs can reuse it without re-aggregating the site list."""
        self._cells, self._members = materialize(self._cells), materialize(
            self._members
        )

    def match(self, pixels: DataFrame) -> DataFrame:
        """Join each pixel to every zone containing it, adding ``zone_id``, ``zone_lon``, ``zone_lat`` and ``bundle_id``.

        Only the boxes are exploded to cells, which turns the range join into an equi-join that
        produces no duplicate pairs.
        """
        return self._join_cells(pixels, self._cells, self._box)

    def match_bundles(self, pixels: DataFrame) -> DataFrame:
        """Return :meth:`match` results grouped by bundle, with ``zone_id`` as an array of the zones containing the pixel.

        The array is empty for a pixel between the zones' boxes. If the cells are skewed or too many to broadcast,
        the join shuffles and each zone keeps its own row, because the join distributes work by row.
        """
        if self._cell_profile.is_crowded or not can_broadcast(self._cell_profile.rows):
            return self.match(pixels).select(
                *pixels.columns, BUNDLE, F.array(ZONE).alias(ZONE)
            )

        def contains_pixel(zone: Column) -> Column:
            return BoundingBox.around(
                zone["zone_lon"], zone["zone_lat"], self._half_width
            ).holds(F.col("lon"), F.col("lat"))

        zones = F.sort_array(
            F.collect_list(F.struct("zone_lon", "zone_lat", ZONE))
        ).alias("_zones")
        cell_bundles = self._cells.groupBy(*CELL_KEY, BUNDLE).agg(
            zones, *self._box.union().columns("_")
        )
        candidates = self._join_cells(pixels, cell_bundles, BoundingBox.named("_"))
        return candidates.select(
            *pixels.columns,
            BUNDLE,
            F.filter("_zones", contains_pixel)[ZONE].alias(ZONE),
        )

    def _join_cells(
        self, pixels: DataFrame, cells: DataFrame, bbox: BoundingBox
    ) -> DataFrame:
        """Join pixels to ``cells`` on the cell key, keeping rows whose ``bbox`` contains the pixel."""
        lon, lat = F.col("lon"), F.col("lat")
        # The extent filter is pushed down to the scan, which then skips files from other regions.
        indexed_pixels = pixels.where(self._extent.holds(lon, lat)).select(
            "*", *point_cell(lon, lat, self._cell_size)
        )
        if not can_broadcast(self._cell_profile.rows):
            indexed_pixels = filter_to_occupied_cells(indexed_pixels, self._cells)
        candidates = lookup_join(
            indexed_pixels,
            cells,
            CELL_KEY,
            self._cell_profile,
            self._crowded_extent.holds(lon, lat),
        )
        return candidates.where(bbox.holds(lon, lat)).drop(*CELL_KEY)

    def to_sites(self, zone_df: DataFrame) -> DataFrame:
        """Fan out each zone's rows to its sites, replacing ``zone_id`` with a leading ``site_id`` column."""
        value_cols = [column for column in zone_df.columns if column != ZONE]
        return lookup_join(zone_df, self._members, [ZONE], self._member_profile).select(
            "site_id", *value_cols
        )


def zonal_totals(
    matched_pixels: DataFrame,
    measures: Sequence[str],
    weight: str | None = None,
    keys: Sequence[str] = SCENE_KEY,
) -> DataFrame:
    """Aggregate ``pixels`` and each measure's ``<measure>_sum`` and ``<measure>_weight`` per zone and scene.

    Nulls are ignored per measure. Without a ``weight`` column, every pixel has weight 1. Unlike means,
    these totals are additive, so separate batches can be merged later.
    """
    agg_exprs = [F.count("*").alias("pixels")]
    for name in measures:
        value = F.col(name)
        if weight is None:
            value_sum = F.sum(value)
            weight_sum = F.count(value)
        else:
            value_sum = F.sum(value * F.col(weight))
            weight_sum = F.sum(F.when(value.isNotNull(), F.col(weight)))
        agg_exprs += [
            value_sum.alias(f"{name}_sum"),
            weight_sum.alias(f"{name}_weight"),
        ]
    return matched_pixels.groupBy(*keys).agg(*agg_exprs)


def merge_totals(totals: DataFrame, keys: Sequence[str] = SCENE_KEY) -> DataFrame:
    """Merge partial :func:`zonal_totals` aggregates for the same scene."""
    return totals.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in totals.columns if c not in keys)
    )


def zonal_mean(measure: str) -> Column:
    """Compute a measure's mean from a :func:`zonal_totals` row, or null if no pixel had a value."""
    return F.try_divide(f"{measure}_sum", f"{measure}_weight").alias(measure)
