"""Grid-based spatial indexing that turns containment and overlap tests into equi-joins."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatch.functions.geometry import MAX_GRID_COORDINATE, BoundingBox, grid_index
from acrewatch.operators.joins import can_broadcast, lookup_join, profile_keys

CELL_KEY = ("cell_x", "cell_y")
SIZED_CELL_KEY = ("cell_size", *CELL_KEY)

# Boxes of any extent are indexed on a hierarchical grid, each level _COARSENING_FACTOR times coarser than the last.
FINEST_CELL_SIZE = 1 / 16
_COARSENING_FACTOR = 8
_MAX_CELLS_ACROSS = 4
MAX_COVERING_CELLS = (_MAX_CELLS_ACROSS + 1) ** 2


def point_cell(lon: Column, lat: Column, cell_size: Column | float) -> list[Column]:
    """Return the ``cell_x`` and ``cell_y`` columns for a point."""
    return [
        grid_index(value, cell_size).cast("int").alias(name)
        for name, value in zip(CELL_KEY, (lon, lat))
    ]


def explode_to_cells(
    df: DataFrame, box: BoundingBox, cell_size: Column | float
) -> DataFrame:
    """Explode each row into one row per cell that its bounding box intersects."""
    cell_ranges = zip(
        CELL_KEY,
        point_cell(box.xmin, box.ymin, cell_size),
        point_cell(box.xmax, box.ymax, cell_size),
    )
    for name, first, last in cell_ranges:
        df = df.withColumn(name, F.explode(F.sequence(first, last)))
    return df


def filter_to_occupied_cells(points_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Drop points whose cell is not in ``cells_df``, without a shuffle, when it is too large to broadcast.

    Broadcasts one 64-bit mask per 8x8 block of cells instead. With 0.06-degree cells, the whole globe has
    under 300,000 blocks. If the masks also exceed the broadcast limit, all points are kept.
    """
    x, y = map(F.col, CELL_KEY)
    block_cols = {"_block_x": F.shiftright(x, 3), "_block_y": F.shiftright(y, 3)}
    bit_index = F.pmod(x, 8) * 8 + F.pmod(y, 8)
    mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    ).alias("_mask")
    masks_df = cells_df.withColumns(block_cols).groupBy(*block_cols).agg(mask)
    if not can_broadcast(masks_df.count()):
        return points_df
    joined_df = points_df.withColumns(block_cols).join(
        F.broadcast(masks_df), list(block_cols)
    )
    return joined_df.where(F.getbit("_mask", bit_index) == 1).select(*points_df.columns)


def select_cell_size(
    box: BoundingBox, min_cell_size: float = FINEST_CELL_SIZE
) -> Column:
    """Return the cell size of the finest grid level at which the box spans only a few cells.

    This bounds the number of index rows per box, whether it covers a field or a continent.
    """
    extent = F.least(
        F.greatest(box.xmax - box.xmin, box.ymax - box.ymin),
        F.lit(2 * MAX_GRID_COORDINATE),
    )
    level = F.ceil(
        F.log(
            float(_COARSENING_FACTOR),
            F.greatest(extent / (_MAX_CELLS_ACROSS * min_cell_size), F.lit(1.0)),
        )
    )
    return min_cell_size * F.pow(float(_COARSENING_FACTOR), level)


def explode_grid_levels(df: DataFrame, cell_sizes: Iterable[float]) -> DataFrame:
    """Explode each row into one row per given grid level, identified by ``cell_size``."""
    return df.withColumn(
        "cell_size", F.explode(F.lit(sorted(cell_sizes)).cast("array<double>"))
    )


def overlap_join(
    footprints_df: DataFrame,
    footprint: BoundingBox,
    areas_df: DataFrame,
    area: BoundingBox,
    area_width: float,
) -> DataFrame:
    """Spatially join footprints of any size to the areas of known width that they intersect.

    A pair can match in several cells. Only the match in the cell containing the south-west corner of
    the intersection is kept, which avoids deduplicating the much larger output.
    """
    cell_size = F.col("cell_size")
    valid_df = footprints_df.where(
        (footprint.xmin <= footprint.xmax) & (footprint.ymin <= footprint.ymax)
    )
    sized_df = valid_df.withColumn(
        "cell_size", select_cell_size(footprint, max(FINEST_CELL_SIZE, 2 * area_width))
    )
    cell_sizes = [size for (size,) in sized_df.select("cell_size").distinct().collect()]

    area_cells_df = explode_to_cells(
        explode_grid_levels(areas_df, cell_sizes), area, cell_size
    )
    footprint_cells_df = explode_to_cells(sized_df, footprint, cell_size)
    pairs_df = lookup_join(
        footprint_cells_df,
        area_cells_df,
        SIZED_CELL_KEY,
        profile_keys(area_cells_df, SIZED_CELL_KEY),
    )

    x, y = point_cell(
        F.greatest(footprint.xmin, area.xmin),
        F.greatest(footprint.ymin, area.ymin),
        cell_size,
    )
    return pairs_df.where(
        footprint.meets(area) & (F.col("cell_x") == x) & (F.col("cell_y") == y)
    ).drop(*SIZED_CELL_KEY)
