"""Exact nearest-neighbour search and overlap counts that avoid all-pairs comparisons in dense clusters.

Both traverse a block pyramid top-down. Each block stores its point count and bounding box, usually enough
to accept or prune the whole block; only unresolved blocks are expanded by a join with the next level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acrewatch.functions.geometry import BoundingBox, distance, grid_index, has_position
from acrewatch.operators.grid import CELL_KEY, explode_to_cells
from acrewatch.operators.joins import profile_keys

# Blocks are subdivided 4 by 4 until none exceeds this many points, or the limit of double precision is reached.
LEAF_POINTS = 64
_SPLIT_FACTOR = 4
_MAX_LEVEL = 18

_PARENT_KEY = ["parent_x", "parent_y"]
_BLOCK_KEY = ["block_x", "block_y"]


def build_block_pyramid(points: DataFrame, cell_size: float) -> list[DataFrame]:
    """Build coarse-to-fine block levels over distinct points ``(lon, lat, weight)``, ending with the points.

    Each level contains the block key, parent key, total ``weight`` and bounds of its blocks.
    Top-level blocks are the grid cells and are their own parents.
    """
    lon, lat = F.col("lon"), F.col("lat")

    def build_key(depth: int, names: list[str]) -> list[Column]:
        return [
            grid_index(value, cell_size / _SPLIT_FACTOR**depth).alias(name)
            for name, value in zip(names, (lon, lat))
        ]

    bbox, levels = BoundingBox(lon, lat, lon, lat), []
    for depth in range(_MAX_LEVEL + 1):
        indexed = points.select(
            "*",
            *build_key(max(depth - 1, 0), _PARENT_KEY),
            *build_key(depth, _BLOCK_KEY),
        )
        levels.append(
            indexed.groupBy(*_PARENT_KEY, *_BLOCK_KEY).agg(
                F.sum("weight").alias("weight"), *bbox.union().columns()
            )
        )
        if profile_keys(indexed, _BLOCK_KEY).largest <= LEAF_POINTS:
            break
    return [
        *levels,
        points.select(
            *build_key(depth, _PARENT_KEY),
            *build_key(depth, _BLOCK_KEY),
            "weight",
            *bbox.columns(),
        ),
    ]


def nearest_points(origins: DataFrame, targets: DataFrame, radius: float) -> DataFrame:
    """Return the nearest target for each distinct origin ``(lon, lat)`` that has one within ``radius``.

    ``targets`` must be deduplicated and is scanned several times. Adds ``point_lon``, ``point_lat`` and
    ``distance``. Ties are broken by lowest longitude, then lowest latitude.
    """
    lon = F.col("lon")
    lat = F.col("lat")
    block = BoundingBox.named()
    lower_bound, upper_bound = _distance_bounds(lon, lat, block)

    *levels, points = build_block_pyramid(
        targets.withColumn("weight", F.lit(1)), radius
    )
    query_points = origins.select("lon", "lat").where(has_position(lon, lat)).distinct()
    candidates = _nearby_cells(query_points, radius, radius).select(
        "lon", "lat", *_PARENT_KEY
    )
    for level in levels:
        bounded = candidates.join(level, _PARENT_KEY).withColumn(
            "bound", F.min(upper_bound).over(Window.partitionBy(lon, lat))
        )
        blocks_to_expand = bounded.where(lower_bound <= F.least("bound", F.lit(radius)))
        candidates = blocks_to_expand.select("lon", "lat", *_BLOCK_KEY).toDF(
            "lon", "lat", *_PARENT_KEY
        )

    sort_key = F.struct(
        lower_bound.alias("distance"),
        block.xmin.alias("point_lon"),
        block.ymin.alias("point_lat"),
    )
    within_radius = candidates.join(points, _PARENT_KEY).where(lower_bound <= radius)
    nearest = within_radius.groupBy("lon", "lat").agg(F.min(sort_key).alias("best"))
    return nearest.select(
        "lon", "lat", "best.point_lon", "best.point_lat", "best.distance"
    )


def _distance_bounds(
    lon: Column, lat: Column, block: BoundingBox
) -> tuple[Column, Column]:
    """Return lower and upper bounds (MINDIST, MINMAXDIST) on the distance to a block's nearest point.

    The upper bound relies on every side of the bounding box touching a point (Roussopoulos et al., 1995).
    """
    gaps, near, far = [], [], []
    for value, low, high in (
        (lon, block.xmin, block.xmax),
        (lat, block.ymin, block.ymax),
    ):
        gaps.append(F.greatest(low - value, value - high, F.lit(0.0)))
        near.append(F.least(F.abs(low - value), F.abs(high - value)))
        far.append(F.greatest(value - low, high - value))
    return distance(*gaps), F.least(
        distance(near[0], far[1]), distance(far[0], near[1])
    )


def overlap_weights(points: DataFrame, half_width: float) -> DataFrame:
    """Sum the weights of overlapping boxes for each distinct point ``(lon, lat, weight)``, including its own.

    Returns one row per point and overlapped grid cell: ``lon``, ``lat``, the point's ``own_cell``, the
    ``other_cell`` and the overlapping ``weight`` in it. Cells are narrower than a box, so all boxes in a
    cell overlap each other and the cell can serve as a single node when finding connected components.
    """
    lon = F.col("lon")
    lat = F.col("lat")
    block = BoundingBox.named()
    cell_size = 1.75 * half_width
    query_bbox = BoundingBox.around(lon, lat, half_width)
    sw_bbox = BoundingBox.around(block.xmin, block.ymin, half_width)
    ne_bbox = BoundingBox.around(block.xmax, block.ymax, half_width)
    overlaps_all = query_bbox.meets(sw_bbox) & query_bbox.meets(ne_bbox)
    may_overlap = query_bbox.meets(block.widened(half_width))

    candidates = _nearby_cells(points.select("lon", "lat"), 2 * half_width, cell_size)
    candidates = candidates.withColumn("settled", F.lit(None).cast("long"))
    for level in build_block_pyramid(points, cell_size):
        # Resolved rows have no join match, so the left join keeps each exactly once.
        joined = candidates.withColumn("open", F.isnull("settled")).join(
            level.withColumn("open", F.lit(True)), [*_PARENT_KEY, "open"], "left"
        )
        candidates = joined.where(~F.col("open") | may_overlap).select(
            "lon",
            "lat",
            *CELL_KEY,
            *(
                F.coalesce(child, parent).alias(parent)
                for child, parent in zip(_BLOCK_KEY, _PARENT_KEY)
            ),
            F.coalesce("settled", F.when(overlaps_all, F.col("weight"))).alias(
                "settled"
            ),
        )

    own_cell = _cell_id(grid_index(lon, cell_size), grid_index(lat, cell_size)).alias(
        "own_cell"
    )
    other_cell = _cell_id(*map(F.col, CELL_KEY)).alias("other_cell")
    return candidates.groupBy(lon, lat, own_cell, other_cell).agg(
        F.sum("settled").alias("weight")
    )


def _nearby_cells(points: DataFrame, radius: float, cell_size: float) -> DataFrame:
    """Explode each point to the top-level cells within ``radius``, padded slightly for rounding error."""
    cells = explode_to_cells(
        points,
        BoundingBox.around(F.col("lon"), F.col("lat"), radius * 1.001),
        cell_size,
    )
    return cells.withColumns(
        {
            parent: F.col(cell).cast("long")
            for parent, cell in zip(_PARENT_KEY, CELL_KEY)
        }
    )


def _cell_id(x: Column, y: Column) -> Column:
    return F.shiftleft(x.cast("long"), 32) + y
