"""Point-in-polygon lookups and shared borders of county outlines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatch.functions.geometry import (
    BOUNDS,
    MAX_GRID_COORDINATE,
    BoundingBox,
    distance,
    has_position,
    polygon_edges,
)
from acrewatch.functions.numbers import total
from acrewatch.operators.grid import (
    CELL_KEY,
    MAX_COVERING_CELLS,
    SIZED_CELL_KEY,
    explode_to_cells,
    select_cell_size,
    explode_grid_levels,
    point_cell,
)
from acrewatch.operators.joins import broadcast_if_small, lookup_join, profile_keys
from acrewatch.sources.workspace import materialize

# Band height equals the county's mean edge height, so an edge spans at most three bands on average.
_BANDS_PER_EDGE = 3

# Approximate cap on the cells in the county lookup grid, to keep it small enough to broadcast.
_MAP_CELLS = 1_000_000

# Tolerance in degrees, well above the rounding error of a ray-edge intersection.
_EDGE_MARGIN = 1e-9


def locate_points(points: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return each distinct ``lon``, ``lat`` inside a county, with the lowest matching ``county_id``.

    Uses ray casting with the even-odd rule: a point is inside if an eastward ray crosses an odd number of
    edges, so holes need no special handling. A grid index on the bounding boxes finds candidate counties.
    Each county is then split into latitude bands, so a point is tested only against the few edges at its
    latitude, even along a river border with thousands of vertices.
    """
    lon = F.col("lon")
    lat = F.col("lat")
    bbox = BoundingBox.named()
    vertices = F.flatten("rings")
    polygons = boundaries.where(F.array_size(vertices) > 0)
    cell_sizes, county_count, vertex_count = polygons.agg(
        F.collect_set(select_cell_size(BoundingBox.enclosing(vertices))),
        F.count("*"),
        total(F.array_size(vertices)),
    ).first()
    outlines = _banded_outlines(polygons)
    cells = explode_to_cells(outlines.drop("edges"), bbox, F.col("cell_size"))

    positions = explode_grid_levels(
        points.select("lon", "lat").where(has_position(lon, lat)).distinct(), cell_sizes
    )
    candidates = (
        positions.select("*", *point_cell(lon, lat, F.col("cell_size")))
        .join(
            broadcast_if_small(cells, county_count * MAX_COVERING_CELLS),
            list(SIZED_CELL_KEY),
        )
        .where(bbox.holds(lon, lat))
        .select("lon", "lat", "county_id", _band_index(lat).alias("band"))
    )

    x1, y1, x2, y2 = (F.col(name) for name in ("x1", "y1", "x2", "y2"))
    edges = outlines.select(
        "county_id", "ymin", "band_height", F.inline_outer("edges")
    ).select(
        "county_id",
        x1,
        y1,
        x2,
        y2,
        F.explode(F.sequence(_band_index(y1), _band_index(y2))).alias("band"),
    )
    crosses_ray = (
        (y1 <= lat)
        & (lat < y2)
        & (lon < x1 + F.try_divide((x2 - x1) * (lat - y1), y2 - y1))
    )
    crossings = (
        candidates.join(
            broadcast_if_small(edges, vertex_count * _BANDS_PER_EDGE),
            ["county_id", "band"],
        )
        .where(crosses_ray)
        .groupBy("lon", "lat", "county_id")
        .count()
    )
    matches = crossings.where(F.col("count") % 2 == 1)
    return matches.groupBy("lon", "lat").agg(F.min("county_id").alias("county_id"))


def with_cell_county(
    points: DataFrame, boundaries: DataFrame, min_cell_size: float
) -> DataFrame:
    """Assign a county to most points by grid cell lookup, without shuffling the points.

    A cell that intersects no edge lies entirely in the same county as its centre, or in none. Points in
    interior cells get that ``county_id``, points in exterior cells are dropped, and points in border cells get
    null, to be resolved by :func:`locate_points`. Cells exceed ``min_cell_size`` if the outlines are very large.
    """
    vertices = F.flatten("rings")
    bbox = BoundingBox.named()
    polygons = boundaries.where(F.array_size(vertices) > 0)
    bboxes = polygons.select(
        *BoundingBox.enclosing(vertices).within_reach().columns()
    ).distinct()
    width = bbox.xmax - bbox.xmin
    height = bbox.ymax - bbox.ymin
    area, half_perimeter = bboxes.agg(
        total(width * height), total(width + height)
    ).first()
    size = max(min_cell_size, (area / _MAP_CELLS) ** 0.5, half_perimeter / _MAP_CELLS)

    x, y = map(F.col, CELL_KEY)
    centres = explode_to_cells(bboxes, bbox, size).select(
        ((x + 0.5) * size).alias("lon"), ((y + 0.5) * size).alias("lat")
    )
    cell_cols = point_cell(F.col("lon"), F.col("lat"), size)
    centre_matches = locate_points(centres, boundaries).select(*cell_cols, "county_id")
    candidates = centre_matches.unionByName(
        _border_cells(polygons, size), allowMissingColumns=True
    )
    interior_county_id = F.when(
        F.count("county_id") == F.count("*"), F.min("county_id")
    ).alias("county_id")
    cells = materialize(candidates.groupBy(*CELL_KEY).agg(interior_county_id))
    return (
        points.select("*", *cell_cols)
        .join(broadcast_if_small(cells, cells.count()), list(CELL_KEY))
        .drop(*CELL_KEY)
    )


def _border_cells(boundaries: DataFrame, size: float) -> DataFrame:
    """Return the cells that edges touch, with duplicates. Edges are split into segments of at most one cell."""
    x1, y1, x2, y2, step, steps = map(F.col, ("x1", "y1", "x2", "y2", "step", "steps"))
    in_grid_range = F.greatest(*map(F.abs, (x1, y1, x2, y2))) <= MAX_GRID_COORDINATE
    step_count = F.when(
        in_grid_range, F.floor(F.greatest(F.abs(x2 - x1), y2 - y1) / size) + 1
    ).otherwise(1)
    edges = (
        boundaries.select(F.inline(polygon_edges(F.col("rings"))))
        .distinct()
        .withColumn("steps", step_count)
    )

    def get_endpoints(start: Column, end: Column) -> list[Column]:
        return [start * (1 - i / steps) + end * (i / steps) for i in (step - 1, step)]

    xs = get_endpoints(x1, x2)
    ys = get_endpoints(y1, y2)
    segment_bbox = BoundingBox(
        F.least(*xs), F.least(*ys), F.greatest(*xs), F.greatest(*ys)
    ).widened(_EDGE_MARGIN)
    segments = edges.withColumn("step", F.explode(F.sequence(F.lit(1), steps))).select(
        *segment_bbox.columns()
    )
    return explode_to_cells(segments, BoundingBox.named(), size).select(*CELL_KEY)


def _banded_outlines(boundaries: DataFrame) -> DataFrame:
    """Return each outline's edges, bounds, band height and cell size, deduplicated to the lowest ``county_id``."""
    outlines = boundaries.groupBy("rings").agg(F.min("county_id").alias("county_id"))
    geometries = outlines.select(
        "county_id",
        polygon_edges(F.col("rings")).alias("edges"),
        *BoundingBox.enclosing(F.flatten("rings")).columns(),
    )
    total_edge_height = F.aggregate(
        "edges", F.lit(0.0), lambda acc, edge: acc + (edge["y2"] - edge["y1"])
    )
    return geometries.select(
        "county_id",
        "edges",
        *BOUNDS,
        F.try_divide(total_edge_height, F.size("edges")).alias("band_height"),
        select_cell_size(BoundingBox.named()).alias("cell_size"),
    )


def _band_index(lat: Column) -> Column:
    return F.floor(F.try_divide(lat - F.col("ymin"), "band_height"))


def outline_edges(boundaries: DataFrame) -> DataFrame:
    """Add each county's sorted ``edges``, and their 128-bit digest as ``outline``.

    Counties with identical outlines border each other and have the same neighbours. Grouping by outline
    avoids joining these duplicates edge by edge.
    """

    def has_length(edge: Column) -> Column:
        return (edge["x1"] != edge["x2"]) | (edge["y1"] != edge["y2"])

    edges = F.sort_array(F.filter(polygon_edges(F.col("rings")), has_length))
    digest = F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(seed), "edges")) for seed in (1, 2))
    )
    return (
        boundaries.withColumn("edges", edges)
        .withColumn("outline", digest)
        .drop("rings")
    )


def shared_borders(counties: DataFrame) -> DataFrame:
    """Compute ``shared_edges`` and ``border_length`` per ``outline``, ``other`` pair from :func:`outline_edges`.

    The result is symmetric and includes a self-pair for every outline with an edge. Pairs are aggregated
    in one direction and then mirrored. Edges shared by many outlines are salted to avoid join skew.
    """
    edge_key = ["x1", "y1", "x2", "y2"]
    outlines = counties.select("outline", "edges").dropDuplicates(["outline"])
    edges = materialize(outlines.select("outline", F.inline("edges")).distinct())
    length = distance(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
    unique_pairs = (
        lookup_join(
            edges,
            edges.withColumnRenamed("outline", "other"),
            edge_key,
            profile_keys(edges, edge_key),
        )
        .where("outline <= other")
        .groupBy("outline", "other")
        .agg(F.count("*").alias("shared_edges"), F.sum(length).alias("border_length"))
    )
    reversed_pair = F.struct(
        F.col("other").alias("outline"), F.col("outline").alias("other")
    )
    symmetric_pairs = F.inline(
        F.array_distinct(F.array(F.struct("outline", "other"), reversed_pair))
    )
    return unique_pairs.select(symmetric_pairs, "shared_edges", "border_length")
