"""Bounding boxes, grid cells and polygon edges, in planar degrees with no antimeridian wrapping."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from acrewatch.functions.numbers import is_finite

# Coordinates beyond this many degrees are clamped to the outermost cells, so every grid is finite.
MAX_GRID_COORDINATE = 1024.0

BOUNDS = ("xmin", "ymin", "xmax", "ymax")


class BoundingBox(NamedTuple):
    """An axis-aligned rectangle defined by four columns of inclusive bounds."""

    xmin: Column
    ymin: Column
    xmax: Column
    ymax: Column

    @classmethod
    def around(cls, lon: Column, lat: Column, half_width: float) -> BoundingBox:
        return cls(lon, lat, lon, lat).widened(half_width)

    @classmethod
    def named(cls, prefix: str = "") -> BoundingBox:
        """Build a box from the columns ``<prefix>xmin``, ``<prefix>ymin`` and so on."""
        return cls(*(F.col(prefix + bound) for bound in BOUNDS))

    @classmethod
    def enclosing(cls, vertices: Column) -> BoundingBox:
        """Return the bounding box of an array of ``(lon, lat)`` structs."""
        lons, lats = vertices["lon"], vertices["lat"]
        return cls(
            F.array_min(lons), F.array_min(lats), F.array_max(lons), F.array_max(lats)
        )

    def columns(self, prefix: str = "") -> list[Column]:
        """Return the bounds aliased to the column names that :meth:`named` expects."""
        return [column.alias(prefix + bound) for bound, column in zip(BOUNDS, self)]

    def widened(self, margin: float) -> BoundingBox:
        return BoundingBox(
            self.xmin - margin,
            self.ymin - margin,
            self.xmax + margin,
            self.ymax + margin,
        )

    def within_reach(self) -> BoundingBox:
        """Clamp the box to the supported grid extent."""
        return BoundingBox(*map(_clamp_coordinate, self))

    def union(self) -> BoundingBox:
        """Return aggregate expressions for the envelope of all boxes in a group."""
        return BoundingBox(
            F.min(self.xmin), F.min(self.ymin), F.max(self.xmax), F.max(self.ymax)
        )

    def holds(self, lon: Column, lat: Column) -> Column:
        return lon.between(self.xmin, self.xmax) & lat.between(self.ymin, self.ymax)

    def meets(self, other: BoundingBox) -> Column:
        """Check whether the boxes intersect, including at their boundaries."""
        overlaps_x = (self.xmin <= other.xmax) & (other.xmin <= self.xmax)
        return overlaps_x & (self.ymin <= other.ymax) & (other.ymin <= self.ymax)

    def covers(self, other: BoundingBox) -> Column:
        return self.holds(other.xmin, other.ymin) & self.holds(other.xmax, other.ymax)

    def on_map(self) -> Column:
        """Check whether the box lies within longitude -180..180 and latitude -90..90."""
        return (
            (self.xmin >= -180)
            & (self.xmax <= 180)
            & (self.ymin >= -90)
            & (self.ymax <= 90)
        )


def has_position(lon: Column, lat: Column) -> Column:
    return is_finite(lon) & is_finite(lat)


def _clamp_coordinate(coordinate: Column) -> Column:
    return F.least(
        F.greatest(coordinate, F.lit(-MAX_GRID_COORDINATE)), F.lit(MAX_GRID_COORDINATE)
    )


def grid_index(coordinate: Column, cell_size: Column | float) -> Column:
    """Map a coordinate to its grid row or column. The mapping is monotonically non-decreasing."""
    return F.floor(_clamp_coordinate(coordinate) / cell_size)


def distance(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def is_closed(ring: Column) -> Column:
    """Check whether a ring's first and last vertices are equal."""
    return F.get(ring, 0).eqNullSafe(F.get(ring, F.size(ring) - 1))


def has_three_distinct_vertices(ring: Column) -> Column:
    """Check for at least three distinct vertices. Avoids ``array_distinct``, which is quadratic on structs."""
    without_extremes = F.array_remove(
        F.array_remove(ring, F.array_min(ring)), F.array_max(ring)
    )
    return F.coalesce(F.array_size(without_extremes), F.lit(0)) > 0


def close_ring(ring: Column) -> Column:
    return F.when(is_closed(ring), ring).otherwise(F.concat(ring, F.slice(ring, 1, 1)))


def polygon_edges(rings: Column) -> Column:
    """Return the edges of all rings, including closing edges, as ``(y1, x1, y2, x2)`` structs.

    Each edge is normalised to start at its southern endpoint, or its western one if horizontal. Its
    representation and floating-point results are therefore the same for any winding order or polygon.
    """

    def build_canonical_edge(a: Column, b: Column) -> Column:
        def build_directed_edge(start: Column, end: Column) -> Column:
            fields = {
                "y1": start["lat"],
                "x1": start["lon"],
                "y2": end["lat"],
                "x2": end["lon"],
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        return F.least(build_directed_edge(a, b), build_directed_edge(b, a))

    def build_ring_edges(ring: Column) -> Column:
        next_vertices = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
        return F.zip_with(ring, next_vertices, build_canonical_edge)

    return F.flatten(F.transform(rings, build_ring_edges))
