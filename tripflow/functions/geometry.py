"""Column expressions for zone geometries.

A parsed shape is an array of polygons. Each polygon is an array of rings (the exterior ring, then any holes),
and each ring is an array of ``(x, y)`` points.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.basics import ColumnOrName, as_column


class Viewport(NamedTuple):
    """A bounding box in longitude (x) and latitude (y)."""

    min_x: float
    max_x: float
    min_y: float
    max_y: float


def _list_pattern(item: str) -> str:
    # Possessive quantifiers stop the JVM regex engine from recursing once per point on large shapes.
    return rf"(?:EMPTY|\(\s*+{item}(?:\s*+,\s*+{item})*+\s*+\))"


_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_POLYGON_PATTERN = _list_pattern(
    _list_pattern(rf"{_NUMBER_PATTERN}\s++{_NUMBER_PATTERN}")
)
_SHAPE_PATTERN = rf"(?i)\A\s*+(?:POLYGON\b\s*+{_POLYGON_PATTERN}|MULTIPOLYGON\b\s*+{_list_pattern(_POLYGON_PATTERN)})\s*+\z"

# Ordered replacements that convert valid WKT to JSON. Numbers stay strings because ".5" and "+1" are invalid JSON.
_WKT_TO_JSON = (
    (r"(?is)\A\s*POLYGON(.*)", "($1)"),
    (rf"({_NUMBER_PATTERN})\s+({_NUMBER_PATTERN})", '{"x":"$1","y":"$2"}'),
    (r"(?i)MULTIPOLYGON|\s+", ""),
    (r"(?i)EMPTY", "()"),
)


def parse_wkt(wkt: ColumnOrName) -> Column:
    """Parse 2D POLYGON or MULTIPOLYGON WKT into a shape. Return null for unsupported or malformed input."""
    wkt = as_column(wkt)
    text = F.when(wkt.rlike(_SHAPE_PATTERN), wkt)
    for pattern, replacement in _WKT_TO_JSON:
        text = F.regexp_replace(text, pattern, replacement)
    shape = F.from_json(
        F.translate(text, "()", "[]"),
        "array<array<array<struct<x: string, y: string>>>>",
    )
    return shape.cast("array<array<array<struct<x: double, y: double>>>>")


def shape_points(shape: ColumnOrName) -> Column:
    """Flatten a shape into a single array of points."""
    return F.flatten(F.flatten(shape))


def shape_bounds(shape: ColumnOrName) -> dict[str, Column]:
    """Return the bounding box as ``min_x``, ``max_x``, ``min_y`` and ``max_y``, all null for an empty shape."""
    points = shape_points(shape)
    return {
        "min_x": F.array_min(points["x"]),
        "max_x": F.array_max(points["x"]),
        "min_y": F.array_min(points["y"]),
        "max_y": F.array_max(points["y"]),
    }


def in_viewport(shape: ColumnOrName, viewport: Viewport) -> Column:
    """Check whether the shape's bounding box overlaps or touches the viewport. Return false for an empty shape."""
    bounds = shape_bounds(shape)
    intersects_x = (bounds["min_x"] <= viewport.max_x) & (
        bounds["max_x"] >= viewport.min_x
    )
    intersects_y = (bounds["min_y"] <= viewport.max_y) & (
        bounds["max_y"] >= viewport.min_y
    )
    return F.coalesce(intersects_x & intersects_y, F.lit(False))


def shape_area(shape: ColumnOrName) -> Column:
    """Compute the planar area in square degrees, subtracting holes regardless of winding order."""

    def signed_area(ring: Column, index: Column) -> Column:
        return _ring_area(ring) * F.when(index == 0, 1).otherwise(-1)

    return _total(
        F.transform(shape, lambda polygon: _total(F.transform(polygon, signed_area)))
    )


def _ring_area(ring: Column) -> Column:
    # Fan triangulation from the first point closes open rings and keeps products small to preserve precision.
    origin = F.get(ring, 0)

    def cross_product(point: Column, index: Column) -> Column:
        next_point = F.coalesce(F.get(ring, index + 1), origin)
        return (point.x - origin.x) * (next_point.y - origin.y) - (
            next_point.x - origin.x
        ) * (point.y - origin.y)

    return F.abs(_total(F.transform(ring, cross_product))) / 2


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)
