"""Spherical measurements and projections for longitude and latitude coordinates in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from terranest.functions.geometry import total_length, planar_area

EARTH_RADIUS_M = 6371008.8
MERCATOR_RADIUS_M = 6378137.0


def haversine(x1: str, y1: str, x2: str, y2: str) -> str:
    """Return SQL for the great-circle distance between two positions in metres."""
    lon_term = f"cos(radians({y1})) * cos(radians({y2})) * pow(sin(radians({x2} - {x1}) / 2), 2)"
    lat_term = f"pow(sin(radians({y2} - {y1}) / 2), 2)"
    return (
        f"{2 * EARTH_RADIUS_M}d * nanvl(asin(sqrt({lat_term} + {lon_term})), pi() / 2)"
    )


def distance_m(x1: str, y1: str, x2: str, y2: str) -> Column:
    """Return the great-circle distance between two positions in metres."""
    return F.expr(haversine(x1, y1, x2, y2))


def length_m(parts: str = "geom.parts") -> Column:
    """Return the great-circle length of a line, or of all rings of an area, in metres."""
    return total_length(haversine("a.x", "a.y", "b.x", "b.y"), parts)


def area_km2(parts: str = "geom.parts") -> Column:
    """Return the area in square kilometres, using the cylindrical equal-area projection."""
    return planar_area(parts, "sin(radians({}.y))") * math.radians(
        (EARTH_RADIUS_M / 1000) ** 2
    )


def cartesian(x: str, y: str) -> tuple[str, str, str]:
    """Return SQL for a position's three Earth-centred Cartesian coordinates in metres.

    Euclidean distances between these sort in the same order as great-circle distances, and need no
    special handling at the poles or the antimeridian.
    """
    parallel_radius = f"{EARTH_RADIUS_M}d * cos(radians({y}))"
    return (
        f"{parallel_radius} * cos(radians({x}))",
        f"{parallel_radius} * sin(radians({x}))",
        f"{EARTH_RADIUS_M}d * sin(radians({y}))",
    )


def chord_length_m(arc_m: float) -> float:
    """Return the straight-line distance between two positions that are ``arc_m`` apart on the surface."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def mercator_x(lon: str) -> Column:
    """Return the Web Mercator easting in metres."""
    return F.expr(f"{MERCATOR_RADIUS_M}d * radians({lon})")


def mercator_y(lat: str) -> Column:
    """Return the Web Mercator northing in metres: exactly 0 on the equator and null at the poles."""
    northing = f"{MERCATOR_RADIUS_M}d * ln(tan(pi() / 4 + radians({lat}) / 2))"
    return F.expr(
        f"CASE WHEN {lat} = 0 THEN 0d WHEN abs({lat}) < 90 THEN {northing} END"
    )


def is_valid_position(lon: str = "lon", lat: str = "lat") -> Column:
    """Check that both coordinates are non-null and in range. The result is never null."""
    return F.expr(f"coalesce(abs({lon}) <= 180 AND abs({lat}) <= 90, false)")
