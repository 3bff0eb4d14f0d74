"""Planar geometry constructors and measurements.

A geometry is a plain nested struct (``schemas.GEOM_TYPE``), so it stays in the JVM and its bounding
box can be read from Parquet without its vertices. Arguments are column names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from terranest.functions.fragments import map_segments, total

BBOX_COLUMNS = ["geom.xmin", "geom.ymin", "geom.xmax", "geom.ymax"]
LINE = "geom.parts[0][0]"


def geometry(kind: str, parts: str) -> Column:
    """Build a geometry of the given ``kind`` (point, line or area) from its parts, including its bounding box."""
    vertices = f"flatten(flatten({parts}))"
    return F.expr(f"""struct('{kind}' AS kind, {parts} AS parts,
                   array_min({vertices}.x) AS xmin, array_min({vertices}.y) AS ymin,
                   array_max({vertices}.x) AS xmax, array_max({vertices}.y) AS ymax)""")


def point(x: str, y: str) -> Column:
    """Build a point geometry."""
    return geometry("point", f"array(array(array(struct({x} AS x, {y} AS y))))")


def line(vertices: str) -> Column:
    """Build a line geometry from an array of vertices."""
    return geometry("line", f"array(array({vertices}))")


def ring_count(parts: str = "geom.parts") -> Column:
    """Count the rings in all parts; a point or a line counts as one."""
    return F.expr(f"size(flatten({parts}))")


def vertex_count(parts: str = "geom.parts") -> Column:
    """Count the vertices in all rings, including closing vertices."""
    return F.expr(f"size(flatten(flatten({parts})))")


def total_length(distance_sql: str, parts: str) -> Column:
    """Sum the lengths of all rings, using ``distance_sql`` for the distance between vertices ``a`` and ``b``."""
    return F.expr(
        total(
            f"transform(flatten({parts}), ring -> {total(map_segments('ring', distance_sql))})"
        )
    )


def planar_length(parts: str = "geom.parts") -> Column:
    """Return the length of a line, or the perimeter of an area, in coordinate units."""
    return total_length("hypot(b.x - a.x, b.y - a.y)", parts)


def signed_ring_area(ring: str, y_template: str = "{}.y") -> str:
    """Return SQL for the signed area of a closed ring, positive if it is anticlockwise.

    The y values are taken relative to the first vertex to preserve precision for small rings far from the origin.
    """
    first_y, a_y, b_y = (
        y_template.format(vertex) for vertex in (f"{ring}[0]", "a", "b")
    )
    return total(
        map_segments(
            ring, f"(a.x - b.x) * (({a_y} - {first_y}) + ({b_y} - {first_y})) / 2"
        )
    )


def planar_area(parts: str = "geom.parts", y_template: str = "{}.y") -> Column:
    """Return the area of shells minus holes in square coordinate units. ``y_template`` can project each y first."""
    ring_area = f"IF(k = 0, 1, -1) * abs({signed_ring_area('ring', y_template)})"
    return F.expr(
        total(
            f"flatten(transform({parts}, part -> transform(part, (ring, k) -> {ring_area})))"
        )
    )


def orient_rings(parts: str = "geom.parts") -> Column:
    """Return all rings of an area, oriented so that the interior is on their left."""
    oriented_ring = (
        f"IF(({signed_ring_area('ring')} > 0) = (k = 0), ring, reverse(ring))"
    )
    return F.expr(
        f"flatten(transform({parts}, part -> transform(part, (ring, k) -> {oriented_ring})))"
    )


def segments(rings: str = "flatten(geom.parts)") -> Column:
    """Return the segments of all rings as an array of structs with ``ax``, ``ay``, ``bx`` and ``by``."""
    ring_segments = map_segments(
        "ring", "struct(a.x AS ax, a.y AS ay, b.x AS bx, b.y AS by)"
    )
    return F.expr(f"flatten(transform({rings}, ring -> {ring_segments}))")


def to_multipolygon_wkt(parts: str = "geom.parts") -> Column:
    """Serialise an area as WKT, with coordinates that round-trip to the same doubles."""

    def format_list(values: str, item_name: str, item_sql: str) -> str:
        return f"concat('(', array_join(transform({values}, {item_name} -> {item_sql}), ', '), ')')"

    ring_wkt = format_list(
        "ring", "vertex", "concat(string(vertex.x), ' ', string(vertex.y))"
    )
    return F.expr(
        f"concat('MULTIPOLYGON ', {format_list(parts, 'part', format_list('part', 'ring', ring_wkt))})"
    )
