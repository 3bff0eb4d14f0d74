"""Anchors: the representative point of a geometry, used to assign it to an area."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from terranest.functions.fragments import let, map_segments, total, remove_nulls
from terranest.functions.geometry import LINE

_FIRST_VERTEX = f"{LINE}[0]"


def area_anchor() -> Column:
    """Generate the ``x`` and ``y`` columns of a point strictly inside the area ``geom``.

    A centroid is unsuitable because it can fall in a concavity or a hole. Each part is intersected with
    a horizontal scanline near its middle that avoids all vertices, and the midpoint of the widest
    interior interval is used. Ties go to the earlier part, then to the westernmost interval.
    """
    return _vertex_to_columns(_interior_point_sql())


def line_anchor(fraction: float = 0.5) -> Column:
    """Generate the ``x`` and ``y`` columns of the point at ``fraction`` of the planar length of the line ``geom``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return _vertex_to_columns(_interpolate_line_sql(fraction))


def anchor() -> Column:
    """Generate the anchor's ``x`` and ``y`` columns for a ``geom`` of any kind; a point is its own anchor."""
    return _vertex_to_columns(
        f"""CASE geom.kind WHEN 'area' THEN {_interior_point_sql()}
                           WHEN 'line' THEN {_interpolate_line_sql(0.5)}
                           ELSE {_FIRST_VERTEX} END"""
    )


def _vertex_to_columns(vertex: str) -> Column:
    # A generator is evaluated once per row, whereas a projection is inlined into every downstream filter.
    return F.expr(f"inline(array({vertex}))")


def _interior_point_sql() -> str:
    scanline_y = let(
        "heights",
        "flatten(part).y",
        let(
            "middle",
            "(array_min(heights) + array_max(heights)) / 2",
            """(array_max(filter(heights, h -> h <= middle))
                + array_min(filter(heights, h -> h > middle))) / 2""",
        ),
    )
    # Interpolate from the lower endpoint so that rounding does not depend on the ring's orientation.
    crossing_x = """CASE WHEN (a.y > scan) = (b.y > scan) THEN NULL
                       WHEN a.y < b.y THEN a.x + (scan - a.y) * (b.x - a.x) / (b.y - a.y)
                       WHEN b.y < a.y THEN b.x + (scan - b.y) * (a.x - b.x) / (a.y - b.y) END"""
    crossings = remove_nulls(
        f"flatten(transform(part, ring -> {map_segments('ring', crossing_x)}))"
    )
    widest_in_part = let(
        "cuts",
        f"sort_array({crossings})",
        """array_min(transform(cuts, (cut, i) -> IF(i % 2 = 0, NULL, struct(
               cuts[i - 1] - cut AS narrowness, k AS part_no,
               struct((cuts[i - 1] + cut) / 2 AS x, scan AS y) AS middle))))""",
    )
    widest_interval = f"array_min(transform(geom.parts, (part, k) -> {let('scan', scanline_y, widest_in_part)}))"
    # A degenerate area with zero height has no interior, so fall back to its first vertex.
    return f"coalesce({widest_interval}.middle, {_FIRST_VERTEX})"


def _interpolate_line_sql(fraction: float) -> str:
    def interpolate_axis(axis: str) -> str:
        start = f"{LINE}[walk.passed].{axis}"
        end = f"{LINE}[walk.passed + 1].{axis}"
        return f"{start} + ({end} - {start}) * ((goal - walk.walked) / lengths[walk.passed]) AS {axis}"

    interpolated_point = f"""aggregate(
        lengths,
        struct(0 AS passed, 0d AS walked, false AS arrived),
        (walk, step) -> IF(walk.arrived OR walk.walked + step > goal,
            struct(walk.passed AS passed, walk.walked AS walked, true AS arrived),
            struct(walk.passed + 1 AS passed, walk.walked + step AS walked, false AS arrived)),
        walk -> IF(walk.arrived, struct({interpolate_axis("x")}, {interpolate_axis("y")}), {LINE}[walk.passed]))"""
    segment_lengths = map_segments(LINE, "hypot(b.x - a.x, b.y - a.y)")
    return let(
        "lengths",
        segment_lengths,
        let("goal", f"{total('lengths')} * {fraction}d", interpolated_point),
    )
