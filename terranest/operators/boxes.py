"""Subdivide dense boxes and clip their polygon rings to the resulting sub-boxes.

Each row is a box (``col``, ``row``, ``west``, ``south``, ``width``, ``height``) with the ``rings`` of one
area. Clipped rings stay closed along the clip line, so they enclose exactly the area's intersection with the box.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.functions.fragments import clamp, evaluate_once, let, map_segments


def split_boxes(boxes: DataFrame, parts: int, margin: float = 0.0) -> DataFrame:
    """Split each box into a ``parts`` by ``parts`` grid, keeping the sub-boxes that its rings overlap.

    Rings are clipped to each sub-box, padded on every side by ``margin`` times its size.
    """
    strips = _split_along_axis(
        boxes, parts, margin, axis="x", index="col", start="west", extent="width"
    )
    return _split_along_axis(
        strips, parts, margin, axis="y", index="row", start="south", extent="height"
    )


def clip_ring_to_half_plane(ring: str, signed_distance: Callable[[str], str]) -> str:
    """Return SQL that clips a closed ring to the half-plane where the SQL ``signed_distance(vertex)`` is <= 0."""

    def interpolate_crossing(inside: str, outside: str) -> str:
        # Interpolate from the inside vertex so that a border shared by two areas is cut at exactly the same point.
        fraction = f"({signed_distance(inside)}) / (({signed_distance(inside)}) - ({signed_distance(outside)}))"
        x, y = (
            f"{inside}.{axis} + ({outside}.{axis} - {inside}.{axis}) * t AS {axis}"
            for axis in "xy"
        )
        return let("t", fraction, f"struct({x}, {y})")

    clipped_edge = f"""CASE WHEN {signed_distance("a")} <= 0 THEN array(IF({signed_distance("b")} <= 0, b, {interpolate_crossing("a", "b")}))
                    WHEN {signed_distance("b")} <= 0 THEN array({interpolate_crossing("b", "a")}, b)
                    ELSE array() END"""
    clipped_ring = let(
        "kept",
        f"flatten({map_segments(ring, clipped_edge)})",
        "concat(kept, slice(kept, 1, 1))",
    )
    return (
        f"IF(exists({ring}, v -> {signed_distance('v')} > 0), {clipped_ring}, {ring})"
    )


def _split_along_axis(
    boxes: DataFrame,
    parts: int,
    margin: float,
    *,
    axis: str,
    index: str,
    start: str,
    extent: str,
) -> DataFrame:
    def part_index(bound_func: str, offset: float) -> str:
        position = (
            f"({bound_func}(flatten(rings).{axis}) - {start}) / {extent} * {parts}"
        )
        return clamp(f"floor({position} + {offset}d)", "0", f"{parts - 1}")

    sub_box_cols = {
        index: F.expr(f"{index} * {parts} + part"),
        start: F.expr(f"{start} + part * {extent} / {parts}"),
        extent: F.expr(f"{extent} / {parts}"),
    }
    lower_clip = clip_ring_to_half_plane(
        "ring", lambda vertex: f"({start} - {extent} * {margin}d) - {vertex}.{axis}"
    )
    upper_clip = clip_ring_to_half_plane(
        "rest", lambda vertex: f"{vertex}.{axis} - ({start} + {extent} * {1 + margin}d)"
    )
    rings = f"filter(transform(rings, ring -> {let('rest', lower_clip, upper_clip)}), ring -> size(ring) > 3)"
    part_range = f"sequence({part_index('array_min', -margin)}, {part_index('array_max', margin)})"
    return (
        boxes.withColumn("part", F.expr(f"explode({part_range})"))
        .withColumns(sub_box_cols)
        .withColumn("rings", F.expr(evaluate_once(rings)))
        .filter("size(rings) > 0")
        .drop("part")
    )
