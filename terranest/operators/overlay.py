"""Exact intersection areas, computed without constructing the intersection geometry.

The area of a region is a sum over its boundary (Green's theorem), and the boundary of an intersection
consists of the parts of each shape's boundary that lie inside the other. Boundaries are therefore
clipped segment by segment and the contributions summed, so no task ever holds two whole shapes.

Shapes are rows with ``id``, ``geom`` and the join keys ``on``. Only shapes with equal keys are compared.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terranest.functions.geometry import orient_rings, segments
from terranest.operators.clipping import clip_segments, estimate_min_cell_size
from terranest.operators.joins import skew_safe_join
from terranest.operators.tiles import tile_areas
from terranest.runtime.parallel import repartition_if_few_files
from terranest.runtime.scratch import materialise

_SEGMENT_COLUMNS = ["ax", "ay", "bx", "by"]
# A shared boundary is counted once per shape, so weight it by half to avoid double counting.
_INSIDE_FRACTION = "(t1 - t0) * IF(on_right, 1, 0.5d)"


def compute_overlaps(shapes: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the ``shared_area`` of each pair of overlapping shapes, with ``id_a`` < ``id_b``."""
    shapes = _with_side_and_origin(shapes, 0)
    clipped = _clip_borders(
        repartition_if_few_files(shapes), shapes, "array(0)", on
    ).filter("on_left")
    return clipped.groupBy(
        *on,
        F.expr("least(id, other_id) AS id_a"),
        F.expr("greatest(id, other_id) AS id_b"),
    ).agg(
        F.expr(
            f"sum({_signed_area_term('IF(id < other_id, origin, other_origin)')} * {_INSIDE_FRACTION}) AS shared_area"
        )
    )


def compute_intersections(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the ``shared_area`` of each overlapping (``left_id``, ``right_id``) pair."""
    shapes = materialise(
        _with_side_and_origin(left, 0).unionByName(_with_side_and_origin(right, 1))
    )
    clipped = _clip_borders(
        repartition_if_few_files(shapes), shapes, "array(1 - side)", on
    ).filter("on_left")
    pair_ids = [
        F.expr("IF(side = 0, id, other_id) AS left_id"),
        F.expr("IF(side = 0, other_id, id) AS right_id"),
    ]
    return clipped.groupBy(*on, *pair_ids).agg(
        F.expr(
            f"sum({_signed_area_term('IF(side = 0, origin, other_origin)')} * {_INSIDE_FRACTION}) AS shared_area"
        )
    )


def compute_covered_areas(
    shapes: DataFrame, covers: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the ``covered_area`` of each shape that intersects a cover, counting overlapping covers once.

    The covered region is bounded by the shape's border where a cover lies on its inner side, and by
    each cover's border inside the shape where no other cover lies on its outer side. In map data most
    segments are shared exactly and can be resolved with an equi-join; only the rest are clipped.
    """
    shapes = _with_side_and_origin(shapes, 0)
    covers = _with_side_and_origin(covers, 1)
    segment_key = [*_SEGMENT_COLUMNS, *on]
    both_directions = """inline(array(struct(ax, ay, bx, by, false AS is_beyond),
                                struct(bx AS ax, by AS ay, ax AS bx, ay AS by, true AS is_beyond)))"""
    cover_borders = materialise(
        _extract_border_segments(covers)
        .selectExpr(*on, "side", "id", both_directions)
        .groupBy(*segment_key, "side")
        .agg(
            F.expr("min(IF(is_beyond, NULL, id)) AS id"),
            F.expr("bool_or(is_beyond) AS is_between_covers"),
        )
        .filter("id IS NOT NULL")
    )
    shared_lookup = cover_borders.selectExpr(*segment_key, "true AS is_shared")
    shape_borders = materialise(
        skew_safe_join(
            _extract_border_segments(shapes), shared_lookup, segment_key, "left"
        )
    )
    segments_to_clip = shape_borders.filter("is_shared IS NULL").unionByName(
        cover_borders.filter("NOT is_between_covers"), True
    )

    clipped = _clip_borders(
        repartition_if_few_files(segments_to_clip),
        shapes.unionByName(covers),
        "IF(side = 0, array(1), array(0, 1))",
        on,
    )
    area_terms = _compute_covered_area_terms(clipped, on).union(
        shape_borders.filter("is_shared").selectExpr(
            *on, "id", _signed_area_term("origin")
        )
    )
    return area_terms.groupBy(*on, "id").agg(F.sum("term").alias("covered_area"))


def _compute_covered_area_terms(clipped: DataFrame, on: Sequence[str]) -> DataFrame:
    """Compute each shape's area terms by sweeping along each segment and counting covers on the relevant side."""
    is_relevant = """CASE WHEN side = 0 THEN on_left
                      WHEN other_side = 0 THEN on_left AND on_right
                      ELSE on_right OR other_id < id END"""
    segment_window = Window.partitionBy(*on, "side", "id", *_SEGMENT_COLUMNS).orderBy(
        "t"
    )
    cumulative_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sweep_events = (
        clipped.filter(is_relevant)
        .selectExpr(
            "*",
            "inline(array(struct(t0 AS t, 1 AS opens), struct(t1 AS t, -1 AS opens)))",
        )
        .withColumn(
            "n_covers", F.sum(F.expr("opens * other_side")).over(cumulative_window)
        )
        .withColumn(
            "ahead",
            F.coalesce(F.lead("t").over(segment_window) - F.col("t"), F.lit(0.0)),
        )
        .withColumn("bare_ahead", F.expr("IF(n_covers = 0, ahead, 0d)"))
        .withColumn(
            "bare_behind",
            F.sum("bare_ahead").over(cumulative_window) - F.col("bare_ahead"),
        )
    )
    weight = "IF(side = 0, ahead - bare_ahead, -opens * bare_behind)"
    return sweep_events.filter("side != other_side").selectExpr(
        *on,
        "IF(side = 0, id, other_id) AS id",
        f"{_signed_area_term('IF(side = 0, origin, other_origin)')} * {weight} AS term",
    )


def _with_side_and_origin(shapes: DataFrame, side: int) -> DataFrame:
    return shapes.selectExpr(
        "*", f"{side} AS side", "struct(geom.xmin AS x, geom.ymin AS y) AS origin"
    )


def _extract_border_segments(shapes: DataFrame) -> DataFrame:
    """Explode each shape into border segments, oriented with the interior on their left."""
    return (
        shapes.withColumn("rings", orient_rings())
        .select("*", F.inline(segments("rings")))
        .drop("geom", "rings")
    )


def _clip_borders(
    borders: DataFrame, shapes: DataFrame, other_sides: str, on: Sequence[str]
) -> DataFrame:
    """Clip borders, given as segments or whole shapes, against the other shapes on ``other_sides``.

    A segment is shuffled once per zoom level that it probes, so borders first look up the zoom levels
    of their candidate shapes. A whole shape needs only one lookup for all its segments.
    """
    other_shapes = shapes.selectExpr(
        *on, "side AS other_side", "id AS other_id", "origin AS other_origin", "geom"
    )
    tiled = tile_areas(other_shapes, estimate_min_cell_size(shapes))
    join_keys = [*on, "other_side"]
    borders = tiled.with_zooms(
        borders.selectExpr("*", f"explode({other_sides}) AS other_side"), join_keys
    )
    if "geom" in borders.columns:
        borders = _extract_border_segments(borders)
    probes = borders.select(
        *join_keys, "side", "id", "origin", *_SEGMENT_COLUMNS, "_zooms"
    )
    return clip_segments(
        probes, tiled, on=join_keys, where="side != other_side OR id != other_id"
    )


def _signed_area_term(origin: str) -> str:
    """Return SQL for the signed area between a segment and ``origin``. A nearby origin keeps the terms small."""
    return f"((ax - {origin}.x) * (by - ay) - (ay - {origin}.y) * (bx - ax)) / 2"
