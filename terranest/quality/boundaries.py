"""Quality reports on raw boundaries: adjacency, overlaps, coverage and exclusion from the hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.functions.anchors import area_anchor
from terranest.functions.fragments import clamp
from terranest.functions.geometry import planar_area, segments
from terranest.functions.sphere import distance_m
from terranest.functions.text import normalise_text
from terranest.hierarchy.build import with_geometry
from terranest.levels import (
    CHILD_LEVELS,
    LEVELS,
    PARENT_LEVELS,
    at_level,
    child_level,
    parent_level,
    recorded_parent_id,
)
from terranest.operators.containment import containment_join
from terranest.operators.joins import skew_safe_join
from terranest.operators.overlay import (
    compute_covered_areas,
    compute_intersections,
    compute_overlaps,
)
from terranest.runtime.scratch import materialise

MIN_OVERLAP_SHARE = 0.02


def compute_adjacency(boundaries: DataFrame) -> DataFrame:
    """Return pairs of same-level boundaries that share edges, with the count and total length of those edges.

    Edges are pre-aggregated by the set of boundaries that share them, so each pair is generated once
    per shared border rather than once per edge.
    """
    undirected_edge = (
        "IF((ax, ay) < (bx, by), array(ax, ay, bx, by), array(bx, by, ax, ay))"
    )
    endpoint_cols = ["x1", "y1", "x2", "y2"]
    shared_borders = (
        boundaries.select("hierarchy_level", "id", F.inline(segments()))
        .filter("ax != bx OR ay != by")
        .selectExpr(
            "hierarchy_level",
            "id",
            *(
                f"{undirected_edge}[{i}] AS {name}"
                for i, name in enumerate(endpoint_cols)
            ),
        )
        .groupBy(*endpoint_cols, "hierarchy_level")
        .agg(F.expr("sort_array(collect_set(id)) AS owners"))
        .filter("size(owners) > 1")
        .groupBy("hierarchy_level", "owners")
        .agg(
            F.count("*").alias("n_edges"),
            F.sum(distance_m(*endpoint_cols)).alias("border_m"),
        )
    )
    return (
        shared_borders.selectExpr("*", "posexplode(owners) AS (n, id_a)")
        .selectExpr("*", "explode(slice(owners, n + 2, size(owners))) AS id_b")
        .groupBy("id_a", "id_b", "hierarchy_level")
        .agg(F.sum("n_edges").alias("n_edges"), F.sum("border_m").alias("border_m"))
    )


def find_boundary_overlaps(
    boundaries: DataFrame, min_share: float = MIN_OVERLAP_SHARE
) -> DataFrame:
    """Return pairs of same-level boundaries that overlap by at least ``min_share`` of the smaller one's area."""
    pairs = compute_overlaps(
        boundaries.select("id", "hierarchy_level", "geom"), ["hierarchy_level"]
    )
    for side in "ab":
        pairs = skew_safe_join(
            pairs,
            _compute_areas(boundaries).toDF(f"id_{side}", f"area_{side}"),
            f"id_{side}",
        )
    overlap_share = (
        f"{_rounded_share('shared_area', 'least(area_a, area_b)')} AS overlap_share"
    )
    return pairs.selectExpr("id_a", "id_b", "hierarchy_level", overlap_share).filter(
        F.col("overlap_share") >= min_share
    )


def compute_child_overhang(boundaries: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Compute the fraction of each unit's area that lies outside each of its parents in ``hierarchy``."""
    join_keys = ["hierarchy_level", "parent_id"]
    parent_links = materialise(
        hierarchy.withColumn("parent_id", recorded_parent_id())
        .select(*join_keys, "id")
        .dropna()
        .distinct()
    )
    parents = parent_links.selectExpr(*join_keys, "parent_id AS id").distinct()
    intersections = compute_intersections(
        with_geometry(parent_links, boundaries),
        with_geometry(parents, boundaries),
        join_keys,
    )
    return (
        parent_links.join(_compute_areas(boundaries), "id")
        .join(
            intersections.withColumnRenamed("left_id", "id"), ["id", *join_keys], "left"
        )
        .selectExpr(
            "hierarchy_level",
            "id",
            "parent_id",
            f"1 - {_rounded_share('shared_area', 'area')} AS outside_share",
        )
    )


def compute_level_coverage(boundaries: DataFrame) -> DataFrame:
    """Compute the fraction of each raw boundary's area that is covered by raw boundaries of the next level."""
    parents = boundaries.filter(at_level(*PARENT_LEVELS))
    covered_areas = compute_covered_areas(
        parents.select("id", child_level().alias("cover_level"), "geom"),
        boundaries.filter(at_level(*CHILD_LEVELS)).selectExpr(
            "id", "hierarchy_level AS cover_level", "geom"
        ),
        ["cover_level"],
    )
    return (
        parents.select("id", "hierarchy_level", planar_area().alias("area"))
        .join(covered_areas, "id", "left")
        .selectExpr(
            "id",
            "hierarchy_level",
            f"{_rounded_share('covered_area', 'area')} AS covered_share",
        )
    )


def dropped_boundaries(boundaries: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return the boundaries missing from ``hierarchy``, each with a reason and a candidate parent.

    The ``reason`` is ``unused_level``, ``parent_dropped`` (a raw boundary one level up contains its
    anchor point) or ``no_parent``. ``holder_level`` and ``holder_id`` identify the candidate parent:
    the deepest retained unit at a higher level that contains the anchor point.
    """
    retained = materialise(
        hierarchy.selectExpr(
            "id AS holder_id", "hierarchy_level AS holder_level"
        ).distinct()
    )
    dropped = materialise(
        boundaries.join(retained.selectExpr("holder_id AS id"), "id", "anti").select(
            "id", "hierarchy_level", normalise_text("name").alias("name"), area_anchor()
        )
    )
    raw_boundaries = boundaries.filter(at_level(*LEVELS)).selectExpr(
        "id AS holder_id", "hierarchy_level AS raw_level", "geom"
    )
    holder_sort_key = "IF(holder_level < hierarchy_level, struct(-holder_level, holder_level, holder_id), NULL)"
    has_parent = F.bool_or(F.col("raw_level") == parent_level())
    candidate_parents = (
        skew_safe_join(
            containment_join(dropped.drop("name"), raw_boundaries),
            retained,
            "holder_id",
            "left",
        )
        .groupBy("id")
        .agg(
            has_parent.alias("has_parent"), F.expr(f"min({holder_sort_key}) AS holder")
        )
    )
    missing_parent_reason = F.expr("IF(has_parent, 'parent_dropped', 'no_parent')")
    reason = F.when(at_level(*LEVELS), missing_parent_reason).otherwise("unused_level")
    return dropped.join(candidate_parents, "id", "left").select(
        "id",
        "hierarchy_level",
        "name",
        reason.alias("reason"),
        "holder.holder_level",
        "holder.holder_id",
    )


def _compute_areas(boundaries: DataFrame) -> DataFrame:
    return boundaries.select("id", planar_area().alias("area"))


def _rounded_share(numerator: str, denominator: str) -> str:
    """SQL for a share between 0 and 1, without the last digits that long sums leave uncertain."""
    return clamp(f"round(coalesce(try_divide({numerator}, {denominator}), 0d), 9)")
