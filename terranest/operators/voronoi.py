"""Voronoi partitioning of areas among the sites they contain.

A site's cell is its area clipped by the perpendicular bisector with every other site. An area with
many sites is first split recursively into boxes, and each box keeps only the candidate sites whose
cells could intersect it. This limits a row to a few dozen candidates, except around a point that is
equidistant from more sites than that. Candidate lists are never truncated, so the result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.functions.fragments import let, total
from terranest.functions.geometry import orient_rings, signed_ring_area
from terranest.operators.boxes import clip_ring_to_half_plane, split_boxes
from terranest.operators.joins import skew_safe_join, union_by_name
from terranest.runtime.parallel import repartition_if_few_files
from terranest.runtime.scratch import materialise, materialise_with_count

SITES_PER_BOX = 64

_BOX_KEY = ["area_id", "col", "row"]
_SPLIT_FACTOR = 4
_CENTRE = (0.5, 0.5)
_CORNERS = [(0, 0), (0, 1), (1, 0), (1, 1)]
# Maximum split depth. Cocircular sites all remain candidates for the box around their centre, however small it gets.
_DEEPEST = 12


def compute_voronoi_areas(
    areas: DataFrame, sites: DataFrame, sites_per_box: int = SITES_PER_BOX
) -> DataFrame:
    """Return the planar ``size`` of each site's Voronoi cell, clipped to its area.

    ``areas`` has ``area_id`` and ``geom``. ``sites`` has ``area_id``, ``site_id``, ``x`` and ``y``, and
    site coordinates must be unique within an area.
    """
    root_box_key = ["area_id", "0L AS col", "0L AS row"]
    boxes = areas.withColumn("rings", orient_rings()).selectExpr(
        *root_box_key,
        "geom.xmin AS west",
        "geom.ymin AS south",
        "geom.xmax - geom.xmin AS width",
        "geom.ymax - geom.ymin AS height",
        "rings",
    )
    candidates = sites.selectExpr(*root_box_key, "struct(x, y, site_id) AS site")
    partial_areas = []
    for _ in range(_DEEPEST):
        oversized, n_oversized = materialise_with_count(
            candidates.groupBy(*_BOX_KEY).count().filter(F.col("count") > sites_per_box)
        )
        partial_areas.append(
            _compute_voronoi_cells(boxes, candidates.join(oversized, _BOX_KEY, "anti"))
        )
        if not n_oversized:
            break
        boxes = materialise(
            split_boxes(boxes.join(oversized, _BOX_KEY, "semi"), _SPLIT_FACTOR)
        )
        candidates = materialise(_prune_candidate_sites(candidates, boxes))
    else:
        partial_areas.append(_compute_voronoi_cells(boxes, candidates))
    return (
        union_by_name(partial_areas)
        .groupBy("area_id", "site_id")
        .agg(F.sum("size").alias("size"))
    )


def _compute_voronoi_cells(boxes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute each site's cell area in each box, clipping by the nearest sites first to shrink the rings early."""

    def bisector_side(vertex: str) -> str:
        return " + ".join(
            f"(rival.{axis} - site.{axis}) * ({vertex}.{axis} - (rival.{axis} + site.{axis}) / 2)"
            for axis in "xy"
        )

    sites_by_distance = "sort_array(transform(sites, s -> struct(hypot(s.x - site.x, s.y - site.y), s.x AS x, s.y AS y)))"
    clipped_ring = f"aggregate(rivals, whole, (ring, rival) -> {clip_ring_to_half_plane('ring', bisector_side)})"
    cell_area = total(
        f"transform(rings, whole -> {let('own', clipped_ring, signed_ring_area('own'))})"
    )
    return (
        repartition_if_few_files(
            boxes.join(
                candidates.groupBy(*_BOX_KEY).agg(
                    F.collect_list("site").alias("sites")
                ),
                _BOX_KEY,
            )
        )
        .selectExpr("*", "explode(sites) AS site")
        .selectExpr(
            "area_id",
            "site.site_id",
            f"{let('rivals', sites_by_distance, cell_area)} AS size",
        )
    )


def _prune_candidate_sites(candidates: DataFrame, boxes: DataFrame) -> DataFrame:
    """Propagate each split box's candidates to its child boxes and drop the dominated ones.

    A box's pivots are the sites nearest to its centre and corners. A site is dominated if a single
    pivot is closer to all four corners, and therefore to every point in the box.
    """

    def squared_distance(site: str, point: tuple[float, float]) -> str:
        return f"pow({site}.x - west - {point[0]}d * width, 2) + pow({site}.y - south - {point[1]}d * height, 2)"

    def dominates_site(pivot: str) -> str:
        return " AND ".join(
            f"{squared_distance(pivot, corner)} < {squared_distance('site', corner)}"
            for corner in _CORNERS
        )

    parent_key = ["area_id", "parent_col", "parent_row"]
    children = boxes.drop("rings").selectExpr(
        "*",
        f"col div {_SPLIT_FACTOR} AS parent_col",
        f"row div {_SPLIT_FACTOR} AS parent_row",
    )
    child_candidates = skew_safe_join(
        repartition_if_few_files(candidates)
        .select(*_BOX_KEY, "site")
        .toDF(*parent_key, "site"),
        children,
        parent_key,
    )

    sample_points = {
        f"leader{i}": point for i, point in enumerate([_CENTRE, *_CORNERS])
    }
    pivot_aggs = (
        F.expr(f"min(struct({squared_distance('site', point)}, site)).site AS {name}")
        for name, point in sample_points.items()
    )
    pivots = materialise(child_candidates.groupBy(*_BOX_KEY).agg(*pivot_aggs))
    is_dominated = " OR ".join(map(dominates_site, sample_points))
    return (
        skew_safe_join(child_candidates, pivots, _BOX_KEY)
        .filter(f"NOT ({is_dominated})")
        .select(*_BOX_KEY, "site")
    )
