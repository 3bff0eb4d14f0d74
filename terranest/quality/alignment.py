"""Align borders so that the units of each level tile their parents.

Levels are processed top-down. Each unit is clipped to its parent, and overlaps between siblings are
assigned to the smaller one. Any area that no sibling covers is a gap. A gap with a small mean width
is a sliver and is merged into an adjacent unit. Wider gaps are left unassigned and reported as an
explicit remainder of the parent, which shows mappers what is missing.

The map is partitioned into boxes of bounded size, all levels are overlaid per box, and each unit
then collects only the pieces of its own new border. Gaps are classified only after they have been
reassembled across boxes, so the result does not depend on the partitioning.
"""

import functools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.extract.rings import stitch_batches
from terranest.functions.fragments import evaluate_once, map_segments, total
from terranest.functions.geometry import (
    geometry,
    orient_rings,
    planar_area,
    planar_length,
    segments,
    signed_ring_area,
)
from terranest.hierarchy.build import with_geometry
from terranest.levels import CHILD_LEVELS, child_level, parent_level, recorded_parent_id
from terranest.operators.boxes import split_boxes
from terranest.operators.clipping import clip_segments, estimate_min_cell_size
from terranest.operators.joins import skew_safe_join, union_by_name
from terranest.operators.tiles import tile_areas
from terranest.quality.ownership import PIECE_SCHEMA, border_pieces, complete_outlines
from terranest.quality.simplify import simplify_areas
from terranest.runtime.arrays import chunk_batches
from terranest.runtime.parallel import repartition_if_few_files, repartition_by_key
from terranest.runtime.scratch import (
    IterationCheckpoint,
    materialise,
    materialise_with_count,
    materialise_with_cleanup,
    materialise_partitioned,
)
from terranest.schemas import PARTS_TYPE

SLIVER_SHARE = 0.02
VERTICES_PER_BOX = 4000
HAIRLINE_WIDTH = 1e-9

_UNIT_KEY = ["hierarchy_level", "id"]
_OWNER_KEY = [*_UNIT_KEY, "is_remainder"]
_LINK_TYPE = "struct<hierarchy_level: int, id: bigint, has_children: boolean>"
_BOX_KEY = ["col", "row"]
_SPLIT_FACTOR = 8
# Clip rings slightly outside each box so that no clipped edge coincides with a side of the box.
_MARGIN = 1 / 64
# Outward offset applied to a gap's border when searching for adjacent units.
_ADJACENCY_TOLERANCE = 10 * HAIRLINE_WIDTH


def align_borders(
    boundaries: DataFrame,
    hierarchy: DataFrame,
    sliver_share: float = SLIVER_SHARE,
    vertices_per_box: int = VERTICES_PER_BOX,
) -> DataFrame:
    """Return each unit in ``hierarchy`` with one parent, its aligned ``geom``, old and new area and a ``status``.

    A gap is a sliver if its mean width is at most ``sliver_share`` times the square root of the area
    of an adjacent unit, or of their parent if that is smaller. It is merged into the unit with the
    longest shared border, with near ties going to the smaller unit. The same rule is then applied
    recursively to that unit's children.

    The status is ``unchanged``, ``trimmed``, ``grown``, ``removed`` (no area is left, e.g. for a
    duplicate) or ``remainder`` (has a parent but no id). Raises ``ValueError`` if so many distinct
    borders meet at one point that no box around it can be reduced to ``vertices_per_box`` vertices.
    """
    units = materialise_with_cleanup(
        hierarchy.sparkSession, lambda: _select_smallest_parent(hierarchy, boundaries)
    )

    def build_aligned_areas() -> DataFrame:
        boxes = _partition_into_boxes(
            with_geometry(units, boundaries).drop("name"), vertices_per_box
        )
        pieces = (
            repartition_by_key(boxes, *_BOX_KEY)
            .groupBy(*_BOX_KEY)
            .applyInArrow(border_pieces, PIECE_SCHEMA)
        )
        areas = _reassign_slivers(
            _assemble_geometries(pieces),
            units.withColumn("reach", F.sqrt("area_before") * sliver_share),
        )
        return simplify_areas(areas, HAIRLINE_WIDTH).withColumn(
            "area_after", planar_area()
        )

    aligned_areas = materialise_with_cleanup(
        hierarchy.sparkSession, build_aligned_areas
    )
    status = f"""CASE WHEN geom IS NULL THEN 'removed'
                      WHEN abs(area_after - area_before) <= {HAIRLINE_WIDTH} * sqrt(area_before) THEN 'unchanged'
                      WHEN area_after < area_before THEN 'trimmed' ELSE 'grown' END"""
    aligned_units = units.join(
        aligned_areas.filter("NOT is_remainder"), _UNIT_KEY, "left"
    ).withColumn("status", F.expr(status))
    remainders = aligned_areas.filter("is_remainder").withColumnRenamed(
        "id", "parent_id"
    )
    remainders = remainders.withColumns(
        {"hierarchy_level": child_level(), "status": F.lit("remainder")}
    )
    aligned = union_by_name([aligned_units, remainders]).fillna(
        0, ["area_before", "area_after"]
    )
    return aligned.select(
        *_UNIT_KEY, "parent_id", "name", "status", "area_before", "area_after", "geom"
    )


def _select_smallest_parent(hierarchy: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Assign each unit to its smallest parent, since that parent receives any overlapping area."""
    # Compare in single precision so that duplicate geometries tie on size and are ordered by id.
    sizes = boundaries.select("id", planar_area().alias("area_before")).withColumn(
        "size", F.expr("float(area_before)")
    )
    parent_links = hierarchy.select(
        *_UNIT_KEY, "name", recorded_parent_id().alias("parent_id")
    )
    units = materialise(
        skew_safe_join(
            parent_links,
            sizes.selectExpr("id AS parent_id", "size"),
            "parent_id",
            "left",
        )
        .groupBy(*_UNIT_KEY, "name")
        .agg(F.expr("min(struct(size, parent_id)).parent_id AS parent_id"))
    )
    parents = (
        units.select(parent_level(), "parent_id", F.lit(True))
        .toDF(*_UNIT_KEY, "has_children")
        .distinct()
    )
    return units.join(parents, _UNIT_KEY, "left").join(sizes, "id")


def _partition_into_boxes(geometries: DataFrame, vertices_per_box: int) -> DataFrame:
    """Recursively split geometries into boxes of at most roughly ``vertices_per_box`` distinct vertices.

    Box sizes are powers of two, so adjacent sides match exactly. Column and row indices start at 1
    in the root box, so boxes of different sizes never share a key.
    """
    bounds = geometries.selectExpr(
        "min(geom.xmin)", "min(geom.ymin)", "max(geom.xmax)", "max(geom.ymax)"
    ).first()
    west, south, east, north = (math.floor(bound or 0) for bound in bounds)
    box_size = 2 ** max(east - west, north - south).bit_length()
    root_box_exprs = [
        f"{west}d AS west",
        f"{south}d AS south",
        f"{box_size}d AS width",
        f"{box_size}d AS height",
    ]
    boxes = (
        repartition_if_few_files(geometries)
        .withColumn("rings", orient_rings())
        .drop("geom")
    )
    boxes = boxes.selectExpr("*", "1L AS col", "1L AS row", *root_box_exprs)
    leaf_boxes = []
    while box_size > _ADJACENCY_TOLERANCE:
        boxes = materialise(split_boxes(boxes, _SPLIT_FACTOR, _MARGIN))
        box_size = box_size / _SPLIT_FACTOR
        vertices = boxes.selectExpr(*_BOX_KEY, "explode(flatten(rings)) AS vertex")
        vertex_counts = vertices.groupBy(*_BOX_KEY).agg(
            F.approx_count_distinct(F.xxhash64("vertex"), 0.2).alias("n_vertices")
        )
        oversized, n_oversized = materialise_with_count(
            vertex_counts.filter(F.col("n_vertices") > vertices_per_box)
        )
        if not n_oversized:
            return union_by_name([*leaf_boxes, boxes])
        leaf_boxes.append(boxes.join(oversized, _BOX_KEY, "anti"))
        boxes = boxes.join(oversized, _BOX_KEY, "semi")
    west, south = boxes.select("west", "south").first()
    raise ValueError(
        f"more borders meet at {west}, {south} than a box of {vertices_per_box} vertices can hold"
    )


def _reassign_slivers(areas: DataFrame, units: DataFrame) -> DataFrame:
    """Merge the slivers of all remainders into adjacent units.

    A recipient's children may not be adjacent to a sliver until they have absorbed other slivers, so
    remainders that received one are reprocessed in the next iteration. Only those units and their
    descendants can still change, so all other areas are finalised.
    """
    areas = pending = materialise(areas)
    smallest_cell = estimate_min_cell_size(areas)
    checkpoint = IterationCheckpoint(areas.sparkSession)
    finalised = []
    get_ancestor_closure = functools.cache(
        lambda: materialise(_build_ancestor_closure(units))
    )
    is_deferred = F.expr("is_remainder AND gains > 0")
    for level in CHILD_LEVELS:
        recipients = areas.filter(
            f"NOT is_remainder AND hierarchy_level >= {level.number}"
        ).drop("is_remainder")
        transfers = _compute_sliver_transfers(pending, recipients, units, smallest_cell)
        transfers, any_deferred = checkpoint.measure(transfers, F.max(is_deferred))
        if any_deferred is None:
            break
        affected_areas = areas.join(transfers, _OWNER_KEY, "semi").selectExpr(
            *_OWNER_KEY, "1 AS gains", "geom.parts"
        )
        borders = union_by_name([affected_areas, transfers]).select(
            *_OWNER_KEY, "gains", orient_rings("parts").alias("rings")
        )
        eastward_segment = "IF(ax < bx, struct(ax, ay, bx, by), struct(bx AS ax, by AS ay, ax AS bx, ay AS by))"
        pieces = borders.select(
            *_OWNER_KEY, "gains", F.inline(segments("rings"))
        ).selectExpr(
            *_OWNER_KEY,
            "IF(ax < bx, gains, -gains) AS facing",
            f"inline(array({eastward_segment}))",
        )
        areas = union_by_name(
            [areas.join(transfers, _OWNER_KEY, "anti"), _assemble_geometries(pieces)]
        )
        if not any_deferred:
            return union_by_name([*finalised, materialise(areas)])
        deferred = transfers.filter(is_deferred)
        descendants = get_ancestor_closure().join(
            deferred.select(F.struct(*_UNIT_KEY).alias("ancestor")), "ancestor", "semi"
        )
        areas = areas.join(
            descendants.selectExpr(*_UNIT_KEY, "1 AS may_change").distinct(),
            _UNIT_KEY,
            "left",
        )
        final_areas, areas = materialise_partitioned(
            areas.fillna(0, "may_change"), "may_change", [0, 1]
        )
        finalised.append(final_areas)
        pending = areas.join(deferred, _OWNER_KEY, "semi")
    return union_by_name([*finalised, areas])


def _build_ancestor_closure(units: DataFrame) -> DataFrame:
    """Return one row per unit and ``ancestor``, counting each unit as its own ancestor."""
    parent = F.struct(
        parent_level().alias("hierarchy_level"), F.col("parent_id").alias("id")
    )
    parents = units.select(F.struct(*_UNIT_KEY).alias("top"), parent.alias("parent"))
    paths = parents.selectExpr("top.*", "array(top, parent) AS path", "parent AS top")
    for _ in CHILD_LEVELS[1:]:
        joined = skew_safe_join(paths, parents, "top", "left")
        paths = joined.selectExpr(
            *_UNIT_KEY, "array_append(path, parent) AS path", "parent AS top"
        )
    return paths.selectExpr(*_UNIT_KEY, "explode(path) AS ancestor").filter(
        "ancestor.id IS NOT NULL"
    )


def _compute_sliver_transfers(
    pending: DataFrame, recipients: DataFrame, units: DataFrame, smallest_cell: float
) -> DataFrame:
    """Return the ``parts`` of each sliver in the ``pending`` remainders, once per affected owner.

    ``gains`` is 1 if the owner receives the sliver and -1 if it loses it.
    """
    gaps = materialise(
        pending.filter("is_remainder")
        .join(units.select(*_UNIT_KEY, "reach"), _UNIT_KEY)
        .selectExpr(*_UNIT_KEY, "reach", "posexplode(geom.parts) AS (number, part)")
        .selectExpr(
            "struct(hierarchy_level, id, number) AS gap",
            "reach",
            "array(part) AS parts",
        )
        .withColumn("perimeter", planar_length("parts"))
        .withColumn("width", 2 * planar_area("parts") / F.col("perimeter"))
        .filter("width <= reach")
    )
    outward_normal = {"x": "(by - ay)", "y": "(ax - bx)"}
    offset_coords = {
        name: F.expr(
            f"{name} + {outward_normal[name[1]]} * {_ADJACENCY_TOLERANCE}d / length"
        )
        for name in ("ax", "ay", "bx", "by")
    }
    edges = gaps.select(
        "gap", "perimeter", "width", orient_rings("parts").alias("rings")
    )
    edges = edges.select("*", F.inline(segments("rings"))).withColumn(
        "length", F.expr("hypot(bx - ax, by - ay)")
    )
    offset_edges = edges.drop("rings").filter("length > 0").withColumns(offset_coords)
    neighbours = (
        clip_segments(
            offset_edges,
            tile_areas(recipients, smallest_cell),
            where="hierarchy_level > gap.hierarchy_level",
        )
        .groupBy("gap", "width", *_UNIT_KEY)
        .agg(
            F.expr("sum((t1 - t0) * length / perimeter) AS contact"),
            F.expr("sum((t1 - t0) * length) AS length"),
        )
        .filter(F.col("length") > 2 * _ADJACENCY_TOLERANCE)
    )
    sort_key = "struct(hierarchy_level, -round(8 * contact) AS rank, size, id, parent_level, parent_id, has_children)"
    candidates = (
        skew_safe_join(
            neighbours, units.withColumn("parent_level", parent_level()), _UNIT_KEY
        )
        .filter("width <= reach")
        .groupBy("gap")
        .agg(F.expr(f"sort_array(collect_list({sort_key})) AS beside"))
    )

    def build_link_sql(unit: str, has_children: str) -> str:
        return f"struct({unit}.hierarchy_level AS hierarchy_level, {unit}.id AS id, {has_children} AS has_children)"

    # The chain is ordered from the deepest recipient up to the parent that owns the gap.
    chain_sql = f"""aggregate(beside, CAST(array({build_link_sql("gap", "true")}) AS array<{_LINK_TYPE}>), (chain, unit) ->
                    IF(unit.parent_level = chain[0].hierarchy_level AND unit.parent_id = chain[0].id,
                       array_prepend(chain, {build_link_sql("unit", "unit.has_children")}), chain))"""
    assigned_slivers = (
        candidates.selectExpr("gap", f"{evaluate_once(chain_sql)} AS chain")
        .filter("size(chain) > 1")
        .join(gaps, "gap")
    )
    gains_sql = """CASE WHEN place = size(chain) - 1 THEN map(true, -1)
                      WHEN place = 0 AND unit.has_children THEN map(false, 1, true, 1) ELSE map(false, 1) END"""
    return assigned_slivers.selectExpr(
        "parts", "chain", "posexplode(chain) AS (place, unit)"
    ).selectExpr(
        "unit.hierarchy_level",
        "unit.id",
        f"explode({gains_sql}) AS (is_remainder, gains)",
        "parts",
    )


def _assemble_geometries(pieces: DataFrame) -> DataFrame:
    """Assemble each owner's border pieces into a ``geom``.

    Horizontal pieces are replaced by their two endpoints. Where a unit continues into the next box,
    both boxes emit these endpoints and they cancel out, so each unit collects only its outline and
    not the sides of interior boxes.
    """
    format_piece = "struct({} AS ax, {} AS ay, {} AS bx, {} AS by, {} AS facing)".format
    endpoints_sql = f"array({format_piece('ax', 'ay', 'ax', 'ay', 'facing')}, {format_piece('bx', 'by', 'bx', 'by', '-facing')})"
    outlines = (
        pieces.filter("ax != bx")
        .selectExpr(
            *_OWNER_KEY,
            f"inline(IF(ay = by, {endpoints_sql}, array(struct(ax, ay, bx, by, facing))))",
        )
        .groupBy(*_OWNER_KEY, "ax", "ay", "bx", "by")
        .agg(F.expr("int(abs(sum(facing))) AS times"))
        .selectExpr(
            *_OWNER_KEY, "explode(array_repeat(array(ax, ay, bx, by), times)) AS piece"
        )
        .groupBy(*_OWNER_KEY)
        .agg(F.collect_list("piece").alias("pieces"))
        .select(F.struct(*_OWNER_KEY).alias("id"), "pieces")
    )
    schema = f"id {outlines.schema['id'].dataType.simpleString()}, parts {PARTS_TYPE}"
    areas = (
        outlines.mapInArrow(_stitch_pieces, schema)
        .selectExpr("id.*", f"{evaluate_once(_drop_hairline_rings('parts'))} AS parts")
        .filter("size(parts) > 0")
    )
    return areas.select(*_OWNER_KEY, geometry("area", "parts").alias("geom"))


def _stitch_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return stitch_batches(map(complete_outlines, chunk_batches(batches, "pieces")))


def _drop_hairline_rings(parts: str) -> str:
    """Return SQL that removes rings from ``parts`` that are thin enough to be rounding artefacts."""

    def is_wide(ring: str) -> str:
        perimeter = total(map_segments(ring, "hypot(b.x - a.x, b.y - a.y)"))
        return f"abs({signed_ring_area(ring)}) > {HAIRLINE_WIDTH} * {perimeter}"

    return f"transform(filter({parts}, part -> {is_wide('part[0]')}), part -> filter(part, ring -> {is_wide('ring')}))"
