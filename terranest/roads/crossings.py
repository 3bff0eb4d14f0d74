"""Intersect full road geometries with units. The road table, by contrast, uses only the midpoint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.functions.geometry import planar_length, segments
from terranest.hierarchy.build import deduplicate_units
from terranest.operators.clipping import (
    clip_segments,
    join_intersecting_segments,
    estimate_min_cell_size,
)
from terranest.operators.tiles import TiledAreas, tile_areas
from terranest.roads.anchoring import deduplicate_roads
from terranest.runtime.parallel import repartition_if_few_files
from terranest.sources.tables import Release

MIN_CROSSING_LENGTH = 1e-9


def find_units_crossed(release: Release) -> DataFrame:
    """Return one row per road and unit it crosses, with the planar length and share strictly inside the unit."""
    roads = _prepare_roads(release).withColumn("length", planar_length())
    clipped_segments = clip_segments(
        roads.select("road_id", "length", F.inline(segments())), _tile_units(release)
    )
    return (
        clipped_segments.filter("on_left AND on_right")
        .groupBy("road_id", "hierarchy_level", "unit_id", "length")
        .agg(F.expr("sum((t1 - t0) * hypot(bx - ax, by - ay)) AS inside"))
        .filter(F.col("inside") > MIN_CROSSING_LENGTH)
        .withColumns(
            {
                "inside_length": F.least("inside", "length"),
                "share": F.expr("least(inside / length, 1d)"),
            }
        )
        .drop("inside", "length")
    )


def find_deepest_intersected(release: Release) -> DataFrame:
    """Return each road's deepest intersected level, with the count and minimum id of the units it intersects there."""
    intersections = join_intersecting_segments(
        _prepare_roads(release).select("road_id", F.inline(segments())),
        _tile_units(release),
    )
    deepest = (
        intersections.groupBy("road_id", "hierarchy_level")
        .agg(
            F.count_distinct("unit_id").alias("n_units"),
            F.min("unit_id").alias("unit_id"),
        )
        .union(release.roads.selectExpr("id", "NULL", "0", "NULL"))
        .groupBy("road_id")
        .agg(F.expr("max(struct(hierarchy_level, n_units, unit_id)) AS deepest"))
    )
    return deepest.select("road_id", "deepest.*")


def _prepare_roads(release: Release) -> DataFrame:
    return repartition_if_few_files(
        deduplicate_roads(release.roads, "geom")
    ).withColumnRenamed("id", "road_id")


def _tile_units(release: Release) -> TiledAreas:
    units = deduplicate_units(release.units, "geom").withColumnRenamed("id", "unit_id")
    return tile_areas(units, estimate_min_cell_size(release.roads))
