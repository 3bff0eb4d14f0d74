"""Reverse geocoding, nearest-road search and position checks for device-reported coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.addresses.validation import deduplicate_requests, get_valid_requests
from terranest.functions.geometry import segments
from terranest.functions.sphere import is_valid_position
from terranest.hierarchy.build import deduplicate_units
from terranest.levels import (
    DEEPEST_FIRST,
    LOCALITY,
    UNIT_COLUMNS,
    at_level,
    deepest_id,
    deepest_level,
)
from terranest.operators.box_tree import SEGMENTS_IN_PLANE, nearest
from terranest.operators.containment import containment_join
from terranest.operators.joins import skew_safe_join, union_by_name
from terranest.roads.anchoring import deduplicate_roads
from terranest.runtime.parallel import repartition_if_few_files
from terranest.runtime.scratch import materialise

MAX_ROAD_DISTANCE_DEGREES = 0.05
_TIE_TOLERANCE_DEGREES = 1e-12


def get_request_positions(requests: DataFrame, *columns: str) -> DataFrame:
    """Return distinct requests with a valid position as ``request_id``, ``x``, ``y`` and ``columns``."""
    valid_positions = deduplicate_requests(
        requests.filter(is_valid_position()), "lon", "lat", *columns
    )
    return valid_positions.withColumnsRenamed({"lon": "x", "lat": "y"})


def reverse_geocode(requests: DataFrame, units: DataFrame) -> DataFrame:
    """Return, for each request and level, the lowest id among the units that strictly contain its position.

    Levels are looked up independently. ``status`` is ``no_position``, ``outside`` or ``found``, and
    ``unit_name`` is the name of the deepest matching unit.
    """
    matches = containment_join(
        repartition_if_few_files(get_request_positions(requests)),
        deduplicate_units(units, "geom"),
    )
    min_id_exprs = (
        F.expr(f"min(IF(hierarchy_level = {lv.number}, id, NULL)) AS {lv.id_column}")
        for lv in DEEPEST_FIRST
    )
    located = (
        union_by_name(
            [
                matches,
                requests.select("request_id", is_valid_position().alias("is_usable")),
            ]
        )
        .groupBy("request_id")
        .agg(F.max("is_usable").alias("is_usable"), *min_id_exprs)
        .withColumns({"id": deepest_id(), "hierarchy_level": deepest_level()})
    )
    status_expr = "CASE WHEN NOT is_usable THEN 'no_position' WHEN id IS NULL THEN 'outside' ELSE 'found' END AS status"
    with_names = skew_safe_join(
        located, deduplicate_units(units, "name"), ["id", "hierarchy_level"], "left"
    )
    return with_names.selectExpr(
        "request_id", status_expr, *UNIT_COLUMNS, "name AS unit_name"
    )


def find_nearest_road(
    requests: DataFrame,
    roads: DataFrame,
    max_distance: float = MAX_ROAD_DISTANCE_DEGREES,
) -> DataFrame:
    """Return the nearest road within ``max_distance`` degrees of each valid position, or nulls if there is none."""
    points = get_request_positions(requests)
    road_segments = roads.select(F.col("id").alias("item"), F.inline(segments()))
    matches = nearest(
        points,
        road_segments,
        SEGMENTS_IN_PLANE,
        key=["request_id"],
        within=max_distance,
        tie=_TIE_TOLERANCE_DEGREES,
    )
    nearest_roads = skew_safe_join(
        matches.withColumnRenamed("item", "id"),
        deduplicate_roads(roads, "name", "ref"),
        "id",
    )
    return points.join(nearest_roads, "request_id", "left").selectExpr(
        "request_id", "id AS road_id", "name", "ref", "distance AS planar_distance"
    )


def check_positions(requests: DataFrame, units: DataFrame) -> DataFrame:
    """Check whether each valid request's position is strictly inside its locality.

    For other positions, ``planar_distance`` is the distance to the locality boundary. A large value
    suggests that the user picked a different locality with the same name, or was not at the address.
    """
    points = get_valid_requests(
        requests.filter(is_valid_position()), units, "lon", "lat"
    )
    points = materialise(points.withColumnsRenamed({"lon": "x", "lat": "y"}))
    localities = deduplicate_units(units.filter(at_level(LOCALITY)), "geom").selectExpr(
        "id AS locality_id", "geom"
    )

    outside_points = materialise(
        containment_join(
            points, localities, "anti", key=["request_id"], on=["locality_id"]
        )
    )
    target_localities = localities.join(
        outside_points.select("locality_id").distinct(), "locality_id", "semi"
    )
    boundary_segments = target_localities.select(
        "locality_id", F.col("locality_id").alias("item"), F.inline(segments())
    )
    distances = nearest(
        outside_points,
        boundary_segments,
        SEGMENTS_IN_PLANE,
        key=["request_id"],
        on=["locality_id"],
    )
    return points.join(distances, "request_id", "left").selectExpr(
        "request_id",
        "locality_id",
        "distance IS NULL AS is_inside",
        "coalesce(distance, 0d) AS planar_distance",
    )
