"""Proximity analysis for places: nearest-neighbour search, duplicate detection, clustering and catchments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.functions.anchors import line_anchor
from terranest.functions.fragments import clamp
from terranest.functions.geometry import planar_area
from terranest.functions.sphere import distance_m
from terranest.levels import NEIGHBORHOOD, at_level
from terranest.operators.box_tree import POINTS_ON_SPHERE, count_within_radius, nearest
from terranest.operators.clustering import cluster_points
from terranest.operators.containment import containment_join
from terranest.operators.joins import skew_safe_join
from terranest.operators.voronoi import compute_voronoi_areas
from terranest.places.linking import RURAL_SETTLEMENTS, select_place_points
from terranest.runtime.parallel import repartition_if_few_files
from terranest.runtime.scratch import materialise

SETTLEMENTS = ("city", "town", *RURAL_SETTLEMENTS)
_TIE_TOLERANCE_M = 1e-6


def find_nearest_settlement(raw_roads: DataFrame, places: DataFrame) -> DataFrame:
    """Return every road with the named settlement nearest to its midpoint, regardless of distance or borders."""
    settlements = select_place_points(places, *SETTLEMENTS).filter("name != ''")
    items = settlements.selectExpr("place_id AS item", "x AS ax", "y AS ay", "name")
    midpoints = raw_roads.select("id", line_anchor())
    matches = nearest(
        midpoints, items, POINTS_ON_SPHERE, key=["id"], tie=_TIE_TOLERANCE_M
    )
    named_matches = skew_safe_join(matches, items.select("item", "name"), "item")
    return (
        raw_roads.select("id")
        .join(named_matches, "id", "left")
        .selectExpr(
            "id AS road_id",
            "item AS place_id",
            "name AS place_name",
            "distance AS distance_m",
        )
    )


def find_duplicate_places(places: DataFrame, radius_m: float = 500) -> DataFrame:
    """Return the place points that duplicate a lower-id point with the same name within ``radius_m``."""
    named_points = (
        select_place_points(places)
        .filter("name != ''")
        .selectExpr("place_id AS id", "name", "x", "y")
    )
    candidates = materialise(
        skew_safe_join(
            named_points,
            named_points.groupBy("name").count().filter("count > 1"),
            "name",
            "semi",
        )
    )
    items = candidates.selectExpr("name", "id AS item", "x AS ax", "y AS ay")
    matches = count_within_radius(
        repartition_if_few_files(candidates), items, radius_m, key=["id"], on=["name"]
    )
    return skew_safe_join(
        candidates.join(matches.filter("item < id"), "id"), items.drop("name"), "item"
    ).select(
        "id",
        "name",
        F.col("item").alias("duplicate_of"),
        distance_m("x", "y", "ax", "ay").alias("distance_m"),
        F.expr("n_items - 1 AS n_twins"),
    )


def cluster_settlements(places: DataFrame, radius_m: float = 1000) -> DataFrame:
    """Cluster place points into built-up areas, returning each with its cluster's lowest id, size and centroid."""
    members = materialise(
        cluster_points(
            select_place_points(places).selectExpr("place_id AS id", "x", "y"), radius_m
        )
    )
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("n_places"),
        F.avg("x").alias("centre_x"),
        F.avg("y").alias("centre_y"),
    )
    return skew_safe_join(members, clusters, "cluster_id").select(
        "id", *clusters.columns
    )


def compute_settlement_catchments(
    boundaries: DataFrame, places: DataFrame
) -> DataFrame:
    """Compute the share of each raw neighborhood covered by the Voronoi cell of each village or hamlet in it."""
    areas = boundaries.filter(at_level(NEIGHBORHOOD)).selectExpr(
        "id AS area_id", "geom"
    )
    settlements = select_place_points(places, *RURAL_SETTLEMENTS).selectExpr(
        "place_id AS site_id", "x", "y"
    )
    contained = materialise(containment_join(settlements, areas))
    sites = contained.groupBy("area_id", "x", "y").agg(
        F.min("site_id").alias("site_id")
    )
    area_totals = (
        contained.groupBy("area_id")
        .count()
        .join(areas.select("area_id", planar_area().alias("whole")), "area_id")
    )
    catchments = contained.join(
        compute_voronoi_areas(areas, sites), ["area_id", "site_id"], "left"
    )
    return skew_safe_join(catchments, area_totals, "area_id").selectExpr(
        "area_id AS boundary_id",
        "site_id AS place_id",
        "count AS n_settlements",
        f"{clamp('coalesce(try_divide(size, whole), 0d)')} AS area_share",
    )
