"""Build and analyse the road graph. Roads connect only at shared nodes, not wherever their geometries cross."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terranest.extract.assembly import build_way_paths
from terranest.extract.features import IS_PLACE, IS_ROAD, build_road_lines
from terranest.functions.fragments import map_segments, remove_consecutive_duplicates
from terranest.functions.sphere import distance_m, length_m
from terranest.functions.text import normalise_text
from terranest.operators.components import connected_components
from terranest.operators.joins import skew_safe_join
from terranest.operators.shortest_paths import find_nearest_source
from terranest.runtime.scratch import materialise
from terranest.sources.tables import Elements

CENTRE_PLACES = ("city", "town", "suburb")


def build_network_edges(elements: Elements) -> DataFrame:
    """Split roads at junctions and place nodes into edges with ``way_id``, ``edge_no``, end nodes and ``length_m``.

    ``x`` and ``y`` are the coordinates of the edge's start node.
    """
    roads = build_way_paths(elements.ways.filter(IS_ROAD), elements.nodes)
    paths = materialise(
        roads.selectExpr(
            "id AS way_id", f"{remove_consecutive_duplicates('path', 'node')} AS path"
        )
    )
    places = elements.nodes.filter(IS_PLACE).selectExpr("id", "2")
    split_nodes = (
        paths.selectExpr("explode(path.node) AS node", "1 AS visits")
        .union(places)
        .groupBy("node")
        .agg(F.expr("sum(visits) > 1 AS is_cut"))
        .filter("is_cut")
    )
    segments = paths.selectExpr(
        "way_id",
        f"posexplode({map_segments('path', 'struct(a AS a, b AS b)')}) AS (step, leg)",
    )
    segments = segments.select(
        "way_id",
        "step",
        "leg.a.node",
        "leg.a.x",
        "leg.a.y",
        F.col("leg.b.node").alias("next_node"),
        distance_m("leg.a.x", "leg.a.y", "leg.b.x", "leg.b.y").alias("metres"),
    )
    running_split_count = F.expr("count_if(step = 0 OR is_cut)").over(
        Window.partitionBy("way_id").orderBy("step")
    )
    return (
        skew_safe_join(segments, split_nodes, "node", "left")
        .withColumn("edge_no", running_split_count.cast("int"))
        .groupBy("way_id", "edge_no")
        .agg(
            F.min_by("node", "step").alias("from_node"),
            F.max_by("next_node", "step").alias("to_node"),
            F.sum("metres").alias("length_m"),
            F.min_by("x", "step").alias("x"),
            F.min_by("y", "step").alias("y"),
        )
    )


def find_road_components(elements: Elements) -> DataFrame:
    """Return each road with its connected component's id (the minimum way id), road count and total length."""
    roads = _assign_components(
        build_road_lines(elements).select("id", "nodes", length_m().alias("metres"))
    )
    totals = roads.groupBy("component").agg(
        F.count("*").alias("n_roads"), F.expr("sum(metres) / 1000 AS length_km")
    )
    return skew_safe_join(roads, totals, "component").selectExpr(
        "id AS way_id", "component AS component_id", "n_roads", "length_km"
    )


def merge_streets(elements: Elements) -> DataFrame:
    """Merge connected road ways with the same name into streets, each identified by its minimum way id."""
    named_elements = Elements(
        elements.nodes,
        elements.ways.filter("trim(tags['name']) != ''"),
        elements.relations,
    )
    ways = build_road_lines(named_elements).select(
        "id",
        "nodes",
        normalise_text("tags.name").alias("name"),
        length_m().alias("metres"),
    )
    return (
        _assign_components(ways, alike=["name"])
        .groupBy(F.col("component").alias("street_id"), "name")
        .agg(F.count("*").alias("n_ways"), F.sum("metres").alias("length_m"))
    )


def compute_distance_to_centre(elements: Elements) -> DataFrame:
    """Compute the road distance from each network node to the nearest centre, or null if none is reachable."""
    edges = materialise(build_network_edges(elements))
    edges = edges.selectExpr(
        "from_node AS src", "to_node AS dst", "length_m AS length", "x", "y"
    )
    centres = elements.nodes.filter(
        normalise_text("tags.place").isin(*CENTRE_PLACES)
    ).selectExpr("id AS node")
    junctions = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    return junctions.join(find_nearest_source(edges, centres), "node", "left").toDF(
        "node_id", "distance_m", "centre_node"
    )


def _assign_components(ways: DataFrame, alike: Sequence[str] = ()) -> DataFrame:
    """Add a ``component`` id, connecting ways that share a node and match on the ``alike`` columns.

    Ways at a node are linked to the one with the minimum id rather than pairwise.
    """
    ways = materialise(ways)
    join_keys = ["node", *alike]
    way_nodes = ways.selectExpr("id AS src", *alike, "explode(nodes) AS node")
    min_way_per_node = (
        way_nodes.groupBy(*join_keys)
        .agg(F.min("src").alias("dst"), F.max("src").alias("last"))
        .filter("dst != last")
    )
    components = connected_components(
        skew_safe_join(way_nodes, min_way_per_node, join_keys).filter("src != dst")
    )
    labelled = ways.drop("nodes").join(
        components.withColumnRenamed("vertex", "id"), "id", "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "id"))
