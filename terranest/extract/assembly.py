"""Assemble geometries from OSM elements: points from nodes, lines from ways and areas from relations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.extract.rings import stitch_batches
from terranest.functions.fragments import remove_consecutive_duplicates
from terranest.functions.geometry import LINE, geometry, line
from terranest.functions.sphere import mercator_x, mercator_y
from terranest.operators.joins import skew_safe_join
from terranest.schemas import PARTS_TYPE


def get_node_positions(nodes: DataFrame) -> DataFrame:
    """Return the ``id``, ``lon`` and ``lat`` of each node, deduplicated by ``id``."""
    return nodes.select("id", "lon", "lat").dropDuplicates(["id"])


def project_to_web_mercator(nodes: DataFrame) -> DataFrame:
    """Project ``lon`` and ``lat`` to Web Mercator metres, dropping nodes at the poles, where it is undefined."""
    return nodes.withColumns(
        {"lon": mercator_x("lon"), "lat": mercator_y("lat")}
    ).filter("lat IS NOT NULL")


def build_way_paths(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ``id`` and ``path`` of each way with at least two distinct positions.

    A path is an ordered array of ``node``, ``x`` and ``y``; missing nodes are skipped. OSM limits a
    way to 2000 nodes, so the groups are small. Rows are repartitioned before aggregating, because the
    join spreads a way's nodes across partitions and partial aggregation would not shrink the shuffle.
    Duplicates are removed within each way, which avoids a separate shuffle to deduplicate the nodes.
    """
    node_refs = ways.selectExpr("id", "posexplode(refs) AS (step, node)")
    return (
        skew_safe_join(
            node_refs, nodes.selectExpr("id AS node", "lon AS x", "lat AS y"), "node"
        )
        .repartition("id")
        .groupBy("id")
        .agg(F.expr("sort_array(collect_list(struct(step, node, x, y))) AS path"))
        .filter("exists(path, v -> v.x != path[0].x OR v.y != path[0].y)")
        .withColumn("path", F.expr(remove_consecutive_duplicates("path", "step")))
    )


def way_lines(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``id``, ``tags``, ``geom``, ``nodes``, ``first_node`` and ``last_node`` for each way that forms a line.

    Consecutive nodes at the same position collapse into one vertex. Tags are joined afterwards to keep
    them out of the node join.
    """
    vertices = f"transform({remove_consecutive_duplicates('path', 'x', 'y')}, v -> struct(v.x AS x, v.y AS y))"
    lines = (
        build_way_paths(ways, nodes)
        .selectExpr("id", "path.node AS nodes", f"{vertices} AS vertices")
        .select("id", "nodes", line("vertices").alias("geom"))
        .selectExpr("*", "nodes[0] AS first_node", "element_at(nodes, -1) AS last_node")
    )
    return _join_tags(lines, ways)


def get_member_way_ids(relations: DataFrame) -> DataFrame:
    """Return the distinct pairs of relation ``id`` and member ``way_id``."""
    return relations.selectExpr(
        "id", "explode(filter(members, m -> m.type = 'way').ref) AS way_id"
    ).distinct()


def filter_member_ways(relations: DataFrame, ways: DataFrame) -> DataFrame:
    """Return the ways that are members of the given relations."""
    return skew_safe_join(
        ways,
        get_member_way_ids(relations).selectExpr("way_id AS id").distinct(),
        "id",
        "semi",
    )


def get_member_lines(relations: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each relation's member lines: ``id``, ``way_id``, ``first_node``, ``last_node`` and ``vertices``."""
    lines_by_way = lines.selectExpr(
        "id AS way_id", "first_node", "last_node", f"{LINE} AS vertices"
    )
    return skew_safe_join(get_member_way_ids(relations), lines_by_way, "way_id")


def count_line_endpoints(member_lines: DataFrame) -> DataFrame:
    """Count the line endpoints (``n_ends``) per relation and ``node``. An odd count indicates an unclosed ring."""
    endpoints = member_lines.selectExpr(
        "id",
        """inline(array(struct(first_node AS node, vertices[0] AS vertex),
                        struct(last_node AS node, element_at(vertices, -1) AS vertex)))""",
    )
    return endpoints.groupBy("id", "node", "vertex").agg(F.count("*").alias("n_ends"))


def close_rings(member_lines: DataFrame) -> DataFrame:
    """Return the ``id`` and ``geom`` of each relation whose lines (from ``get_member_lines``) form closed rings.

    Lines are stitched on node ids, in any order and direction; member roles are ignored because they
    are often wrong. The data collected for a relation is no larger than its single output row.
    """
    sorted_lines = F.expr(
        "sort_array(collect_list(struct(way_id, first_node, last_node, vertices)))"
    )
    return (
        member_lines.groupBy("id")
        .agg(sorted_lines.alias("lines"))
        .mapInArrow(stitch_batches, f"id bigint, parts {PARTS_TYPE}")
        .select("id", geometry("area", "parts").alias("geom"))
    )


def build_relation_areas(relations: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``id``, ``geom`` and ``tags`` for each relation that forms an area."""
    return _join_tags(close_rings(get_member_lines(relations, lines)), relations)


def _join_tags(geometries: DataFrame, elements: DataFrame) -> DataFrame:
    # This is a left join on a unique key, so the optimizer eliminates it when the tags are never read.
    return geometries.join(
        elements.groupBy("id").agg(F.any_value("tags").alias("tags")), "id", "left"
    )
