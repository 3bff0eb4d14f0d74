"""The property graph: ``Admin`` and ``Road`` vertices, ``HAS_CHILD`` and ``IN_ADMIN`` edges.

Road ids and unit ids are separate key spaces. A mirrored city shares its province's id, so the two
merge into one vertex with both labels and a self-loop.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terranest.levels import case_by_level
from terranest.operators.joins import skew_safe_join, union_by_name
from terranest.sources.tables import TableGroup


@dataclass(frozen=True)
class Graph(TableGroup):
    """The two vertex tables and the two edge tables."""

    NAMES = ("admin_vertices", "road_vertices", "has_child_edges", "in_admin_edges")
    admins: DataFrame
    roads: DataFrame
    has_child: DataFrame
    in_admin: DataFrame

    def listing(self) -> DataFrame:
        """Union all vertices and edges into a common schema, distinguished by ``kind``."""
        admin_columns = [
            "id",
            "name",
            "hierarchy_level",
            "type",
            "array_join(labels, ',') AS labels",
        ]
        tables = [
            self.admins.selectExpr("'Admin' AS kind", *admin_columns),
            self.roads.selectExpr("'Road' AS kind", "id", "name", "ref", "highway"),
            self.has_child.selectExpr(
                "'HAS_CHILD' AS kind",
                "parent_id AS id",
                "child_id AS target_id",
                "type",
            ),
            self.in_admin.selectExpr(
                "'IN_ADMIN' AS kind", "road_id AS id", "admin_id AS target_id"
            ),
        ]
        return union_by_name(tables).select(
            "kind",
            "id",
            "target_id",
            "name",
            "hierarchy_level",
            "type",
            "labels",
            "ref",
            "highway",
        )


def collect_labels() -> Column:
    """Aggregate a vertex's labels: ``Admin`` plus one for each level at which it appears."""
    level_labels = F.collect_set(case_by_level(lambda level: repr(level.label)))
    return F.sort_array(F.concat(F.expr("array('Admin')"), level_labels)).alias(
        "labels"
    )


def admin_vertices(nodes: DataFrame, order_by: str = "sequence") -> DataFrame:
    """Build one vertex per unit id, with the properties of the latest record by ``order_by`` and the labels of all."""
    latest_properties = F.expr(
        f"max_by(struct(name, hierarchy_level, type), {order_by}) AS last"
    )
    return (
        nodes.groupBy("id")
        .agg(latest_properties, collect_labels())
        .selectExpr(
            "id",
            "nullif(last.name, '') AS name",
            "last.hierarchy_level",
            "last.type",
            "labels",
        )
    )


def road_vertices(roads: DataFrame, order_by: str = "sequence") -> DataFrame:
    """Build one vertex per road id, with the properties of the latest record by ``order_by``."""
    latest_properties = F.expr(
        f"max_by(struct(name, ref, highway), {order_by}) AS last"
    )
    return (
        roads.groupBy("id")
        .agg(latest_properties)
        .select("id", "last.*")
        .replace("", None)
    )


def has_child_edges(edges: DataFrame, admins: DataFrame) -> DataFrame:
    """Return the distinct typed parent-to-child edges whose endpoints both exist."""
    distinct_edges = edges.selectExpr(
        "id AS parent_id", "target_id AS child_id", "type"
    ).distinct()
    return filter_edges_by_endpoints(distinct_edges, child_id=admins, parent_id=admins)


def in_admin_edges(edges: DataFrame, roads: DataFrame, admins: DataFrame) -> DataFrame:
    """Return the distinct road-to-unit edges whose endpoints both exist."""
    distinct_edges = edges.selectExpr(
        "id AS road_id", "target_id AS admin_id"
    ).distinct()
    return filter_edges_by_endpoints(distinct_edges, admin_id=admins, road_id=roads)


def filter_edges_by_endpoints(
    edges: DataFrame, **vertices_by_column: DataFrame
) -> DataFrame:
    """Keep the edges in which each named column references an id in the corresponding vertex table."""
    valid_edges = edges
    for column, vertices in vertices_by_column.items():
        valid_edges = skew_safe_join(
            valid_edges, vertices.selectExpr(f"id AS {column}"), column, "semi"
        )
    return valid_edges.select(*edges.columns)
