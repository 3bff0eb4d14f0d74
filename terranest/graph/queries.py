"""Graph files, tables and traversals exposed as queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from terranest.graph import model, traversal
from terranest.graph.export import build_graph_records
from terranest.runtime.scratch import materialise
from terranest.sources.graph_csv import (
    ADMIN_EDGES,
    ADMIN_NODES,
    ROAD_ADMIN_EDGES,
    ROADS,
    GraphFile,
    filter_valid_records,
    parse_records,
)
from terranest.sources.tables import Release, read_table


def graph_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record of the graph files with its validation status and typed columns."""
    return parse_records(read_table(spark, data_dir, "graph_csv_records"))


def admin_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored units of all levels in export format; a mirrored city appears twice."""
    return _export_graph_file(spark, data_dir, ADMIN_NODES)


def admin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed edge to each stored unit from its recorded parent."""
    return _export_graph_file(spark, data_dir, ADMIN_EDGES)


def road_admin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge from each stored road to its deepest recorded unit."""
    return _export_graph_file(spark, data_dir, ROAD_ADMIN_EDGES)


def admin_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``Admin`` vertices built from the graph records, with their labels."""
    admins = _load_graph(spark, data_dir).admins
    return admins.selectExpr(
        "id", "name", "hierarchy_level", "type", "array_join(labels, ',') AS labels"
    )


def road_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``Road`` vertices built from the graph records."""
    return model.road_vertices(
        filter_valid_records(read_table(spark, data_dir, "graph_csv_records"))[ROADS]
    )


def has_child_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``HAS_CHILD`` edges built from the graph records."""
    return _load_graph(spark, data_dir).has_child


def in_admin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``IN_ADMIN`` edges built from the graph records."""
    return _load_graph(spark, data_dir).in_admin


def graph_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestors of each unit in the graph."""
    return traversal.ancestors(_load_graph(spark, data_dir))


def graph_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the units and roads under each unit, at any depth."""
    return traversal.compute_subtree_totals(_load_graph(spark, data_dir))


def graph_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each unit is unreachable from every country, has multiple parents or lies on a cycle."""
    return traversal.check_integrity(_load_graph(spark, data_dir))


def _export_graph_file(
    spark: SparkSession, data_dir: str, graph_file: GraphFile
) -> DataFrame:
    return build_graph_records(Release.read(spark, data_dir))[graph_file].toDF(
        *graph_file.header
    )


def _load_graph(spark: SparkSession, data_dir: str) -> model.Graph:
    """Build the graph lazily from its records, materialising only the admin vertices, which the edge tables reuse."""
    records = filter_valid_records(read_table(spark, data_dir, "graph_csv_records"))
    admins = materialise(model.admin_vertices(records[ADMIN_NODES]))
    roads = model.road_vertices(records[ROADS])
    has_child = model.has_child_edges(records[ADMIN_EDGES], admins)
    return model.Graph(
        admins,
        roads,
        has_child,
        model.in_admin_edges(records[ROAD_ADMIN_EDGES], roads, admins),
    )
