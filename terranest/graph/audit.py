"""Audit the load outcome of each record in the graph files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.graph.model import Graph
from terranest.operators.joins import skew_safe_join, union_by_name
from terranest.sources.graph_csv import ADMIN_EDGES, ROAD_ADMIN_EDGES, VERTEX_FILES


def classify_records(parsed_records: DataFrame, graph: Graph) -> DataFrame:
    """Return the ``outcome`` of each parsed record used to build ``graph``, with ``record_id`` as ``line_no``.

    The outcome is the first match among ``header``, ``bad``, ``dangling`` (an edge with a missing endpoint),
    ``repeated`` (a duplicate of an earlier edge), ``superseded`` (a vertex with a later record) and ``loaded``.
    """
    valid_records = parsed_records.filter("status = 'ok'")
    is_vertex = F.col("file_name").isin([file.name for file in VERTEX_FILES])
    vertices = valid_records.filter(is_vertex)
    edges = valid_records.filter(~is_vertex).fillna("", "type")
    vertex_key = ["id", "file_name"]
    edge_key = ["id", "target_id", "type", "file_name"]
    vertices = skew_safe_join(
        vertices,
        vertices.groupBy(*vertex_key).agg(F.max("record_id").alias("winner")),
        vertex_key,
    )
    edges = skew_safe_join(
        edges,
        edges.groupBy(*edge_key).agg(F.min("record_id").alias("winner")),
        edge_key,
    )

    sources_by_file = {
        ADMIN_EDGES.name: graph.admins,
        ROAD_ADMIN_EDGES.name: graph.roads,
    }
    source_ids = union_by_name(
        df.selectExpr("id", f"'{name}' AS file_name", "true AS starts")
        for name, df in sources_by_file.items()
    )
    edges = skew_safe_join(edges, source_ids, vertex_key, "left")
    edges = skew_safe_join(
        edges,
        graph.admins.selectExpr("id AS target_id", "true AS ends"),
        "target_id",
        "left",
    )
    records_by_outcome_sql = {
        "status": parsed_records.filter("status != 'ok'"),
        "IF(record_id = winner, 'loaded', 'superseded')": vertices,
        "IF(starts AND ends, IF(record_id = winner, 'loaded', 'repeated'), 'dangling')": edges,
    }
    return union_by_name(
        df.selectExpr(
            "file_name",
            "record_id AS line_no",
            f"{outcome_sql} AS outcome",
            "id",
            "target_id",
        )
        for outcome_sql, df in records_by_outcome_sql.items()
    )
