"""Incrementally upsert streaming graph records into the stored graph."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terranest.graph.model import Graph, collect_labels
from terranest.operators.joins import skew_safe_join, union_by_name
from terranest.runtime.parallel import run_concurrently
from terranest.schemas import TABLE_SCHEMAS
from terranest.sources.graph_csv import (
    ADMIN_EDGES,
    ADMIN_NODES,
    ROAD_ADMIN_EDGES,
    ROADS,
    GraphFile,
    parse_records,
)
from terranest.sources.tables import versioned_table
from terranest.sources.versioned import DELETED, VersionedTable
from terranest.streaming.target import StreamTarget


def read_stored_graph(target: StreamTarget) -> Graph:
    """Read the graph built from all records processed so far. It matches a batch load of the same records."""
    return Graph(*(_get_graph_table(target, name).read() for name in Graph.NAMES))


def start_graph_stream(records: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Start the stream that maintains the stored graph.

    Each vertex takes its attributes from the record with the highest ``record_id``, regardless of arrival order.
    """
    edge_type = F.expr(f"IF(file_name = '{ADMIN_EDGES.name}', type, NULL) AS edge_type")
    latest = F.expr(
        "max_by(struct(name, hierarchy_level, type, ref, highway), record_id) AS latest"
    )
    upserts = (
        parse_records(records)
        .filter("status = 'ok'")
        .groupBy("file_name", "id", "target_id", edge_type)
        .agg(latest, collect_labels())
        .select("file_name", "id", "target_id", "edge_type", "latest.*", "labels")
    )
    return target.for_each_batch(upserts, partial(_merge_batch, target))


def _merge_batch(target: StreamTarget, upserts: DataFrame, batch_no: int) -> None:
    def filter_by_file(file: GraphFile) -> DataFrame:
        return upserts.filter(f"file_name = '{file.name}'")

    vertex_upserts = {
        _get_graph_table(target, "admin_vertices"): filter_by_file(ADMIN_NODES),
        _get_graph_table(target, "road_vertices"): filter_by_file(ROADS),
    }
    run_concurrently(
        target.spark,
        [partial(table.merge, df, batch_no) for table, df in vertex_upserts.items()],
    )
    admins, roads = vertex_upserts.items()

    has_child = filter_by_file(ADMIN_EDGES).selectExpr(
        "id AS parent_id", "target_id AS child_id", "edge_type AS type"
    )
    in_admin = filter_by_file(ROAD_ADMIN_EDGES).selectExpr(
        "id AS road_id", "target_id AS admin_id"
    )
    merge_tasks = [
        partial(
            _merge_edges,
            target,
            "has_child_edges",
            has_child,
            batch_no,
            child_id=admins,
            parent_id=admins,
        ),
        partial(
            _merge_edges,
            target,
            "in_admin_edges",
            in_admin,
            batch_no,
            admin_id=admins,
            road_id=roads,
        ),
    ]
    run_concurrently(target.spark, merge_tasks)


def _merge_edges(
    target: StreamTarget,
    name: str,
    arrived: DataFrame,
    batch_no: int,
    **ends: tuple[VersionedTable, DataFrame],
) -> None:
    """Upsert the edges whose endpoints both exist.

    ``ends`` maps each endpoint column to its vertex table and this batch's upserts to that table.
    Unresolved edges are buffered in a separate pending table, keyed by the ``missing`` vertex id,
    and are retried only when a vertex with that id arrives.
    """
    edge_columns = arrived.columns
    pending_table = target.table(
        f"waiting/{name}",
        f"missing bigint, {TABLE_SCHEMAS[name]}",
        ["missing", *edge_columns],
        by_range=True,
    )
    batch_vertex_ids = union_by_name(
        vertices.selectExpr("id AS missing") for _, vertices in ends.values()
    )
    retry_edges = skew_safe_join(
        pending_table.read_near(batch_vertex_ids, before=batch_no),
        batch_vertex_ids,
        "missing",
        "semi",
    )

    checked_edges = candidates = arrived.unionByName(
        retry_edges.select(*edge_columns)
    ).distinct()
    for column, (table, _) in ends.items():
        stored_ids = table.read_near(candidates.select(column)).selectExpr(
            f"id AS {column}", f"true AS has_{column}"
        )
        checked_edges = skew_safe_join(checked_edges, stored_ids, column, "left")
    first_missing_id = F.coalesce(
        *(F.expr(f"IF(has_{column}, NULL, {column})") for column in ends)
    )
    checked_edges = target.stage(
        checked_edges.select(first_missing_id.alias("missing"), *edge_columns), name
    )

    _get_graph_table(target, name).merge(
        checked_edges.filter("missing IS NULL"), batch_no
    )
    unresolved_edges = checked_edges.filter("missing IS NOT NULL")
    stale_entries = retry_edges.join(checked_edges, checked_edges.columns, "anti")
    pending_table.merge(
        union_by_name(
            [unresolved_edges, stale_entries.withColumn(DELETED, F.lit(True))]
        ).fillna(False),
        batch_no,
    )


def _get_graph_table(target: StreamTarget, name: str) -> VersionedTable:
    return replace(
        versioned_table(target.spark, target.folder, name),
        by_range=name.endswith("vertices"),
    )
