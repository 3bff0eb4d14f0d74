"""Streaming queries that process all available data in a directory and return their output table.

Given the ``target`` of an earlier run, a query resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from terranest.runtime.scratch import scratch_path
from terranest.sources.tables import read_table, read_units
from terranest.streaming import edits, graph, requests
from terranest.streaming.target import StreamTarget, read_stream


def stream_element_state(
    spark: SparkSession, data_dir: str, target: StreamTarget | None = None
) -> DataFrame:
    """Return the latest state of every element in the change feed."""
    target = target or _create_scratch_target(spark)
    edits.start_element_state_stream(
        read_stream(spark, data_dir, "osm_changes"), target
    ).awaitTermination()
    state = edits.element_state(target).read()
    return state.select(
        "element_type",
        "element_id",
        "version_no",
        "change_id",
        "edited_at",
        "is_deleted",
        "tags.name",
        "n_changes",
    )


def stream_place_upserts(
    spark: SparkSession, data_dir: str, target: StreamTarget | None = None
) -> DataFrame:
    """Return the point places after applying all node edits in the change feed."""
    target = target or _create_scratch_target(spark)
    nodes = read_table(spark, data_dir, "osm_nodes")
    edits.start_point_places_stream(
        read_stream(spark, data_dir, "osm_changes"), nodes, target
    ).awaitTermination()
    return edits.point_places(target).read()


def stream_boundary_alerts(
    spark: SparkSession, data_dir: str, target: StreamTarget | None = None
) -> DataFrame:
    """Return an alert for each edit that affects an administrative boundary, its ways or their nodes."""
    target = target or _create_scratch_target(spark)
    reference_tables = (
        read_table(spark, data_dir, name) for name in ("osm_relations", "osm_ways")
    )
    edits.start_boundary_alerts_stream(
        read_stream(spark, data_dir, "osm_changes"), *reference_tables, target
    ).awaitTermination()
    return edits.boundary_alerts(target).read()


def stream_graph_upsert(
    spark: SparkSession, data_dir: str, target: StreamTarget | None = None
) -> DataFrame:
    """Return the vertices and edges of the graph built from the streamed records."""
    target = target or _create_scratch_target(spark)
    graph.start_graph_stream(
        read_stream(spark, data_dir, "graph_csv_records"), target
    ).awaitTermination()
    return graph.read_stored_graph(target).listing()


def stream_validation_hourly(
    spark: SparkSession, data_dir: str, target: StreamTarget | None = None
) -> DataFrame:
    """Return hourly request counts by validation outcome."""
    target = target or _create_scratch_target(spark)
    request_stream = read_stream(spark, data_dir, "address_requests")
    requests.start_hourly_outcomes_stream(
        request_stream, read_units(spark, data_dir), target
    ).awaitTermination()
    return requests.hourly_outcomes(target).read()


def stream_city_demand(
    spark: SparkSession, data_dir: str, target: StreamTarget | None = None
) -> DataFrame:
    """Return daily request counts by city of origin."""
    target = target or _create_scratch_target(spark)
    request_stream = read_stream(spark, data_dir, "address_requests")
    requests.start_city_demand_stream(
        request_stream, read_units(spark, data_dir), target
    ).awaitTermination()
    return requests.city_demand(target).read()


def _create_scratch_target(spark: SparkSession) -> StreamTarget:
    return StreamTarget(spark, scratch_path(spark, "stream"))
