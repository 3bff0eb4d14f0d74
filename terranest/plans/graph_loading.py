"""Graph job: export a release to four CSV files and load them into vertex and edge tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from terranest.graph import model
from terranest.graph.audit import classify_records
from terranest.graph.export import build_graph_records
from terranest.operators.joins import union_by_name
from terranest.runtime.scratch import materialise, materialise_with_cleanup
from terranest.sources.csv_records import with_line_numbers
from terranest.sources.graph_csv import (
    ADMIN_EDGES,
    ADMIN_NODES,
    GRAPH_FILES,
    ROAD_ADMIN_EDGES,
    ROADS,
    GraphRecords,
    filter_valid_records,
    parse_records,
    read_file,
    read_graph_csv,
    write_graph_csv,
)
from terranest.sources.tables import Release, read_table, write_tables

log = logging.getLogger(__name__)


def export_graph(release: Release, csv_folder: str) -> GraphRecords:
    """Overwrite the four CSV outputs in ``csv_folder``, and return their records as read back."""
    write_graph_csv(build_graph_records(release), csv_folder)
    return read_graph_csv(release.units.sparkSession, csv_folder)


def load_graph(
    records: GraphRecords, target: str, latest_unit: str = "sequence"
) -> model.Graph:
    """Overwrite the graph in ``target``, keeping each unit's record with the highest ``latest_unit`` column value."""
    spark = records[ROADS].sparkSession
    vertices = {
        "admin_vertices": model.admin_vertices(records[ADMIN_NODES], latest_unit),
        "road_vertices": model.road_vertices(records[ROADS]),
    }
    write_tables(vertices, target)
    admins, roads = (read_table(spark, target, name) for name in vertices)
    edges = {
        "has_child_edges": model.has_child_edges(records[ADMIN_EDGES], admins),
        "in_admin_edges": model.in_admin_edges(
            records[ROAD_ADMIN_EDGES], roads, admins
        ),
    }
    write_tables(edges, target)
    return model.Graph.read(spark, target)


def load_graph_with_audit(
    spark: SparkSession, csv_folder: str, target: str
) -> DataFrame:
    """Overwrite the graph in ``target`` from external CSV files, and return the ``classify_records`` result.

    Later lines take precedence. Counts of bad and dangling records are logged, and those records
    overwrite the ``quarantined_records`` table with their file name, line number and raw text.
    Line numbers continue across the parts of a file.
    """

    def load_and_audit() -> DataFrame:
        records = with_line_numbers(
            union_by_name(read_file(spark, csv_folder, file) for file in GRAPH_FILES),
            per="file_name",
        )
        graph = load_graph(filter_valid_records(records), target)
        outcomes = materialise(
            classify_records(materialise(parse_records(records)), graph)
        )
        rejected = outcomes.filter("outcome IN ('bad', 'dangling')")
        raw_lines = records.withColumnRenamed("record_id", "line_no")
        write_tables(
            {"quarantined_records": rejected.join(raw_lines, ["file_name", "line_no"])},
            target,
        )
        for file_name, outcome, count in sorted(
            rejected.groupBy("file_name", "outcome").count().collect()
        ):
            log.warning("%s: skipped %d %s records", file_name, count, outcome)
        return outcomes

    return materialise_with_cleanup(spark, load_and_audit)


def refresh_graph(release: Release, csv_folder: str, target: str) -> model.Graph:
    """Export a release to CSV and load it as a graph. If the export fails, the stored graph is unchanged.

    Part files are unordered, so a mirrored unit is deduplicated by keeping its deepest-level record.
    """
    return load_graph(
        export_graph(release, csv_folder), target, latest_unit="hierarchy_level"
    )
