"""Query entry points that run the write jobs on a data directory. Each returns its output as read back.

Without a ``target`` they write to scratch space, which serves as a dry run.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from terranest.extract.features import list_features
from terranest.functions.geometry import BBOX_COLUMNS, ring_count, vertex_count
from terranest.functions.text import element_text_columns
from terranest.hierarchy.mending import diff_releases
from terranest.levels import ANCESTOR_COLUMNS, UNIT_COLUMNS
from terranest.operators.joins import union_by_name
from terranest.plans import (
    checking,
    cleaning,
    graph_loading,
    importing,
    publishing,
    rebuilding,
    workflow,
)
from terranest.runtime.parallel import run_concurrently
from terranest.runtime.scratch import scratch_path
from terranest.sources.graph_csv import filter_valid_records, list_records
from terranest.sources.tables import Elements, Features, Release, read_table, table_path


def import_extract(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Import the PBF extract and return one row per stored boundary, place and road."""
    extract_path = table_path(data_dir, "osm_pbf_blocks")
    return _list_features_with_bbox(
        importing.import_extract(
            spark, extract_path, target or scratch_path(spark, "import")
        )
    )


def rebuild_hierarchy(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the release from the raw features and return one row per stored unit and ancestor chain."""
    raw_tables = (
        read_table(spark, data_dir, name) for name in ("osm_boundaries", "osm_roads")
    )
    release = rebuilding.rebuild(*raw_tables, target or scratch_path(spark, "release"))
    return release.units.select("hierarchy_level", "id", "name", *ANCESTOR_COLUMNS)


def export_graph_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the release as four CSV outputs and return one row per record written."""
    exported = graph_loading.export_graph(
        Release.read(spark, data_dir), target or scratch_path(spark, "csv")
    )
    return list_records(
        {file: records.fillna("") for file, records in exported.items()}
    )


def load_graph(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the graph records and return one row per stored vertex and edge."""
    records = filter_valid_records(read_table(spark, data_dir, "graph_csv_records"))
    return graph_loading.load_graph(
        records, target or scratch_path(spark, "graph")
    ).listing()


def refresh_graph(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the graph from the release via CSV and return one row per stored vertex and edge."""
    target = target or scratch_path(spark, "graph")
    return graph_loading.refresh_graph(
        Release.read(spark, data_dir), f"{target}/csv", target
    ).listing()


def refresh_all(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the import, rebuild and graph stages on the PBF extract and return one row per vertex and edge."""
    extract_path = table_path(data_dir, "osm_pbf_blocks")
    return workflow.refresh_all(
        spark, extract_path, target or scratch_path(spark, "workflow")
    ).listing()


def check_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the four data quality reports for the release and return one row per count."""
    return checking.check(
        read_table(spark, data_dir, "osm_boundaries"), Release.read(spark, data_dir)
    )


def clean_release(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Repair the release's primary and foreign key violations and return one row per stored unit and road."""
    release = Release.read(spark, data_dir)
    return diff_releases(
        release,
        cleaning.clean_release(release, target or scratch_path(spark, "release")),
    )


def copy_domain_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Copy the release into the database named ``target`` and return the copied rows."""
    database_args = (
        (target,)
        if target
        else (f"release_{uuid.uuid4().hex}", scratch_path(spark, "database"))
    )
    copies = publishing.copy_domain_tables(
        Release.read(spark, data_dir), *database_args
    )
    combined = union_by_name(
        table.withColumn("table_name", F.lit(name)) for name, table in copies.items()
    )
    columns = [
        "table_name",
        "id",
        "name",
        "hierarchy_level",
        "ref",
        "highway",
        *UNIT_COLUMNS,
    ]
    return combined.select(*columns, vertex_count().alias("n_vertices"))


def publish_raw_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the raw tables as a dataset and return one row per feature restored from it."""
    dataset_dir = target or scratch_path(spark, "dataset")
    publishing.publish_raw_tables(Features.read(spark, data_dir), dataset_dir)
    restored = list_features(publishing.restore_raw_tables(spark, dataset_dir))
    return restored.withColumns(
        {"n_rings": ring_count(), "n_vertices": vertex_count()}
    ).drop("geom")


def _list_features_with_bbox(features: Features) -> DataFrame:
    return list_features(features).select("*", *BBOX_COLUMNS).drop("geom")
