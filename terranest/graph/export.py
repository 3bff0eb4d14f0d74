"""Export a release as graph records: one per stored row, including duplicates and dangling ids."""

from pyspark.sql import functions as F

from terranest.levels import (
    CHILD_LEVELS,
    LEVELS,
    at_level,
    case_by_level,
    deepest_id,
    level_table_name,
    recorded_parent_id,
)
from terranest.sources.graph_csv import (
    ADMIN_EDGES,
    ADMIN_NODES,
    ROAD_ADMIN_EDGES,
    ROADS,
    GraphRecords,
)
from terranest.sources.tables import Release


def build_graph_records(release: Release) -> GraphRecords:
    """Build the rows of the four graph files. Null strings are written as empty strings."""
    units = release.units.filter(at_level(*LEVELS))
    edge_type = case_by_level(lambda level: repr(level.edge_type), CHILD_LEVELS)
    return {
        ADMIN_NODES: units.select(
            "id", "name", "hierarchy_level", level_table_name().alias("type")
        ).fillna(""),
        ADMIN_EDGES: units.select(
            recorded_parent_id().alias("id"),
            F.col("id").alias("target_id"),
            edge_type.alias("type"),
        ).dropna(),
        ROADS: release.roads.select("id", "name", "ref", "highway").fillna(""),
        ROAD_ADMIN_EDGES: release.roads.select(
            "id", deepest_id().alias("target_id")
        ).dropna(),
    }
