"""Import steps exposed as queries over a data directory, with geometries summarised as scalar columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terranest.extract import assembly, features
from terranest.functions.geometry import (
    BBOX_COLUMNS,
    planar_area,
    planar_length,
    ring_count,
    vertex_count,
)
from terranest.functions.sphere import mercator_x, mercator_y
from terranest.functions.text import element_text_columns
from terranest.sources.pbf import scan_extract
from terranest.sources.tables import Elements, read_table, table_path


def pbf_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated elements of the PBF extract, with nested columns serialised as strings."""
    elements = scan_extract(spark, table_path(data_dir, "osm_pbf_blocks"))
    serialised = elements.select(
        "element_type", "id", "lon", "lat", *element_text_columns()
    )
    return serialised.dropDuplicates(["element_type", "id"])


def node_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's position in degrees and in Web Mercator metres."""
    positions = assembly.get_node_positions(read_table(spark, data_dir, "osm_nodes"))
    return positions.withColumns({"x": mercator_x("lon"), "y": mercator_y("lat")})


def way_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoints, vertex count, length and bounding box of each way's line."""
    lines = assembly.way_lines(
        read_table(spark, data_dir, "osm_ways"),
        read_table(spark, data_dir, "osm_nodes"),
    )
    return lines.select(
        "id",
        "first_node",
        "last_node",
        F.expr("first_node = last_node AS is_closed"),
        vertex_count().alias("n_vertices"),
        planar_length().alias("planar_length"),
        *BBOX_COLUMNS,
    )


def relation_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shell count, hole count, area and bounding box of each relation with closed rings."""
    elements = Elements.read(spark, data_dir)
    lines = assembly.way_lines(
        assembly.filter_member_ways(elements.relations, elements.ways), elements.nodes
    )
    return assembly.build_relation_areas(elements.relations, lines).select(
        "id",
        F.size("geom.parts").alias("n_shells"),
        (ring_count() - F.size("geom.parts")).alias("n_holes"),
        planar_area().alias("planar_area"),
        *BBOX_COLUMNS,
    )


def extract_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the administrative boundaries at all levels."""
    boundaries = features.extract_boundaries(Elements.read(spark, data_dir))
    return boundaries.selectExpr(
        "id", "hierarchy_level", "name", "size(tags) AS n_tags", *BBOX_COLUMNS
    )


def extract_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all roads, including unnamed ones."""
    return features.extract_roads(Elements.read(spark, data_dir)).select(
        "id",
        "highway",
        "name",
        "ref",
        F.size("tags").alias("n_tags"),
        vertex_count().alias("n_vertices"),
        planar_length().alias("planar_length"),
    )


def extract_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all places: points, areas and lines."""
    return _summarize_places(features.extract_places(Elements.read(spark, data_dir)))


def extract_node_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places mapped as a single node, without reading the ways table."""
    return _summarize_places(
        features.extract_node_places(read_table(spark, data_dir, "osm_nodes"))
    )


def extract_way_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places mapped as a way, either an area or a line."""
    return _summarize_places(
        features.extract_way_places(Elements.read(spark, data_dir))
    )


def _summarize_places(places: DataFrame) -> DataFrame:
    return places.select(
        "id",
        "place",
        "name",
        "geom.kind",
        F.size("tags").alias("n_tags"),
        vertex_count().alias("n_vertices"),
        *BBOX_COLUMNS,
    )
