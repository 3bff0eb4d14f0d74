"""Query entry points that run the place jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from terranest.hierarchy.build import build_hierarchy, get_unit_areas
from terranest.operators import containment
from terranest.places import linking, proximity
from terranest.sources.tables import read_table


def containment_join(
    spark: SparkSession, data_dir: str, how: str = "left"
) -> DataFrame:
    """Join each place point to every boundary that contains it, with nulls if there is no match.

    ``how="inner"`` returns only matched pairs and ``how="anti"`` only unmatched places.
    """
    points = linking.select_place_points(_places(spark, data_dir)).select(
        "place_id", "x", "y"
    )
    areas = _read_boundaries(spark, data_dir).selectExpr(
        "id AS boundary_id", "hierarchy_level", "geom"
    )
    return containment.containment_join(points, areas, how, key=["place_id"]).drop(
        "x", "y"
    )


def place_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every place with the deepest hierarchy unit that contains it."""
    boundaries = _read_boundaries(spark, data_dir)
    return linking.build_gazetteer(
        _places(spark, data_dir),
        get_unit_areas(build_hierarchy(boundaries), boundaries),
    )


def place_boundary_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each boundary to a place point with the same name that can serve as its centre."""
    return linking.match_boundary_centres(
        _read_boundaries(spark, data_dir), _places(spark, data_dir)
    )


def unit_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a name for each unnamed boundary."""
    return linking.find_name_candidates(
        _read_boundaries(spark, data_dir), _places(spark, data_dir)
    )


def unmapped_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the villages and hamlets that have no locality boundary."""
    return linking.find_unmapped_settlements(
        _read_boundaries(spark, data_dir), _places(spark, data_dir)
    )


def road_nearest_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest named settlement for each road."""
    return proximity.find_nearest_settlement(
        read_table(spark, data_dir, "osm_roads"), _places(spark, data_dir)
    )


def duplicate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the place points that duplicate a place with the same name within 500 metres."""
    return proximity.find_duplicate_places(_places(spark, data_dir))


def settlement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group place points into built-up areas by single-linkage clustering with a 1 km threshold."""
    return proximity.cluster_settlements(_places(spark, data_dir))


def settlement_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each neighborhood into Voronoi catchments for its villages and hamlets."""
    return proximity.compute_settlement_catchments(
        _read_boundaries(spark, data_dir), _places(spark, data_dir)
    )


def _read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "osm_boundaries")


def _places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "osm_places")
