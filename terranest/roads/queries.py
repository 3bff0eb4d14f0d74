"""Road jobs exposed as queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from terranest.functions.anchors import line_anchor
from terranest.functions.geometry import vertex_count
from terranest.hierarchy.build import build_hierarchy, get_unit_areas
from terranest.levels import deepest_id
from terranest.roads import anchoring, crossings, network, statistics
from terranest.sources.tables import Elements, Release, read_roads, read_table


def named_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roads that have a name or a route number, with normalised text."""
    return _named(spark, data_dir).withColumn("n_vertices", vertex_count()).drop("geom")


def road_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the midpoint of each named or numbered road."""
    return _named(spark, data_dir).select("*", line_anchor()).drop("geom")


def road_admin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each named or numbered road with the unit containing its midpoint at each level, and the deepest one."""
    boundaries = read_table(spark, data_dir, "osm_boundaries")
    roads = anchoring.assign_roads_to_units(
        _named(spark, data_dir), get_unit_areas(build_hierarchy(boundaries), boundaries)
    )
    return roads.drop("geom").withColumn("deepest_id", deepest_id())


def road_units_crossed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every unit that each stored road crosses, with the road length inside it."""
    return crossings.find_units_crossed(Release.read(spark, data_dir))


def road_deepest_intersected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deepest unit that each stored road intersects."""
    return crossings.find_deepest_intersected(Release.read(spark, data_dir))


def road_length_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return road count and length by class for each city, province and country, and overall."""
    return statistics.rollup_road_lengths(read_roads(spark, data_dir))


def street_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unit and street name."""
    return statistics.street_directory(Release.read(spark, data_dir))


def approx_street_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct street names in each unit."""
    return statistics.approx_street_counts(read_roads(spark, data_dir))


def approx_road_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of road length for each class."""
    return statistics.approx_length_quantiles(read_table(spark, data_dir, "osm_roads"))


def road_network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the routable network."""
    return network.build_network_edges(Elements.read(spark, data_dir)).drop("x", "y")


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component that each road belongs to."""
    return network.find_road_components(Elements.read(spark, data_dir))


def street_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge connected ways with the same name into streets."""
    return network.merge_streets(Elements.read(spark, data_dir))


def road_distance_to_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the road distance from each junction to the nearest city, town or suburb."""
    return network.compute_distance_to_centre(Elements.read(spark, data_dir))


def _named(spark: SparkSession, data_dir: str) -> DataFrame:
    return anchoring.filter_named_roads(read_table(spark, data_dir, "osm_roads"))
