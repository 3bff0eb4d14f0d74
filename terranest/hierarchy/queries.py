"""Queries that build the hierarchy levels and run release checks against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from terranest.functions.anchors import area_anchor
from terranest.hierarchy import build, checks, profile
from terranest.levels import (
    BLOC,
    CITY,
    COUNTRY,
    LOCALITY,
    MUNICIPALITY,
    NEIGHBORHOOD,
    PROVINCE,
    Level,
    at_level,
)
from terranest.sources.graph_csv import VERTEX_FILES, parse_records
from terranest.sources.tables import Release, read_table, read_units

_CITY_COLUMNS = ["id", "name", "province_id", "country_id"]


def area_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each boundary's anchor, the interior point used to find its parent."""
    return read_table(spark, data_dir, "osm_boundaries").select("id", area_anchor())


def country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all level-2 boundaries."""
    return _preview_level_table(spark, data_dir, COUNTRY)


def province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level-4 boundaries located in a country."""
    return _preview_level_table(spark, data_dir, PROVINCE)


def city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level-6 boundaries located in a province, plus the mirrored capital, deduplicated by id."""
    return _preview_level_table(spark, data_dir, CITY)


def municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level-7 boundaries located in a real or mirrored city."""
    return _preview_level_table(spark, data_dir, MUNICIPALITY)


def neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level-8 boundaries located in a municipality."""
    return _preview_level_table(spark, data_dir, NEIGHBORHOOD)


def locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level-9 boundaries located in a neighborhood."""
    return _preview_level_table(spark, data_dir, LOCALITY)


def bloc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level-10 boundaries located in a locality. Blocs do not store a municipality id."""
    return _preview_level_table(spark, data_dir, BLOC)


def city_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate province and country for each real city, before deduplication."""
    return build.find_city_candidates(
        build.build_parent_links(_read_boundaries_through_level(spark, data_dir, CITY))
    ).select(*_CITY_COLUMNS)


def city_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city rows created by mirroring the capital province."""
    return build.build_city_mirrors(
        build.build_parent_links(
            _read_boundaries_through_level(spark, data_dir, PROVINCE)
        )
    ).select(*_CITY_COLUMNS)


def city_mirror_when_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city table, mirroring every province that has no real city."""
    mirror = build.CityMirror(names=None, only_if_missing=True)
    links = build.build_parent_links(
        _read_boundaries_through_level(spark, data_dir, CITY), mirror
    )
    return build.cities(links, mirror).select(*_CITY_COLUMNS, "is_mirror")


def level_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw boundaries per level."""
    return checks.count_boundaries_by_level(
        read_table(spark, data_dir, "osm_boundaries")
    )


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the eight domain tables."""
    return checks.table_sizes(Release.read(spark, data_dir)).drop("position")


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per level, the stored units located outside every parent-level unit."""
    return checks.orphan_counts(read_units(spark, data_dir)).drop("position")


def key_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return null or duplicate ids in the domain tables and vertex files. With ``strict``, raise if any exist."""
    records = parse_records(
        read_table(spark, data_dir, "graph_csv_records"), VERTEX_FILES
    )
    vertex_keys = records.filter("status = 'ok'").select("file_name", "id")
    return checks.find_key_violations(
        checks.get_release_keys(Release.read(spark, data_dir)).union(vertex_keys),
        strict,
    )


def parent_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored units with invalid parent or ancestor ids, and the reason for each."""
    return checks.parent_link_audit(read_units(spark, data_dir))


def road_chain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored roads whose unit ids match no ancestor chain in the stored hierarchy."""
    return checks.road_chain_conflicts(Release.read(spark, data_dir))


def unit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored unit's area, border length, child count and road statistics."""
    return profile.unit_profile(Release.read(spark, data_dir))


def _read_boundaries_through_level(
    spark: SparkSession, data_dir: str, level: Level
) -> DataFrame:
    """Read the raw boundaries down to ``level``, skipping the far more numerous deeper ones."""
    return read_table(spark, data_dir, "osm_boundaries").filter(
        f"hierarchy_level <= {level.number}"
    )


def _preview_level_table(spark: SparkSession, data_dir: str, level: Level) -> DataFrame:
    """Return the table that a rebuild would write for ``level``, without geometry."""
    chains = build.build_hierarchy(
        _read_boundaries_through_level(spark, data_dir, level)
    ).filter(at_level(level))
    return chains.select(
        "id",
        "name",
        "hierarchy_level",
        *(ancestor.id_column for ancestor in level.ancestors),
    )
