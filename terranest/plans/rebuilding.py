"""Rebuild job: build the eight domain tables and the address views from raw boundaries and roads."""

import logging

from pyspark.sql import DataFrame, SparkSession

from terranest.addresses.views import address_labels, address_units
from terranest.hierarchy.build import (
    MIRROR_CAPITAL,
    CityMirror,
    build_hierarchy,
    get_unit_areas,
    with_geometry,
)
from terranest.hierarchy.checks import (
    describe_violations,
    find_key_violations,
    get_release_keys,
)
from terranest.levels import CITY, LEVELS, PROVINCE, Level, at_level
from terranest.operators.layout import cluster_spatially
from terranest.roads.anchoring import assign_roads_to_units, filter_named_roads
from terranest.runtime.parallel import run_concurrently
from terranest.runtime.scratch import materialise, scratch_scope
from terranest.sources.tables import Release, read_table, read_units, write_tables

log = logging.getLogger(__name__)


def rebuild(
    boundaries: DataFrame,
    raw_roads: DataFrame,
    target: str,
    mirror: CityMirror = MIRROR_CAPITAL,
    strict: bool = False,
    cluster_roads: bool = False,
) -> Release:
    """Overwrite the level tables, the road table and the address views in ``target``.

    Overlapping boundaries produce duplicate ids. These are logged as a warning or, with ``strict``,
    raise ``KeyViolationError`` after the tables are written so they can be inspected. ``cluster_roads``
    optimises the road table's layout for queries that filter by region or road class.
    """
    spark = boundaries.sparkSession
    with scratch_scope(spark):
        hierarchy = materialise(build_hierarchy(boundaries, mirror))

        def write_roads() -> None:
            roads = assign_roads_to_units(
                filter_named_roads(raw_roads), get_unit_areas(hierarchy, boundaries)
            )
            write_tables(
                {
                    "road": (
                        cluster_spatially(roads, "highway") if cluster_roads else roads
                    )
                },
                target,
            )

        def write_units() -> None:
            write_tables(
                {
                    level.table: _build_level_table(level, hierarchy, boundaries)
                    for level in LEVELS
                },
                target,
            )
            define_views(spark, target)
            _persist_views(spark, target)

        run_concurrently(spark, [write_roads, write_units])
    release = Release.read(spark, target)
    if violations := describe_violations(
        find_key_violations(get_release_keys(release), strict)
    ):
        log.warning("id is not unique in %s", violations)
    return release


def define_views(spark: SparkSession, folder: str) -> None:
    """Register the temp views ``address_units`` and ``address_units_flat`` over the level tables in ``folder``."""
    addresses = address_units(read_units(spark, folder))
    addresses.createOrReplaceTempView("address_units")
    address_labels(addresses).createOrReplaceTempView("address_units_flat")


def _persist_views(spark: SparkSession, folder: str) -> None:
    """Write the address views as tables for other applications, since temp views are session-scoped."""
    write_tables({"address_units": address_units(read_units(spark, folder))}, folder)
    write_tables(
        {
            "address_units_flat": address_labels(
                read_table(spark, folder, "address_units")
            )
        },
        folder,
    )


def _build_level_table(
    level: Level, hierarchy: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Return a level's rows with geometry, reading only the raw levels that the geometry can come from."""
    source_level_filter = at_level(CITY, PROVINCE) if level == CITY else at_level(level)
    return with_geometry(
        hierarchy.filter(at_level(level)), boundaries.filter(source_level_filter)
    )
