"""Read-only data quality checks for a stored release."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terranest.functions.anchors import area_anchor
from terranest.hierarchy.build import deduplicate_units
from terranest.levels import (
    CHILD_LEVELS,
    LEVELS,
    PARENT_LEVELS,
    Level,
    at_level,
    case_by_level,
    child_level,
    deepest_id,
    deepest_level,
    level_table_name,
    recorded_parent_id,
)
from terranest.operators.containment import containment_join
from terranest.operators.joins import skew_safe_join
from terranest.sources.tables import Release

ORPHAN_LEVELS = CHILD_LEVELS[:-1]


class KeyViolationError(ValueError):
    """Raised when a table's primary key contains null or duplicate ids."""


def count_boundaries_by_level(boundaries: DataFrame) -> DataFrame:
    """Count raw boundaries per level, including unused levels, sorted by level."""
    return (
        boundaries.groupBy("hierarchy_level")
        .agg(F.count("*").alias("cnt"))
        .orderBy("hierarchy_level")
    )


def get_release_keys(release: Release) -> DataFrame:
    """Return the ``table_name`` and ``id`` of every row in the eight domain tables."""
    units = release.units.select(level_table_name().alias("table_name"), "id").filter(
        "table_name IS NOT NULL"
    )
    return units.union(release.roads.selectExpr("'road'", "id"))


def table_sizes(release: Release) -> DataFrame:
    """Return the row count (``cnt``) of each domain table (``item``). Empty tables report 0."""
    return _count_expected_items(
        get_release_keys(release).select("table_name"),
        [*(level.table for level in LEVELS), "road"],
    )


def orphan_counts(units: DataFrame) -> DataFrame:
    """Count rows whose anchor is outside every parent-level unit, for each level from province to locality."""
    children = units.filter(at_level(*ORPHAN_LEVELS))
    anchors = deduplicate_units(children.select("*", area_anchor()), "x", "y")
    parents = _get_parent_areas(units, [level.parent for level in ORPHAN_LEVELS])
    matched = containment_join(anchors, parents, on=["hierarchy_level"])
    orphans = children.join(matched, ["hierarchy_level", "id"], "anti")
    labels = {level: f"{level.table}->{level.parent.table}" for level in ORPHAN_LEVELS}
    return _count_expected_items(
        orphans.select(case_by_level(lambda level: repr(labels[level]), labels)),
        labels.values(),
    )


def find_key_violations(keys: DataFrame, strict: bool = False) -> DataFrame:
    """Return the null or duplicate ids in a DataFrame of ``table_name`` and ``id``, with their count ``cnt``.

    With ``strict``, any violation raises ``KeyViolationError``.
    """
    violations = (
        keys.groupBy("table_name", "id")
        .agg(F.count("*").alias("cnt"))
        .filter("cnt > 1 OR id IS NULL")
    )
    if strict and (message := describe_violations(violations)):
        raise KeyViolationError(message)
    return violations


def describe_violations(violations: DataFrame) -> str:
    """Return a one-line summary of key violations per table, or an empty string if there are none."""
    per_table = (
        violations.groupBy("table_name").agg(F.count("*"), F.min("id")).collect()
    )
    return "; ".join(
        f"{table}: {count} repeated ids, such as {sample_id}"
        for table, count, sample_id in sorted(per_table)
    )


def parent_link_audit(units: DataFrame) -> DataFrame:
    """Return parent links that are null, dangling, or inconsistent with the geometry or the parent's ancestors.

    ``orphan_counts`` accepts any containing parent; this validates the one each row references. ``problem`` is
    the first of ``no_parent_id``, ``parent_missing``, ``outside_parent`` and ``ancestors_differ`` that
    applies.
    """
    link_key = ["parent_id", "hierarchy_level"]
    children = units.filter(at_level(*CHILD_LEVELS)).withColumn(
        "parent_id", recorded_parent_id()
    )
    parent_chain_key = case_by_level(
        lambda level: _chain_join_key(level.ancestors[1:]), CHILD_LEVELS
    ).alias("chain")
    links = children.select(*link_key, "id", parent_chain_key).distinct()

    anchors = children.select(*link_key, "id", area_anchor()).distinct()
    contained = containment_join(
        anchors, _get_parent_areas(units, PARENT_LEVELS), on=link_key
    ).drop("x", "y")
    chains = (
        units.withColumns({"hierarchy_level": child_level(), "parent_id": F.col("id")})
        .select(*link_key, parent_chain_key)
        .distinct()
    )
    for flag, lookup in {
        "is_known": chains.select(*link_key).distinct(),
        "is_inside": contained,
        "agrees": chains,
    }.items():
        links = skew_safe_join(
            links, lookup.withColumn(flag, F.lit(True)), lookup.columns, "left"
        )
    problem = """CASE WHEN parent_id IS NULL THEN 'no_parent_id'
                      WHEN is_known IS NULL THEN 'parent_missing'
                      WHEN is_inside IS NULL THEN 'outside_parent'
                      WHEN agrees IS NULL THEN 'ancestors_differ' END AS problem"""
    return (
        links.selectExpr("hierarchy_level", "id", "parent_id", problem)
        .filter("problem IS NOT NULL")
        .distinct()
    )


def road_chain_conflicts(release: Release) -> DataFrame:
    """Return roads whose deepest unit is missing or has different ancestor ids than the road.

    Each level of a road is looked up independently, so conflicts arise where a unit extends beyond its parent.
    ``problem`` is ``unit_missing`` or ``chain_differs``.
    """
    unit_key = ["unit_id", "hierarchy_level"]
    road_chains = (
        release.roads.withColumns(
            {"unit_id": deepest_id(), "hierarchy_level": deepest_level()}
        )
        .filter("unit_id IS NOT NULL")
        .select(F.col("id").alias("road_id"), *unit_key, _ancestor_chain_key())
    )
    unit_chains = (
        release.units.withColumnRenamed("id", "unit_id")
        .select(*unit_key, _ancestor_chain_key())
        .distinct()
    )
    conflicts = skew_safe_join(road_chains, unit_chains, [*unit_key, "chain"], "anti")
    known_units = (
        unit_chains.select(*unit_key)
        .distinct()
        .withColumn("problem", F.lit("chain_differs"))
    )
    return (
        skew_safe_join(conflicts, known_units, unit_key, "left")
        .selectExpr(
            "road_id",
            "hierarchy_level",
            "unit_id",
            "coalesce(problem, 'unit_missing') AS problem",
        )
        .distinct()
    )


def _get_parent_areas(units: DataFrame, levels: Iterable[Level]) -> DataFrame:
    """Return ``parent_id`` and ``geom`` for the units at ``levels``, keyed by their children's level."""
    areas = deduplicate_units(units.filter(at_level(*levels)), "geom")
    return areas.select(
        child_level().alias("hierarchy_level"), F.col("id").alias("parent_id"), "geom"
    )


def _chain_join_key(levels: list[Level]) -> str:
    """Return SQL that combines the id columns of ``levels`` into one null-safe join key."""
    return f"CAST(array({', '.join(level.id_column for level in levels)}) AS array<bigint>)"


def _ancestor_chain_key() -> Column:
    return case_by_level(lambda level: _chain_join_key(level.ancestors)).alias("chain")


def _count_expected_items(items: DataFrame, expected: Iterable[str]) -> DataFrame:
    """Count each expected ``item`` in a single-column DataFrame, including its ``position`` in ``expected``."""
    zeros = items.sparkSession.tvf.posexplode(F.lit(list(expected))).selectExpr(
        "col AS item", "0 AS cnt", "pos"
    )
    ones = items.toDF("item").selectExpr("item", "1", "NULL")
    return (
        zeros.union(ones)
        .groupBy("item")
        .agg(F.sum("cnt").alias("cnt"), F.min("pos").alias("position"))
    )
