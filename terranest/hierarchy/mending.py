"""Repair a stored release so that every unit and road has one ancestor chain consistent with its geometry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.functions.anchors import area_anchor, line_anchor
from terranest.hierarchy.build import deduplicate_units
from terranest.levels import (
    CHILD_LEVELS,
    COUNTRY,
    PARENT_LEVELS,
    UNIT_COLUMNS,
    at_level,
    child_level,
    recorded_parent_id,
    explode_recorded_units,
)
from terranest.operators.containment import containment_join
from terranest.operators.joins import skew_safe_join, union_by_name
from terranest.runtime.scratch import materialise
from terranest.sources.tables import Release

_UNIT_KEY = ["hierarchy_level", "id"]


def repair_release(release: Release) -> Release:
    """Deduplicate a release by id and drop the units that no retained unit one level up contains.

    A unit's parent must contain its anchor. A road is assigned to the deepest unit that contains its
    midpoint. Ties are broken by preferring a unit that the rows already reference, then the lowest id.
    """
    units = materialise(deduplicate_units(release.units, "name", "geom"))
    chains = _resolve_ancestor_chains(units, release.units)
    valid_units = units.join(chains, _UNIT_KEY)

    roads = release.roads.drop(*UNIT_COLUMNS)
    midpoints = roads.select("id", line_anchor()).distinct()
    candidates = containment_join(
        midpoints, valid_units.selectExpr("hierarchy_level", "id AS unit_id", "geom")
    )
    recorded = release.roads.select(
        "id", explode_recorded_units(), F.lit(True).alias("is_recorded")
    )
    best_expr = F.expr(
        "min(struct(-hierarchy_level, is_recorded IS NULL, unit_id, hierarchy_level)) AS best"
    )
    best_matches = (
        candidates.join(recorded, [*_UNIT_KEY, "unit_id"], "left")
        .groupBy("id")
        .agg(best_expr)
    )
    assignments = best_matches.select("id", "best.unit_id", "best.hierarchy_level")
    road_chains = skew_safe_join(
        assignments,
        chains.withColumnRenamed("id", "unit_id"),
        ["unit_id", "hierarchy_level"],
    )
    return Release(
        valid_units,
        roads.dropDuplicates(["id"]).join(
            road_chains.select("id", *UNIT_COLUMNS), "id", "left"
        ),
    )


def diff_releases(before: Release, after: Release) -> DataFrame:
    """Return each ``after`` row's table, id, name and unit ids, flagged if any ``before`` row had other unit ids."""
    new, old = (
        _union_release_tables(release).withColumn("ids", F.array(*UNIT_COLUMNS))
        for release in (after, before)
    )
    old_bounds = old.groupBy("table_name", "id").agg(
        F.min("ids").alias("lowest"), F.max("ids").alias("highest")
    )
    return new.join(old_bounds, ["table_name", "id"]).selectExpr(
        "table_name",
        "id",
        "name",
        *UNIT_COLUMNS,
        "ids != lowest OR ids != highest AS is_changed",
    )


def _resolve_ancestor_chains(units: DataFrame, stored_units: DataFrame) -> DataFrame:
    """Resolve one chain per retained unit, top-down, with its own and its ancestors' ids in the per-level columns."""
    parents = units.filter(at_level(*PARENT_LEVELS)).select(child_level(), "id", "geom")
    anchors = units.filter(at_level(*CHILD_LEVELS)).select(*_UNIT_KEY, area_anchor())
    matched = containment_join(
        anchors,
        parents.toDF("hierarchy_level", "parent_id", "geom"),
        on=["hierarchy_level"],
    )
    recorded = stored_units.select(
        *_UNIT_KEY,
        recorded_parent_id().alias("parent_id"),
        F.lit(True).alias("is_recorded"),
    )
    candidates = materialise(
        matched.drop("x", "y").join(recorded, [*_UNIT_KEY, "parent_id"], "left")
    )

    chains = [
        units.filter(at_level(COUNTRY)).selectExpr(
            *_UNIT_KEY, f"id AS {COUNTRY.id_column}"
        )
    ]
    for level in CHILD_LEVELS:
        parent_chains = (
            chains[-1].drop("hierarchy_level").withColumnRenamed("id", "parent_id")
        )
        best_expr = F.min(
            F.struct(F.isnull("is_recorded"), *parent_chains.columns)
        ).alias("best")
        best_matches = (
            skew_safe_join(
                candidates.filter(at_level(level)), parent_chains, "parent_id"
            )
            .groupBy(*_UNIT_KEY)
            .agg(best_expr)
        )
        ancestor_columns = (f"best.{column}" for column in parent_chains.columns[1:])
        chains.append(
            materialise(
                best_matches.selectExpr(
                    *_UNIT_KEY, *ancestor_columns, f"id AS {level.id_column}"
                )
            )
        )
    return union_by_name(chains)


def _union_release_tables(release: Release) -> DataFrame:
    return union_by_name(
        df.withColumn("table_name", F.lit(name))
        for name, df in release.by_name().items()
    )
