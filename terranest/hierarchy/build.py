"""Build the administrative hierarchy from raw boundaries.

A unit is a child of every unit one level up that strictly contains its anchor point, so it may
extend beyond its parent. Orphaned units are dropped along with their descendants. A single spatial
join finds the parents for all levels; the remaining steps are equi-joins on ids.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terranest.functions.anchors import area_anchor
from terranest.functions.text import normalise_text
from terranest.levels import (
    ANCESTOR_COLUMNS,
    CHILD_LEVELS,
    CITY,
    COUNTRY,
    DEEPEST_FIRST,
    LEVELS,
    PARENT_LEVELS,
    PROVINCE,
    Level,
    at_level,
    case_by_level,
    child_level,
)
from terranest.operators.containment import containment_join
from terranest.operators.joins import skew_safe_join, union_by_name
from terranest.runtime.scratch import materialise


@dataclass(frozen=True)
class CityMirror:
    """Configures which provinces are mirrored as cities with the same id and geometry.

    ``names`` lists normalised province names, or is ``None`` for all provinces. With
    ``only_if_missing``, a province that already contains a real city is not mirrored.
    """

    # The capital is a city in its own right, but is mapped only as a province.
    names: tuple[str, ...] | None = ("kinshasa",)
    only_if_missing: bool = False

    def selects(self, name: Column) -> Column:
        """Return whether a province with this normalised name is eligible for mirroring."""
        return F.lit(True) if self.names is None else name.isin(*self.names)


MIRROR_CAPITAL = CityMirror()


def build_parent_links(
    boundaries: DataFrame, mirror: CityMirror = MIRROR_CAPITAL
) -> DataFrame:
    """Link each boundary to every raw boundary one level up that contains it. Countries get a null parent.

    The output columns are ``hierarchy_level``, ``id``, the normalised ``name`` and ``parent_id``.
    """
    unit_columns = ["hierarchy_level", "id", normalise_text("name").alias("name")]
    children = boundaries.filter(at_level(*CHILD_LEVELS)).select(
        *unit_columns, area_anchor()
    )
    mirrored = boundaries.filter(
        at_level(PROVINCE) & mirror.selects(normalise_text("name"))
    )
    parents = (
        boundaries.filter(at_level(*PARENT_LEVELS))
        .unionByName(mirrored.withColumn("hierarchy_level", F.lit(CITY.number)))
        .select(
            child_level().alias("hierarchy_level"),
            F.col("id").alias("parent_id"),
            "geom",
        )
    )
    links = containment_join(children, parents, on=["hierarchy_level"]).drop("x", "y")
    return materialise(
        union_by_name(
            [links, boundaries.filter(at_level(COUNTRY)).select(*unit_columns)]
        )
    )


def find_city_candidates(links: DataFrame) -> DataFrame:
    """Return one row per real city and candidate (province, country) ancestor chain."""
    return _join_ancestor(
        _get_links_at_level(links, CITY), _get_links_at_level(links, PROVINCE), PROVINCE
    )


def build_city_mirrors(
    links: DataFrame, mirror: CityMirror = MIRROR_CAPITAL
) -> DataFrame:
    """Return a city row for each mirrored province and each of its parent countries."""
    mirrored = (
        _get_links_at_level(links, PROVINCE)
        .filter(mirror.selects(F.col("name")))
        .withColumns(
            {"hierarchy_level": F.lit(CITY.number), "province_id": F.col("id")}
        )
    )
    if mirror.only_if_missing:
        return mirrored.join(
            _get_links_at_level(links, CITY).select("province_id").distinct(),
            "province_id",
            "anti",
        )
    return mirrored


def cities(links: DataFrame, mirror: CityMirror = MIRROR_CAPITAL) -> DataFrame:
    """Return real and mirrored cities, deduplicated by id, keeping the lowest (province id, country id)."""
    real = find_city_candidates(links).selectExpr("*", "false AS is_mirror")
    mirrored = build_city_mirrors(links, mirror).selectExpr("*", "true AS is_mirror")
    return (
        real.unionByName(mirrored)
        .groupBy("hierarchy_level", "id", "name", "is_mirror")
        .agg(F.expr("min(struct(province_id, country_id)) AS chain"))
        .select("hierarchy_level", "id", "name", "chain.*", "is_mirror")
    )


def build_unit_chains(
    links: DataFrame, mirror: CityMirror = MIRROR_CAPITAL
) -> DataFrame:
    """Return one row per retained unit and ancestor chain, given the output of ``build_parent_links``.

    Blocs do not store a municipality id, so chains that differ only in municipality yield duplicate rows.
    Levels are joined bottom-up and unioned into the result at each step, so every link is used once.
    """
    chains = _get_links_at_level(links, DEEPEST_FIRST[0])
    for level in DEEPEST_FIRST[1 : DEEPEST_FIRST.index(CITY) + 1]:
        units = (
            cities(links, mirror).drop("is_mirror")
            if level == CITY
            else _get_links_at_level(links, level)
        )
        chains = union_by_name([_join_ancestor(chains, units, level), units])
    chains = union_by_name(
        [
            chains,
            _get_links_at_level(links, PROVINCE),
            links.filter(at_level(COUNTRY)).drop("parent_id"),
        ]
    )
    return chains.select(
        "hierarchy_level", "id", "name", *map(_null_unless_recorded, ANCESTOR_COLUMNS)
    )


def build_hierarchy(
    boundaries: DataFrame, mirror: CityMirror = MIRROR_CAPITAL
) -> DataFrame:
    """Build ancestor chains from raw boundaries. See ``build_unit_chains``."""
    return build_unit_chains(build_parent_links(boundaries, mirror), mirror)


def with_geometry(units: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Join each unit to its boundary's ``geom``. A mirrored city gets the geometry of its province."""
    return units.join(boundaries.select("id", "geom"), "id")


def get_unit_areas(chains: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return one row per retained unit, with ``id``, ``hierarchy_level``, ``name`` and ``geom``."""
    return with_geometry(
        materialise(chains.select("hierarchy_level", "id", "name").distinct()),
        boundaries,
    )


def deduplicate_units(units: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate stored units by level and id. ``columns`` must be constant per unit, like ``name`` or ``geom``."""
    return units.select("hierarchy_level", "id", *columns).dropDuplicates(
        ["hierarchy_level", "id"]
    )


def _get_links_at_level(links: DataFrame, level: Level) -> DataFrame:
    return links.filter(at_level(level)).withColumnRenamed(
        "parent_id", level.parent.id_column
    )


def _join_ancestor(descendants: DataFrame, units: DataFrame, level: Level) -> DataFrame:
    """Inner join ``descendants`` to their ancestor at ``level`` in ``units``, adding its ancestor ids."""
    ancestors = units.drop("hierarchy_level", "name").withColumnRenamed(
        "id", level.id_column
    )
    return skew_safe_join(descendants, ancestors, level.id_column)


def _null_unless_recorded(column: str) -> Column:
    levels_with_column = [
        level
        for level in LEVELS
        if column in (ancestor.id_column for ancestor in level.ancestors)
    ]
    return case_by_level(lambda level: column, levels_with_column).alias(column)
