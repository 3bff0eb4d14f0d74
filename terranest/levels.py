"""The seven administrative levels and their table names, column names and graph labels."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Level:
    """An administrative level: its OpenStreetMap ``admin_level``, table name, and ancestors its schema omits."""

    number: int
    table: str
    omits: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        return f"{self.table}_id"

    @property
    def name_column(self) -> str:
        return f"{self.table}_name"

    @property
    def label(self) -> str:
        return self.table.capitalize()

    @property
    def edge_type(self) -> str:
        return f"HAS_{self.table.upper()}"

    @property
    def ancestors(self) -> list[Level]:
        """The ancestor levels whose ids are stored on units of this level, nearest first."""
        return [
            level
            for level in DEEPEST_FIRST
            if level.number < self.number and level.table not in self.omits
        ]

    @property
    def parent(self) -> Level:
        return self.ancestors[0]

    @property
    def child(self) -> Level:
        return LEVELS[LEVELS.index(self) + 1]


COUNTRY = Level(2, "country")
PROVINCE = Level(4, "province")
CITY = Level(6, "city")
MUNICIPALITY = Level(7, "municipality")
NEIGHBORHOOD = Level(8, "neighborhood")
LOCALITY = Level(9, "locality")
BLOC = Level(10, "bloc", omits=("municipality",))

LEVELS = (COUNTRY, PROVINCE, CITY, MUNICIPALITY, NEIGHBORHOOD, LOCALITY, BLOC)
DEEPEST_FIRST = LEVELS[::-1]
PARENT_LEVELS = LEVELS[:-1]
CHILD_LEVELS = LEVELS[1:]

UNIT_COLUMNS = [level.id_column for level in DEEPEST_FIRST]
ANCESTOR_COLUMNS = UNIT_COLUMNS[1:]


def at_level(*levels: Level) -> Column:
    """Return a predicate that matches rows whose ``hierarchy_level`` is one of ``levels``."""
    return F.expr(
        f"hierarchy_level IN ({', '.join(str(level.number) for level in levels)})"
    )


def case_by_level(
    to_sql: Callable[[Level], object], levels: Iterable[Level] = LEVELS
) -> Column:
    """Build a CASE expression on ``hierarchy_level`` that yields ``to_sql(level)``, or null for other levels."""
    branches = " ".join(f"WHEN {level.number} THEN {to_sql(level)}" for level in levels)
    return F.expr(f"CASE hierarchy_level {branches} END")


def level_table_name() -> Column:
    """Return the table name for a row's level."""
    return case_by_level(lambda level: repr(level.table))


def parent_level() -> Column:
    """Return a row's parent level number, or null for countries and unused levels."""
    return case_by_level(lambda level: level.parent.number, CHILD_LEVELS)


def child_level() -> Column:
    """Return a row's child level number, or null for blocs and unused levels."""
    return case_by_level(lambda level: level.child.number, PARENT_LEVELS)


def recorded_parent_id() -> Column:
    """Return the parent id stored on a unit row."""
    return case_by_level(lambda level: level.parent.id_column, CHILD_LEVELS)


def deepest_id() -> Column:
    """Return the id of the deepest unit referenced by a road row."""
    return F.coalesce(*UNIT_COLUMNS)


def deepest_level() -> Column:
    """Return the level of the deepest unit referenced by a road row."""
    branches = " ".join(
        f"WHEN {level.id_column} IS NOT NULL THEN {level.number}"
        for level in DEEPEST_FIRST
    )
    return F.expr(f"CASE {branches} END")


def explode_recorded_units() -> Column:
    """Unpivot a road row's seven unit columns into rows of ``hierarchy_level`` and nullable ``unit_id``."""
    structs = (
        f"struct({level.number} AS hierarchy_level, {level.id_column} AS unit_id)"
        for level in LEVELS
    )
    return F.expr(f"inline(array({', '.join(structs)}))")
