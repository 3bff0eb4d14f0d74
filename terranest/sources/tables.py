"""Read and write Parquet tables, and define the table groups passed between jobs.

A table ``name`` is stored at ``folder/name.parquet``, or at ``folder/name`` if it is a versioned table
maintained by merges. This shared layout lets downstream jobs and queries read any job's output.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from terranest.levels import LEVELS, at_level
from terranest.operators.joins import union_by_name
from terranest.runtime import files
from terranest.runtime.parallel import run_concurrently
from terranest.schemas import TABLE_SCHEMAS
from terranest.sources.versioned import VersionedTable

ELEMENT_TYPES = ("node", "way", "relation")


def table_path(folder: str, name: str) -> str:
    """Return the path of an unversioned Parquet table."""
    return f"{folder}/{name}.parquet"


def table_columns(name: str) -> list[str]:
    """Return a table's column names in schema order."""
    return StructType.fromDDL(TABLE_SCHEMAS[name]).names


def versioned_table(spark: SparkSession, folder: str, name: str) -> VersionedTable:
    """Return the versioned table ``name``, keyed by ``id``, or by all columns if it has no ``id``."""
    columns = table_columns(name)
    return VersionedTable(
        spark,
        f"{folder}/{name}",
        TABLE_SCHEMAS[name],
        ("id",) if "id" in columns else tuple(columns),
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    path = table_path(folder, name)
    if (
        not files.exists(spark, path)
        and (versioned := versioned_table(spark, folder, name)).exists()
    ):
        return versioned.read()
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def register_tables(spark: SparkSession, folder: str) -> None:
    """Register each table in ``folder`` as a temporary view of the same name, for use in SQL."""
    for name in TABLE_SCHEMAS:
        if (
            files.exists(spark, table_path(folder, name))
            or versioned_table(spark, folder, name).exists()
        ):
            read_table(spark, folder, name).createOrReplaceTempView(name)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Overwrite the given tables concurrently, leaving the rest of ``folder`` unchanged."""

    def write(name: str) -> None:
        tables[name].select(*table_columns(name)).write.mode("overwrite").parquet(
            table_path(folder, name)
        )

    for name, df in tables.items():
        files.check_not_overwriting_input(df, table_path(folder, name))
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(spark, [functools.partial(write, name) for name in tables])


@dataclass(frozen=True)
class TableGroup:
    """Tables that are stored together. ``NAMES`` gives the table name of each field."""

    NAMES: ClassVar[tuple[str, ...]]

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Read the group's tables from ``folder``."""
        return cls(*(read_table(spark, folder, name) for name in cls.NAMES))

    def write(self, folder: str) -> None:
        """Overwrite the group's tables in ``folder``."""
        write_tables(self.by_name(), folder)

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return {
            name: getattr(self, field.name)
            for name, field in zip(self.NAMES, fields(self))
        }

    def conformed(self) -> Self:
        """Return the group with each table projected to its declared columns."""
        return type(self)(
            *(df.select(*table_columns(name)) for name, df in self.by_name().items())
        )


@dataclass(frozen=True)
class Elements(TableGroup):
    """Decoded OSM elements. May contain exact duplicate rows, for example when extracts overlap."""

    NAMES = ("osm_nodes", "osm_ways", "osm_relations")
    nodes: DataFrame
    ways: DataFrame
    relations: DataFrame

    def by_type(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by element type, as used in relation members and changes."""
        return dict(zip(ELEMENT_TYPES, self.by_name().values()))

    def stacked(self) -> DataFrame:
        """Union all elements into one DataFrame with an ``element_type`` column."""
        return union_by_name(
            df.selectExpr(f"'{kind}' AS element_type", "*")
            for kind, df in self.by_type().items()
        )


@dataclass(frozen=True)
class Features(TableGroup):
    """Raw map features with unmodified tags and full geometry."""

    NAMES = ("osm_boundaries", "osm_places", "osm_roads")
    boundaries: DataFrame
    places: DataFrame
    roads: DataFrame


@dataclass(frozen=True)
class Release:
    """The output dataset: the union of the seven level tables as ``units``, and the road table."""

    units: DataFrame
    roads: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Release:
        """Read a release stored either as eight domain tables or as ``admin_units`` and ``admin_roads``."""
        return cls(read_units(spark, folder), read_roads(spark, folder))

    def by_name(self) -> dict[str, DataFrame]:
        """Return the eight domain tables keyed by name, each projected to its declared columns."""
        level_tables = {
            lv.table: self.units.filter(at_level(lv)).select(*table_columns(lv.table))
            for lv in LEVELS
        }
        return {**level_tables, "road": self.roads.select(*table_columns("road"))}


def read_units(spark: SparkSession, folder: str) -> DataFrame:
    """Read a release's units from its seven level tables, falling back to ``admin_units``."""
    if not files.exists(spark, table_path(folder, LEVELS[0].table)):
        return read_table(spark, folder, "admin_units")
    # With the admin_units schema, ancestor columns missing from a level table are read as null.
    return spark.read.schema(TABLE_SCHEMAS["admin_units"]).parquet(
        *(table_path(folder, level.table) for level in LEVELS)
    )


def read_roads(spark: SparkSession, folder: str) -> DataFrame:
    """Read a release's roads from its ``road`` table, falling back to ``admin_roads``."""
    return read_table(
        spark,
        folder,
        "road" if files.exists(spark, table_path(folder, "road")) else "admin_roads",
    )
