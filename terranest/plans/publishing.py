"""Publish jobs: copy the domain tables to another database and the raw tables to a dataset folder."""

import functools
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from terranest.runtime import files
from terranest.runtime.parallel import run_concurrently
from terranest.sources.tables import Features, Release, table_path


def copy_domain_tables(
    release: Release, database: str, location: str | None = None
) -> dict[str, DataFrame]:
    """Overwrite the eight domain tables in a database of the session catalog, and return the copies.

    The database is created if it does not exist, at ``location`` if given. Its other tables are unaffected.
    Each copy is an external table in the database folder, so files that an interrupted run left
    without a catalog entry are overwritten, and the folder can itself be read as a release.
    """
    spark = release.units.sparkSession
    quoted_database = "`" + database.replace("`", "``") + "`"
    location_clause = (
        ""
        if location is None
        else "LOCATION '" + location.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_database} {location_clause}")
    folder = unquote(spark.catalog.getDatabase(database).locationUri)
    tables = release.by_name()
    for table, df in tables.items():
        files.check_not_overwriting_input(df, table_path(folder, table))

    def copy_table(table: str) -> None:
        tables[table].write.saveAsTable(
            f"{quoted_database}.{table}",
            "parquet",
            "overwrite",
            path=table_path(folder, table),
        )

    run_concurrently(spark, [functools.partial(copy_table, table) for table in tables])
    return {table: spark.table(f"{quoted_database}.{table}") for table in tables}


def publish_raw_tables(features: Features, dataset_dir: str) -> None:
    """Overwrite the three raw tables in ``dataset_dir``. Parquet preserves their schemas, tags and geometry."""
    features.write(dataset_dir)


def restore_raw_tables(spark: SparkSession, dataset_dir: str) -> Features:
    """Read the raw tables needed for a rebuild from a self-contained dataset folder."""
    return Features.read(spark, dataset_dir)
