"""Clean job: enforce key uniqueness and referential integrity on an unvalidated release."""

from pyspark.sql import functions as F

from terranest.hierarchy.checks import (
    KeyViolationError,
    find_key_violations,
    get_release_keys,
)
from terranest.hierarchy.mending import repair_release
from terranest.levels import explode_recorded_units
from terranest.operators.joins import union_by_name
from terranest.runtime import files
from terranest.runtime.scratch import scratch_scope
from terranest.sources.tables import Release, table_path, write_tables


def clean_release(release: Release, target: str) -> Release:
    """Overwrite the eight tables in ``target`` with repaired versions, and return them as read back.

    Rows of orphaned units are written to the ``quarantined_units`` table. The source is never
    modified. Raises ``KeyViolationError`` if the output has a duplicate id or references a missing unit.
    """
    spark = release.units.sparkSession
    source = union_by_name([release.units, release.roads])
    # Per-level tables take precedence over combined ones, so writing them to the same folder would shadow the source.
    for name in [*release.by_name(), "admin_units", "admin_roads"]:
        files.check_not_overwriting_input(source, table_path(target, name))
    with scratch_scope(spark):
        repaired = repair_release(release)
        quarantined = release.units.join(
            repaired.units, ["hierarchy_level", "id"], "anti"
        )
        write_tables({**repaired.by_name(), "quarantined_units": quarantined}, target)

    stored = Release.read(spark, target)
    find_key_violations(get_release_keys(stored), strict=True)
    referenced_units = (
        union_by_name([stored.units, stored.roads])
        .select(explode_recorded_units())
        .dropna()
        .distinct()
    )
    existing_units = stored.units.select(
        "hierarchy_level", F.col("id").alias("unit_id")
    )
    if missing := referenced_units.join(
        existing_units, referenced_units.columns, "anti"
    ).first():
        raise KeyViolationError(
            f"unit {missing.unit_id} of level {missing.hierarchy_level} is recorded but missing"
        )
    return stored
