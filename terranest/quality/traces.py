"""Detect roads with duplicate geometry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.functions.fragments import let, remove_consecutive_duplicates
from terranest.functions.geometry import BBOX_COLUMNS, LINE
from terranest.functions.text import normalise_or_null
from terranest.operators.joins import skew_safe_join
from terranest.runtime.scratch import materialise


def find_duplicate_roads(raw_roads: DataFrame) -> DataFrame:
    """Find roads whose coordinate sequence matches another road's, in either direction.

    Roads are compared by bounding box and a 64-bit hash, so no geometry is shuffled. A false
    positive would require two different geometries to match on both.
    """
    trace_hash = let(
        "trace",
        remove_consecutive_duplicates(LINE, "x", "y"),
        "xxhash64(least(trace, reverse(trace)))",
    )
    hashed_roads = materialise(
        raw_roads.select(
            "id",
            normalise_or_null("name").alias("name"),
            F.expr(f"{trace_hash} AS hash"),
            *BBOX_COLUMNS,
        )
    )
    fingerprint_columns = hashed_roads.columns[2:]
    groups = hashed_roads.groupBy(*fingerprint_columns).agg(
        F.min("id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.expr("min(name) IS DISTINCT FROM max(name) AS names_differ"),
    )
    duplicates = skew_safe_join(
        hashed_roads.drop("name"), groups.filter("group_size > 1"), fingerprint_columns
    )
    return duplicates.select("id", "group_id", "group_size", "names_differ")
