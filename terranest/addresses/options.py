"""Precomputed options for address forms: cascading select lists and autocomplete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.levels import (
    COUNTRY,
    LOCALITY,
    at_level,
    parent_level,
    recorded_parent_id,
)
from terranest.operators.joins import skew_safe_join
from terranest.operators.ranking import rank_within_group, top_n_per_group
from terranest.runtime.scratch import materialise
from terranest.sources.tables import Release


def select_lists(units: DataFrame) -> DataFrame:
    """Return the named units under each recorded parent, ranked by name. Countries form the top-level list.

    ``is_homonym`` flags names that appear more than once in a list, and ``has_options`` flags units
    that have a child list.
    """
    options = materialise(
        units.select(
            "hierarchy_level", recorded_parent_id().alias("parent_id"), "id", "name"
        )
        .filter(
            f"name != '' AND (parent_id IS NOT NULL OR hierarchy_level = {COUNTRY.number})"
        )
        .distinct()
        .selectExpr("*", "coalesce(parent_id, 0) AS list_id")
    )
    list_key = ["hierarchy_level", "list_id"]
    homonyms = (
        options.groupBy("name", *list_key)
        .agg(F.expr("count(*) > 1 AS is_homonym"))
        .filter("is_homonym")
    )
    parents = options.select(parent_level(), "parent_id", F.lit(True)).toDF(
        "hierarchy_level", "id", "has_options"
    )

    ranked = rank_within_group(options, list_key, ["name", "id"], "list_position")
    ranked = skew_safe_join(ranked, homonyms, ["name", *list_key], "left")
    ranked = skew_safe_join(
        ranked, parents.distinct(), ["id", "hierarchy_level"], "left"
    )
    return ranked.fillna(False).selectExpr(
        "hierarchy_level",
        "parent_id",
        "id",
        "name",
        "int(list_position)",
        "is_homonym",
        "has_options",
    )


def autocomplete_options(release: Release, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` localities by road count for each locality name prefix."""
    localities = (
        release.units.filter(at_level(LOCALITY))
        .filter("name != ''")
        .selectExpr("id AS locality_id", "name")
    )
    roads_by_locality = release.roads.filter("locality_id IS NOT NULL").groupBy(
        "locality_id"
    )
    completions = (
        localities.distinct()
        .join(
            roads_by_locality.agg(F.count_distinct("id").alias("n_roads")),
            "locality_id",
            "left",
        )
        .fillna(0, "n_roads")
        .selectExpr("*", "explode(sequence(1, length(name))) AS typed")
        .withColumn("typed_text", F.expr("left(name, typed)"))
    )
    top_completions = top_n_per_group(
        completions, ["typed_text"], [F.desc("n_roads"), "name", "locality_id"], limit
    )
    return top_completions.select(
        "typed_text", "rank_no", "locality_id", "name", "n_roads"
    )
