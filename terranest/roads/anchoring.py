"""Build the road table: named or numbered roads with the units that contain their midpoint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.functions.anchors import line_anchor
from terranest.functions.text import normalise_text
from terranest.levels import DEEPEST_FIRST, UNIT_COLUMNS
from terranest.operators.containment import containment_join
from terranest.runtime.parallel import repartition_if_few_files


def filter_named_roads(raw_roads: DataFrame) -> DataFrame:
    """Keep roads with a highway class and a name or ref. Text is normalised after filtering on the raw values."""
    named_roads = raw_roads.filter(
        "highway IS NOT NULL AND (name IS NOT NULL OR ref IS NOT NULL)"
    )
    return named_roads.select(
        "id",
        *(
            normalise_text(column).alias(column)
            for column in ("name", "ref", "highway")
        ),
        "geom",
    )


def assign_roads_to_units(roads: DataFrame, areas: DataFrame) -> DataFrame:
    """Add one id column per level, from the ``get_unit_areas`` rows that strictly contain each road's midpoint.

    Levels are matched independently in a single spatial join. Overlapping units produce one row per
    combination, and a road outside every unit keeps one row with null unit ids.
    """
    units = areas.selectExpr("hierarchy_level", "id AS unit_id", "geom")
    matches = containment_join(
        repartition_if_few_files(roads.select("id", line_anchor())), units
    )
    level_aggregates = (
        F.expr(
            f"collect_list(IF(hierarchy_level = {level.number}, unit_id, NULL)) AS {level.id_column}"
        )
        for level in DEEPEST_FIRST
    )
    assigned = roads.join(matches.groupBy("id").agg(*level_aggregates), "id", "left")
    for column in UNIT_COLUMNS:
        assigned = assigned.withColumn(column, F.explode_outer(column))
    return assigned


def deduplicate_roads(roads: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate a stored release's roads by id. ``columns`` must be identical across all rows of a road."""
    return roads.select("id", *columns).dropDuplicates(["id"])
