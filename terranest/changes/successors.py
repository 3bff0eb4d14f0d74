"""Mapping of units removed by an update to their successors, so that applications can migrate their records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.functions.anchors import area_anchor
from terranest.operators.containment import containment_join

MATCH_BASES = ("same_id", "same_name", "same_level", "higher_level")

_UNIT_KEY = ["hierarchy_level", "id"]


def find_unit_successors(old_units: DataFrame, new_units: DataFrame) -> DataFrame:
    """Return each unit in ``old_units`` that is missing from ``new_units``, with its successor and match ``basis``.

    ``MATCH_BASES`` lists the rules in priority order: the same id at another level, then a unit that
    contains the removed unit's anchor point and has the same level and name, the same level, or a higher
    level. Ties are broken by deepest level, then lowest id. If nothing matches, the basis is ``none``.
    """
    removed = old_units.join(new_units, _UNIT_KEY, "anti").select(
        *_UNIT_KEY, "name", area_anchor()
    )
    candidates = new_units.selectExpr(
        "hierarchy_level AS successor_level",
        "id AS successor_id",
        "name AS new_name",
        "geom",
    )
    match_columns = [*_UNIT_KEY, "successor_level", "successor_id"]
    id_matches = removed.join(candidates, F.expr("id = successor_id")).selectExpr(
        *match_columns, "0 AS rank"
    )
    spatial_matches = containment_join(removed, candidates).filter(
        "successor_level <= hierarchy_level"
    )
    rank_expr = "CASE WHEN successor_level < hierarchy_level THEN 3 WHEN name = new_name AND name != '' THEN 1 ELSE 2 END"
    best_match = F.expr(
        "min(struct(rank, -successor_level, successor_id, successor_level)) AS best"
    )
    successors = (
        id_matches.union(spatial_matches.selectExpr(*match_columns, rank_expr))
        .groupBy(*_UNIT_KEY)
        .agg(best_match)
    )
    basis = F.coalesce(
        F.get(F.lit(list(MATCH_BASES)), "best.rank"), F.lit("none")
    ).alias("basis")
    return removed.join(successors, _UNIT_KEY, "left").select(
        *_UNIT_KEY, basis, "best.successor_level", "best.successor_id"
    )
