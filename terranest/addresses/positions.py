"""Forward geocoding of address forms to a street, falling back to the deepest uniquely identified unit.

As in validation, requests are never joined directly to units by name. Units are pre-aggregated by
the name patterns they match, and each request looks up one pattern per level.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.addresses.patterns import FORM_FIELDS, expand_optional_fields
from terranest.addresses.views import LABEL_LEVELS
from terranest.functions.anchors import area_anchor, line_anchor
from terranest.functions.text import normalise_text
from terranest.hierarchy.build import deduplicate_units
from terranest.levels import at_level, case_by_level, explode_recorded_units
from terranest.operators.joins import skew_safe_join
from terranest.sources.tables import Release

_ANCESTOR_FIELDS = FORM_FIELDS[1:]
_PATTERN_KEY = ["name", "hierarchy_level", *_ANCESTOR_FIELDS]
_UNIT_KEY = ["unit_id", "hierarchy_level"]


def geocode_forms(requests: DataFrame, release: Release) -> DataFrame:
    """Return each request's ``hierarchy_level``, ``unit_id``, ``road_id``, ``x`` and ``y``, or nulls if unresolved.

    A unit matches if the form names it and one of its rows matches every ancestor name provided.
    The deepest level with exactly one matching unit is used. The position is the midpoint of the
    lowest-id road with the given street name in that unit, falling back to the unit's anchor point.
    """
    normalised_fields = (
        F.coalesce(normalise_text(field), F.lit("")).alias(field)
        for field in ["street", *FORM_FIELDS]
    )
    forms = requests.select("request_id", *normalised_fields).distinct()
    request_patterns = forms.withColumn(
        "hierarchy_level", F.explode(F.lit([level.number for level in LABEL_LEVELS]))
    ).select(
        *(
            "request_id",
            "street",
            "hierarchy_level",
            case_by_level(lambda level: level.table, LABEL_LEVELS).alias("name"),
        ),
        *(
            F.expr(
                f"IF(hierarchy_level > {ancestor.number}, {ancestor.table}, '') AS {ancestor.table}"
            )
            for ancestor in LABEL_LEVELS[1:]
        ),
    )
    deepest_matches = (
        skew_safe_join(
            request_patterns.filter("name != ''"),
            _get_unambiguous_patterns(release.units),
            _PATTERN_KEY,
        )
        .groupBy("request_id", "street")
        .agg(F.expr("max(struct(hierarchy_level, unit_id)) AS unit"))
        .select("request_id", "street", "unit.*")
    )
    anchors = release.units.filter(at_level(*LABEL_LEVELS)).select(
        "hierarchy_level", "id", area_anchor()
    )
    with_anchors = skew_safe_join(
        deepest_matches,
        deduplicate_units(anchors, "x", "y").withColumnRenamed("id", "unit_id"),
        _UNIT_KEY,
    )
    with_roads = skew_safe_join(
        with_anchors,
        _get_first_road_per_street(release.roads),
        [*_UNIT_KEY, "street"],
        "left",
    )
    position_exprs = (f"coalesce(road.{axis}, {axis}) AS {axis}" for axis in "xy")
    geocoded = with_roads.selectExpr(
        "request_id",
        "hierarchy_level",
        "unit_id",
        "road.id AS road_id",
        *position_exprs,
    )
    return forms.select("request_id").join(geocoded, "request_id", "left")


def _get_unambiguous_patterns(units: DataFrame) -> DataFrame:
    chains = units.filter(at_level(*LABEL_LEVELS)).filter("name != ''")
    for ancestor in LABEL_LEVELS[1:]:
        ancestor_names = (
            units.filter(at_level(ancestor))
            .select("id", "name")
            .distinct()
            .toDF(ancestor.id_column, ancestor.table)
        )
        chains = skew_safe_join(chains, ancestor_names, ancestor.id_column, "left")
    by_pattern = expand_optional_fields(
        chains.select("id", *_PATTERN_KEY).fillna(""), _ANCESTOR_FIELDS
    ).groupBy(*_PATTERN_KEY)
    return (
        by_pattern.agg(F.min("id").alias("unit_id"), F.max("id").alias("rival"))
        .filter("unit_id = rival")
        .drop("rival")
    )


def _get_first_road_per_street(roads: DataFrame) -> DataFrame:
    road_units = (
        roads.filter("name != ''")
        .select("*", line_anchor())
        .select("id", "name", "x", "y", explode_recorded_units())
    )
    candidates = road_units.filter(at_level(*LABEL_LEVELS)).filter(
        "unit_id IS NOT NULL"
    )
    return candidates.groupBy(*_UNIT_KEY, F.col("name").alias("street")).agg(
        F.expr("min(struct(id, x, y)) AS road")
    )
