"""Name patterns: the combinations of names an address can use to refer to a locality.

Many localities and many requests can share a name, so joining them directly would be many-to-many.
Instead, localities are pre-aggregated by every pattern they match, and requests are joined on the pattern.
A pattern has one column for each of ``FORM_FIELDS``, with an empty string for omitted fields.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.addresses.views import LABEL_LEVELS
from terranest.operators.joins import skew_safe_join

FORM_FIELDS = [level.table for level in LABEL_LEVELS]


def build_name_chains(addresses: DataFrame) -> DataFrame:
    """Project each ``address_units`` row to ``locality_id`` and its most complete pattern."""
    return addresses.selectExpr(
        "locality_id",
        *(f"coalesce({field}_name, '') AS {field}" for field in FORM_FIELDS),
    )


def expand_optional_fields(chains: DataFrame, fields: list[str]) -> DataFrame:
    """Explode each row into one row per subset of its non-empty ``fields``, blanking the omitted ones."""
    for field in fields:
        chains = chains.withColumn(
            field, F.expr(f"explode(array_distinct(array('', {field})))")
        )
    return chains


def build_name_patterns(addresses: DataFrame) -> DataFrame:
    """Return the distinct patterns that match each locality and include its own name."""
    return expand_optional_fields(
        build_name_chains(addresses).filter("locality != ''"), FORM_FIELDS[1:]
    ).distinct()


def get_distinct_field_names(patterns: DataFrame) -> DataFrame:
    """Return the distinct non-empty (``field``, ``name``) pairs used in ``patterns``."""
    return (
        patterns.unpivot([], FORM_FIELDS, "field", "name")
        .filter("name != ''")
        .distinct()
    )


def match_mentioned_patterns(mentions: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join each ``request_id`` to the ``summaries`` of all patterns formed by its (``field``, ``name``) mentions.

    A text with many names has too many combinations to enumerate, so candidates are extended one
    field at a time and pruned to existing patterns after each step.
    """
    choice_exprs = (
        F.expr(f"collect_set(IF(field = '{field}', name, NULL)) AS {field}_choices")
        for field in FORM_FIELDS
    )
    candidates = (
        mentions.groupBy("request_id")
        .agg(*choice_exprs)
        .withColumns(dict.fromkeys(FORM_FIELDS, F.lit("")))
    )
    for field in FORM_FIELDS:
        expanded = candidates.withColumn(
            field, F.expr(f"explode(array_append({field}_choices, ''))")
        )
        candidates = skew_safe_join(
            expanded.drop(f"{field}_choices"), summaries, FORM_FIELDS, "semi"
        )
    # Every row matches, but a left join stops the planner from broadcasting the candidates, whose size it cannot estimate.
    return skew_safe_join(candidates, summaries, FORM_FIELDS, "left")
