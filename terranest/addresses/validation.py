"""Validation of submitted address forms against a release."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terranest.addresses.patterns import FORM_FIELDS, build_name_patterns
from terranest.addresses.views import address_units
from terranest.functions.text import normalise_text
from terranest.levels import LOCALITY, at_level
from terranest.operators.joins import skew_safe_join
from terranest.runtime.scratch import materialise
from terranest.sources.tables import Release


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Select ``request_id`` and ``columns``, dropping duplicates caused by repeated delivery."""
    return requests.select("request_id", *columns).distinct()


def count_pattern_matches(units: DataFrame) -> DataFrame:
    """Return the locality count ``n_matches`` and the lowest ``locality_id`` for each name pattern."""
    by_pattern = build_name_patterns(address_units(units)).groupBy(*FORM_FIELDS)
    return materialise(
        by_pattern.agg(
            F.count("*").alias("n_matches"), F.min("locality_id").alias("locality_id")
        )
    )


def validate(requests: DataFrame, pattern_counts: DataFrame) -> DataFrame:
    """Return each request with its ``status``, ``n_matches`` and, if valid, ``locality_id``.

    ``pattern_counts`` is the output of ``count_pattern_matches``. Every field provided must equal the
    name at its level. The status is ``incomplete`` if the locality is missing, ``unknown`` if no locality
    has that name, ``mismatch`` if the other fields match no locality with that name, ``valid`` if they
    match exactly one and ``ambiguous`` if they match several.
    """
    forms = requests.withColumns(
        {field: normalise_text(field) for field in FORM_FIELDS}
    ).fillna("", FORM_FIELDS)
    known_names = pattern_counts.filter(
        " AND ".join(f"{field} = ''" for field in FORM_FIELDS[1:])
    )
    forms = skew_safe_join(
        forms,
        known_names.selectExpr("locality", "true AS is_known"),
        "locality",
        "left",
    )
    status_expr = """CASE WHEN locality = '' THEN 'incomplete'
                     WHEN is_known IS NULL THEN 'unknown'
                     WHEN n_matches IS NULL THEN 'mismatch'
                     WHEN n_matches = 1 THEN 'valid'
                     ELSE 'ambiguous' END AS status"""
    return skew_safe_join(forms, pattern_counts, FORM_FIELDS, "left").selectExpr(
        *(column for column in requests.columns if column not in FORM_FIELDS),
        status_expr,
        "coalesce(n_matches, 0) AS n_matches",
        "IF(n_matches = 1, locality_id, NULL) AS locality_id",
    )


def get_valid_requests(
    requests: DataFrame, units: DataFrame, *columns: str
) -> DataFrame:
    """Return ``request_id``, ``locality_id`` and ``columns`` for requests that match exactly one locality."""
    validated = validate(
        deduplicate_requests(requests, *FORM_FIELDS, *columns),
        count_pattern_matches(units),
    )
    return validated.filter("status = 'valid'").select(
        "request_id", "locality_id", *columns
    )


def validate_streets(requests: DataFrame, release: Release) -> DataFrame:
    """Check whether each valid request's street exists in its locality, falling back to its city.

    ``status`` is ``in_locality``, ``in_city`` or ``not_found``. ``n_roads`` counts the roads with
    exactly that name in the matched locality or city, and ``road_id`` is their lowest id.
    """
    with_street = requests.withColumn("street", normalise_text("street")).filter(
        "street != ''"
    )
    locality_cities = (
        release.units.filter(at_level(LOCALITY))
        .groupBy(F.col("id").alias("locality_id"))
        .agg(_collect_city_ids())
    )
    valid_requests = materialise(
        skew_safe_join(
            get_valid_requests(with_street, release.units, "street"),
            locality_cities,
            "locality_id",
        )
    )

    roads = release.roads.selectExpr(
        "id", "name AS street", "locality_id", "city_id"
    ).filter("street != ''")
    locality_matches = roads.groupBy("street", "locality_id").agg(
        _match_result_struct("in_locality", "count(DISTINCT id)", "min(id)")
    )
    joined = skew_safe_join(
        valid_requests, locality_matches, ["street", "locality_id"], "left"
    )
    joined = skew_safe_join(
        joined,
        _match_streets_in_cities(valid_requests, roads),
        ["street", "cities"],
        "left",
    )
    best_match = F.coalesce(
        "in_locality",
        "in_city",
        _match_result_struct("not_found", "0L", "bigint(NULL)"),
    )
    return joined.withColumn("answer", best_match).select(
        "request_id", "locality_id", "answer.*"
    )


def _match_streets_in_cities(requests: DataFrame, roads: DataFrame) -> DataFrame:
    """Return the city-level match result for each requested street and set of cities.

    Localities and roads can each record several cities. Both sides are pre-aggregated by that set,
    so each road is counted once without being joined to every request for its name.
    """
    requested_streets = (
        requests.select("street", "cities")
        .distinct()
        .selectExpr("*", "explode(cities) AS city_id")
    )
    road_counts = (
        roads.groupBy("id", "street")
        .agg(_collect_city_ids().alias("road_cities"))
        .groupBy("street", "road_cities")
        .agg(F.count("*").alias("n_roads"), F.min("id").alias("id"))
        .selectExpr("*", "explode(road_cities) AS city_id")
    )
    matches = (
        requested_streets.join(road_counts, ["street", "city_id"])
        .drop("city_id")
        .distinct()
    )
    return matches.groupBy("street", "cities").agg(
        _match_result_struct("in_city", "sum(n_roads)", "min(id)")
    )


def _collect_city_ids() -> Column:
    return F.expr("sort_array(collect_set(city_id)) AS cities")


def _match_result_struct(status: str, n_roads: str, road_id: str) -> Column:
    return F.expr(
        f"struct('{status}' AS status, {n_roads} AS n_roads, {road_id} AS road_id) AS {status}"
    )
