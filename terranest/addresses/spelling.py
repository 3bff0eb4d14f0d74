"""Detection of misspelt locality names in requests and of spelling variants within a release."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.addresses.validation import deduplicate_requests
from terranest.functions.text import normalise_text
from terranest.levels import LOCALITY, at_level
from terranest.operators.edit_distance import find_closest_spellings
from terranest.operators.trigrams import find_similar_pairs
from terranest.runtime.scratch import materialise


def get_locality_names(units: DataFrame) -> DataFrame:
    """Return the distinct, non-empty locality names."""
    return (
        units.filter(at_level(LOCALITY)).filter("name != ''").select("name").distinct()
    )


def count_unknown_localities(requests: DataFrame, units: DataFrame) -> DataFrame:
    """Return each ``typed_name`` that matches no locality, with its request count ``n_requests``."""
    return (
        deduplicate_requests(requests.filter("trim(locality) != ''"), "locality")
        .groupBy(normalise_text("locality").alias("typed_name"))
        .agg(F.count("*").alias("n_requests"))
        .join(get_locality_names(units).toDF("typed_name"), "typed_name", "anti")
    )


def find_frequent_unknown_localities(
    requests: DataFrame, units: DataFrame, share_denominator: int = 200
) -> DataFrame:
    """Return unknown names that make up at least ``1 / share_denominator`` of unknown requests, using exact counts."""
    unknown_counts = materialise(count_unknown_localities(requests, units))
    return unknown_counts.filter(
        F.col("n_requests") * share_denominator
        >= unknown_counts.select(F.sum("n_requests")).scalar()
    )


def suggest_locality_names(
    requests: DataFrame, units: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the closest locality names within an edit distance of two for each unknown name."""
    unknown_counts = materialise(
        count_unknown_localities(requests, units).toDF("typed", "n_requests")
    )
    suggestions = find_closest_spellings(
        unknown_counts.select("typed"), get_locality_names(units).toDF("known"), limit
    )
    return suggestions.join(unknown_counts, "typed").selectExpr(
        "typed AS typed_name",
        "rank_no",
        "known AS suggestion",
        "edit_distance",
        "n_requests",
    )


def find_similar_locality_names(
    units: DataFrame, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Return pairs of near-duplicate locality names within each recorded province."""
    names = (
        units.filter(at_level(LOCALITY))
        .filter("province_id IS NOT NULL")
        .select("province_id", "name")
    )
    return find_similar_pairs(names.distinct(), ["province_id"], threshold)
