"""Free-text lookup of single-line addresses whose terms may appear in any order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terranest.addresses.patterns import (
    FORM_FIELDS,
    match_mentioned_patterns,
    build_name_patterns,
    get_distinct_field_names,
)
from terranest.operators.joins import skew_safe_join
from terranest.operators.ranking import top_n_per_group
from terranest.runtime.scratch import materialise

_SCORE = " + ".join(f"int({field} != '')" for field in FORM_FIELDS)


def lookup_addresses(
    requests: DataFrame, addresses: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the top-ranked localities for each request's ``free_text`` and the number tied for the top ``score``.

    A locality scores one point for each of its four label names found in the comma-separated terms,
    and its own name must match. Each pattern is pre-aggregated to its locality count and its lowest
    ``limit`` ids. Ties are broken by id, so its other localities could never rank.
    """
    patterns = materialise(build_name_patterns(addresses))
    counts = patterns.groupBy(*FORM_FIELDS).agg(F.count("*").alias("n_localities"))
    lowest_by_pattern = top_n_per_group(
        patterns, FORM_FIELDS, ["locality_id"], limit
    ).groupBy(*FORM_FIELDS)
    summaries = materialise(
        lowest_by_pattern.agg(F.collect_list("locality_id").alias("lowest_ids")).join(
            counts, FORM_FIELDS
        )
    )

    terms = requests.selectExpr(
        "request_id",
        "explode(transform(split(free_text, ','), t -> lower(trim(t)))) AS name",
    )
    matches = match_mentioned_patterns(
        skew_safe_join(terms, get_distinct_field_names(summaries), "name", "left"),
        summaries,
    )
    matches = matches.withColumn("score", F.expr(_SCORE))
    matches = materialise(
        matches.withColumn(
            "top_score", F.max("score").over(Window.partitionBy("request_id"))
        )
    )

    scores = matches.selectExpr(
        "request_id", "explode(lowest_ids) AS locality_id", "score"
    )
    scores = scores.groupBy("request_id", "locality_id").agg(
        F.max("score").alias("score")
    )
    top_localities = top_n_per_group(
        scores, ["request_id"], [F.desc("score"), "locality_id"], limit
    )
    tie_counts = _count_best_localities(matches.filter("score = top_score"), patterns)
    return top_localities.join(tie_counts, "request_id").select(
        "request_id", "rank_no", "locality_id", "score", "n_best"
    )


def _count_best_localities(top_matches: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count the distinct localities matching each request's top-scoring patterns as ``n_best``.

    Two top-scoring patterns can share a locality only if both contain its name and it has multiple
    ancestor chains; otherwise their union would have scored higher. Only this rare case needs a
    per-id correction for double counting.
    """
    same_name_count = F.count("*").over(Window.partitionBy("request_id", "locality"))
    same_name_matches = top_matches.withColumn("rivals", same_name_count).filter(
        "rivals > 1"
    )
    multi_chain_patterns = patterns.join(
        _find_multi_chain_localities(patterns), "locality_id", "semi"
    )
    overcount_corrections = (
        skew_safe_join(same_name_matches, multi_chain_patterns, FORM_FIELDS)
        .groupBy("request_id", "locality_id")
        .agg(F.expr("1 - count(*) AS n_localities"))
    )
    counts = top_matches.select("request_id", "n_localities").unionByName(
        overcount_corrections.drop("locality_id")
    )
    return counts.groupBy("request_id").agg(F.sum("n_localities").alias("n_best"))


def _find_multi_chain_localities(patterns: DataFrame) -> DataFrame:
    """Return localities with more patterns than omitting fields from their most complete pattern can produce."""
    pattern_counts = patterns.groupBy("locality_id").agg(
        F.count("*").alias("n_patterns"), F.expr(f"max({_SCORE}) AS fullest")
    )
    return pattern_counts.filter("n_patterns > shiftleft(1, fullest - 1)")
