"""Exact string similarity join for edit distances of at most two, without a cross join.

If a string is split into three segments, two edits leave at least one unchanged, so candidates are
joined on segment signatures. This is cheap for long strings. Where too many strings share a segment,
as short ones do, the join uses deletion signatures (up to two characters removed) instead, which
generate more rows but match only similar strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terranest.operators.ranking import top_n_per_group
from terranest.runtime.scratch import materialise_with_count

MAX_EDITS = 2
CROWDED_THIRD = 64


def find_closest_spellings(
    queries: DataFrame, vocabulary: DataFrame, limit: int
) -> DataFrame:
    """Return the ``limit`` closest distinct vocabulary strings within two edits of each distinct query.

    ``queries`` has the single column ``typed``, and ``vocabulary`` the single column ``known``.
    ``rank_no`` ranks the matches by ``edit_distance``, then by ``known``.
    """
    vocab_segments = _segment_signatures(vocabulary)
    query_segments = _probe_signatures(queries)
    hot_keys, n_hot_keys = materialise_with_count(
        vocab_segments.groupBy("signature")
        .count()
        .filter(F.col("count") > CROWDED_THIRD)
    )
    candidates = _join_on_signature(
        query_segments, vocab_segments.join(hot_keys, "signature", "anti")
    )
    if n_hot_keys:
        query_deletions = _deletion_signatures(
            query_segments.join(hot_keys, "signature", "semi"), "typed"
        )
        vocab_deletions = _deletion_signatures(
            vocab_segments.join(hot_keys, "signature", "semi"), "known"
        )
        # Strings that differ only at the deleted positions are equally close, so the first `limit` suffice.
        vocab_deletions = top_n_per_group(
            vocab_deletions, ["signature", "first_cut", "second_cut"], ["known"], limit
        )
        candidates = candidates.union(
            _join_on_signature(query_deletions, vocab_deletions)
        )
    matches = candidates.withColumn(
        "edit_distance", F.levenshtein("typed", "known", MAX_EDITS)
    ).filter("edit_distance >= 0")
    return top_n_per_group(
        matches.distinct(), ["typed"], ["edit_distance", "known"], limit
    )


def _segment_signatures(vocabulary: DataFrame) -> DataFrame:
    segments = vocabulary.selectExpr(
        "known",
        "length(known) AS size",
        "explode(array(0, 1, 2)) AS third",
        "0 AS shift",
    )
    return segments.select("known", _segment_signature("known"))


def _probe_signatures(queries: DataFrame) -> DataFrame:
    """Return signatures of the query substrings that could be an unedited segment of a vocabulary string.

    At least one unedited segment has at most one edit per segment before it and after it, which
    bounds how far it can have shifted.
    """
    candidate_lengths = f"sequence(greatest(length(typed) - {MAX_EDITS}, 1), length(typed) + {MAX_EDITS})"
    return (
        queries.selectExpr("typed", f"explode({candidate_lengths}) AS size")
        .selectExpr("*", "explode(array(0, 1, 2)) AS third")
        .selectExpr("*", "explode(sequence(-third, third)) AS shift")
        .filter(
            f"abs(length(typed) - size - shift) <= {MAX_EDITS} - third AND third * size div 3 + shift >= 0"
        )
        .select("typed", _segment_signature("typed"))
    )


def _segment_signature(text: str) -> Column:
    """Hash segment number ``third`` of a string of assumed length ``size``, offset by ``shift`` characters."""
    start = "third * size div 3"
    end = "(third + 1) * size div 3"
    segment = f"substring({text}, int({start} + shift + 1), int({end} - {start}))"
    return F.expr(f"xxhash64(size, third, {segment}) AS signature")


def _deletion_signatures(df: DataFrame, text: str) -> DataFrame:
    """Hash each string after every pair of single-character deletions. A deletion past the end is a no-op."""
    return (
        df.select(text)
        .distinct()
        .selectExpr("*", f"explode(sequence(1, length({text}) + 1)) AS first_cut")
        .selectExpr("*", f"overlay({text}, '', first_cut, 1) AS rest")
        .selectExpr("*", "explode(sequence(first_cut, length(rest) + 1)) AS second_cut")
        .selectExpr(
            text,
            "first_cut",
            "second_cut",
            "xxhash64(overlay(rest, '', second_cut, 1)) AS signature",
        )
    )


def _join_on_signature(queries: DataFrame, vocabulary: DataFrame) -> DataFrame:
    # Force a sort-merge join: the planner greatly underestimates both sides, so neither is safe to broadcast.
    return queries.join(vocabulary.hint("merge"), "signature").select("typed", "known")
