"""Exact trigram similarity self-join that uses prefix filtering to avoid comparing all pairs.

With each name's trigrams sorted by ascending frequency, two similar names must share two trigrams
in their prefixes. Candidates are joined on these pairs of rare trigrams and then verified, so there
are no false negatives and a trigram common to all names generates no candidates on its own.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.functions.fragments import evaluate_once
from terranest.operators.joins import skew_safe_join
from terranest.runtime.scratch import materialise


def find_similar_pairs(
    names: DataFrame, group_cols: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return the pairs ``name_a < name_b`` in each group whose Jaccard ``similarity`` is at least ``threshold``.

    ``names`` must contain distinct rows of ``group_cols`` and ``name``.
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError(
            f"threshold must be above one half and at most one, not {threshold}"
        )

    def meets_threshold(n_shared: str) -> str:
        return f"{n_shared} * {threshold.denominator} >= (size_a + size_b - {n_shared}) * {threshold.numerator}"

    signatures = materialise(
        _build_prefix_signatures(
            _sort_trigrams_by_frequency(names, group_cols), group_cols, 1 - threshold
        )
    )
    left, right = (
        signatures.withColumnsRenamed(
            {c: f"{c}_{side}" for c in ("name", "size", "most_shared")}
        )
        for side in "ab"
    )
    overlap_expr = (
        f"size(array_intersect({_trigrams('name_a')}, {_trigrams('name_b')}))"
    )
    return (
        left.join(right, [*group_cols, "signature"])
        .filter(
            f"name_a < name_b AND {meets_threshold('least(most_shared_a, most_shared_b)')}"
        )
        .select(*group_cols, "name_a", "name_b", "size_a", "size_b")
        .distinct()
        .withColumn("shared", F.expr(evaluate_once(overlap_expr)))
        .filter(meets_threshold("shared"))
        .selectExpr(
            *group_cols,
            "name_a",
            "name_b",
            "shared / (size_a + size_b - shared) AS similarity",
        )
    )


def _sort_trigrams_by_frequency(
    names: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return each name with its trigrams in ``grams``, sorted by ascending frequency within its group."""
    trigrams = names.filter("length(name) >= 3").selectExpr(
        *group_cols, "name", f"explode({_trigrams('name')}) AS gram"
    )
    return (
        skew_safe_join(
            trigrams,
            trigrams.groupBy("gram", *group_cols).count(),
            ["gram", *group_cols],
        )
        .groupBy(*group_cols, "name")
        .agg(F.expr("sort_array(collect_list(struct(count, gram))).gram AS grams"))
    )


def _build_prefix_signatures(
    names: DataFrame, group_cols: Sequence[str], max_distance: Fraction
) -> DataFrame:
    """Hash each pair of trigrams in a name's prefix into a ``signature`` to use as a join key.

    ``most_shared`` is an upper bound on the overlap, assuming the pair is the first two shared trigrams.
    A name with a single trigram pairs it with itself.
    """
    prefix_length = f"least(size, int(size * {max_distance.numerator} div {max_distance.denominator}) + 2)"
    return (
        names.withColumn("size", F.size("grams"))
        .selectExpr(
            "*", f"explode(sequence(least(2, size), {prefix_length})) AS second"
        )
        .selectExpr("*", "explode(sequence(1, greatest(second - 1, 1))) AS first")
        .withColumn(
            "signature",
            F.expr("xxhash64(element_at(grams, first), element_at(grams, second))"),
        )
        .selectExpr(
            *group_cols, "signature", "name", "size", "size - second + 2 AS most_shared"
        )
    )


def _trigrams(text: str) -> str:
    return f"array_distinct(transform(sequence(1, length({text}) - 2), i -> substring({text}, i, 3)))"
