"""Tests of the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from functools import partial

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from terranest.llm import queries, set_join
from terranest.llm.block_product import compute_overlaps
from terranest.llm.jaccard import drop_near_duplicates, jaccard_join
from terranest.runtime.parallel import run_concurrently
from terranest.statements import statement
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_cluster_sets,
    corpus,
    apply_random_edits,
    random_text,
)
from tests.support import assert_same_rows


def shingle_set(text: str | None, length: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + length]) for n in range(max(len(words) - length, 0) + 1)
    } - {()}


@pytest.fixture(scope="module")
def texts() -> list:
    """Generate texts covering several duplication patterns.

    Includes exact duplicates, a large cluster of near-duplicates around the threshold, a chain of
    successive edits, and texts that are mostly boilerplate.
    """
    rng = random.Random(1)
    original = random_text(rng, 150)
    boilerplate = random_text(rng, 80)
    chain = [random_text(rng, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *[random_text(rng, 40)] * 100,
        random_text(rng, 60_000),
    ]
    texts += [
        apply_random_edits(rng, texts[-1], 50),
        *(apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(250)),
    ]
    texts += [
        f"{random_text(rng, rng.randint(0, 30))} {boilerplate}" for _ in range(120)
    ]
    texts += [random_text(rng, rng.randint(1, 9), "a") for _ in range(100)]
    rng.shuffle(texts)
    return texts


def test_links_and_components_match_brute_force(spark, texts):
    def check_case(
        length: int, threshold: float, block_rows: int, count_links: bool = True
    ) -> None:
        expected = brute_force_cluster_sets(
            [shingle_set(text, length) for text in texts], threshold
        )
        actual = jaccard_join(
            corpus(spark, texts).repartition(5),
            length,
            threshold,
            block_rows,
            count_links,
        )
        assert_same_rows(
            actual,
            [(*row, n_links if count_links else None) for *row, n_links in expected],
        )

    cases = [(4, 0.85, 1024), (5, 0.8, 16), (1, 0.5, 50), (4, 0.85, 50, False)]
    run_concurrently(spark, [partial(check_case, *case) for case in cases])


def test_deduplication_keeps_one_row_per_component_without_exhaustive_comparison(
    spark, texts
):
    expected_ids = {
        component
        for _, _, component, _ in brute_force_cluster_sets(
            [shingle_set(text, 5) for text in texts], 0.8
        )
    }
    documents = corpus(spark, texts)
    deduplicated = drop_near_duplicates(documents.union(documents), block_rows=16)
    assert deduplicated.columns == documents.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(doc_id, texts[doc_id]) for doc_id in expected_ids],
    )


def test_boilerplate_below_threshold_causes_no_cross_block_comparisons(
    spark, monkeypatch
):
    original_multiply = set_join._multiply
    cross_block_counts = []

    def count_and_multiply(df, threshold):
        cross_block_counts.append(df.filter("others IS NOT NULL").count())
        return original_multiply(df, threshold)

    monkeypatch.setattr(set_join, "_multiply", count_and_multiply)
    texts = [
        " ".join([*map(str, range(17)), f"a{n}", f"b{n}", f"c{n}"]) for n in range(500)
    ]
    assert (
        not jaccard_join(corpus(spark, texts), words=1, block_rows=16)
        .filter("n_links > 0")
        .count()
    )
    assert cross_block_counts == [0]


def test_threshold_is_inclusive_and_edge_case_ids_are_preserved(spark):
    words = [f"w{n}" for n in range(20)]
    texts = [
        " ".join(words),
        " ".join(words[:17]),
        " ".join(words[4:]),
        "same",
        "same",
        "same",
        "alone",
    ]
    actual = jaccard_join(
        corpus(spark, texts, [2**62, -3, 5, 7, 7, None, None]), words=1, threshold=0.85
    )
    expected = [
        (2**62, 20, -3, 1),
        (-3, 17, -3, 1),
        (5, 16, 5, 0),
        (7, 1, 7, 2),
        (7, 1, 7, 2),
        (None, 1, 7, 2),
    ]
    assert_same_rows(actual, [*expected, (None, 1, None, 0)])


def test_overlaps_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(1)
    matrix = rng.random((150, 4000)) < rng.random(4000) ** 3
    weights = rng.integers(1, 9, 4000)
    table = pa.table(
        {
            "columns": [np.flatnonzero(row) for row in matrix],
            "weights": [weights[row] for row in matrix],
        }
    )
    assert (
        compute_overlaps(table[:60], table[60:])
        == matrix[:60] * weights @ matrix[60:].T
    ).all()


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(statement("near_duplicate_groups")).fetchall()
    assert any(n_links for *_, n_links in expected)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)
