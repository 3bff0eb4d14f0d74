"""Test nearest-neighbour search against a brute-force dot product baseline."""

import math

import numpy as np
import pyarrow as pa
import pytest

from terranest.llm import queries
from terranest.llm.neighbours import NeighbourIndex
from terranest.llm.small_world import SmallWorldGraph
from tests.llm.support import read_column, with_conflicting_columns
from tests.support import assert_same_rows


def compute_recall(rows: list, vectors: np.ndarray, query_ids: range, k: int) -> float:
    """Return recall@k, asserting that scores and ordering are exact. Row ids must be indices into ``vectors``."""
    hits = 0
    for query_id in query_ids:
        dot_products = vectors @ vectors[query_id]
        dot_products[query_id] = -math.inf
        neighbours = sorted(row for row in rows if row.query_id == query_id)
        assert [row.rank for row in neighbours] == [*range(1, k + 1)]
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            dot_products[[row.vec_id for row in neighbours]], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(-dot_products.round(9), kind="stable")[:k])
        )
    return hits / len(query_ids) / k


@pytest.mark.parametrize("kind", ["sphere", "uneven lengths", "tight clusters"])
def test_graph_search_has_high_recall(kind):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4100, 48))
    if kind == "tight clusters":
        vectors += 5 * rng.normal(size=(30, 48))[rng.integers(30, size=len(vectors))]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if kind == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, (len(vectors), 1))
    query_vectors, vectors = np.split(vectors, [100])
    original_graph = SmallWorldGraph.build(vectors, degree=16, width=64)
    graph = SmallWorldGraph.from_slots(vectors, *original_graph.slots())
    assert [len(layer) for layer in graph.layers] == [4000, 250, 15]
    assert all(
        (restored == original).all()
        for restored, original in zip(graph.layers, original_graph.layers)
    )
    exact_neighbours = np.argsort(-query_vectors @ vectors.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(*pair)
                for pair in zip(exact_neighbours, graph.search(query_vectors, 128))
            ]
        )
        > 0.95
    )


def test_merges_shard_results_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 24))
    vectors[::3] = vectors[0]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(
            pa.table({"vec_id": range(3000), "embedding": list(vectors)})
        )
    )
    index = NeighbourIndex.build(embeddings_df, shard_rows=700)
    queries_df = embeddings_df.filter("vec_id % 100 = 0")
    result_df = index.search(queries_df, 10, width=30)
    recall = compute_recall(result_df.collect(), vectors, range(0, 3000, 100), 10)
    assert recall > 0.95 and index.recall(queries_df, result_df, 10) == pytest.approx(
        recall
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (4, [-1e200, 0.0]),
        (5, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    embeddings = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    embeddings = spark.createDataFrame(
        embeddings, "vec_id bigint, embedding array<double>"
    )
    result_df = NeighbourIndex.build(embeddings, shard_rows=2).search(
        embeddings.filter("vec_id NOT IN (2, 3, 4)"), 20
    )
    assert_same_rows(result_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1e200)])


def test_nearest_embeddings_meets_recall_target(spark, sample_dir):
    ids, vectors = (
        np.array(read_column(sample_dir, "embeddings", name))
        for name in ("vec_id", "embedding")
    )
    rows = queries.nearest_embeddings(spark, sample_dir).collect()
    assert (
        compute_recall(rows, vectors[np.argsort(ids)], range(0, len(ids), 20), 20)
        > 0.95
    )
