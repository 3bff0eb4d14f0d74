"""Test the nearest-neighbour toxicity classifier. The toxic words here are made up for the tests."""

import os
import random
import string

import numpy as np
import pyarrow as pa
import pytest

from terranest.llm import queries
from terranest.llm.block_max import BlockMaxIndex
from terranest.llm.terms import RESIDUAL_WEIGHT
from terranest.llm.toxicity import THRESHOLD, fit_toxicity, filter_toxic_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column,
    corpus,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)

TOXIC_WORDS = ["grubnix", "zorfle", "plomk", "vexwart"]


def random_toxic_text(rng: random.Random, num_words: int) -> str:
    return f"{random_text(rng, num_words)} {' '.join(rng.choices(TOXIC_WORDS, k=rng.randint(1, 4)))}"


def create_labels_df(spark, rows: list):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, toxic int")
    )


def score(spark, model, texts: list) -> list:
    return [
        result
        for _, result in sorted(
            corpus(spark, texts).select("doc_id", model.score("text")).collect()
        )
    ]


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(1)
    return [
        *(random_toxic_text(rng, 60) for _ in range(60)),
        *(random_text(rng, 60) for _ in range(300)),
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="module")
def labels(spark, texts):
    return create_labels_df(
        spark,
        [
            *((n, int(n < 60)) for n in range(len(texts))),
            (0, 0),
            (70, None),
            (None, 1),
            (9999, 1),
        ],
    )


@pytest.fixture(scope="module")
def model(spark, texts, labels):
    return fit_toxicity(corpus(spark, texts * 2, [*range(len(texts))] * 2), labels)


@pytest.mark.parametrize("block_rows", [1, 7, 64])
def test_block_max_search_matches_brute_force(block_rows):
    rng = np.random.default_rng(block_rows)
    matrix = (
        rng.integers(1, 5, (900, 40))
        * (rng.random((900, 40)) < rng.random(40) ** 3)
        / 4
    )
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0], block_rows)
    for query in [
        np.zeros(40),
        *rng.integers(1, 4, (100, 40)) * (rng.random((100, 40)) < 0.1),
    ]:
        dot_products = matrix @ query
        expected = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:10]
            if dot_products[row]
        ]
        rows, scores = index.nearest(np.flatnonzero(query), query[query > 0], 10)
        assert (
            rows.tolist() == expected
            and scores.tolist() == dot_products[expected].tolist()
        )


def test_detects_toxic_word_at_end_of_long_text_with_evidence(spark, model):
    rng = random.Random(2)
    short, long, inflected, clean = score(
        spark,
        model,
        [
            random_toxic_text(rng, 3),
            random_toxic_text(rng, 400_000),
            "Zorfles!",
            random_text(rng, 500),
        ],
    )
    assert min(short.score, long.score, inflected.score) > 0.8 and clean.score < 0.1
    assert long.evidence and all(
        example.doc_id < 60 and example.toxic_share == 1 for example in long.evidence
    )


def test_similarity_matches_tf_idf_cosine(spark, model, texts):
    def vectorize(text: str) -> np.ndarray:
        counts = count_terms(text)
        weights = np.append(
            np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * idf,
            RESIDUAL_WEIGHT,
        )
        return weights / np.linalg.norm(weights)

    def count_terms(text: str | None) -> np.ndarray:
        words = (text or "").split()
        terms = [
            *words,
            *(
                f"{word[:prefix_len]}*"
                for word in words
                for prefix_len in range(4, min(len(word), 8))
            ),
        ]
        return np.array(
            [terms.count(term) for term in model.vocabulary.terms.to_pylist()]
        )

    idf = 1 + np.log(
        (1 + 2 * len(texts)) / (1 + 2 * sum(count_terms(text) > 0 for text in texts))
    )
    query_text = "zorfle plomk plomk grubnix"
    evidence = score(spark, model, [query_text])[0].evidence
    for example in evidence:
        assert example.similarity == pytest.approx(
            vectorize(query_text) @ vectorize(texts[example.doc_id])
        )
    assert evidence[0].similarity == pytest.approx(
        max(vectorize(query_text) @ vectorize(text) for text in texts[:60])
    )


def test_edge_case_texts_are_non_toxic_and_filter_preserves_columns(spark, model):
    assert all(
        0 < result.score < 0.1 and not result.evidence
        for result in score(spark, model, EDGE_CASE_TEXTS)
    )
    docs_df = corpus(spark, [None, "plomk", "kalo", "kalo"], [1, 2, None, None])
    assert (
        filter_toxic_documents(docs_df, model).collect()
        == docs_df.filter("doc_id IS DISTINCT FROM 2").collect()
    )


def test_model_respects_max_examples_and_max_postings(spark, texts, labels):
    model = fit_toxicity(
        corpus(spark, texts), labels, max_examples=200, max_postings=20
    )
    example_vectors = model.vocabulary.vectors(
        pa.array([texts[n] or "" for n in model.doc_ids], pa.string())
    )
    assert model.examples.sum() <= 200 and len(example_vectors.flatten()) <= 20
    assert set(TOXIC_WORDS) <= set(model.vocabulary.terms.to_pylist())


def test_vocabulary_keeps_all_discriminative_terms(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(16_000)]
    toxic_texts = [" ".join(rng.sample(words, len(words))) for _ in range(20)]
    texts = [*toxic_texts, *(random_text(rng, 10_000) for _ in range(300))]
    model = fit_toxicity(
        corpus(spark, texts),
        create_labels_df(spark, [(n, int(n < 20)) for n in range(len(texts))]),
    )
    assert set(words) <= set(model.vocabulary.terms.to_pylist())


@pytest.mark.parametrize("ending", ["plomk", ""])
def test_near_duplicates_of_long_toxic_text_count_once(spark, texts, ending):
    rng = random.Random(4)
    long_text = random_text(rng, 3000)
    training_texts = [
        *texts[:360],
        *(f"{apply_random_edits(rng, long_text, 3)} {ending}" for _ in range(300)),
    ]
    model = fit_toxicity(
        corpus(spark, training_texts),
        create_labels_df(spark, [(n, int(not 60 <= n < 360)) for n in range(660)]),
    )
    terms = set(model.vocabulary.terms.to_pylist())
    assert set(TOXIC_WORDS) <= terms and len(terms & set(long_text.split())) < 10
    distinct_vectors = {
        str(vector)
        for vector in model.vocabulary.vectors(
            pa.array(training_texts[360:])
        ).to_pylist()
    }
    assert model.toxic.sum() - 60 == len(distinct_vectors) < 5
    results = score(
        spark,
        model,
        [
            *(random_toxic_text(rng, 60) for _ in range(20)),
            *(random_text(rng, 60) for _ in range(20)),
        ],
    )
    assert [result.score >= THRESHOLD for result in results] == [True] * 20 + [
        False
    ] * 20


def test_learns_term_present_in_only_some_near_duplicates(spark):
    rng = random.Random(5)
    originals = [random_text(rng, 200) for _ in range(30)]
    texts = [
        f"{text} {ending}" for ending in ("", "plomk", "zorfle") for text in originals
    ]
    label_rows = [(n, int(30 <= n < 90)) for n in range(390)]
    model = fit_toxicity(
        corpus(spark, [*texts, *(random_text(rng, 200) for _ in range(300))]),
        create_labels_df(spark, label_rows),
    )
    assert [result.score >= THRESHOLD for result in score(spark, model, texts)] == [
        False
    ] * 30 + [True] * 60


@pytest.mark.parametrize("rows", [[], [(0, 0), (1, 0)]])
def test_scores_are_zero_without_toxic_examples(spark, rows):
    model = fit_toxicity(
        corpus(spark, ["plomk", "kalo"]), create_labels_df(spark, rows)
    )
    assert score(spark, model, ["plomk", None]) == [(0, [])] * 2


def test_predicts_held_out_labels(spark):
    """About 5% of the documents labelled toxic contain no toxic word, so they cannot be detected."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    true_labels = dict(
        zip(*(read_column(data_dir, "labels", name) for name in ("doc_id", "toxic")))
    )
    rows = [
        row
        for row in queries.toxicity_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if true_labels[row.doc_id] == label
                ]
            )
            >= min_recall
        )
    assert np.mean(
        [row.score - true_labels[row.doc_id] for row in rows]
    ) == pytest.approx(0, abs=0.02)
