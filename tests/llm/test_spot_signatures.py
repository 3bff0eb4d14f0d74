"""Test spot signatures against a word-by-word reference implementation."""

import random

import pytest

from terranest.llm.spot_signatures import (
    SpotSignatures,
    jaccard_similarity,
    near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_cluster_sets,
    corpus,
    apply_random_edits,
    random_text,
)
from tests.support import assert_same_rows


def reference_signatures(text: str, spots: SpotSignatures) -> set:
    words, signatures = text.split(), set()
    anchor_positions = [pos for pos, word in enumerate(words) if word in spots.anchors]
    for pos, word in enumerate(words):
        prev_anchor = max(
            (anchor for anchor in anchor_positions if anchor <= pos), default=None
        )
        next_anchor = min(
            (anchor for anchor in anchor_positions if anchor > pos), default=len(words)
        )
        if (
            prev_anchor in (None, pos)
            or next_anchor - prev_anchor - 1 >= spots.longest_gap
        ):
            content_words = [
                token for token in words[pos + 1 :] if token not in spots.anchors
            ]
            signatures.add(
                (
                    word,
                    *content_words[spots.distance - 1 :: spots.distance][: spots.chain],
                )
            )
    return signatures


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(1)
    originals = [
        random_text(rng, rng.randint(1, 120), rng.choice(["the of ka lo", "mi ne ru"]))
        for _ in range(40)
    ]
    return [
        "",
        "the",
        "the the",
        *(
            apply_random_edits(rng, text, num_edits)
            for text in originals
            for num_edits in (0, 0, 1, 2, 5)
        ),
    ]


@pytest.mark.parametrize(
    "spots",
    [SpotSignatures(), SpotSignatures(("the",), distance=2, chain=3, longest_gap=5)],
)
def test_jaccard_similarity_matches_reference(spark, texts, spots):
    pairs_df = corpus(spark, texts[1:], other=texts[:-1])
    fingerprints_df = pairs_df.select(
        "doc_id",
        spots.fingerprint("text").alias("a"),
        spots.fingerprint("other").alias("b"),
    )
    for doc_id, exact, pruned in fingerprints_df.select(
        "doc_id", jaccard_similarity("a", "b"), jaccard_similarity("a", "b", 0.7)
    ).collect():
        a, b = (
            reference_signatures(text, spots) for text in texts[doc_id : doc_id + 2]
        )
        assert exact == len(a & b) / len(a | b)
        assert pruned == exact or pruned == 0 and exact < 0.7


def test_partitioning_and_pruning_match_brute_force_clusters(spark, texts):
    expected = brute_force_cluster_sets(
        [reference_signatures(text, SpotSignatures()) for text in texts], 0.7
    )
    assert_same_rows(near_duplicates(corpus(spark, texts), 0.7), expected)


@pytest.mark.parametrize("opening", [[], ["the"]])
def test_single_word_edit_in_list_changes_few_signatures(spark, opening):
    words = [f"item{i}" for i in range(100)]
    insertions = ([*words[:pos], "extra", *words[pos:]] for pos in range(100))
    deletions = ([*words[:pos], *words[pos + 1 :]] for pos in range(100))
    original, *variants = (
        " ".join([*opening, *word_list])
        for word_list in (words, *insertions, *deletions)
    )
    pairs_df = corpus(spark, variants, other=[original] * len(variants))
    spots = SpotSignatures()
    fingerprints_df = pairs_df.select(
        spots.fingerprint("text").alias("a"), spots.fingerprint("other").alias("b")
    )
    assert all(
        0.9 < similarity < 1
        for (similarity,) in fingerprints_df.select(
            jaccard_similarity("a", "b")
        ).collect()
    )


def test_edge_case_and_long_texts_have_distinct_deterministic_fingerprints(spark):
    long_text = random_text(random.Random(1), 400_000)
    texts = [*EDGE_CASE_TEXTS, "!!!", "???", long_text, f"{long_text} the very end"]
    fingerprints_df = corpus(spark, texts * 2).select(
        "doc_id", SpotSignatures().fingerprint("text").alias("own")
    )
    rows = sorted(
        fingerprints_df.select(
            "*", jaccard_similarity("own", "own").alias("alike")
        ).collect()
    )
    fingerprints = [tuple(row.own) for row in rows]
    assert fingerprints[: len(texts)] == fingerprints[len(texts) :] and {
        row.alike for row in rows
    } == {1}
    assert fingerprints[0] == () and len(set(fingerprints)) == len(
        {(text or "").lower() for text in texts}
    )
