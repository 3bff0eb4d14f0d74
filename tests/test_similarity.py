"""Test spelling suggestions and name similarity against brute-force pairwise comparison."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from terranest.addresses.queries import address_suggestions
from terranest.operators import edit_distance
from terranest.operators.edit_distance import find_closest_spellings
from terranest.operators.trigrams import find_similar_pairs
from tests.exact import closest_matches
from tests.support import assert_same_rows, create_df, normal, read_rows

LETTERS = "abé\U0001f30d "


def add_typos(rng: random.Random, text: str) -> str:
    """Return ``text`` with one to three random edits applied to simulate typos."""
    for _ in range(rng.randint(1, 3)):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randint(0, 1) :]
    return text


def generate_words_and_typos(seed: int) -> tuple[set[str], set[str]]:
    rng = random.Random(seed)
    words = sorted(
        {
            "".join(
                rng.choices(LETTERS, k=rng.choice([1, 2, 3, 4, 5, 6, 7, 9, 14, 40]))
            )
            for _ in range(400)
        }
    )
    return set(words), {add_typos(rng, word) for word in words} - {"", *words}


@pytest.mark.parametrize(
    "crowded", [10**6, 4, 0], ids=["by thirds", "mixed", "by deletions"]
)
def test_closest_spellings(spark, monkeypatch, crowded):
    monkeypatch.setattr(edit_distance, "CROWDED_THIRD", crowded)
    words, typos = generate_words_and_typos(1)
    matches_df = find_closest_spellings(
        create_df(spark, "typed string", zip(typos)),
        create_df(spark, "known string", zip(words)),
        3,
    )
    expected = [
        (typo, *match) for typo in typos for match in closest_matches(typo, words)
    ]
    assert_same_rows(
        matches_df.select("typed", "rank_no", "known", "edit_distance"), expected
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(5, 6)])
def test_similar_pairs_match_brute_force(spark, threshold):
    names = sorted(
        set.union(*generate_words_and_typos(2), {"aaa", "aaaa", "abab", "ababa"})
    )
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)}
        for name in names
        if len(name) >= 3
    }
    scored_pairs = (
        (a, b, Fraction(len(trigrams[a] & trigrams[b]), len(trigrams[a] | trigrams[b])))
        for a, b in itertools.combinations(trigrams, 2)
    )
    expected = [
        (a, b, float(score)) for a, b, score in scored_pairs if score >= threshold
    ]
    assert_same_rows(
        find_similar_pairs(create_df(spark, "name string", zip(names)), [], threshold),
        expected,
    )


def test_address_suggestions(spark, data_dir):
    known_names = {
        unit["name"]
        for unit in read_rows(data_dir, "admin_units")
        if unit["hierarchy_level"] == 9 and unit["name"]
    }
    request_counts = Counter(
        {
            row["request_id"]: normal(row["locality"])
            for row in read_rows(data_dir, "address_requests")
        }.values()
    )
    expected = [
        (text, *match, n)
        for text, n in request_counts.items()
        if text and text not in known_names
        for match in closest_matches(text, known_names)
    ]
    assert expected
    assert_same_rows(address_suggestions(spark, data_dir), expected)
