"""Test word tokenization and hashing against simple reference definitions."""

import re
import string

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from terranest.llm.words import hash_words, tokenize_letters, tokenize_whitespace

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@settings(deadline=None)
@given(st.lists(st.text(st.sampled_from("aZÉ \t\n\x0b\x0c\r\x1c\x85\xa0\x00語"))))
def test_tokenize_whitespace_splits_on_ascii_whitespace(texts):
    expected = [
        re.findall(r"[^\x20\x09-\x0D]+", text.translate(ASCII_LOWER)) for text in texts
    ]
    assert (
        tokenize_whitespace(pa.array(["skipped", *texts])[1:]).to_pylist() == expected
    )


def test_tokenize_letters_handles_all_scripts_and_keeps_combining_marks():
    texts = pa.array(["Éa—b’C 1x2", "", "«Привет», 世界。é😀z", "…"])
    assert tokenize_letters(texts).to_pylist() == [
        ["éa", "b", "c", "x"],
        [],
        ["привет", "世界", "é", "z"],
        [],
    ]


@settings(deadline=None)
@given(st.lists(st.text(st.sampled_from("ab\x00"), max_size=30)))
def test_hash_words_is_deterministic_without_collisions(words):
    words += ["aaaaaaaabbbbbbbb", "bbbbbbbbaaaaaaaa", *words]
    hashes = hash_words(pa.array(words)).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))
