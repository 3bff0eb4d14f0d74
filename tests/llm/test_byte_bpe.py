"""Tests that tree-reduction BPE encoding matches encoding the whole text in a single pass."""

import base64
import hashlib
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from terranest.llm import byte_merges, queries
from terranest.llm.byte_bpe import TreeCodec, decode, encode
from terranest.llm.tokens import resolve_vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, read_column, corpus, random_text
from tests.support import assert_same_rows

RANKS = resolve_vocabulary_path(queries.BYTE_RANKS)
# The published pre-tokenisation regex for this rank file.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [*"aes'lrv \n\t1é語😀.", "'re", "'ll", "the", "  ", "tion", "　", "ab"]
FRAGMENT_RUNS = st.lists(
    st.builds(
        str.__mul__,
        st.sampled_from(FRAGMENTS),
        st.sampled_from([1, 1, 1, 2, 3, 70, 301]),
    )
)


@pytest.fixture(scope="module")
def in_one_go():
    entries = (line.rsplit(b" ", 1) for line in RANKS.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec():
    return TreeCodec(RANKS, leaf_size=7)


@settings(deadline=None, max_examples=200)
@given(FRAGMENT_RUNS.map("".join) | st.text())
def test_encoding_with_small_leaf_size_matches_tiktoken(codec, in_one_go, text):
    assert codec.encode(text)[0].tolist() == in_one_go(text)


@settings(deadline=None)
@given(*[FRAGMENT_RUNS.map("".join)] * 3)
def test_join_is_associative_with_empty_encoding_as_identity(codec, a, b, c):
    a, b, c, empty = codec.encode(a, b, c, "")
    assert codec.join(codec.join(a, b), c) == codec.join(a, codec.join(b, c))
    assert codec.join(a, empty) == a == codec.join(empty, a)


def test_encoding_matches_tiktoken_across_unicode_planes(in_one_go):
    code_points = [
        *range(0x3400),
        *range(0x3400, 0xD800, 97),
        *range(0xE000, 0x34000, 7),
        0x10FFFF,
    ]
    text = "".join(
        f"{chr(code_point)}'s 1{chr(code_point)}  " for code_point in code_points
    )
    assert TreeCodec(RANKS).encode(text)[0].tolist() == in_one_go(text)


def test_encoding_matches_tiktoken_with_long_runs_and_cache_eviction(
    in_one_go, monkeypatch
):
    monkeypatch.setattr(byte_merges, "REMEMBERED_PIECES", 10)
    texts = [
        "b" + "a" * 5001,
        "x" + "-" * 5001,
        random_text(random.Random(1), 20_000),
        "",
    ]
    assert [ids.tolist() for ids in TreeCodec(RANKS, leaf_size=50).encode(*texts)] == [
        *map(in_one_go, texts)
    ]


def test_edge_case_and_long_texts_round_trip(spark, in_one_go):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(rng, 500_000),
        random_text(rng, 3000).replace(" ", ""),
    ]
    encoded = corpus(spark, texts).select(
        "text", encode("text", RANKS, 500).alias("ids")
    )
    rows = encoded.select("*", decode("ids", RANKS, 100)).collect()
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert ids == in_one_go(text or "") and decoded == (text or "").encode()


def test_invalid_token_ids_decode_to_null(spark):
    df = spark.createDataFrame(
        [(None,), ([1, None],), ([1, 2, 10**6],), ([-1],)], "ids array<int>"
    )
    assert df.select(decode("ids", RANKS, 1)).collect() == [(None,)] * 4


def test_query_returns_token_count_and_digests_per_document(
    spark, sample_dir, in_one_go
):
    expected = []
    for doc_id, text in zip(
        *(read_column(sample_dir, "documents", name) for name in ("doc_id", "text"))
    ):
        ids = in_one_go(text)
        digests = (
            hashlib.sha256(data.encode()).hexdigest()
            for data in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.byte_bpe_round_trip(spark, sample_dir), expected)
