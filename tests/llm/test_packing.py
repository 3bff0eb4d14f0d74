"""Test that token ids match the reference tokenizer and that each token is packed exactly once."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from terranest.llm import queries
from terranest.llm.packing import pack
from terranest.llm.tokens import token_ids, resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column,
    corpus,
    random_text,
    with_conflicting_columns,
)


def reference_token_ids(vocabulary_name: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(vocabulary_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def group_pieces(pieces: list, key_column: str, offset_column: str) -> dict[int, list]:
    """Group pieces by document or sequence in offset order, asserting that each group is contiguous from 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_column]):
        assert (
            piece[offset_column]
            == sum(previous.length for previous in groups[piece[key_column]])
            and piece.length > 0
        )
        groups[piece[key_column]].append(piece)
    return groups


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    alphabet = [*map(chr, range(1, 0x180)), *"      .,'abcST" * 20]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 50_000),
        *("".join(rng.choices(alphabet, k=300)) for _ in range(200)),
    ]
    actual = dict(
        corpus(spark, texts)
        .select("doc_id", token_ids("text", resolve_vocabulary_path(name), 2))
        .collect()
    )
    assert [
        np.frombuffer(actual[n], "<u4").tolist() for n in range(len(texts))
    ] == reference_token_ids(name, texts)


@pytest.mark.parametrize(
    ("capacity", "classes", "slack"),
    [(4096, 64, 8), (100, 5, 0), (1, 3, 0), (64, 64, 64)],
)
def test_packs_each_token_once_and_fills_size_class_sequences(
    spark, capacity, classes, slack
):
    rng = random.Random(capacity)
    lengths = [
        1,
        capacity,
        capacity + 1,
        9 * capacity,
        *(rng.randint(1, 2 * capacity) for _ in range(600)),
    ]
    documents = {n: rng.randbytes(4 * length) for n, length in enumerate(lengths)}
    df = spark.createDataFrame(
        documents.items(), "doc_id bigint, ids binary"
    ).repartition(2)
    pieces = pack(with_conflicting_columns(df), capacity, classes, slack).collect()
    assert {
        n: b"".join(p.ids for p in group)
        for n, group in group_pieces(pieces, "doc_id", "start").items()
    } == documents
    for group in group_pieces(pieces, "sequence_id", "offset").values():
        assert sum(piece.length for piece in group) <= capacity
        assert group[0].size_class is None or {
            capacity // piece.length for piece in group
        } == {len(group)}


def test_pack_handles_null_duplicate_and_empty_rows(spark):
    df = spark.createDataFrame(
        [(None, b"abcd"), (1, b"efgh"), (1, b"efgh"), (2, None), (3, b"")],
        ["doc_id", "ids"],
    )
    assert sorted((p.ids, p.doc_id) for p in pack(df).collect()) == [
        (b"abcd", None),
        (b"efgh", 1),
        (b"efgh", 1),
    ]


def test_packs_corpus_with_minimal_padding(spark, sample_dir):
    doc_ids, texts = (
        read_column(sample_dir, "documents", name) for name in ("doc_id", "text")
    )
    expected = dict(zip(doc_ids, reference_token_ids(queries.WORD_TOKENIZER, texts)))
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    by_document = group_pieces(pieces, "doc_id", "start")
    for doc_id, ids in expected.items():
        assert sum(piece.length for piece in by_document[doc_id]) == len(ids)
        for piece in by_document[doc_id]:
            expected_ids = np.array(ids[piece.start :][: piece.length], "<u4")
            assert (piece.ids_crc32, piece.doc_tokens) == (
                zlib.crc32(expected_ids),
                len(ids),
            )
    assert sum(piece.length for piece in pieces) > 0.99 * 4096 * len(
        group_pieces(pieces, "sequence_id", "offset")
    )
