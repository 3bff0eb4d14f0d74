"""Test that shards store each token once, are ordered solely by the shuffle key, and can be read from any slot."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from terranest.llm import queries
from terranest.llm.feistel import FeistelPermutation
from terranest.llm.shards import ShardLayout, read_shards, shard_name, write_shards
from tests.llm.support import with_conflicting_columns

TOKENS = np.arange(5003, dtype="<u2")


def write(spark, folder, shuffle_key: str, partitions: int = 1) -> ShardLayout:
    chunks = [
        None,
        b"",
        *(chunk.tobytes() for chunk in np.split(TOKENS, [1, 2, 10, 20, 21, 4000])),
    ]
    docs_df = spark.createDataFrame(
        [(chunk,) for chunk in chunks], "ids binary"
    ).coalesce(partitions)
    return write_shards(
        with_conflicting_columns(docs_df),
        str(folder),
        shuffle_key,
        sequence_length=10,
        sequences_per_shard=64,
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65537])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == permutation.backward(slots).tolist() == list(range(size))


def test_permutation_is_uncorrelated_and_supports_large_sizes():
    indices = np.arange(10_000)
    slots_a, slots_b = (
        FeistelPermutation(10_000, key).forward(indices) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, np.roll(slots_a, 1), slots_b]) - np.eye(4)
        ).max()
        < 0.05
    )
    large_permutation = FeistelPermutation(10**15, "a")
    assert (
        large_permutation.backward(large_permutation.forward(indices)) == indices
    ).all()
    with pytest.raises(ValueError):
        FeistelPermutation(5, "a").forward([5])


def test_shards_store_permuted_sequences_at_fixed_stride(spark, tmp_path):
    folder = tmp_path / "with space %"
    layout = write(spark, folder, "key")
    assert layout == ShardLayout.read(spark, str(folder)) and (
        layout.sequences,
        layout.shards,
    ) == (501, 8)
    stored = np.concatenate(
        [np.fromfile(folder / shard_name(n), "<u2") for n in range(8)]
    ).reshape(501, 10)
    assert stored[layout.order.forward(np.arange(501))].ravel().tolist() == [
        *TOKENS,
        *[65535] * 7,
    ]

    rows = sorted(read_shards(spark, str(folder)).collect())
    assert [row.ids for row in rows] == [sequence.tobytes() for sequence in stored]
    assert [row.shard * 64 + row.byte_offset // 20 for row in rows] == [*range(501)]
    assert [row.sequence_no for row in rows] == [*stored[:, 0] // 10]
    for first_slot in (100, 128, 501, 999):
        assert (
            sorted(read_shards(spark, str(folder), first_slot).collect())
            == rows[first_slot:]
        )
    with pytest.raises(FileExistsError):
        write(spark, folder, "another key")


def test_preserves_all_tokens_across_partitions(spark, tmp_path):
    write(spark, tmp_path, "key", partitions=3)
    rows = read_shards(spark, str(tmp_path)).collect()
    ids = np.frombuffer(b"".join(row.ids[: 2 * row.n_tokens] for row in rows), "<u2")
    assert sorted(ids) == TOKENS.tolist()


def test_token_ids_are_computed_once_for_shuffled_input(spark, tmp_path):
    row_counter = spark.sparkContext.accumulator(0)

    def tokenize(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield pa.record_batch(
                {
                    "ids": [
                        token_id.to_bytes(2, "little")
                        for token_id in batch["id"].to_pylist()
                    ]
                }
            )

    docs_df = (
        spark.range(300)
        .repartition(5, F.col("id") % 2)
        .mapInArrow(tokenize, "ids binary")
    )
    write_shards(
        docs_df, str(tmp_path), "key", sequence_length=7, sequences_per_shard=16
    )
    ids = b"".join(
        row.ids[: 2 * row.n_tokens]
        for row in read_shards(spark, str(tmp_path)).collect()
    )
    assert row_counter.value == 300 and sorted(np.frombuffer(ids, "<u2")) == [
        *range(300)
    ]


def test_training_shards_token_count_matches_packed_pieces(spark, tiny_dir):
    sequences = queries.training_shards(spark, tiny_dir).collect()
    for column in ("slot", "sequence_no"):
        assert sorted(row[column] for row in sequences) == [*range(len(sequences))]
    (packed_token_count,) = (
        queries.packed_pieces(spark, tiny_dir).agg(F.sum("length")).first()
    )
    assert sum(row.n_tokens for row in sequences) == packed_token_count
