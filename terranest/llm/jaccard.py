"""Near-duplicate detection using the exact Jaccard similarity of word n-grams."""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.llm.incidence import row_identity_hash
from terranest.llm.set_join import BLOCK_ROWS, join_sets
from terranest.llm.words import hash_words, mix64, tokenize_whitespace
from terranest.operators.ranking import top_n_per_group
from terranest.runtime.arrays import sizes_to_offsets, concat_ranges
from terranest.runtime.scratch import materialise_with_cleanup


def jaccard_join(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
    count_links: bool = True,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each document (``doc_id``, ``text``).

    A document is represented by its distinct shingles of ``words`` words, or by one shingle if it is
    shorter. Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared by
    64-bit hash. Two documents are linked if their similarity is greater than or equal to
    ``threshold``, and ``component_id`` is the lowest id in the connected component.

    Null, empty and blank texts have no shingles and no links. There is one output row per input row:
    duplicate rows link to each other, and a row with a null id links normally but never supplies the
    component id. Empty input gives empty output, and other columns are ignored.

    Counting links is quadratic in a group's distinct near-duplicates. With ``count_links=False``,
    ``n_links`` is null and the components are the same, but comparisons stop once a group is connected.
    """
    joined_df = join_sets(
        documents,
        functools.partial(shingles, length=words),
        threshold,
        count_links,
        block_rows,
    )
    return joined_df.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep the row with the lowest id in each ``jaccard_join`` component, preserving all columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    non_null_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id")

    def find_representatives() -> DataFrame:
        features = functools.partial(shingles, length=words)
        joined_df = join_sets(
            documents, features, threshold, count_links=False, block_rows=block_rows
        )
        representatives_df = joined_df.filter(
            "doc_id <=> component_id AND identity = component_identity"
        )
        return representatives_df.select(non_null_id, "identity").distinct()

    # Alias the input columns by position to avoid name collisions.
    aliases = [f"_{index}" for index in range(len(documents.columns))]
    keyed_df = documents.select(non_null_id, row_identity_hash(), "*").toDF(
        "id", "identity", *aliases
    )
    tie_breakers = [
        F.col(alias).cast("string")
        for alias, name in zip(aliases, documents.columns)
        if name != "text"
    ]
    deduplicated_df = top_n_per_group(keyed_df, ["id", "identity"], tie_breakers, 1)
    result_df = deduplicated_df.join(
        materialise_with_cleanup(documents.sparkSession, find_representatives),
        ["id", "identity"],
        "semi",
    )
    return result_df.select(aliases).toDF(*documents.columns)


def shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every ``length``-word shingle. Shorter non-blank texts give one shingle."""
    words = tokenize_whitespace(texts)
    word_counts = words.value_lengths().to_numpy()
    starts = sizes_to_offsets(word_counts + length - 1)
    padded = np.zeros(starts[-1] + length, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = hash_words(words.flatten())
    hashes = padded[: starts[-1]]
    for shift in range(1, length):
        hashes = mix64(hashes) + padded[shift : starts[-1] + shift]
    shingle_counts = np.maximum(word_counts - length + 1, np.minimum(word_counts, 1))
    return (
        np.arange(len(texts)).repeat(shingle_counts),
        hashes[concat_ranges(starts[:-1], shingle_counts)],
    )
