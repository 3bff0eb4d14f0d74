"""Document fingerprinting with spot signatures (SpotSigs).

Stop words are frequent in prose and rare in boilerplate such as menus and advertisements. A
signature is therefore a stop word, the *anchor*, followed by a short chain of content words, and a
fingerprint is the set of a text's signatures. Fingerprints depend only on the text, so they can be
stored and compared across corpora.
"""

import dataclasses

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terranest.llm.batches import apply_text_udf, find_run_starts
from terranest.llm.set_join import join_sets
from terranest.llm.words import hash_words, tokenize_letters, mix64
from terranest.runtime.arrays import sizes_to_offsets

# Stop words for English, German, French and Spanish: articles, auxiliaries and the most common particles.
COMMON_WORDS = (
    "a an the and of to in is are was were be been have has had do does did can will it that for with as by this",
    "der die das den dem des ein eine und von zu mit ist sind war hat haben wird nicht sich auf für im",
    "le la les un une du de et à est sont était ont que qui dans pour pas sur au avec",
    "el los las una del y es son era ha han por para con se al",
)


@dataclasses.dataclass(frozen=True)
class SpotSignatures:
    """Extracts signatures by chaining every ``distance``-th content word after each anchor, up to ``chain`` words.

    Chains stop at the end of the text. To also cover lists and other languages, a word is treated as
    an anchor if it precedes the first anchor or falls in a run of at least ``longest_gap`` words with
    no anchor. An edit therefore affects only nearby signatures. A text with no letters or digits is
    hashed whole into a single signature, and a null or empty text has no signatures.
    """

    anchors: tuple[str, ...] = tuple(" ".join(COMMON_WORDS).split())
    distance: int = 1
    chain: int = 2
    longest_gap: int = 8

    def fingerprint(self, text: Column | str) -> Column:
        """Return the full text's distinct signatures as sorted 32-bit hashes. The result is deterministic."""
        return apply_text_udf(self._fingerprints, "array<int>", text)

    def signatures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and 64-bit hash of every signature."""
        words = tokenize_letters(texts, "LMN")
        hashes = hash_words(words.values)
        offsets = words.offsets.to_numpy()
        rows = words.value_parent_indices().to_numpy()
        is_anchor = pc.is_in(
            words.values, pa.array(self.anchors, pa.string())
        ).to_numpy(zero_copy_only=False)
        positions = np.arange(len(hashes))
        last_anchor = np.maximum.accumulate(
            np.where(is_anchor, positions, offsets[rows])
        )
        gaps = np.bincount(last_anchor)[last_anchor] - 1
        chain_starts = np.flatnonzero(
            is_anchor | ~is_anchor[last_anchor] | (gaps >= self.longest_gap)
        )

        content_hashes = np.append(hashes[~is_anchor], np.uint64(0))
        content_offsets = sizes_to_offsets(~is_anchor)
        cursor = content_offsets[chain_starts + 1] - 1
        end = content_offsets[offsets[rows[chain_starts] + 1]]
        signatures = hashes[chain_starts]
        for _ in range(self.chain):
            cursor += self.distance
            signatures = (
                mix64(signatures) + content_hashes[np.where(cursor < end, cursor, -1)]
            )

        tokenless_rows = np.flatnonzero(
            (np.diff(offsets) == 0) & (pc.binary_length(texts).to_numpy() > 0)
        )
        return np.append(rows[chain_starts], tokenless_rows), np.append(
            signatures, hash_words(texts.take(tokenless_rows))
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        rows, signatures = self.signatures(texts)
        pairs = np.sort(rows << 32 | (signatures >> 32).view(np.int64))
        pairs = pairs[find_run_starts(pairs)]
        offsets = sizes_to_offsets(np.bincount(pairs >> 32, minlength=len(texts)))
        return pa.ListArray.from_arrays(
            offsets, ((pairs & 0xFFFFFFFF) - 2**31).astype(np.int32)
        )


def near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    extractor: SpotSignatures = SpotSignatures(),
) -> DataFrame:
    """Return ``n_signatures``, ``component_id`` and ``n_links`` for each document (``doc_id``, ``text``).

    Two documents are linked if the Jaccard similarity of their signatures is at least ``threshold``.
    Candidates are partitioned by set size and prefix-filtered on their rarest signatures, with no
    false negatives. Each input row produces one output row, a text with no signatures has no links,
    a null id is never used as a component id, and other columns are ignored.
    """
    joined = join_sets(documents, extractor.signatures, threshold)
    return joined.select(
        "doc_id", F.col("size").alias("n_signatures"), "component_id", "n_links"
    )


def jaccard_similarity(
    a: Column | str, b: Column | str, min_similarity: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints: 1 if both are empty, null if either is null.

    The ratio of their sizes is an upper bound on the similarity, so pairs whose ratio is below
    ``min_similarity`` return 0 without being compared.
    """
    min_size = F.least(F.size(a), F.size(b))
    max_size = F.greatest(F.size(a), F.size(b))
    overlap = F.array(F.size(F.array_intersect(a, b)))
    similarity = F.transform(
        overlap, lambda n_common: n_common / (min_size + max_size - n_common)
    )[0]
    pruned = (
        F.when(max_size == 0, 1.0)
        .when(min_size < max_size * min_similarity, 0.0)
        .otherwise(similarity)
    )
    return F.when(F.isnotnull(a) & F.isnotnull(b), pruned)
