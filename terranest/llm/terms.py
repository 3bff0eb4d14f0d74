"""Term extraction, discriminative term selection and TF-IDF weighting.

A text's terms are its words plus their prefixes of four to seven letters. The prefixes act as
language-independent stems, so inflected forms of a word match.
"""

import dataclasses
from collections.abc import Iterator
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terranest.llm.batches import (
    map_in_chunks,
    apply_text_udf,
    find_run_starts,
    sanitize_text,
)
from terranest.llm.words import tokenize_letters
from terranest.runtime.arrays import sizes_to_offsets
from terranest.runtime.scratch import materialise_with_aggregate

SPARSE_VECTOR_TYPE = "array<struct<term: int, weight: double>>"

_STEM_LENGTHS = (4, 5, 6, 7)
_MAX_TERM_LENGTH = 40
# Critical values of the likelihood ratio statistic (G-test) for p = 0.005 and p = 5e-8.
_SIGNIFICANT, _CERTAIN = 7.9, 30.0
# All out-of-vocabulary words count as one residual term, weighted like about two or three rare terms.
# Without it, a text with one incidental vocabulary term would be indistinguishable from a text full of them.
RESIDUAL_WEIGHT = 12.0
_TOP_TERMS_PER_EXAMPLE = 2


@dataclasses.dataclass(frozen=True)
class Vocabulary:
    """A set of terms and their inverse document frequencies (IDF)."""

    terms: pa.Array
    rarity: np.ndarray

    @classmethod
    def weigh(cls, terms: pa.Array, documents: DataFrame) -> Self:
        """Build a vocabulary by computing each term's IDF over all documents."""

        def count_doc_frequencies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(terms), np.int64)
            for batch in batches:
                counts += np.bincount(
                    _count_term_occurrences(batch["text"], terms)[1],
                    minlength=len(terms),
                )
            yield pa.record_batch(
                {"term": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        texts = documents.select(sanitize_text("text").alias("text"))
        term_ids, doc_counts = (
            map_in_chunks(texts, "text", count_doc_frequencies, "term bigint, n bigint")
            .groupBy("term")
            .sum("n")
            .toArrow()
        )
        doc_frequencies = np.bincount(
            term_ids.to_numpy(), doc_counts.to_numpy(), len(terms)
        )
        return cls(terms, 1 + np.log((1 + documents.count()) / (1 + doc_frequencies)))

    def vector(self, text: Column | str) -> Column:
        """Return the text's TF-IDF vector as a column of type ``SPARSE_VECTOR_TYPE``."""
        return apply_text_udf(self.vectors, SPARSE_VECTOR_TYPE, text)

    def vectors(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's L2-normalised TF-IDF vector, using sublinear TF. The last entry is the residual term."""
        rows, term_ids, counts = _count_term_occurrences(texts, self.terms)
        row_ends = np.searchsorted(rows, np.arange(len(texts)), "right")
        weights = np.insert(
            (1 + np.log(counts)) * self.rarity[term_ids], row_ends, RESIDUAL_WEIGHT
        )
        rows = np.insert(rows, row_ends, np.arange(len(texts)))
        term_ids = np.insert(term_ids, row_ends, len(self.terms))
        weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
        entries = pa.StructArray.from_arrays(
            [term_ids.astype(np.int32), weights], ["term", "weight"]
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(rows, minlength=len(texts))), entries
        )


def select_discriminative_terms(examples: DataFrame) -> pa.Array:
    """Return all terms that distinguish examples (``text``) with ``label`` 1 from those with 0, strongest first.

    Examples with the same ``group`` and label count as a single example with the union of their
    terms. The ``alone`` column flags examples that are the only member of their group.

    A term must occur in significantly more positive examples than expected from their share of all
    term occurrences. Unless it is highly significant, it must also be one of the two strongest terms
    of some positive example, which drops the many terms that merely co-occur with a stronger one.
    """
    counts, positive_rate = materialise_with_aggregate(
        _count_groups_per_term(examples),
        F.expr("double((sum(positive) + 1) / (sum(n) + 2))"),
    )
    if positive_rate is None:
        return pa.array([], pa.string())
    g_statistic_sql = (
        f"2 * (positive * ln(positive / n / {positive_rate!r}D)"
        f" + if(positive < n, (n - positive) * ln((n - positive) / n / {1 - positive_rate!r}D), 0))"
    )
    ranked = (
        counts.filter(f"positive > n * {(1 + 3 * positive_rate) / 4!r}D")
        .withColumn("strength", F.expr(g_statistic_sql))
        .filter(F.col("strength") >= _SIGNIFICANT)
        .orderBy(F.desc("strength"), "term")
        .toArrow()
    )
    candidates = ranked["term"].combine_chunks().cast(pa.string())

    def select_top_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, term_ids, _ = _count_term_occurrences(batch["text"], candidates)
            ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
            yield pa.record_batch({"term": term_ids[ranks < _TOP_TERMS_PER_EXAMPLE]})

    top_terms = map_in_chunks(
        examples.filter("label = 1"), "text", select_top_terms, "term bigint"
    ).distinct()
    highly_significant = np.flatnonzero(ranked["strength"].to_numpy() >= _CERTAIN)
    return candidates.take(
        np.union1d(highly_significant, top_terms.toArrow()["term"].to_numpy())
    )


def _count_groups_per_term(examples: DataFrame) -> DataFrame:
    """Count the distinct (group, label) pairs containing each ``term``, in total (``n``) and ``positive`` only."""
    singleton_counts = map_in_chunks(
        examples.filter("alone"),
        "text",
        _count_by_label,
        "term string, n bigint, positive bigint",
    )
    group_terms = map_in_chunks(
        examples.filter("NOT alone"),
        "text",
        _terms_by_group,
        "term string, group bigint, label int",
    )
    counts = singleton_counts.union(
        group_terms.distinct().select("term", F.lit(1), "label")
    )
    return counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("positive").alias("positive")
    )


def _expand_word_forms(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems of each length. A stem is null unless it is shorter than the word."""
    lengths = pc.utf8_length(words)
    forms = [pc.utf8_slice_codeunits(words, 0, _MAX_TERM_LENGTH)]
    for stem_length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
        )
        forms.append(pc.if_else(pc.greater(lengths, stem_length), stems, None))
    return pa.concat_arrays(forms)


def _count_term_occurrences(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, index into ``terms`` and count of each term in each text, sorted by row and term."""
    words = tokenize_letters(texts)
    encoded = words.flatten().dictionary_encode()
    return _count_row_term_pairs(
        words,
        encoded.indices,
        pc.index_in(_expand_word_forms(encoded.dictionary), terms),
    )


def _extract_all_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms of the texts, plus the row index and term id of each (text, term) pair."""
    words = tokenize_letters(texts)
    encoded = words.flatten().dictionary_encode()
    forms = _expand_word_forms(encoded.dictionary).dictionary_encode()
    return (
        forms.dictionary,
        *_count_row_term_pairs(words, encoded.indices, forms.indices)[:2],
    )


def _count_row_term_pairs(
    words: pa.ListArray, word_ids: pa.Array, term_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    term_matrix = (
        term_ids.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_STEM_LENGTHS), -1)
        .take(word_ids.to_numpy(), axis=1)
    )
    form_idx, word_idx = np.nonzero(term_matrix >= 0)
    pairs = np.sort(
        words.value_parent_indices().to_numpy().astype(np.int64)[word_idx] << 32
        | term_matrix[form_idx, word_idx]
    )
    starts = find_run_starts(pairs)
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def _terms_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, rows, term_ids = _extract_all_terms(batch["text"])
        group_terms = pa.table(
            {
                "term": term_ids,
                "group": batch["group"].take(rows),
                "label": batch["label"].take(rows),
            }
        )
        deduplicated = group_terms.group_by(
            group_terms.column_names, use_threads=False
        ).aggregate([])
        yield from deduplicated.set_column(
            0, "term", terms.take(deduplicated["term"])
        ).to_batches()


def _count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, rows, term_ids = _extract_all_terms(batch["text"])
        positive_counts = np.bincount(
            term_ids[batch["label"].to_numpy()[rows] == 1], minlength=len(terms)
        )
        yield pa.record_batch(
            {
                "term": terms,
                "n": np.bincount(term_ids, minlength=len(terms)),
                "positive": positive_counts,
            }
        )
