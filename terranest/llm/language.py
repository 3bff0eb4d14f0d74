"""Language identification for texts that may mix several languages.

Each text is modelled as a mixture: every word is drawn from one language, and each language has a
byte n-gram model. Expectation-maximisation estimates the per-text mixture weights. Languages are
added greedily while they improve the log-likelihood by more than a penalty. Words that no language
explains better than a uniform background model count as undetermined.
"""

import dataclasses
import functools
from collections import defaultdict
from collections.abc import Collection, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terranest.llm.batches import (
    CHUNK_BYTES,
    flatten_bytes,
    map_in_chunks,
    apply_text_udf,
    text_chunk_slices,
    sanitize_text,
)
from terranest.llm.words import sliding_byte_windows, tokenize_letters
from terranest.runtime.arrays import sizes_to_offsets, concat_ranges

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_ORDER = 4
_BUCKET_BITS = 18
_SMOOTHING = 4.0
_BACKGROUND_BYTE_PROBABILITY = 1 / 64
# Names and loanwords occur in any language, so cap the log-likelihood that a single word can cost a language.
_MAX_WORD_EVIDENCE = 8.0
_TOLERANCE = 1e-3
_RESULT_SCHEMA = "lang string, score double, mixture map<string, double>"


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram counts for each language. Uses 1 MiB per language, regardless of corpus size."""

    languages: tuple[str, ...]
    counts: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> Self:
        """Count the n-grams of every ``text`` labelled with a ``lang``. Raises ``ValueError`` above ``MAX_LANGUAGES``."""
        labelled_df = documents.filter(F.col("lang") != UNDETERMINED).select(
            "lang", sanitize_text("text").alias("text")
        )
        if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(
                f"a model of more than {MAX_LANGUAGES} languages is too large to send to every task"
            )
        partial_counts_df = map_in_chunks(
            labelled_df, "text", _count_ngrams, "lang string, bucket bigint, n double"
        )
        totals = (
            partial_counts_df.groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        languages = sorted(totals["lang"].unique().to_pylist())
        counts = np.zeros((len(languages), 1 << _BUCKET_BITS), np.float32)
        language_indices = pc.index_in(
            totals["lang"], pa.array(languages, totals["lang"].type)
        )
        counts[language_indices.to_numpy(), totals["bucket"].to_numpy()] = totals[
            "n"
        ].to_numpy()
        return cls(tuple(languages), counts)

    def identify(self, text: Column | str, penalty: float = 10.0) -> Column:
        """Return a struct of the text's primary ``lang``, a ``score`` from 0 to 1, and the ``mixture`` by share of words.

        The score is the primary language's share times its posterior probability against the
        languages outside the mixture. An additional language must improve the log-likelihood by
        ``penalty`` plus half the log of the word count. Ties are broken by language name.

        A text in a language the model was not trained on gets the closest known language, with a
        score near 0 and its words assigned to ``und`` in the mixture.

        Texts that are null or contain no letters are ``und`` with score 0, as is every text if the
        model has no languages. Rows are classified independently.
        """
        return apply_text_udf(
            functools.partial(self._identify_portion, penalty=penalty),
            _RESULT_SCHEMA,
            text,
        )

    def _identify_portion(self, texts: pa.Array, penalty: float) -> pa.Array:
        chunk_slices = text_chunk_slices(
            texts, 8 * CHUNK_BYTES // (len(self.languages) + 1)
        )
        return pa.concat_arrays(
            [self._identify(texts[rows], penalty) for rows in chunk_slices]
        )

    def _identify(self, texts: pa.Array, penalty: float) -> pa.Array:
        words = tokenize_letters(texts)
        word_counts = words.value_lengths().to_numpy()
        shares = np.zeros((len(texts), len(self.languages) + 1))
        scores = np.zeros(len(texts))
        primary = np.full(len(texts), len(self.languages))
        has_words = (word_counts > 0) & pc.match_substring_regex(
            texts, r"\p{L}"
        ).to_numpy(zero_copy_only=False)
        if self.languages and has_words.any():
            encoded = words.filter(has_words).flatten().dictionary_encode()
            likelihoods = self._likelihoods(encoded.dictionary).take(
                encoded.indices.to_numpy(), axis=1
            )
            shares.T[:, has_words], primary[has_words], scores[has_words] = (
                select_mixtures(likelihoods, word_counts[has_words], penalty)
            )
        labels = pa.array([*self.languages, UNDETERMINED])
        offsets = sizes_to_offsets(np.count_nonzero(shares, axis=1)).astype(np.int32)
        mixtures = pa.MapArray.from_arrays(
            offsets, labels.take(np.nonzero(shares)[1]), shares[shares > 0]
        )
        return pa.StructArray.from_arrays(
            [labels.take(primary), scores, mixtures], ["lang", "score", "mixture"]
        )

    def _likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return a (languages + background) x words matrix of likelihoods, each relative to the word's maximum."""
        buckets, offsets = _hash_ngrams(words)
        probs = np.float32(1 / 256)
        context_counts = self.counts.sum(axis=1, keepdims=True) / _NGRAM_ORDER
        for order_buckets in buckets:
            ngram_counts = self.counts.take(order_buckets, axis=1)
            probs = (np.minimum(ngram_counts, context_counts) + _SMOOTHING * probs) / (
                context_counts + _SMOOTHING
            )
            context_counts = np.roll(ngram_counts, 1, axis=1)
        probs[:, offsets[:-1]] = 1
        log_probs = np.add.reduceat(
            np.log(np.maximum(probs, 1e-30)), offsets[:-1], axis=1
        )
        log_probs = np.vstack(
            [log_probs, (np.diff(offsets) - 1) * np.log(_BACKGROUND_BYTE_PROBABILITY)],
            dtype=np.float32,
        )
        return np.exp(
            np.maximum(log_probs - log_probs.max(axis=0), -_MAX_WORD_EVIDENCE)
        )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_share: float = 0.5,
) -> DataFrame:
    """Keep rows whose ``text`` has at least ``min_share`` of its words in ``languages``, preserving all columns.

    ``languages`` defaults to all of the model's languages, and an unknown one raises ``ValueError``.
    Shares are summed, so a mixed-language text can pass even if no single language has a majority.
    Texts that are null or contain no letters are dropped. A model with no languages drops only those.
    """
    target_languages = list(model.languages if languages is None else languages)
    if unknown_languages := sorted(set(target_languages) - set(model.languages)):
        raise ValueError(f"the model has not learned {', '.join(unknown_languages)}")
    if not 0 < min_share <= 1:
        raise ValueError("the share must be above 0 and at most 1")
    if not model.languages:
        return documents.filter(sanitize_text("text").rlike(r"\p{L}"))
    shares = F.map_values(
        F.map_filter(
            model.identify("text").mixture,
            lambda language, _: language.isin(target_languages),
        )
    )
    return documents.filter(
        F.round(F.aggregate(shares, F.lit(0.0), lambda total, share: total + share), 6)
        >= min_share
    )


def select_mixtures(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, ...]:
    """Select each text's languages greedily and return the shares (languages x texts), primary languages and scores.

    The columns of ``likelihoods`` are words, grouped by text in runs of ``word_counts``. Its last
    row is the background model, which is never the primary language.
    """
    starts = sizes_to_offsets(word_counts)[:-1]
    text_indices = np.arange(len(word_counts))
    monolingual_loglik = np.add.reduceat(
        np.log(likelihoods), starts, axis=1, dtype=float
    )
    shares = np.eye(len(likelihoods))[:, monolingual_loglik.argmax(axis=0)]
    best_loglik = monolingual_loglik.max(axis=0)
    unconstrained_shares, upper_bound = _maximise_likelihood(
        likelihoods, starts, word_counts, np.ones_like(shares)
    )
    min_gain = penalty + np.log(word_counts) / 2

    active = text_indices
    for _ in range(len(likelihoods) - 1):
        active = active[(upper_bound - best_loglik)[active] > min_gain[active]]
        allowed = shares[:, active] > 0
        allowed[
            np.where(allowed, -1, unconstrained_shares[:, active]).argmax(axis=0),
            np.arange(len(active)),
        ] = True
        candidate_shares, candidate_loglik = _maximise_likelihood(
            likelihoods, starts[active], word_counts[active], allowed
        )
        improved = candidate_loglik - best_loglik[active] > min_gain[active]
        active = active[improved]
        shares[:, active], best_loglik[active] = (
            candidate_shares[:, improved],
            candidate_loglik[improved],
        )

    primary = np.where(
        shares[:-1].any(axis=0),
        shares[:-1].argmax(axis=0),
        monolingual_loglik[:-1].argmax(axis=0),
    )
    log_ratios = np.minimum(
        monolingual_loglik - monolingual_loglik[primary, text_indices], 50
    )
    return (
        shares,
        primary,
        shares[primary, text_indices]
        / (1 + np.exp(log_ratios).sum(axis=0, where=shares == 0)),
    )


def _maximise_likelihood(
    likelihoods: np.ndarray,
    starts: np.ndarray,
    word_counts: np.ndarray,
    allowed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's allowed languages and return its shares and log-likelihood. Texts converge independently."""
    shares = allowed / allowed.sum(axis=0)
    loglik = np.zeros(len(word_counts))
    active = np.arange(len(word_counts))
    while len(active):
        active_starts = sizes_to_offsets(word_counts[active])[:-1]
        joint = likelihoods.take(
            concat_ranges(starts[active], word_counts[active]), axis=1
        )
        joint *= np.repeat(
            shares[:, active].astype(np.float32), word_counts[active], axis=1
        )
        marginal = joint.sum(axis=0)
        loglik[active] = np.add.reduceat(np.log(marginal), active_starts, dtype=float)
        expected_counts = np.add.reduceat(
            joint / marginal, active_starts, axis=1
        ).astype(float)
        previous_shares, shares[:, active] = shares[
            :, active
        ], expected_counts / expected_counts.sum(axis=0)
        active = active[
            np.abs(shares[:, active] - previous_shares).max(axis=0) > _TOLERANCE
        ]
    return shares, loglik


def _hash_ngrams(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return per-order hash buckets of the n-grams ending at each word's start marker, bytes and end marker, plus word offsets."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise("\x02" * _NGRAM_ORDER, words, "\x03", "")
    )
    sizes = np.diff(offsets) - (_NGRAM_ORDER - 1)
    windows = sliding_byte_windows(data, np.uint32)[concat_ranges(offsets[:-1], sizes)]
    ngrams = (
        windows >> 8 * dropped_bytes for dropped_bytes in reversed(range(_NGRAM_ORDER))
    )
    return [
        ngram * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS for ngram in ngrams
    ], sizes_to_offsets(sizes)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS))
    for batch in batches:
        for language in batch["lang"].unique():
            word_frequencies = (
                tokenize_letters(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                .flatten()
                .value_counts()
            )
            buckets, offsets = _hash_ngrams(word_frequencies.field("values"))
            weights = np.repeat(
                word_frequencies.field("counts").to_numpy(), np.diff(offsets)
            )
            for order_buckets in buckets:
                counts[language.as_py()] += np.bincount(
                    order_buckets, weights, 1 << _BUCKET_BITS
                )
    for language, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "n": bucket_counts[nonzero_buckets],
            }
        )
