"""Toxicity classification by a weighted k-nearest-neighbour vote over labelled examples.

Neighbours are ranked by exact cosine similarity of TF-IDF vectors. A few words can make a long text
toxic, and the full vocabulary would dilute that signal, so the vectors use only discriminative terms.
"""

import dataclasses
import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terranest.llm.batches import apply_text_udf, sanitize_text
from terranest.llm.block_max import BlockMaxIndex
from terranest.llm.incidence import row_identity_hash
from terranest.llm.jaccard import shingles
from terranest.llm.set_join import join_sets
from terranest.llm.terms import Vocabulary, select_discriminative_terms
from terranest.runtime.arrays import sizes_to_offsets
from terranest.runtime.parallel import repartition_by_key
from terranest.runtime.scratch import (
    materialise,
    materialise_with_aggregate,
    materialise_with_cleanup,
    scratch_scope,
)

THRESHOLD = 0.3

# A neighbour's vote is weighted by its cosine similarity raised to this power.
_SIMILARITY_EXPONENT = 8
# Every vote includes one non-toxic pseudo-neighbour at this similarity, which outweighs a few distant neighbours.
_SMOOTHING_SIMILARITY = 0.5
# Minimum Jaccard similarity and shingle length, in words, for examples to count as near-duplicates.
_NEAR, _RUN_WORDS = 0.8, 5
_RESULT_SCHEMA = "score double, evidence array<struct<doc_id: bigint, similarity: double, toxic_share: double>>"


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model: an index of distinct example vectors, label counts per vector, and calibration coefficients."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    doc_ids: np.ndarray
    examples: np.ndarray
    toxic: np.ndarray
    neighbours: int
    calibration: tuple[float, float] = (0.0, 0.0)

    def score(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (the probability that the full text is toxic) and ``evidence`` (its neighbours).

        Examples with the same vector form one neighbour, identified by their lowest id. A text with no
        vocabulary terms, such as a null or empty one, has no evidence and gets the same score as such
        training examples. With no toxic examples, every score is 0. Rows are scored independently.
        """
        return apply_text_udf(self._score, _RESULT_SCHEMA, text)

    def vote_of_others(
        self, vectors: pa.Array, doc_ids: pa.Array, labels: pa.Array
    ) -> pa.Array:
        """Return the leave-one-out vote for indexed examples, excluding each example's own label."""
        query_idx, rows, similarities = self._search(vectors, self.neighbours + 1)
        is_self = self.doc_ids[rows] == doc_ids.to_numpy()[query_idx]
        n_others = self.examples[rows] - is_self
        toxic_shares = (
            self.toxic[rows] - is_self * labels.to_numpy()[query_idx]
        ) / np.maximum(n_others, 1)
        return pa.array(
            _compute_weighted_vote(
                query_idx, similarities * (n_others > 0), toxic_shares, len(vectors)
            )
        )

    def _score(self, texts: pa.Array) -> pa.Array:
        query_idx, rows, similarities = self._search(
            self.vocabulary.vectors(texts), self.neighbours
        )
        toxic_shares = self.toxic[rows] / self.examples[rows]
        scores = (
            _sigmoid(
                np.polyval(
                    self.calibration,
                    _compute_weighted_vote(
                        query_idx, similarities, toxic_shares, len(texts)
                    ),
                )
            )
            * self.toxic.any()
        )
        matches = pa.record_batch(
            {
                "doc_id": self.doc_ids[rows],
                "similarity": similarities,
                "toxic_share": toxic_shares,
            }
        )
        offsets = sizes_to_offsets(np.bincount(query_idx, minlength=len(texts)))
        evidence = pa.ListArray.from_arrays(offsets, matches.to_struct_array())
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])

    def _search(
        self, vectors: pa.ListArray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query position, index row and cosine similarity of each neighbour found."""
        (terms, weights), offsets = _flatten_sparse_vectors(vectors), sizes_to_offsets(
            vectors.value_lengths()
        )
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for query_idx in np.flatnonzero(np.diff(offsets) > 1):
            query_slice = slice(offsets[query_idx], offsets[query_idx + 1])
            rows, similarities = self.index.nearest(
                terms[query_slice], weights[query_slice], k
            )
            matches.append(
                (np.full(len(rows), query_idx), rows, np.minimum(similarities, 1))
            )
        return tuple(map(np.concatenate, zip(*matches)))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 200_000,
    max_postings: int = 4_000_000,
) -> ToxicityModel:
    """Fit a model on the documents (``doc_id``, ``text``) that have a label (``doc_id``, ``toxic``).

    The model is shipped to every task, so it is fitted on a bounded sample selected by id hash: at
    most ``max_examples`` examples, or fewer if their vectors exceed ``max_postings`` entries in total.
    All discriminative terms in the sample are kept, and document frequencies use all documents.

    Near-duplicates with the same label count once per distinct term and once per distinct vector,
    so a heavily duplicated text does not make its ordinary words look toxic.

    Null ids and labels are ignored, null texts are treated as empty, identical texts are deduplicated,
    and a text with conflicting labels is treated as toxic. Other columns are ignored.
    """
    with scratch_scope(documents.sparkSession):
        examples = _with_near_duplicate_groups(
            materialise(_sample_labelled_examples(documents, labels, max_examples))
        )
        vocabulary = Vocabulary.weigh(select_discriminative_terms(examples), documents)
        distinct_vectors = _build_distinct_vectors(examples, vocabulary, max_postings)
        vector_table = distinct_vectors.toArrow().sort_by(
            [(name, "ascending") for name in ("first_term", "rest", "doc_id")]
        )
        vectors = vector_table["vector"].combine_chunks()
        index = BlockMaxIndex(
            vectors.value_parent_indices().to_numpy(), *_flatten_sparse_vectors(vectors)
        )
        vector_metadata = (
            vector_table[name].to_numpy() for name in ("doc_id", "examples", "toxic")
        )
        return _calibrate_model(
            ToxicityModel(vocabulary, index, *vector_metadata, neighbours),
            distinct_vectors,
        )


def filter_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``text`` scores below ``threshold``, preserving all columns."""
    return documents.filter(model.score("text").score < threshold)


def _sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    sampled_labels = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    return labelled.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )


def _with_near_duplicate_groups(examples: DataFrame) -> DataFrame:
    """Add each distinct text's near-duplicate ``group`` and an ``alone`` flag for single-member groups."""

    def find_group_members() -> DataFrame:
        joined = join_sets(
            examples,
            functools.partial(shingles, length=_RUN_WORDS),
            _NEAR,
            count_links=False,
        )
        duplicates = joined.filter("identity != component_identity").withColumnRenamed(
            "component_identity", "group"
        )
        return duplicates.select(
            F.explode(F.array("identity", "group")).alias("identity"), "group"
        ).distinct()

    groups = materialise_with_cleanup(examples.sparkSession, find_group_members)
    with_groups = examples.select("*", row_identity_hash().alias("identity")).join(
        groups, "identity", "left"
    )
    group = F.coalesce("group", "identity").alias("group")
    is_singleton = F.isnull("group").alias("alone")
    return with_groups.select(*examples.columns, group, is_singleton)


def _build_distinct_vectors(
    examples: DataFrame, vocabulary: Vocabulary, max_postings: int
) -> DataFrame:
    duplicate_groups = examples.withColumn("vector", vocabulary.vector("text")).groupBy(
        "vector", "group", "label"
    )
    by_vector = duplicate_groups.agg(F.min("doc_id").alias("doc_id")).groupBy("vector")
    label_counts = by_vector.agg(
        *map(
            F.expr,
            ["min(doc_id) AS doc_id", "count(*) AS examples", "sum(label) AS toxic"],
        )
    )
    # Sorting by these keys clusters similar vectors in the same index block.
    with_sort_keys = label_counts.selectExpr(
        "*", "vector[0].term AS first_term", "element_at(vector, -1).weight AS rest"
    )
    distinct_vectors, n_postings = materialise_with_aggregate(
        with_sort_keys, F.sum(F.size("vector"))
    )
    sample_fraction = 1.0
    # The residual-only vector represents most non-toxic examples, so downsampling always keeps it.
    while (n_postings or 0) > max(max_postings, 1):
        sample_fraction *= 0.95 * max_postings / n_postings
        uniform_hash = F.xxhash64("doc_id", F.lit("postings")) / 2.0**64 + 0.5
        distinct_vectors = distinct_vectors.filter(
            (uniform_hash < sample_fraction) | (F.size("vector") == 1)
        )
        n_postings = distinct_vectors.agg(F.sum(F.size("vector"))).first()[0]
    return distinct_vectors


def _calibrate_model(
    model: ToxicityModel, distinct_vectors: DataFrame
) -> ToxicityModel:
    """Fit the mapping from votes to probabilities using each example's leave-one-out vote."""

    @F.arrow_udf("double")
    def leave_one_out_vote(
        vectors: pa.Array, doc_ids: pa.Array, labels: pa.Array
    ) -> pa.Array:
        return model.vote_of_others(vectors, doc_ids, labels)

    by_label = distinct_vectors.selectExpr(
        "vector", "doc_id", "stack(2, 1, toxic, 0, examples - toxic) AS (label, n)"
    )
    with_votes = repartition_by_key(by_label.filter("n > 0"), "doc_id").withColumn(
        "vote", leave_one_out_vote("vector", "doc_id", "label")
    )
    histogram = np.array(
        sorted(with_votes.groupBy(F.round("vote", 2), "label").sum("n").collect())
    ).reshape(-1, 3)
    return dataclasses.replace(model, calibration=_fit_platt_scaling(*histogram.T))


def _flatten_sparse_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return tuple(column.to_numpy() for column in vectors.flatten().flatten())


def _compute_weighted_vote(
    query_idx: np.ndarray,
    similarities: np.ndarray,
    toxic_shares: np.ndarray,
    n_queries: int,
) -> np.ndarray:
    weights = similarities**_SIMILARITY_EXPONENT
    return np.bincount(query_idx, weights * toxic_shares, n_queries) / (
        np.bincount(query_idx, weights, n_queries)
        + _SMOOTHING_SIMILARITY**_SIMILARITY_EXPONENT
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept with Newton's method, using add-one smoothed targets."""
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    l2_penalty = 1e-3
    for _ in range(100):
        probabilities = _sigmoid(features @ coefficients)
        hessian = features.T * (
            counts * probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian,
            features.T @ (counts * (targets - probabilities))
            - l2_penalty * coefficients,
        )
        coefficients += step / max(1, np.abs(step).max())
    return tuple(coefficients.tolist())
