"""The document-feature incidence matrix, compressed to the columns that contribute to overlaps.

Most features occur in a single document, and most of the rest come in long runs shared by the same
documents. Columns with a single entry are therefore dropped, and identical columns are merged into
one weighted column. Neither step changes any overlap.

Within a chunk, the set of documents containing a feature is called its *holder*. A feature is
shuffled once per chunk with its holder id, regardless of how many documents in the chunk contain it.
"""

import functools
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from terranest.llm.batches import (
    to_binary_array,
    flatten_bytes,
    map_in_chunks,
    with_deterministic_order,
    find_run_starts,
    estimate_num_partitions,
    sanitize_text,
)
from terranest.llm.words import mix64
from terranest.runtime.arrays import sizes_to_offsets, concat_ranges, append_columns

# Returns the text index and 64-bit hash of every feature in an array of texts. Duplicates are allowed.
FeatureExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

INPUT_BYTES_PER_BUCKET = 10 << 20

_MEMBER_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("row", "doc_id", "identity", "size")]
)
_POSTINGS_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "holder": pa.int64(), "member": _MEMBER_TYPE}
    | {"features": pa.binary(), "numbers": pa.binary(), "counts": pa.binary()}
)
_HOLDER_ENTRIES_SCHEMA = pa.schema(
    {
        "holder": pa.int64(),
        "member": _MEMBER_TYPE,
        "shared": pa.int64(),
        "entries": pa.binary(),
    }
)
_ENTRY_DTYPE = np.dtype([("column", "<u8"), ("frequency", "<f4"), ("weight", "<u4")])
_ROWS_SCHEMA = (
    "row bigint, doc_id bigint, identity bigint, size bigint, shared bigint, "
    "columns array<bigint>, weights array<bigint>, limits array<bigint>, cluster bigint"
)


def row_identity_hash() -> Column:
    """Return a hash that distinguishes rows with the same ``doc_id`` but different texts."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), "text")


def build_incidence_rows(
    documents: DataFrame, features: FeatureExtractor, threshold: Fraction
) -> DataFrame:
    """Build one matrix ``row`` per document, with its ``doc_id``, ``identity``, set ``size`` and ``shared`` feature count.

    ``columns`` and their ``weights`` are sorted by ascending frequency, and are empty if the document
    shares too few features to reach ``threshold`` with any other. Each of the leading columns (the
    prefix) has an entry in ``limits``: the maximum size of a set that can reach the threshold when
    that is the first common column. Rows that reach the threshold usually have the same ``cluster``.
    """
    texts_df = with_deterministic_order(
        documents.select(F.col("doc_id").cast("bigint"), "text")
    )
    buckets = estimate_num_partitions(texts_df, INPUT_BYTES_PER_BUCKET)
    indexed_df = texts_df.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        row_identity_hash().alias("identity"),
        sanitize_text("text").alias("text"),
    )
    can_reach_threshold = (
        F.col("shared") * threshold.denominator
        >= F.col("member.size") * threshold.numerator
    )
    emit_postings = functools.partial(
        _emit_postings, features=features, buckets=buckets
    )
    entries_df = (
        map_in_chunks(
            indexed_df, "text", emit_postings, from_arrow_schema(_POSTINGS_SCHEMA)
        )
        .repartitionById(buckets, "bucket")
        .mapInArrow(_merge_columns, from_arrow_schema(_HOLDER_ENTRIES_SCHEMA))
        .repartition(buckets, "holder")
        .groupBy("holder")
        .agg(F.collect_list("member").alias("members"), *_entry_aggregates())
        .select(F.explode("members").alias("member"), "shared", "entries")
        .repartition(buckets, "member")
        .groupBy("member")
        .agg(*_entry_aggregates())
        .select(
            "member.*",
            "shared",
            F.when(can_reach_threshold, F.col("entries")).alias("entries"),
        )
    )
    return map_in_chunks(
        entries_df,
        "entries",
        functools.partial(_sort_columns_by_frequency, threshold=threshold),
        _ROWS_SCHEMA,
    )


def _entry_aggregates() -> list[Column]:
    return [F.sum("shared").alias("shared"), F.listagg("entries").alias("entries")]


def _make_record_batch(
    schema: pa.Schema, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a record batch, filling omitted columns with nulls."""
    nulls = {
        field.name: pa.nulls(len(columns["holder"]), field.type) for field in schema
    }
    return pa.record_batch(nulls | columns, schema=schema)


def _emit_postings(
    batches: Iterator[pa.RecordBatch], features: FeatureExtractor, buckets: int
) -> Iterator[pa.RecordBatch]:
    """For each chunk, yield the members of its holders, then its distinct features packed by bucket."""
    for batch in batches:
        rows, hashes = features(batch["text"])
        unique_hashes, codes = np.unique(hashes, return_inverse=True)
        pairs = np.sort(codes << 32 | rows)
        pairs = pairs[find_run_starts(pairs)]
        rows = pairs & 0xFFFFFFFF
        starts = find_run_starts(pairs >> 32)
        counts = np.diff(starts, append=len(rows))

        # Each document is a singleton holder. Distinct multi-document sets get the ids that follow.
        holder_ids = rows[starts]
        shared_features = np.flatnonzero(counts > 1)
        set_hashes = np.add.reduceat(
            mix64(np.arange(len(batch), dtype=np.uint64))[rows], starts
        )[shared_features]
        _, first_indices, set_ids = np.unique(
            set_hashes, return_index=True, return_inverse=True
        )
        holder_ids[shared_features], first_indices = (
            len(batch) + set_ids,
            shared_features[first_indices],
        )
        member_rows = np.append(
            np.arange(len(batch)),
            rows[concat_ranges(starts[first_indices], counts[first_indices])],
        )
        member_holder_ids = np.repeat(
            np.arange(len(batch) + len(first_indices)),
            np.append(np.ones(len(batch), int), counts[first_indices]),
        )
        base_id = mix64(batch["row"].to_numpy()[:1].view(np.uint64)).view(np.int64)
        member_fields = [
            *batch.columns[:3],
            pa.array(np.bincount(rows, minlength=len(batch))),
        ]
        members = pa.StructArray.from_arrays(
            member_fields, fields=list(_MEMBER_TYPE)
        ).take(member_rows)
        yield _make_record_batch(
            _POSTINGS_SCHEMA,
            bucket=((base_id + member_rows) % buckets).astype(np.int32),
            holder=base_id + member_holder_ids,
            member=members,
        )

        bucket_ids = ((unique_hashes >> 32) * buckets >> 32).astype(np.int64)
        order, bucket_starts = np.argsort(
            bucket_ids << 32 | holder_ids
        ), find_run_starts(bucket_ids)
        packed = {
            "features": unique_hashes,
            "numbers": holder_ids.astype(np.uint32),
            "counts": counts.astype(np.uint32),
        }
        packed = {
            name: to_binary_array(values[order], np.append(bucket_starts, len(order)))
            for name, values in packed.items()
        }
        yield _make_record_batch(
            _POSTINGS_SCHEMA,
            bucket=bucket_ids[bucket_starts].astype(np.int32),
            holder=base_id.repeat(len(bucket_starts)),
            **packed
        )


def _merge_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a bucket's identical columns and yield each holder's shared ones. A column id is the sum of its holders' hashes."""
    postings = []
    for batch in batches:
        members, batch = batch.filter(batch["member"].is_valid()), batch.filter(
            batch["member"].is_null()
        )
        yield _make_record_batch(
            _HOLDER_ENTRIES_SCHEMA, holder=members["holder"], member=members["member"]
        )
        features, offsets = flatten_bytes(batch["features"])
        local_ids, counts = (
            flatten_bytes(batch[name])[0].view(np.uint32)
            for name in ("numbers", "counts")
        )
        base_ids = batch["holder"].to_numpy().repeat(np.diff(offsets) // 8)
        postings.append((features.view(np.uint64), base_ids + local_ids, counts))
    if not postings:
        return
    features, holders, counts = map(np.concatenate, zip(*postings))
    postings.clear()

    order = np.argsort(features)
    features.sort()
    is_duplicate = features[1:] == features[:-1]
    is_shared = counts[order] > 1
    is_shared[1:] |= is_duplicate
    is_shared[:-1] |= is_duplicate
    starts = find_run_starts(features[is_shared])
    holders = holders[order[is_shared]]
    counts = counts[order[is_shared]]
    run_lengths = np.diff(starts, append=len(holders))
    columns = np.add.reduceat(mix64(holders.view(np.uint64)), starts).repeat(
        run_lengths
    )
    frequencies = np.add.reduceat(counts, starts, dtype=np.int64).repeat(run_lengths)

    order = np.lexsort((columns, holders))
    entry_starts = find_run_starts(holders[order], columns[order])
    weights = np.diff(entry_starts, append=len(order))
    unique_indices = order[entry_starts]
    entries = np.rec.fromarrays(
        [columns[unique_indices], frequencies[unique_indices], weights], _ENTRY_DTYPE
    )
    holder_starts = find_run_starts(holders[unique_indices])
    packed = to_binary_array(entries, np.append(holder_starts, len(unique_indices)))
    yield _make_record_batch(
        _HOLDER_ENTRIES_SCHEMA,
        holder=holders[unique_indices][holder_starts],
        shared=np.add.reduceat(weights, holder_starts),
        entries=packed,
    )


def _sort_columns_by_frequency(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["entries"])
        entries = data.view(_ENTRY_DTYPE)
        rows = np.arange(len(batch)).repeat(np.diff(offsets) // _ENTRY_DTYPE.itemsize)
        entries = entries[np.lexsort((entries["column"], entries["frequency"], rows))]
        starts = find_run_starts(rows, entries["column"])
        rows = rows[starts]
        columns = entries["column"][starts]
        weights = np.add.reduceat(entries["weight"], starts, dtype=np.int64)
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(batch)))

        # Prefix filter: a pair's overlap is bounded by the total weight from its first common column onwards.
        cumulative_weights = sizes_to_offsets(weights)
        suffix_weights = cumulative_weights[offsets[rows + 1]] - cumulative_weights[:-1]
        sizes = batch["size"].to_numpy()[rows]
        in_prefix = (
            suffix_weights * threshold.denominator >= sizes * threshold.numerator
        )
        limits = (
            suffix_weights * threshold.denominator // threshold.numerator
            + suffix_weights
            - sizes
        )
        # As in weighted MinHash, each column draws an exponential key with its weight as the rate. The minimum sets the cluster.
        minhash_keys = -np.log((mix64(columns) + 0.5) / 2.0**64) / weights
        clusters = np.zeros(len(batch), np.uint64)
        row_starts = find_run_starts(rows)
        clusters[rows[row_starts]] = columns[
            np.lexsort((minhash_keys, rows))[row_starts]
        ]
        new_columns = {
            "columns": pa.ListArray.from_arrays(offsets, columns.view(np.int64)),
            "weights": pa.ListArray.from_arrays(offsets, weights),
            "limits": pa.ListArray.from_arrays(
                sizes_to_offsets(in_prefix)[offsets], limits[in_prefix]
            ),
            "cluster": clusters.view(np.int64),
        }
        yield append_columns(batch.drop_columns("entries"), new_columns)
