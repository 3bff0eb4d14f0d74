"""Multiply two size-bounded blocks of an incidence matrix and reduce the result to one record per linked row."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from terranest.llm.batches import chunk_slices
from terranest.operators.components import label_components
from terranest.runtime.arrays import sizes_to_offsets, concat_ranges

LINKS_SCHEMA = "row bigint, leader bigint, links bigint"

# Approximate number of cells a dense product computes in the time the sparse product takes for one pair.
_DENSE_SPEEDUP = 200
_PANEL_COLUMNS = 1024


def link_blocks(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Link rows of the ``low`` and ``high`` blocks (possibly the same) with Jaccard similarity >= ``threshold``.

    Instead of returning pairs, give each linked row a ``leader``, the representative of its connected
    component within these blocks, and ``links``, its degree with each neighbour weighted by ``copies``.
    """
    left, right = (
        np.flatnonzero(pc.equal(rows["block"], rows[side])) for side in ("low", "high")
    )
    ids, sizes, copies = (rows[name].to_numpy() for name in ("row", "size", "copies"))
    overlaps = compute_overlaps(rows.take(left), rows.take(right))
    src, dst = np.nonzero(
        overlaps * threshold.denominator >= sizes[left, None] * threshold.numerator
    )
    overlaps = overlaps[src, dst].astype(np.int64)
    src = left[src]
    dst = right[dst]
    is_match = (
        overlaps * threshold.denominator
        >= (sizes[src] + sizes[dst] - overlaps) * threshold.numerator
    )
    if rows["low"][0] == rows["high"][0]:
        is_match &= src < dst
    src, dst = src[is_match], dst[is_match]
    degrees = (
        np.bincount(src, copies[dst], len(ids))
        + np.bincount(dst, copies[src], len(ids))
    ).astype(np.int64)
    return pa.table(
        {
            "row": ids,
            "leader": ids[label_components(src, dst, len(ids))],
            "links": degrees,
        }
    ).filter(degrees > 0)


def compute_overlaps(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return the summed ``weights`` of the shared ``columns`` for every pair of left and right rows."""
    (left_rows, left_columns), (right_rows, right_columns) = _get_sparse_indices(
        left
    ), _get_sparse_indices(right)
    weights = pc.list_flatten(left["weights"]).to_numpy()
    unique_columns, codes = np.unique(
        np.append(left_columns, right_columns), return_inverse=True
    )
    left_codes, right_codes = np.split(codes, [len(left_columns)])
    left_counts, right_counts = (
        np.bincount(side, minlength=len(unique_columns))
        for side in (left_codes, right_codes)
    )
    product = np.zeros((len(left), len(right)))
    is_dense = left_counts * right_counts * _DENSE_SPEEDUP > product.size

    rows_by_column = right_rows[np.argsort(right_codes)]
    column_starts = sizes_to_offsets(right_counts)
    pair_counts = np.where(is_dense, 0, right_counts)[left_codes]
    for chunk in chunk_slices(pair_counts):
        matched_rows = rows_by_column[
            concat_ranges(column_starts[left_codes[chunk]], pair_counts[chunk])
        ]
        cells = left_rows[chunk].repeat(pair_counts[chunk]) * len(right) + matched_rows
        product += np.bincount(
            cells, weights[chunk].repeat(pair_counts[chunk]), product.size
        ).reshape(product.shape)

    panels, panel_offsets = np.divmod(
        np.where(is_dense, np.cumsum(is_dense) - 1, -1), _PANEL_COLUMNS
    )
    for panel in range(panels.max(initial=-1) + 1):
        width = np.count_nonzero(panels == panel)
        left_panel = np.zeros((len(left), width))
        right_panel = np.zeros((width, len(right)))
        left_mask = panels[left_codes] == panel
        right_mask = panels[right_codes] == panel
        left_panel[left_rows[left_mask], panel_offsets[left_codes[left_mask]]] = (
            weights[left_mask]
        )
        right_panel[panel_offsets[right_codes[right_mask]], right_rows[right_mask]] = 1
        product += left_panel @ right_panel
    return product


def _get_sparse_indices(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    columns = rows["columns"].combine_chunks()
    return columns.value_parent_indices().to_numpy(), columns.flatten().to_numpy()
