"""Simplify polygons for map rendering with the Douglas-Peucker algorithm."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from terranest.functions.geometry import geometry
from terranest.runtime.arrays import (
    to_complex_points,
    chunk_batches,
    sizes_to_offsets,
    concat_ranges,
    vectors_to_segments,
)
from terranest.runtime.parallel import repartition_if_few_files

TOLERANCE_DEGREES = 0.01
_MIN_RING_VERTICES = 4


def simplify_areas(areas: DataFrame, tolerance: float = TOLERANCE_DEGREES) -> DataFrame:
    """Simplify ``geom`` so that every removed vertex is within ``tolerance`` of the segment that replaces it.

    Every ring keeps its first vertex and at least a triangle. Rings are simplified independently.
    """
    outlines = repartition_if_few_files(
        areas.selectExpr("* EXCEPT (geom)", "geom.parts")
    )
    simplified = outlines.mapInArrow(
        partial(_simplify_batches, tolerance=tolerance), outlines.schema
    )
    return simplified.withColumn("geom", geometry("area", "parts")).select(
        *areas.columns
    )


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "parts"):
        polygons = batch["parts"].flatten()
        rings = polygons.flatten()
        vertices = rings.flatten()
        ring_offsets = sizes_to_offsets(rings.value_lengths())
        keep_mask = _douglas_peucker(
            to_complex_points(vertices), ring_offsets, tolerance
        )
        parts = pa.ListArray.from_arrays(
            sizes_to_offsets(keep_mask)[ring_offsets], vertices.filter(keep_mask)
        )
        for parent_list in (polygons, batch["parts"]):
            parts = pa.ListArray.from_arrays(
                sizes_to_offsets(parent_list.value_lengths()), parts
            )
        yield batch.drop_columns("parts").append_column("parts", parts)


def _douglas_peucker(
    points: np.ndarray, ring_offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of vertices to keep, vectorised over all rings.

    Each span is split at its farthest vertex until all spans are within ``tolerance``.
    """
    first = ring_offsets[:-1]
    last = ring_offsets[1:] - 1
    ring_ids = np.arange(len(ring_offsets) - 1)
    keep_mask = np.zeros(len(points), bool)
    keep_mask[first] = keep_mask[last] = True
    n_kept = np.full(len(ring_ids), 2)
    while (has_inner := last - first > 1).any():
        first = first[has_inner]
        last = last[has_inner]
        ring_ids = ring_ids[has_inner]
        sizes = last - first - 1
        inner = concat_ranges(first + 1, sizes)
        starts = sizes_to_offsets(sizes)[:-1]
        errors = abs(
            vectors_to_segments(
                points[inner],
                np.repeat(points[first], sizes),
                np.repeat(points[last], sizes),
            )
        )
        max_error = np.maximum.reduceat(errors, starts)
        farthest = np.maximum.reduceat(
            np.where(errors == np.repeat(max_error, sizes), inner, -1), starts
        )

        ring_max_error = np.zeros(len(n_kept))
        np.maximum.at(ring_max_error, ring_ids, max_error)
        split_mask = (max_error > tolerance * (1 - 1e-9)) | (
            (n_kept[ring_ids] < _MIN_RING_VERTICES)
            & (max_error == ring_max_error[ring_ids])
        )
        first = first[split_mask]
        farthest = farthest[split_mask]
        last = last[split_mask]
        ring_ids = ring_ids[split_mask]
        keep_mask[farthest] = True
        np.add.at(n_kept, ring_ids, 1)
        first = np.r_[first, farthest]
        last = np.r_[farthest, last]
        ring_ids = np.r_[ring_ids, ring_ids]
    return keep_mask
