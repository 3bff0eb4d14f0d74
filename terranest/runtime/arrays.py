"""Offset and index helpers for the flat arrays that Arrow uses to pass nested lists to a task."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

# Number of vertices or edges a task processes at a time. Temporary arrays are many times the size of a chunk.
VALUES_PER_CHUNK = 1 << 15


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(np.asarray(sizes, np.int64))])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def chunk_slices(sizes) -> Iterator[slice]:
    """Yield slices of consecutive runs totalling at most ``VALUES_PER_CHUNK``. An oversized run gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(
                np.searchsorted(
                    offsets, offsets[start] + VALUES_PER_CHUNK, side="right"
                )
            )
            - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def chunk_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches with ``chunk_slices`` by a nested list column's leaf value count, as Spark batches by row count."""
    for batch in batches:
        values, offsets = batch[column], np.arange(len(batch) + 1)
        while pa.types.is_list(values.type):
            values, offsets = (
                values.flatten(),
                sizes_to_offsets(values.value_lengths().fill_null(0))[offsets],
            )
        yield from (batch[chunk] for chunk in chunk_slices(np.diff(offsets)))


def pack_runs(rows: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Serialise each run of matrix rows to bytes, which Spark transfers much faster than arrays of structs."""
    offsets = pa.array(
        sizes_to_offsets(sizes) * rows.shape[1] * rows.itemsize, pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, offsets.buffers()[1], pa.py_buffer(rows.tobytes())],
    )


def unpack_runs(packed: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise the output of ``pack_runs`` into rows of ``width`` doubles and the size of each run."""
    _, offsets, data = packed.cast(pa.binary()).buffers()
    offsets = np.frombuffer(offsets, np.int32)[packed.offset :][: len(packed) + 1]
    return np.frombuffer(data[offsets[0] : offsets[-1]]).reshape(-1, width), np.diff(
        offsets
    ) // (8 * width)


def to_complex_points(vertices: pa.StructArray) -> np.ndarray:
    """Convert vertices to complex numbers."""
    return vertices.field("x").to_numpy() + 1j * vertices.field("y").to_numpy()


def ring_edges(
    rings_per_row: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start point, end point and row index of every edge in a column of rings. Points are complex."""
    rings = rings_per_row.flatten()
    points = to_complex_points(rings.flatten())
    ring_ids = rings.value_parent_indices().to_numpy()
    edge_starts = np.flatnonzero(ring_ids[:-1] == ring_ids[1:])
    return (
        points[edge_starts],
        points[edge_starts + 1],
        rings_per_row.value_parent_indices().to_numpy()[ring_ids[edge_starts]],
    )


def append_columns(
    batch: pa.RecordBatch, new_columns: Mapping[str, np.ndarray | pa.Array]
) -> pa.RecordBatch:
    """Return the batch with ``new_columns`` appended."""
    return pa.record_batch(
        [*batch.columns, *new_columns.values()], [*batch.column_names, *new_columns]
    )


def vectors_to_segments(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the shortest vectors from points to segments, with coordinates as complex numbers. Shapes broadcast."""
    direction, offset = ends - starts, points - starts
    projection = (offset * direction.conj()).real / np.maximum(
        (direction * direction.conj()).real, np.finfo(float).tiny
    )
    return direction * np.clip(projection, 0, 1) - offset
