"""Test that processing outlines with many vertices or rings scales linearly and keeps peak memory low."""

import time
import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from terranest.operators import clipping, containment, tiles
from terranest.quality import alignment, simplify
from terranest.runtime.arrays import sizes_to_offsets, pack_runs


def circle(n_edges: int, centre: complex = 0, radius: float = 1.0) -> np.ndarray:
    ring = centre + radius * np.exp(
        1j * (0.1 + 2 * np.pi * np.arange(n_edges) / n_edges)
    )
    return np.r_[ring, ring[:1]]


def measure_peak_memory_mb[T](func: Callable[[], T]) -> tuple[T, float]:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def attach_full_tile(**probe_columns: np.ndarray) -> pa.RecordBatch:
    """Build a batch that pairs each probe row with a tile containing an entire 250-edge circle."""
    ring = circle(250)
    n_rows = max(map(len, probe_columns.values()))
    edges = np.where(
        ring.imag[:-1] <= ring.imag[1:], [ring[:-1], ring[1:]], [ring[1:], ring[:-1]]
    ).T
    packed_edges = pack_runs(np.tile(edges, (n_rows, 1)), np.full(n_rows, len(edges)))
    return pa.record_batch(
        {
            **probe_columns,
            "_east": np.full(n_rows, 4.0),
            "_odd": np.zeros(n_rows, bool),
            "_edges": packed_edges,
        }
    )


def test_point_in_polygon_on_full_tiles_uses_bounded_memory():
    x = np.linspace(-2, 2, 8000)
    batch = attach_full_tile(x=x, y=0 * x)
    contained_x, peak_mb = measure_peak_memory_mb(
        lambda: [
            result["x"].to_numpy()
            for result in containment._filter_contained_points([batch])
        ]
    )
    assert np.array_equal(np.concatenate(contained_x), x[abs(x) < 1])
    assert peak_mb < 15


def nest_rings(rings: list[np.ndarray], depth: int) -> pa.ListArray:
    """Build a list column with one ring per row, wrapped in ``depth`` additional list levels."""
    points = np.concatenate(rings)
    vertices = pa.StructArray.from_arrays([points.real, points.imag], ["x", "y"])
    column = pa.ListArray.from_arrays(sizes_to_offsets(list(map(len, rings))), vertices)
    for _ in range(depth):
        column = pa.ListArray.from_arrays(np.arange(len(rings) + 1), column)
    return column


def make_circle_batch(n_rows: int, n_edges: int) -> pa.RecordBatch:
    bbox_columns = {
        name: np.full(n_rows, bound)
        for name, bound in zip(tiles.POLYGON_BBOX_COLUMNS, [-1.0, -1.0, 1.0, 1.0])
    }
    rings = nest_rings([circle(n_edges)] * n_rows, depth=1)
    return pa.record_batch(
        {
            "id": np.arange(n_rows),
            "_rings": rings,
            **bbox_columns,
            "_zoom": np.full(n_rows, -1, np.int32),
        }
    )


def count_tile_edges(polygons: pa.RecordBatch) -> np.ndarray:
    """Return the total number of edges across each polygon's tiles."""
    tile_batches = (
        batch.drop_null() for batch in tiles._tile_polygon_batches([polygons])
    )
    return sum(
        np.bincount(batch["id"], tiles.TileBatch(batch).n_edges, len(polygons))
        for batch in tile_batches
        if len(batch)
    )


def test_tiling_many_detailed_polygons_uses_bounded_memory():
    polygons = make_circle_batch(60, 10_000)
    edge_counts, peak_mb = measure_peak_memory_mb(lambda: count_tile_edges(polygons))
    assert (
        set(edge_counts) == set(count_tile_edges(polygons[:1]))
        and 10_000 <= edge_counts[0] < 10_500
    )
    assert peak_mb < 25


def ring_sizes(batches) -> list[int]:
    return [
        size
        for batch in batches
        for size in batch["parts"].flatten().flatten().value_lengths().to_pylist()
    ]


def test_stitching_many_outlines_uses_bounded_memory():
    ring = circle(5001)
    edges = np.tile(np.sort(np.column_stack([ring[:-1], ring[1:]])), (60, 1))
    pieces = pa.ListArray.from_arrays(
        4 * np.arange(len(edges) + 1), edges.view(float).ravel()
    )
    batch = pa.record_batch(
        {
            "id": np.arange(60),
            "pieces": pa.ListArray.from_arrays(5001 * np.arange(61), pieces),
        }
    )
    sizes, peak_mb = measure_peak_memory_mb(
        lambda: ring_sizes(alignment._stitch_pieces([batch]))
    )
    assert sizes == [5002] * 60
    assert peak_mb < 10


def test_simplifying_many_outlines_uses_bounded_memory():
    batch = pa.record_batch(
        {"id": np.arange(60), "parts": nest_rings([circle(8192)] * 60, depth=2)}
    )
    sizes, peak_mb = measure_peak_memory_mb(
        lambda: ring_sizes(simplify._simplify_batches([batch], tolerance=0.01))
    )
    assert sizes == [33] * 60
    assert peak_mb < 10


def test_tiling_large_polygon_uses_memory_proportional_to_input():
    polygon = make_circle_batch(1, 600_000)
    (edge_count,), peak_mb = measure_peak_memory_mb(lambda: count_tile_edges(polygon))
    assert 600_000 <= edge_count < 630_000
    assert peak_mb < 8 * polygon.nbytes / 1e6


def test_clipping_segments_on_full_tiles_uses_bounded_memory():
    x = np.linspace(0.5, 3, 8000)
    batch = attach_full_tile(ax=0 * x, ay=0 * x, bx=x, by=x, _t0=0 * x, _t1=0 * x + 1)
    transforms = (clipping._clip_batches, clipping._filter_intersecting_batches)
    (clipped, intersecting), peak_mb = measure_peak_memory_mb(
        lambda: [pa.Table.from_batches(transform([batch])) for transform in transforms]
    )
    assert np.allclose(
        clipped["t1"], np.minimum(1 / np.hypot(x, x), 1), atol=1e-3
    ) and np.array_equal(intersecting["bx"], x)
    assert peak_mb < 15
