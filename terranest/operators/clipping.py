"""Spatial joins between line segments (``ax``, ``ay`` to ``bx``, ``by``) and the areas they intersect.

Segments are split at grid lines, and each sub-segment is tested against the edges of a single tile.
A position on a segment is expressed as the fraction ``t`` of the distance from its start to its end.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terranest.functions.fragments import clamp
from terranest.functions.geometry import planar_length, vertex_count
from terranest.operators.tiles import (
    CELL_COLUMNS,
    CELL_SIZE,
    POLYGON_BBOX_COLUMNS,
    MIN_CELL_SIZE,
    TILE_CONTENT_COLUMNS,
    TileBatch,
    TiledAreas,
)
from terranest.runtime.arrays import chunk_slices, append_columns

# Perpendicular offset for testing each side of a piece: well above rounding error, well below map precision.
_SIDE_OFFSET = 1e-12
_CELLS_PER_SEGMENT = 2
_PAIR_COLUMNS = ["_t0", "_t1", *TILE_CONTENT_COLUMNS]


def estimate_min_cell_size(lines: DataFrame) -> float:
    """Estimate the smallest cell size at which the average segment of ``lines`` crosses only a few cells."""
    mean_length = lines.agg(
        F.try_divide(F.sum(planar_length()), F.sum(vertex_count()))
    ).first()[0]
    return max((mean_length or 0.0) / _CELLS_PER_SEGMENT, MIN_CELL_SIZE)


def clip_segments(
    segments: DataFrame, areas: TiledAreas, on: Sequence[str] = (), where: str = "true"
) -> DataFrame:
    """Clip segments to areas, returning the pieces ``t0`` to ``t1`` inside each area or on its border.

    ``on_left`` and ``on_right`` indicate which sides of a piece the area lies on: both if the piece is
    strictly inside, one if it follows the border. Pieces of the same segment-area pair do not overlap.
    Only pairs that match on the join keys ``on`` and satisfy ``where`` are clipped.
    """
    pairs = _join_candidate_tiles(
        segments.filter("ax != bx OR ay != by"), areas, on
    ).filter(where)
    piece_schema = StructType.fromDDL(
        "t0 double, t1 double, on_left boolean, on_right boolean"
    )
    return pairs.mapInArrow(
        _clip_batches, StructType([*pairs.drop(*_PAIR_COLUMNS).schema, *piece_schema])
    )


def join_intersecting_segments(segments: DataFrame, areas: TiledAreas) -> DataFrame:
    """Join segments to the areas they intersect, including borders. The result may contain duplicate pairs."""
    pairs = _join_candidate_tiles(segments, areas, ())
    return pairs.mapInArrow(
        _filter_intersecting_batches, pairs.drop(*_PAIR_COLUMNS).schema
    )


def _join_candidate_tiles(
    segments: DataFrame, areas: TiledAreas, on: Sequence[str]
) -> DataFrame:
    bboxes_intersect = f"""greatest(ax, bx) >= _xmin - {_SIDE_OFFSET}d AND least(ax, bx) <= _xmax + {_SIDE_OFFSET}d
                 AND greatest(ay, by) >= _ymin - {_SIDE_OFFSET}d AND least(ay, by) <= _ymax + {_SIDE_OFFSET}d"""
    full_segments = segments.selectExpr("*", "0d AS _t0", "1d AS _t1")
    return (
        areas.join(full_segments, _cells_along, on)
        .filter(bboxes_intersect)
        .drop(*CELL_COLUMNS, *POLYGON_BBOX_COLUMNS)
    )


def _cells_along(segments: DataFrame) -> DataFrame:
    """Explode each sub-segment ``_t0`` to ``_t1`` into one row per cell crossed, narrowing the range to that cell."""

    def split_along_axis(df: DataFrame, a: str, b: str, cell: str) -> DataFrame:
        def cell_at(t: str) -> str:
            return f"floor(IF({t} = 1, {b}, {a} + ({b} - {a}) * {t}) / _size)"

        def fraction_at(grid_line: str) -> str:
            return clamp(f"(({grid_line}) * _size - {a}) / ({b} - {a})", "_t0", "_t1")

        cell_range = f"sequence(coalesce({cell}, {cell_at('_t0')}), coalesce({cell}, {cell_at('_t1')}))"
        cells = df.withColumn(cell, F.expr(f"explode({cell_range})"))
        return cells.withColumns(
            {
                "_t0": F.expr(
                    f"IF({a} = {b}, _t0, {fraction_at(f'{cell} + IF({a} < {b}, 0, 1)')})"
                ),
                "_t1": F.expr(
                    f"IF({a} = {b}, _t1, {fraction_at(f'{cell} + IF({a} < {b}, 1, 0)')})"
                ),
            }
        )

    with_cell_size = segments.withColumn("_size", F.expr(CELL_SIZE))
    return split_along_axis(
        split_along_axis(with_cell_size, "ax", "bx", "_cx"), "ay", "by", "_cy"
    ).drop("_size")


class _SegmentTilePairs:
    """A batch of sub-segments, each paired with one tile."""

    def __init__(self, batch: pa.RecordBatch):
        self._ax, self._ay, self._bx, self._by = (
            batch[name].to_numpy() for name in ("ax", "ay", "bx", "by")
        )
        self.t0 = batch["_t0"].to_numpy()
        self.t1 = batch["_t1"].to_numpy()
        self._tiles = TileBatch(batch)

    def near_edges(self) -> tuple[np.ndarray, ...]:
        """Return the row index, segment endpoints and edge endpoints wherever their bounding boxes intersect."""
        x1, y1, x2, y2 = self._tiles.edges.T
        west, east, south, north = (
            np.repeat(bound(a, b) + padding, self._tiles.n_edges)
            for a, b in ((self._ax, self._bx), (self._ay, self._by))
            for bound, padding in (
                (np.minimum, -_SIDE_OFFSET),
                (np.maximum, _SIDE_OFFSET),
            )
        )
        overlaps = (
            (y2 >= south)
            & (y1 <= north)
            & (np.maximum(x1, x2) >= west)
            & (np.minimum(x1, x2) <= east)
        )
        row = np.repeat(np.arange(len(self.t0)), self._tiles.n_edges)[overlaps]
        edges = self._tiles.edges[overlaps].T
        return (
            row,
            np.array([self._ax, self._ay])[:, row],
            np.array([self._bx, self._by])[:, row],
            edges[:2],
            edges[2:],
        )

    def is_inside(
        self, rows: np.ndarray, t: np.ndarray, left_offset: float = 0.0
    ) -> np.ndarray:
        """Return whether the points at ``t``, shifted left by ``left_offset``, are strictly inside the area."""
        dx = (self._bx - self._ax)[rows]
        dy = (self._by - self._ay)[rows]
        scale = left_offset / np.hypot(dx, dy) if left_offset else 0
        return self._tiles.contain(
            rows,
            self._ax[rows] + dx * t - dy * scale,
            self._ay[rows] + dy * t + dx * scale,
        )


def _rebatch_by_edge_count(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each contains a bounded number of tile edges."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(TileBatch(batch).n_edges)
    )


def _clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_edge_count(batches):
        pairs = _SegmentTilePairs(batch)
        # An edge splits the segment if its endpoints lie on opposite sides; collinear edges do not split it.
        row, a, b, p, q = pairs.near_edges()
        side_p = _orientation(a, b, p)
        side_q = _orientation(a, b, q)
        tolerance = _SIDE_OFFSET * abs(b - a).sum(axis=0)
        intersection = p + (q - p) * np.clip(
            side_p / np.where(side_p == side_q, np.nan, side_p - side_q), 0, 1
        )
        t = ((intersection - a) * (b - a)).sum(axis=0) / ((b - a) ** 2).sum(axis=0)
        crosses = (np.minimum(side_p, side_q) <= tolerance) & (
            np.maximum(side_p, side_q) >= -tolerance
        )
        crosses &= (t > pairs.t0[row]) & (t < pairs.t1[row])

        row, t = (
            np.r_[row[crosses], 0 : len(batch), 0 : len(batch)],
            np.r_[t[crosses], pairs.t0, pairs.t1],
        )
        order = np.lexsort((t, row))
        row, t = row[order], t[order]
        starts = np.flatnonzero((row[:-1] == row[1:]) & (t[:-1] < t[1:]))
        row, t0, t1 = row[starts], t[starts], t[starts + 1]
        on_left, on_right = (
            pairs.is_inside(row, (t0 + t1) / 2, offset)
            for offset in (_SIDE_OFFSET, -_SIDE_OFFSET)
        )
        in_area = on_left | on_right
        pieces = {
            "t0": t0[in_area],
            "t1": t1[in_area],
            "on_left": on_left[in_area],
            "on_right": on_right[in_area],
        }
        yield append_columns(
            batch.drop_columns(_PAIR_COLUMNS).take(row[in_area]), pieces
        )


def _filter_intersecting_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_edge_count(batches):
        pairs = _SegmentTilePairs(batch)
        intersects = pairs.is_inside(np.arange(len(batch)), pairs.t0)
        row, a, b, p, q = pairs.near_edges()
        intersects[
            row[
                (_orientation(a, b, p) * _orientation(a, b, q) <= 0)
                & (_orientation(p, q, a) * _orientation(p, q, b) <= 0)
            ]
        ] = True
        yield batch.drop_columns(_PAIR_COLUMNS).filter(intersects)


def _orientation(start: np.ndarray, end: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return the 2D cross product: positive if ``point`` is left of the line ``start`` to ``end``, zero if collinear."""
    return (end[0] - start[0]) * (point[1] - start[1]) - (end[1] - start[1]) * (
        point[0] - start[0]
    )
