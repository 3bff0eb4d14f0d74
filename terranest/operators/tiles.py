"""Grid tiling of areas, which turns spatial joins into equi-joins on a grid cell.

Areas range from a country to a city block, so each polygon gets its own cell size, a power of four,
and cells with more than ``MAX_EDGES_PER_TILE`` edges are recursively split into sixteen. A tile
stores only the edges that intersect its cell, plus a parity bit that summarises all other edges. A
full national border is therefore never copied to the points tested against it, and most of a
country's tiles have no edges.

The parity bit comes from the ray-casting point-in-polygon test. The ray runs east to the side of the
cell and then north along that side, so its crossings outside the cell are the same for every point
in the cell. Holes and ring orientation need no special handling.

Spark performs the join. Tiling and the exact containment test loop over edges, and Spark's array
functions are interpreted rather than compiled, so those two steps run on Arrow batches.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terranest.functions.fragments import clamp
from terranest.operators.joins import skew_safe_join
from terranest.runtime.arrays import (
    VALUES_PER_CHUNK,
    chunk_batches,
    sizes_to_offsets,
    pack_runs,
    concat_ranges,
    ring_edges,
    chunk_slices,
    unpack_runs,
    append_columns,
)
from terranest.runtime.scratch import materialise, materialise_with_aggregate

BROADCAST_THRESHOLD_KEY = "spark.terranest.tileBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
MIN_CELL_SIZE = 1e-6
MAX_EDGES_PER_TILE = 256

CELL_COLUMNS = ["_zoom", "_cx", "_cy"]
CELL_SIZE = "pow(4, _zoom)"
POLYGON_BBOX_COLUMNS = ["_xmin", "_ymin", "_xmax", "_ymax"]
# The cell's east bound, the parity bit, and the edges as packed doubles (x, y of the south endpoint, then the north).
TILE_CONTENT_COLUMNS = ["_east", "_odd", "_edges"]

# Tolerance for rounding errors: a tile is also valid for points this fraction of a cell outside it.
_MARGIN = 1e-4
# The finest cells are a sixth of the map data's precision, so only edges that share a point can overfill them.
_ZOOM_LEVELS = range(-13, 16)
_BYTES_PER_TILE = 150


@dataclass(frozen=True)
class TiledAreas:
    """A materialised, joinable table of tiles, each with all the columns of its area except ``geom``.

    A subdivided cell has a row with null ``_edges``. ``strategies`` maps each zoom level to a join
    hint based on its measured size, and ``first_zoom`` is the finest initial zoom a polygon can have.
    """

    tiles: DataFrame
    strategies: dict[int, str]
    first_zoom: int

    def with_zooms(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Keep the rows that match a tile in the ``on`` columns, adding ``_zooms``, a bitmask of those tiles' zooms."""
        zoom_bit = f"shiftleft(1L, greatest(_zoom - ({self.first_zoom}), 0))"
        return skew_safe_join(
            df,
            materialise(
                self.tiles.groupBy(*on).agg(F.expr(f"bit_or({zoom_bit}) AS _zooms"))
            ),
            on,
        )

    def join(
        self,
        probes: DataFrame,
        assign_cells: Callable[[DataFrame], DataFrame],
        on: Sequence[str] = (),
    ) -> DataFrame:
        """Join probes to tiles on their grid cell and the ``on`` columns.

        ``assign_cells`` receives each probe once per ``_zoom`` in use, and fills in ``_cx`` and ``_cy``
        where they are null. A long probe would cross too many cells below ``first_zoom``, so it
        descends to those levels only within subdivided cells. Probes prepared by ``with_zooms`` visit
        only the zoom levels in their bitmask.
        """
        zooms_by_strategy = {
            hint: [z for z, zoom_hint in self.strategies.items() if zoom_hint == hint]
            for hint in self.strategies.values()
        }
        if len(zooms_by_strategy) > 1 and not probes.isStreaming:
            probes = materialise(probes)
        joined_dfs = []
        unassigned = probes.selectExpr(
            "*", "bigint(NULL) AS _cx", "bigint(NULL) AS _cy"
        )
        has_tiles = (
            f"bit_get(_zooms, _zoom - ({self.first_zoom})) = 1"
            if "_zooms" in probes.columns
            else "true"
        )
        for strategy, zooms in zooms_by_strategy.items():
            start_zooms = F.explode(
                F.lit(sorted({max(zoom, self.first_zoom) for zoom in zooms}))
            )
            cells = assign_cells(
                unassigned.withColumn("_zoom", start_zooms)
                .filter(has_tiles)
                .drop("_zooms")
            )
            for zoom in range(self.first_zoom, min(zooms), -1):
                cells = assign_cells(self._with_finer(cells, zoom))
            tiles = self.tiles.filter(
                F.col("_zoom").isin(zooms) & F.col("_edges").isNotNull()
            )
            joined_dfs.append(cells.join(tiles.hint(strategy), [*CELL_COLUMNS, *on]))
        return functools.reduce(DataFrame.unionByName, joined_dfs)

    def _with_finer(self, cells: DataFrame, zoom: int) -> DataFrame:
        """For each row in a subdivided cell at ``zoom``, add a copy at the next finer zoom with a null cell index."""
        split_cells = (
            self.tiles.filter(f"_zoom = {zoom} AND _edges IS NULL")
            .selectExpr(*CELL_COLUMNS, "true AS _split")
            .distinct()
        )
        return (
            cells.join(split_cells.hint(self.strategies[zoom]), CELL_COLUMNS, "left")
            .withColumn("_finer", F.expr("explode(IF(_split, array(0, 1), array(0)))"))
            .withColumns(
                {
                    column: F.expr(f"IF(_finer = 0, {column}, NULL)")
                    for column in ("_cx", "_cy")
                }
            )
            .withColumn("_zoom", F.expr("_zoom - _finer"))
            .drop("_split", "_finer")
        )


def tile_areas(areas: DataFrame, smallest_cell: float = MIN_CELL_SIZE) -> TiledAreas:
    """Split each row's ``geom`` into tiles. The polygons of one area must not overlap.

    Cells are finer than ``smallest_cell`` only where edges are dense. Tiles are materialised and
    measured in one pass. The zoom levels that together fit within the session's
    ``BROADCAST_THRESHOLD_KEY`` setting are broadcast; these tend to be the coarse ones, whose cells
    would be the hottest join keys. The rest are shuffled, and adaptive query execution handles the skew.
    """
    first_zoom = max(math.ceil(math.log(smallest_cell, 4)), _ZOOM_LEVELS.start)
    variable_width_columns = [
        name for name, dtype in areas.dtypes if dtype == "string"
    ] + ["_edges"]
    row_size_sql = " + ".join(
        [
            str(_BYTES_PER_TILE),
            *(f"coalesce(octet_length({name}), 0)" for name in variable_width_columns),
        ]
    )
    zoom_sizes_expr = F.expr(
        f"array({', '.join(f'sum(IF(_zoom = {zoom}, {row_size_sql}, 0))' for zoom in _ZOOM_LEVELS)})"
    )
    tiles, zoom_sizes = materialise_with_aggregate(
        _tiles(_explode_polygons(areas, first_zoom)), zoom_sizes_expr
    )

    zooms_by_size = sorted(
        (size, zoom) for size, zoom in zip(zoom_sizes, _ZOOM_LEVELS) if size
    ) or [(0, first_zoom)]
    broadcast_threshold = int(
        areas.sparkSession.conf.get(
            BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    cumulative_sizes = itertools.accumulate(size for size, _ in zooms_by_size)
    strategies = {
        zoom: "broadcast" if total <= broadcast_threshold else "merge"
        for total, (_, zoom) in zip(cumulative_sizes, zooms_by_size)
    }
    return TiledAreas(tiles, strategies, first_zoom)


class TileBatch:
    """Executor-side view of the ``TILE_CONTENT_COLUMNS`` of an Arrow batch."""

    def __init__(self, batch: pa.RecordBatch):
        self.edges, self.n_edges = unpack_runs(batch["_edges"], width=4)
        self._first_edge = sizes_to_offsets(self.n_edges)
        self._east = batch["_east"].to_numpy()
        self._odd = batch["_odd"].to_numpy(zero_copy_only=False)

    def contain(self, tile_idx: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return whether each point is strictly inside the area of its tile."""
        parity, on_edge = self.cast_rays(tile_idx, x, y)
        return parity & ~on_edge

    def cast_rays(
        self, tile_idx: np.ndarray, x: np.ndarray, y: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's crossing parity, including its tile's parity bit, and whether it lies on an edge."""
        parity, on_edge = np.zeros((2, len(tile_idx)), bool)
        for chunk in chunk_slices(self.n_edges[tile_idx]):
            parity[chunk], on_edge_idx = self._cast_few(
                tile_idx[chunk], x[chunk], y[chunk]
            )
            on_edge[chunk][on_edge_idx] = True
        return parity, on_edge

    def _cast_few(
        self, tile_idx: np.ndarray, x: np.ndarray, y: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one chunk's parities and the indices of points on an edge, vectorised over all point-edge pairs."""
        point_idx = np.repeat(np.arange(len(tile_idx)), self.n_edges[tile_idx])
        edge_idx = concat_ranges(self._first_edge[tile_idx], self.n_edges[tile_idx])
        candidates = np.flatnonzero(self.edges[:, 3][edge_idx] >= y[point_idx])
        point_idx = point_idx[candidates]
        (x1, y1, x2, y2), x, y = (
            self.edges.take(edge_idx[candidates], axis=0).T,
            x[point_idx],
            y[point_idx],
        )

        east = self._east[tile_idx][point_idx]
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        flips_parity = (y2 > y) & (
            np.where(y1 > y, x1 >= east, cross_product > 0) != (x2 >= east)
        )
        parity = (
            np.bincount(point_idx[flips_parity], minlength=len(tile_idx)) % 2 == 1
        ) != self._odd[tile_idx]
        return (
            parity,
            point_idx[(cross_product == 0) & (y1 <= y) & ((x1 - x) * (x2 - x) <= 0)],
        )


def _explode_polygons(areas: DataFrame, first_zoom: int) -> DataFrame:
    """Return one row per polygon, with its bounding box and a zoom that gives it fewer cells than vertices."""
    attribute_columns = [column for column in areas.columns if column != "geom"]
    cell_size = "greatest(_xmax - _xmin, _ymax - _ymin) * 1.5d / sqrt(size(_xs))"
    zoom = clamp(f"ceil(log(4, {cell_size}))", str(first_zoom), str(_ZOOM_LEVELS[-1]))
    return (
        areas.selectExpr(*attribute_columns, "explode(geom.parts) AS _rings")
        .selectExpr("*", "flatten(_rings).x AS _xs", "flatten(_rings).y AS _ys")
        .selectExpr(
            "*",
            """inline(array(struct(
                   array_min(_xs) AS _xmin, array_min(_ys) AS _ymin,
                   array_max(_xs) AS _xmax, array_max(_ys) AS _ymax)))""",
        )
        .selectExpr("* EXCEPT (_xs, _ys)", f"int({zoom}) AS _zoom")
    )


def _tiles(polygons: DataFrame) -> DataFrame:
    """Tile each polygon within its current partition, avoiding a shuffle."""
    tile_schema = StructType.fromDDL(
        "_zoom int, _cx bigint, _cy bigint, _east double, _edges binary, _odd boolean"
    )
    return polygons.mapInArrow(
        _tile_polygon_batches,
        StructType([*polygons.drop("_rings", "_zoom").schema, *tile_schema]),
    )


def _tile_polygon_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "_rings"):
        for polygon_idx, tiles in _build_initial_tiles(batch):
            yield from _split_dense_tiles(
                batch.drop_columns(["_rings", "_zoom"]), polygon_idx, tiles
            )


def _split_dense_tiles(
    attributes: pa.RecordBatch, polygon_idx: np.ndarray, tiles: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield tiles with their polygon's attributes, then recursively subdivide the dense ones in chunks."""
    if not len(tiles):
        return
    n_edges = TileBatch(tiles).n_edges
    dense = (n_edges > MAX_EDGES_PER_TILE) & (
        tiles["_zoom"].to_numpy() > _ZOOM_LEVELS.start
    )
    edges = pc.if_else(dense, None, tiles["_edges"])
    yield append_columns(
        attributes.take(polygon_idx),
        dict(zip(tiles.column_names, tiles.columns), _edges=edges),
    )
    dense = np.flatnonzero(dense)
    for chunk in chunk_slices(n_edges[dense]):
        parent_idx, children = _subdivide_tiles(tiles.take(dense[chunk]))
        yield from _split_dense_tiles(
            attributes, polygon_idx[dense[chunk]][parent_idx], children
        )


def _orient_edges_northward(rings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each edge's endpoints, south first, and its row index.

    This orientation gives a shared edge the same left and right sides in both adjacent polygons.
    """
    starts, ends, row_idx = ring_edges(rings)
    edges = np.column_stack([starts, ends])
    is_southward = starts.imag > ends.imag
    np.copyto(edges[:, 0], ends, where=is_southward)
    np.copyto(edges[:, 1], starts, where=is_southward)
    return edges, row_idx


def _build_initial_tiles(
    polygons: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Yield polygon indices and tiles at each polygon's initial zoom. Even a single polygon is processed in chunks."""
    edges, polygon_idx = _orient_edges_northward(polygons["_rings"])
    if not len(edges):
        return

    # Number the cells of all polygons consecutively, in column-major order from south to north.
    zoom = polygons["_zoom"].to_numpy()
    cell_size = 4.0**zoom
    first_column, n_columns = _cell_range(
        polygons["_xmin"].to_numpy() / cell_size,
        polygons["_xmax"].to_numpy() / cell_size,
        2,
    )
    first_row, n_rows = _cell_range(
        polygons["_ymin"].to_numpy() / cell_size,
        polygons["_ymax"].to_numpy() / cell_size,
        2,
    )
    cell_offsets = sizes_to_offsets(n_columns * n_rows)

    def rasterise_edges(offset: int) -> tuple[np.ndarray, ...]:
        chunk = slice(offset, offset + VALUES_PER_CHUNK)
        edge_idx, column, row, height, crosses_east = _split_edges_by_column(
            *(edges[chunk].T / cell_size[polygon_idx[chunk]])
        )
        owner_idx = polygon_idx[chunk][edge_idx]
        bottom_cell = (
            cell_offsets[owner_idx]
            + (column - first_column[owner_idx]) * n_rows[owner_idx]
            + row
            - first_row[owner_idx]
        )
        return (
            np.repeat(offset + edge_idx, height),
            concat_ranges(bottom_cell, height),
            bottom_cell[crosses_east],
        )

    edge_idx, edge_cells, crossing_cells = map(
        np.concatenate,
        zip(*map(rasterise_edges, range(0, len(edges), VALUES_PER_CHUNK))),
    )
    edge_idx, n_edges = edge_idx[np.argsort(edge_cells, kind="stable")], np.bincount(
        edge_cells, minlength=cell_offsets[-1]
    )
    # Rings cross a line an even number of times, so the crossings above have the same parity as those below.
    parity = np.cumsum(np.bincount(crossing_cells, minlength=cell_offsets[-1])) % 2 == 1

    occupied_cells = np.flatnonzero(parity | (n_edges > 0))
    edge_offsets = sizes_to_offsets(n_edges[occupied_cells])
    for chunk in chunk_slices(n_edges[occupied_cells] + 1):
        cells = occupied_cells[chunk]
        chunk_edges = edges[
            edge_idx[edge_offsets[chunk.start] : edge_offsets[chunk.stop]]
        ]
        owner_idx = np.searchsorted(cell_offsets, cells, side="right") - 1
        cx, cy = np.divmod(
            cells - cell_offsets[owner_idx], n_rows[owner_idx]
        ) + np.array([first_column[owner_idx], first_row[owner_idx]])
        yield owner_idx, append_columns(
            _build_cell_batch(zoom[owner_idx], cx, cy, chunk_edges, n_edges[cells]),
            {"_odd": parity[cells]},
        )


def _subdivide_tiles(tiles: pa.RecordBatch) -> tuple[np.ndarray, pa.RecordBatch]:
    """Split tiles 4x4 into the next finer zoom, returning each child's parent index and the child tiles."""
    parents = TileBatch(tiles)
    zoom = tiles["_zoom"].to_numpy() - 1
    cell_size = 4.0**zoom
    corner = 4 * (tiles["_cx"].to_numpy() + 1j * tiles["_cy"].to_numpy())
    tile_idx = np.repeat(np.arange(len(tiles)), parents.n_edges)
    a, b = parents.edges.view(complex).T / cell_size[tile_idx] - corner[tile_idx]
    edge_idx, column, row, height, _ = _split_edges_by_column(a, b, within=4)
    edge_cells = concat_ranges(16 * tile_idx[edge_idx] + 4 * column + row, height)
    n_edges = np.bincount(edge_cells, minlength=16 * len(tiles))

    parent_idx, column, row = np.unravel_index(
        np.arange(len(n_edges)), (len(tiles), 4, 4)
    )
    cx = corner.real[parent_idx].astype(np.int64) + column
    cy = corner.imag[parent_idx].astype(np.int64) + row
    children = _build_cell_batch(
        zoom[parent_idx],
        cx,
        cy,
        parents.edges[
            np.repeat(edge_idx, height)[np.argsort(edge_cells, kind="stable")]
        ],
        n_edges,
    )
    # Choose each child's parity bit so that a ray from its centre gives the same result as in the parent tile.
    centres = (cx + 0.5) * cell_size[parent_idx], (cy + 0.5) * cell_size[parent_idx]
    zero_parity_tiles = TileBatch(
        append_columns(children, {"_odd": np.zeros(len(children), bool)})
    )
    parity = (
        parents.cast_rays(parent_idx, *centres)[0]
        != zero_parity_tiles.cast_rays(np.arange(len(children)), *centres)[0]
    )
    is_occupied = parity | (n_edges > 0)
    return parent_idx[is_occupied], append_columns(children, {"_odd": parity}).filter(
        is_occupied
    )


def _build_cell_batch(
    zoom: np.ndarray,
    cx: np.ndarray,
    cy: np.ndarray,
    edges: np.ndarray,
    n_edges: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        [zoom, cx, cy, (cx + 1) * 4.0**zoom, pack_runs(edges, n_edges)],
        [*CELL_COLUMNS, "_east", "_edges"],
    )


def _split_edges_by_column(
    a: np.ndarray, b: np.ndarray, within: int | None = None
) -> tuple[np.ndarray, ...]:
    """Split northward edges by the columns of a unit grid.

    Return each piece's edge index, column, lowest row, row count, and whether it crosses the column's east side.
    """
    first_column, n_columns = _cell_range(
        np.minimum(a.real, b.real), np.maximum(a.real, b.real), within=within
    )
    edge_idx = np.repeat(np.arange(len(a)), n_columns)
    column = concat_ranges(first_column, n_columns)
    a, b, direction = a[edge_idx], b[edge_idx], (b - a)[edge_idx]
    column_bounds = np.array([column - _MARGIN, column + 1 + _MARGIN])
    t_bounds = np.sort(
        np.clip(
            (column_bounds - a.real)
            / np.where(direction.real == 0, 1e-200, direction.real),
            0,
            1,
        ),
        axis=0,
    )
    row, height = _cell_range(*(a.imag + direction.imag * t_bounds), within=within)
    return (
        edge_idx,
        column,
        row,
        height,
        (a.real >= column + 1) != (b.real >= column + 1),
    )


def _cell_range(
    low: np.ndarray, high: np.ndarray, n_margins: int = 1, within: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and the count of the unit grid cells from ``low`` to ``high``, padded by margins.

    If ``within`` is set, the range is clipped to ``[0, within)``.
    """
    bounds = np.floor([low - n_margins * _MARGIN, high + n_margins * _MARGIN]).astype(
        np.int64
    ) + [[0], [1]]
    start, end = bounds.clip(0, within) if within else bounds
    return start, end - start
