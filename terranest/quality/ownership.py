"""Assign the area within a single box to its owning unit at every level. Runs on executors.

Uses a trapezoidal decomposition: vertical lines through all vertices and edge intersections split
the box into trapezoids that no border crosses. Each trapezoid gets exactly one owner per level, so
the result is a valid tiling regardless of rounding error. Coordinates are represented as complex
numbers, and units are indexed in order of precedence.
"""

import numpy as np
import pyarrow as pa

from terranest.runtime.arrays import sizes_to_offsets, concat_ranges, ring_edges

PIECE_SCHEMA = "hierarchy_level int, id bigint, is_remainder boolean, facing bigint, ax double, ay double, bx double, by double"

_NO_OWNER = -1
_DECIMALS = 10


def border_pieces(units: pa.Table) -> pa.Table:
    """Return the non-vertical border segments of the units that intersect one box, as ``PIECE_SCHEMA`` rows.

    ``facing`` is 1 if the unit lies above a piece and -1 if below. A remainder is the part of a parent
    that no child owns, and has the parent's id and level. All owners along a border get identical
    pieces, so these cancel exactly when two owners are merged.
    """
    units = units.sort_by(
        [(column, "ascending") for column in ("hierarchy_level", "size", "id")]
    )
    rows = units.drop_columns("rings").to_pylist()
    ids = units["id"].to_numpy()
    levels = units["hierarchy_level"].to_numpy()
    trapezoids = _Trapezoids(units["rings"].combine_chunks(), box=rows[0])
    units_with_children = [i for i, row in enumerate(rows) if row["has_children"]]

    # The box acts as the parent of all countries. A trailing empty level yields the deepest units' remainders.
    parents = np.full(len(trapezoids), _NO_OWNER)
    parent_index_by_id = {None: len(rows)}
    parents[trapezoids.inside(len(rows))] = len(rows)
    assignments = []
    deepest_owners = np.full(len(parents), _NO_OWNER)
    for level in [*np.unique(levels), None]:
        owners, level_units = np.full(
            len(parents), _NO_OWNER, np.int32
        ), np.flatnonzero(levels == level)
        for i in reversed(level_units):
            inside = trapezoids.inside(i)
            owners[
                inside[
                    parents[inside] == parent_index_by_id.get(rows[i]["parent_id"], -2)
                ]
            ] = i
        remainders = np.where(
            (owners == _NO_OWNER) & np.isin(parents, units_with_children),
            parents,
            _NO_OWNER,
        )
        assignments += [(False, owners), (True, remainders)]
        parents = owners
        parent_index_by_id = {rows[i]["id"]: i for i in level_units}
        deepest_owners = np.maximum(deepest_owners, owners)

    (above, a, b), chunks = trapezoids.borders(deepest_owners), []
    for is_remainder, assignment in assignments:
        for facing, owner, neighbour in (
            (1, assignment[above], assignment[above - 1]),
            (-1, assignment[above - 1], assignment[above]),
        ):
            is_border = (owner != neighbour) & (owner != _NO_OWNER)
            owner_columns = [
                levels[owner],
                ids[owner],
                np.full(len(owner), is_remainder),
                np.full(len(owner), facing),
            ]
            chunks.append(
                [
                    column[is_border]
                    for column in (*owner_columns, a.real, a.imag, b.real, b.imag)
                ]
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*chunks)],
        [field.split()[0] for field in PIECE_SCHEMA.split(", ")],
    )


def complete_outlines(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Convert rows of ``id`` and unordered ``pieces`` into rows of ``id`` and ``lines`` that form closed rings.

    Zero-length pieces are the endpoints of horizontal lines and are paired by y coordinate. Any
    endpoints that are still dangling are then paired by x coordinate to form vertical lines.
    """
    points, nodes = _distinct_rows(_extract_endpoints(batch["pieces"]))
    vertical_lines = np.flatnonzero(np.cumsum(np.bincount(nodes)) % 2)[:, None] + [0, 1]
    nodes = np.r_[nodes.reshape(-1, 2), vertical_lines]
    nodes = nodes[np.argsort(nodes[:, 0], kind="stable")]

    row_idx = points[nodes[:, 0], 0]
    x = points[nodes.ravel(), 1]
    y = points[nodes.ravel(), 2]
    vertices = pa.ListArray.from_arrays(
        np.arange(0, len(x) + 1, 2), pa.StructArray.from_arrays([x, y], ["x", "y"])
    )
    lines = pa.StructArray.from_arrays(
        [*nodes.T, vertices], ["first_node", "last_node", "vertices"]
    )
    line_counts = np.bincount(row_idx.astype(int), minlength=len(batch))
    return pa.record_batch(
        {
            "id": batch["id"],
            "lines": pa.ListArray.from_arrays(sizes_to_offsets(line_counts), lines),
        }
    )


def _extract_endpoints(pieces_by_row: pa.ListArray) -> np.ndarray:
    """Return the row index, x and y of both endpoints of every non-vertical line."""
    row_idx = pieces_by_row.value_parent_indices().to_numpy()
    pieces = pieces_by_row.flatten().flatten().to_numpy().reshape(-1, 4)
    ax, ay, bx, by = pieces.T
    segment_idx = np.lexsort((by, bx, ay, ax, row_idx))
    point_idx = np.flatnonzero(ax == bx)
    segment_idx = segment_idx[ax[segment_idx] != bx[segment_idx]]
    point_idx = point_idx[
        np.lexsort((ax[point_idx], ay[point_idx], row_idx[point_idx]))
    ]
    endpoint_idx = np.r_[(2 * segment_idx[:, None] + [0, 1]).ravel(), 2 * point_idx]
    return np.column_stack(
        [row_idx[endpoint_idx // 2], pieces.reshape(-1, 2)[endpoint_idx]]
    )


class _Trapezoids:
    """Trapezoidal decomposition of a box, ordered by vertical strip and then from bottom to top.

    The box itself is appended as the last unit.
    """

    def __init__(self, rings_by_unit: pa.ListArray, box: dict):
        starts, ends, units = ring_edges(rings_by_unit)
        box_ring = (
            complex(box["west"], box["south"])
            + np.array([0, 1, 1 + 1j, 1j, 0]) * box["width"]
        )
        starts = np.r_[starts, box_ring[:-1]]
        ends = np.r_[ends, box_ring[1:]]
        units = np.r_[units, [len(rings_by_unit)] * 4]

        # A ring's interior is on its left, so an upward scan enters at eastward edges and exits at westward ones.
        x_direction = np.sign((ends - starts).real)
        normalised_edges = np.sort(np.column_stack([starts, ends]))[x_direction != 0]
        distinct_edges, self._edges = _distinct_rows(normalised_edges.view(float))
        self._first_edge = np.searchsorted(
            units[x_direction != 0], np.arange(len(rings_by_unit) + 2)
        )
        self._eastward = x_direction[x_direction != 0]

        a, b = distinct_edges.view(complex).T
        strip_bounds = np.unique(
            np.clip(
                np.r_[a.real, b.real, _find_edge_crossings(a, b)],
                box_ring[0].real,
                box_ring[1].real,
            )
        )
        first, last = (
            np.searchsorted(
                strip_bounds, np.clip(end.real, strip_bounds[0], strip_bounds[-1])
            )
            for end in (a, b)
        )
        edge = np.repeat(np.arange(len(a)), last - first)
        strip = concat_ranges(first, last - first)
        slope = (b - a).imag / (b - a).real
        left, right = (
            x + 1j * (a.imag[edge] + slope[edge] * (x - a.real[edge]))
            for x in strip_bounds[[strip, strip + 1]]
        )
        order = np.lexsort((left.imag + right.imag, strip))
        self._floor = edge[order]
        self._left = left[order]
        self._right = right[order]
        self._spanned = np.searchsorted(strip[order], [first, last])

    def __len__(self) -> int:
        return len(self._floor)

    def inside(self, unit_idx: int) -> np.ndarray:
        """Return the indices of the trapezoids inside a unit, scanning only the strips that it spans."""
        edge_slice = slice(*self._first_edge[unit_idx : unit_idx + 2])
        edges, (start, end) = self._edges[edge_slice], self._spanned
        winding_deltas = np.bincount(
            edges, self._eastward[edge_slice], len(start)
        ).astype(np.int8)
        start = start[edges].min(initial=len(self))
        end = end[edges].max(initial=0)
        return start + np.flatnonzero(
            np.cumsum(winding_deltas[self._floor[start:end]], dtype=np.int8) > 0
        )

    def borders(self, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the maximal runs along each edge that separate the same two owners.

        Returns the index of a trapezoid above each run, and the run's left and right endpoints.
        """
        border_idx = np.flatnonzero(owners != np.roll(owners, 1))
        border_idx = border_idx[np.argsort(self._floor[border_idx], kind="stable")]
        run_keys = np.array(
            [self._floor[border_idx], owners[border_idx], owners[border_idx - 1]]
        )
        left = self._left[border_idx]
        right = self._right[border_idx]
        is_run_start = (run_keys != np.roll(run_keys, 1, axis=1)).any(axis=0) | (
            left != np.roll(right, 1)
        )
        return (
            border_idx[is_run_start],
            left[is_run_start].round(_DECIMALS),
            right[np.roll(is_run_start, -1)].round(_DECIMALS),
        )


def _distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix's sorted distinct rows and the inverse indices. Much faster than ``np.unique`` on rows."""
    order = np.lexsort(rows.T[::-1])
    rows, is_new, inverse = (
        rows[order],
        np.ones(len(rows), bool),
        np.empty(len(rows), np.int64),
    )
    is_new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    inverse[order] = np.cumsum(is_new) - 1
    return rows[is_new], inverse


def _find_edge_crossings(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the x coordinate of each edge crossing. Edges must be sorted by their western endpoint ``a``."""
    n_candidates = np.searchsorted(a.real, b.real) - np.arange(len(a)) - 1
    i = np.repeat(np.arange(len(a)), n_candidates)
    j = concat_ranges(np.arange(len(a)) + 1, n_candidates)

    def cross_product(edge: np.ndarray, point: np.ndarray) -> np.ndarray:
        return ((b - a)[edge].conj() * (point - a[edge])).imag

    intersects = (cross_product(i, a[j]) * cross_product(i, b[j]) < 0) & (
        cross_product(j, a[i]) * cross_product(j, b[i]) < 0
    )
    i, j = i[intersects], j[intersects]
    return a.real[j] + (b - a).real[j] * cross_product(i, a[j]) / (
        cross_product(i, a[j]) - cross_product(i, b[j])
    )
