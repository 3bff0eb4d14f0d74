"""Brute-force reference implementations of geometry and graph search. Geometry uses exact rational arithmetic."""

import itertools
import math
from collections.abc import Iterable
from fractions import Fraction

from tests.support import get_rings

type Point = tuple[float, float]


def edges_of(geom: dict) -> list[tuple[Point, Point]]:
    return [edge for ring in get_rings(geom) for edge in itertools.pairwise(ring)]


def side(a: Point, b: Point, p: Point) -> Fraction:
    ax, ay, bx, by, px, py = map(Fraction, (*a, *b, *p))
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def locate_point(p: Point, edges: list[tuple[Point, Point]]) -> str:
    """Classify a point as ``inside``, ``border`` or ``outside`` by ray casting."""
    is_inside = False
    for a, b in edges:
        if min(a[1], b[1]) <= p[1] <= max(a[1], b[1]):
            orientation = side(a, b, p)
            if orientation == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0]):
                return "border"
            is_inside ^= (a[1] > p[1]) != (b[1] > p[1]) and (orientation > 0) == (
                b[1] > a[1]
            )
    return "inside" if is_inside else "outside"


def clip(line: dict, area: dict) -> tuple[float, bool]:
    """Return the length of a line strictly inside an area, and whether the two intersect."""
    length, intersects = 0.0, False
    for p, q in edges_of(line):
        ymin, ymax = sorted([p[1], q[1]])
        edges = [
            (a, b)
            for a, b in edges_of(area)
            if min(a[1], b[1]) <= ymax and max(a[1], b[1]) >= ymin
        ]
        orientations = [
            (side(a, b, p), side(a, b, q))
            for a, b in edges
            if side(p, q, a) * side(p, q, b) <= 0
        ]
        splits = sorted(
            {
                Fraction(0),
                Fraction(1),
                *(
                    start / (start - end)
                    for start, end in orientations
                    if start * end < 0
                ),
            }
        )
        midpoints = [(start + end) / 2 for start, end in itertools.pairwise(splits)]
        locations = {
            t: locate_point(
                [Fraction(a) * (1 - t) + Fraction(b) * t for a, b in zip(p, q)], edges
            )
            for t in splits + midpoints
        }
        length += math.dist(p, q) * sum(
            b - a
            for a, b in itertools.pairwise(splits)
            if locations[(a + b) / 2] == "inside"
        )
        intersects |= set(locations.values()) != {"outside"}
    return length, intersects


def distance_to_segment(p: Point, a: Point, b: Point) -> float:
    p, a, b = (complex(*point) for point in (p, a, b))
    return abs(
        p - a - (b - a) * (0 if a == b else min(1, max(0, ((p - a) / (b - a)).real)))
    )


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each vertex to the smallest vertex id in its connected component, using union-find."""
    parent = {}

    def find_root(vertex: int) -> int:
        while parent.setdefault(vertex, vertex) != vertex:
            parent[vertex] = vertex = parent[parent[vertex]]
        return vertex

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {vertex: find_root(vertex) for vertex in parent}


def shortest_distances(
    sources: Iterable[int], edges: list[tuple[int, int, float]]
) -> dict[int, float]:
    """Compute shortest distances from ``sources`` over undirected edges, using Bellman-Ford relaxation."""
    distances = dict.fromkeys(sources, 0.0)
    improved = True
    while improved:
        improved = False
        for a, b, length in edges:
            for start, end in ((a, b), (b, a)):
                if distances.get(start, math.inf) + length < distances.get(
                    end, math.inf
                ):
                    distances[end], improved = distances[start] + length, True
    return distances


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def closest_matches(
    query: str, candidates: Iterable[str], limit: int = 3
) -> list[tuple[int, str, int]]:
    """Return ``(rank, text, distance)`` for the closest candidates within an edit distance of two."""
    scored = sorted(
        (edit_distance(query, text), text)
        for text in candidates
        if abs(len(text) - len(query)) <= 2
    )
    return [
        (rank, text, distance)
        for rank, (distance, text) in enumerate(scored[:limit], 1)
        if distance <= 2
    ]
