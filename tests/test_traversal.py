"""Test subtree totals and integrity checks on irregular graphs against a breadth-first search from every vertex."""

import itertools
import random

from terranest.graph.model import Graph
from terranest.graph.traversal import check_integrity, compute_subtree_totals
from terranest.runtime.parallel import run_concurrently
from tests.support import assert_same_rows, create_df, track_parquet_writes


def create_graph(spark, size: int, roots: set, edges: list, road_edges: list) -> Graph:
    admin_nodes = [
        {"id": n, "labels": ["Admin", "Country"] if n in roots else ["Admin"]}
        for n in range(size)
    ]
    return Graph(
        *(
            create_df(spark, *table)
            for table in zip(Graph.NAMES, [admin_nodes, [], edges, road_edges])
        )
    )


def assert_traversal_results(
    spark, graph: Graph, expected_integrity: list, expected_totals: list
) -> None:
    results = run_concurrently(
        spark, [lambda: check_integrity(graph), lambda: compute_subtree_totals(graph)]
    )
    for actual, expected in zip(results, [expected_integrity, expected_totals]):
        assert_same_rows(actual, expected)


def test_long_chain_and_cycle_need_logarithmic_passes_of_linear_size(
    spark, monkeypatch
):
    n = 20_000
    edges = [*itertools.pairwise(range(n)), *itertools.pairwise([*range(n, 2 * n), n])]
    graph = create_graph(spark, 2 * n, {0}, edges, [(1, n - 1), (2, 5), (2, n)])
    writes = track_parquet_writes(monkeypatch)
    chain, cycle = range(n), range(n, 2 * n)
    expected_integrity = [(v, min(v, 1), v, 0, False) for v in chain] + [
        (v, 1, None, None, True) for v in cycle
    ]
    chain_totals = [(v, n - 1 - v, int(v in (5, n - 1)), 1 + (v <= 5)) for v in chain]
    assert_traversal_results(
        spark,
        graph,
        expected_integrity,
        chain_totals + [(v, n - 1, int(v == n), 1) for v in cycle],
    )
    assert (
        len(writes) < 10 * n.bit_length()
        and max(row_count for _, row_count in writes) < 5 * n
    )


def test_random_graph_with_cycles_and_multiple_parents_matches_bfs(spark):
    rng, size = random.Random(1), 960
    edges = {
        (v // 12 * 12 + rng.randrange(12), v)
        for v in range(size)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
    }
    roots = set(rng.sample(range(size), 30))
    road_edges = {(rng.randrange(150), rng.randrange(size // 4)) for _ in range(250)}
    hops = {(v, v): 0 for v in range(size)}
    for distance in range(12):
        frontier = [pair for pair in hops if hops[pair] == distance]
        hops = {
            (a, d): distance + 1 for a, b in frontier for c, d in edges if b == c
        } | hops

    expected_integrity, expected_totals = [], []
    for v in range(size):
        reachable = {b for a, b in hops if a == v}
        nearest_root = min(
            ((hops[root, v], root) for root in roots if (root, v) in hops),
            default=(None, None),
        )
        expected_integrity.append(
            (
                v,
                sum(a != b == v for a, b in edges),
                *nearest_root,
                any((b, v) in hops for b in reachable - {v}),
            )
        )
        expected_totals.append(
            (
                v,
                len(reachable) - 1,
                sum(u == v for _, u in road_edges),
                len({r for r, u in road_edges if u in reachable}),
            )
        )
    graph = create_graph(
        spark,
        size,
        roots,
        [(*edge, kind) for edge in edges for kind in "AB"],
        [*road_edges],
    )
    assert_traversal_results(spark, graph, expected_integrity, expected_totals)
