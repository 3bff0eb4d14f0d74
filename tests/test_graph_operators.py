"""Test connected components, shortest paths and transitive closure on long chains, hubs and cycles across many tasks."""

import itertools
import random

import pytest

from terranest.operators.closure import transitive_closure
from terranest.operators.components import connected_components
from terranest.operators.shortest_paths import find_nearest_source
from tests.exact import components, shortest_distances
from tests.support import assert_same_rows, create_df, track_parquet_writes

EDGES_SCHEMA = "src bigint, dst bigint"


@pytest.mark.parametrize("edges_per_task", [10**6, 800])
def test_connected_components_of_chains_hub_and_random_edges(spark, edges_per_task):
    rng = random.Random(1)
    random_ids = rng.sample(range(-(2**62), 2**62 - 1), 2000)
    edges = [
        *itertools.pairwise(random_ids),
        *itertools.pairwise(range(1000)),
        (7000, 7000),
    ]
    edges += [(5000, leaf) for leaf in range(2000, 3500)] + [
        tuple(rng.sample(range(8000, 9000), 2)) for _ in range(450)
    ]
    assert_same_rows(
        connected_components(create_df(spark, EDGES_SCHEMA, edges), edges_per_task),
        components(edges).items(),
    )


@pytest.mark.parametrize(
    ("density", "edges_per_block"),
    [(0.6, 10**5), (0.6, 150), (0.95, 150)],
    ids=["large blocks", "sparse", "grid"],
)
def test_find_nearest_source_returns_shortest_distances(
    spark, density, edges_per_block
):
    rng = random.Random(2)
    edges = [
        (20 * x + y, 20 * (x + dx) + y + dy, rng.choice([0, 1, rng.random() * 9]), x, y)
        for x, y, (dx, dy) in itertools.product(
            range(19), range(19), [(1, 0), (0, 1), (0, 0)]
        )
        if rng.random() < density
    ]
    actual_rows = find_nearest_source(
        create_df(spark, f"{EDGES_SCHEMA}, length double, x double, y double", edges),
        create_df(spark, "node bigint", [(21,), (21,), (377,), (9999,)]),
        edges_per_block,
    ).collect()
    weighted_edges = [edge[:3] for edge in edges]
    assert_same_rows(
        [row[:2] for row in actual_rows],
        shortest_distances([21, 377], weighted_edges).items(),
    )
    distances_by_source = {
        source: shortest_distances([source], weighted_edges) for source in (21, 377)
    }
    assert all(
        distances_by_source[source][node] == pytest.approx(distance)
        for node, distance, source in actual_rows
    )


def test_transitive_closure_of_chain_cycle_and_shortcut(spark):
    edges = [
        *itertools.pairwise(range(34)),
        (100, 101),
        (101, 102),
        (102, 100),
        (200, 201),
        (201, 202),
        (200, 202),
        (0, 1),
    ]
    expected = [(a, b, b - a) for a, b in itertools.combinations(range(34), 2)]
    expected += [
        (a, b, (b - a - 1) % 3 + 1)
        for a, b in itertools.product(range(100, 103), repeat=2)
    ]
    expected += [(200, 201, 1), (201, 202, 1), (200, 202, 1)]
    assert_same_rows(
        transitive_closure(create_df(spark, EDGES_SCHEMA, edges)), expected
    )


def test_find_nearest_source_deletes_intermediate_tables_on_long_grid(
    spark, monkeypatch
):
    grid_steps = itertools.product(range(150), range(6), [(1, 0), (0, 1), (1, 1)])
    edges = [
        (10 * x + y, 10 * (x + dx) + y + dy, 1 + x * y % 7, 0, 0)
        for x, y, (dx, dy) in grid_steps
    ]
    writes = track_parquet_writes(monkeypatch)
    edges_df = create_df(
        spark, f"{EDGES_SCHEMA}, length double, x double, y double", edges
    )
    actual_df = find_nearest_source(
        edges_df, create_df(spark, "node bigint", [(0,)]), edges_per_block=170
    )
    assert_same_rows(
        actual_df.drop("source"),
        shortest_distances([0], [edge[:3] for edge in edges]).items(),
    )
    assert sum(folder.exists() for folder, _ in writes) <= 10 < len(writes) // 2
