"""Compare road queries that have no SQL equivalent against brute-force reference results."""

import math
from collections import defaultdict

import pytest

from terranest.levels import LEVELS, UNIT_COLUMNS
from terranest.roads import queries
from terranest.roads.statistics import approx_street_counts
from tests.exact import clip, components, shortest_distances, edges_of
from tests.jts import boxes_intersect
from tests.support import (
    assert_same_rows,
    metres,
    normal,
    read_rows,
    collect_records,
    run_statement,
)


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_roads_are_clipped_at_unit_boundaries(spark, request, folder):
    folder = request.getfixturevalue(folder)
    roads = {row["id"]: row["geom"] for row in read_rows(folder, "admin_roads")}
    units = {
        (row["hierarchy_level"], row["id"]): row["geom"]
        for row in read_rows(folder, "admin_units")
    }
    expected_crossed, expected_deepest = [], []
    for road_id, line in roads.items():
        clipped = {
            unit: clip(line, area)
            for unit, area in units.items()
            if boxes_intersect(line, area)
        }
        total_length = sum(math.dist(*edge) for edge in edges_of(line))
        expected_crossed += [
            (road_id, *unit, length, length / total_length)
            for unit, (length, _) in clipped.items()
            if length > 1e-9
        ]
        deepest_level = max(
            (level for (level, _), (_, intersects) in clipped.items() if intersects),
            default=None,
        )
        unit_ids = [
            unit_id
            for (level, unit_id), (_, intersects) in clipped.items()
            if intersects and level == deepest_level
        ]
        expected_deepest.append(
            (road_id, deepest_level, len(unit_ids), min(unit_ids, default=None))
        )
    assert_same_rows(queries.road_units_crossed(spark, folder), expected_crossed)
    assert_same_rows(queries.road_deepest_intersected(spark, folder), expected_deepest)


def group_connected_roads(folder: str, key_func) -> dict[int, list[dict]]:
    """Group roads into connected components by shared node and ``key_func`` value, skipping roads with a falsy key."""
    roads = {
        row["id"]: row | {"metres": 0.0}
        for row in collect_records(run_statement("extract_roads", folder))
        if key_func(row)
    }
    first_road_by_node, links = {}, []
    for edge in collect_records(run_statement("road_network_edges", folder)):
        if road := roads.get(edge["way_id"]):
            road["metres"] += edge["length_m"]
            links += [
                (
                    road["id"],
                    first_road_by_node.setdefault(
                        (edge[endpoint], key_func(road)), road["id"]
                    ),
                )
                for endpoint in ("from_node", "to_node")
            ]
    groups = defaultdict(list)
    for way_id, component_id in components(links).items():
        groups[component_id].append(roads[way_id])
    return groups


def test_road_components(spark, data_dir):
    expected = []
    for component_id, roads in group_connected_roads(
        data_dir, lambda road: True
    ).items():
        length_km = sum(road["metres"] for road in roads) / 1000
        expected += [
            (road["id"], component_id, len(roads), length_km) for road in roads
        ]
    assert_same_rows(queries.road_components(spark, data_dir), expected)


def test_street_merge(spark, data_dir):
    expected = [
        (
            component_id,
            normal(roads[0]["name"]),
            len(roads),
            sum(road["metres"] for road in roads),
        )
        for component_id, roads in group_connected_roads(
            data_dir, lambda road: normal(road["name"])
        ).items()
    ]
    assert_same_rows(queries.street_merge(spark, data_dir), expected)


def test_distance_to_centre(spark, data_dir):
    edges = [
        tuple(row.values())[2:]
        for row in collect_records(run_statement("road_network_edges", data_dir))
    ]
    nodes = read_rows(data_dir, "osm_nodes")
    centres = {
        node["id"]
        for node in nodes
        if normal(node["tags"].get("place")) in ("city", "town", "suburb")
    }
    actual = queries.road_distance_to_centre(spark, data_dir).collect()
    distances = shortest_distances(centres, edges)
    assert_same_rows(
        [row[:2] for row in actual],
        {(node, distances.get(node)) for edge in edges for node in edge[:2]},
    )
    distances_by_centre = {None: {}} | {
        centre: shortest_distances([centre], edges) for centre in centres
    }
    assert all(
        distances_by_centre[centre].get(node) == pytest.approx(distance)
        for node, distance, centre in actual
    )


def test_approx_street_counts_are_exact_at_low_cardinality(spark, data_dir):
    names_by_unit = defaultdict(set)
    for road in read_rows(data_dir, "admin_roads"):
        for level in LEVELS:
            names_by_unit[level.number, road[level.id_column]].add(road["name"])
    expected = [
        (*unit, len(names - {None, ""}))
        for unit, names in names_by_unit.items()
        if unit[1] is not None
    ]
    assert_same_rows(queries.approx_street_counts(spark, data_dir), expected)


def test_approx_street_counts_are_accurate_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    roads_df = spark.range(60_000).selectExpr(
        "concat('street ', id) AS name", *(f"id % 2 AS {c}" for c in UNIT_COLUMNS)
    )
    estimates = approx_street_counts(roads_df).collect()
    assert [row.n_names for row in estimates] == pytest.approx([30_000] * 14, rel=0.04)
    assert_same_rows(
        approx_street_counts(roads_df.union(roads_df.limit(999)).repartition(3)),
        estimates,
    )


def test_approx_length_quantiles_are_within_rank_error(spark, data_dir):
    lengths = defaultdict(list)
    for road in read_rows(data_dir, "osm_roads"):
        lengths[normal(road["highway"])].append(
            sum(metres(*edge) for edge in edges_of(road["geom"]))
        )
    actual = queries.approx_road_length_quantiles(spark, data_dir).collect()
    assert {row.highway: row.n_roads for row in actual} == {
        highway: len(values) for highway, values in lengths.items()
    }
    for highway, n, *estimates in actual:
        sorted_lengths = sorted(lengths[highway])
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((q - 0.001) * n), 1)
            max_rank = min(math.ceil((q + 0.001) * n), n)
            assert (
                sorted_lengths[min_rank - 1] - 1e-6
                <= estimate
                <= sorted_lengths[max_rank - 1] + 1e-6
            )
