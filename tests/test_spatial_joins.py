"""Test containment, clipping and overlay against exact arithmetic and JTS, using broadcast and shuffle joins."""

import functools
import itertools
import math
import random

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terranest.operators import clipping, tiles
from terranest.operators.clipping import clip_segments
from terranest.operators.containment import containment_join
from terranest.operators.overlay import (
    compute_covered_areas,
    compute_intersections,
    compute_overlaps,
)
from terranest.roads.crossings import find_deepest_intersected, find_units_crossed
from terranest.schemas import GEOM_TYPE
from terranest.sources.tables import Release
from tests.exact import clip, edges_of, locate_point
from tests.jts import to_jts
from tests.support import (
    area,
    assert_same_rows,
    box,
    rectangle_ring,
    create_df,
    line,
    point,
    get_rings,
    settings,
    random_star_polygon,
)

AREAS_SCHEMA = f"area_id bigint, geom {GEOM_TYPE}"
POINTS_SCHEMA = "point_id bigint, x double, y double"
SHAPES_SCHEMA = f"id bigint, geom {GEOM_TYPE}"


@pytest.fixture(
    params=[tiles.DEFAULT_BROADCAST_BYTES, 40_000, 0],
    ids=["broadcast", "mixed", "shuffled"],
)
def any_strategy(request, spark):
    with settings(spark, {tiles.BROADCAST_THRESHOLD_KEY: str(request.param)}):
        yield


def assert_join_matches_brute_force(spark, positions, polygons):
    points_df = create_df(
        spark, POINTS_SCHEMA, [(n, *position) for n, position in enumerate(positions)]
    )
    pairs_df = containment_join(
        points_df, create_df(spark, AREAS_SCHEMA, enumerate(polygons))
    ).select("point_id", "area_id")
    boundaries = list(enumerate(map(edges_of, polygons)))
    expected = [
        (n, k)
        for n, p in enumerate(positions)
        for k, edges in boundaries
        if locate_point(p, edges) == "inside"
    ]
    assert_same_rows(pairs_df, expected)


def test_containment_join_handles_widely_varying_area_sizes(spark, any_strategy):
    rng = random.Random(2)
    radii = [10 ** rng.uniform(-4, 1.5) for _ in range(30)]
    polygons = [
        random_star_polygon(
            rng,
            rng.gauss(0, r),
            rng.gauss(0, r),
            r,
            rng.choice([5, 30, 400]),
            holed=r > 1,
        )
        for r in radii
    ]
    positions = [(rng.gauss(0, r), rng.gauss(0, r)) for r in radii * 15] + [
        get_rings(polygon)[-1][1] for polygon in polygons
    ]
    assert_join_matches_brute_force(spark, positions, polygons)


@search_settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(-6, 6), st.integers(-6, 6)), min_size=3, max_size=40
        ),
        min_size=8,
        max_size=8,
    )
)
def test_containment_join_handles_arbitrary_rings_on_grid_lines(spark, rings):
    positions = list(itertools.product([n / 2 for n in range(-13, 14)], range(-6, 7)))
    assert_join_matches_brute_force(spark, positions, [area([ring]) for ring in rings])


def test_left_and_anti_joins_keep_points_on_boundaries_and_in_holes(spark):
    areas_df = create_df(
        spark,
        AREAS_SCHEMA,
        [
            (1, area([rectangle_ring(0, 0, 10, 10), rectangle_ring(2, 2, 7, 8)])),
            (2, box(10, 0, 20, 10)),
        ],
    )
    points_df = create_df(
        spark,
        POINTS_SCHEMA,
        [(1, 1, 2), (2, 10, 5), (3, 5, 5), (4, None, 5), (5, float("nan"), 5)],
    )
    left_joined_df = containment_join(
        points_df, areas_df, "left", key=["point_id"]
    ).select("point_id", "area_id")
    assert_same_rows(
        left_joined_df, [(1, 1), (2, None), (3, None), (4, None), (5, None)]
    )
    assert_same_rows(
        containment_join(points_df, areas_df, "anti", key=["point_id"]).select(
            "point_id"
        ),
        [(2,), (3,), (4,), (5,)],
    )


@pytest.mark.parametrize(
    ("how", "complaint"), [("full", "inner, left or anti"), ("left", "needs the key")]
)
def test_containment_join_rejects_invalid_arguments(spark, how, complaint):
    with pytest.raises(ValueError, match=complaint):
        containment_join(
            create_df(spark, POINTS_SCHEMA, []), create_df(spark, AREAS_SCHEMA, []), how
        )


def test_line_clipping_matches_brute_force(spark, any_strategy):
    rng = random.Random(3)
    polygons = [
        random_star_polygon(
            rng,
            rng.gauss(20, 1),
            rng.gauss(-5, 1),
            rng.uniform(0.1, 2),
            40,
            holed=n % 2,
        )
        for n in range(8)
    ]
    lines = [
        line(*((rng.gauss(20, 1), rng.gauss(-5, 1)) for _ in range(3)))
        for _ in range(25)
    ]
    lines += [line(*get_rings(polygon)[0][3:9]) for polygon in polygons] + [
        line(*get_rings(polygon)[0][::7]) for polygon in polygons
    ]
    release = Release(
        create_df(
            spark,
            "admin_units",
            [(k, None, 9, geom) for k, geom in enumerate(polygons)],
        ),
        create_df(
            spark,
            "admin_roads",
            [(n, None, None, "path", geom) for n, geom in enumerate(lines)],
        ),
    )
    clipped = {
        (n, k): clip(road, polygon)
        for n, road in enumerate(lines)
        for k, polygon in enumerate(polygons)
    }
    crossed_df = find_units_crossed(release).select(
        "road_id", "unit_id", "inside_length"
    )
    assert_same_rows(
        crossed_df,
        [(*pair, length) for pair, (length, _) in clipped.items() if length],
        tolerance=1e-11,
    )
    expected_counts = [
        (n, sum(clipped[n, k][1] for k in range(len(polygons))))
        for n in range(len(lines))
    ]
    assert_same_rows(
        find_deepest_intersected(release).select("road_id", "n_units"), expected_counts
    )


def test_intersection_and_covered_areas_match_jts(spark, any_strategy):
    rng = random.Random(4)
    geoms = [
        random_star_polygon(
            rng,
            rng.gauss(20, 1),
            rng.gauss(-5, 1),
            rng.uniform(0.05, 2),
            50,
            holed=n % 2,
        )
        for n in range(12)
    ]
    geoms += [
        geoms[0],
        geoms[7],
        geoms[7],
        box(19, -6, 20, -5),
        box(20, -6, 21, -4),
        box(19, -6, 21, -5.5),
    ]
    jts_geoms = [to_jts(spark, geom) for geom in geoms]
    shapes_df = create_df(spark, SHAPES_SCHEMA, enumerate(geoms))
    overlaps = [
        (a, b, jts_geoms[a].intersection(jts_geoms[b]).getArea())
        for a, b in itertools.combinations(range(len(geoms)), 2)
    ]
    overlaps = [row for row in overlaps if row[2]]
    assert_same_rows(
        compute_overlaps(shapes_df, []).filter("abs(shared_area) > 1e-12"), overlaps
    )

    left_df = shapes_df.filter("id < 5")
    right_df = shapes_df.filter("id >= 5")
    assert_same_rows(
        compute_intersections(left_df, right_df, []),
        [row for row in overlaps if row[0] < 5 <= row[1]],
    )
    right_union = functools.reduce(lambda acc, geom: acc.union(geom), jts_geoms[5:])
    covered_areas = [
        (n, geom.intersection(right_union).getArea())
        for n, geom in enumerate(jts_geoms[:5])
    ]
    assert_same_rows(
        compute_covered_areas(left_df, right_df, []),
        [row for row in covered_areas if row[1]],
    )


def test_boundary_segments_probe_only_cell_sizes_of_their_join_key(spark, monkeypatch):
    recorded_dfs = []
    original_cells_along = clipping._cells_along

    def spy_cells_along(segments):
        recorded_dfs.append(segments)
        return original_cells_along(segments)

    monkeypatch.setattr(clipping, "_cells_along", spy_cells_along)
    side_lengths = dict(enumerate([1] * 60 + [4, 16, 64]))
    left_df, right_df = (
        create_df(
            spark,
            f"family bigint, {SHAPES_SCHEMA}",
            [(n, n, box(k * s, 0, k * s + s, s)) for n, s in side_lengths.items()],
        )
        for k in (0, 0.5)
    )
    with settings(spark, {tiles.BROADCAST_THRESHOLD_KEY: "0"}):
        assert_same_rows(
            compute_intersections(left_df, right_df, ["family"]),
            [(n, n, n, s * s / 2) for n, s in side_lengths.items()],
        )
    assert sum(df.count() for df in recorded_dfs) == 2 * 4 * len(side_lengths)


@pytest.fixture(scope="module")
def river_border(spark) -> tuple[dict, list, list]:
    """Return a polygon with 30,000 vertices along 0.2 degrees of one side, plus test points and segments there.

    Each point includes its expected containment result and each segment its expected clipped length, both from JTS.
    """
    rng = random.Random(5)
    river_vertices = [
        (5 + n / 150_000, 0.002 * math.sin(n / 300) + rng.uniform(0, 2e-4))
        for n in range(30_000)
    ]
    geom = area([[(0, 0), *river_vertices, (10, 0), (10, 10), (0, 10)]])
    jts_geom = to_jts(spark, geom)
    positions = [(rng.uniform(4.99, 5.21), rng.gauss(0, 0.002)) for _ in range(400)]
    points = [
        (*position, jts_geom.contains(to_jts(spark, point(*position))))
        for position in [*positions, *river_vertices[::1000], (5.1, 0.01)]
    ]
    endpoints = [
        *itertools.batched(positions[:40], 2),
        ((5.1, -1), (5.1, 11)),
        ((4, 0), (6, 0.001)),
    ]
    return (
        geom,
        points,
        [
            (*a, *b, jts_geom.intersection(to_jts(spark, line(a, b))).getLength())
            for a, b in endpoints
        ],
    )


def test_dense_boundary_is_split_into_tiles_of_bounded_size(
    spark, river_border, any_strategy
):
    geom, points, segments = river_border
    tiled_areas = tiles.tile_areas(
        create_df(spark, AREAS_SCHEMA, [(1, geom)]), smallest_cell=0.05
    )
    assert (
        tiled_areas.tiles.agg(F.max(F.length("_edges") / 32)).first()[0]
        <= tiles.MAX_EDGES_PER_TILE
    )
    contained_df = containment_join(
        create_df(spark, "x double, y double", points), tiled_areas
    ).drop("area_id")
    assert_same_rows(contained_df, [(x, y) for x, y, is_inside in points if is_inside])
    clipped_df = clip_segments(
        create_df(spark, "ax double, ay double, bx double, by double", segments),
        tiled_areas,
    )
    lengths_df = clipped_df.groupBy("ax", "ay", "bx", "by").agg(
        F.expr("sum((t1 - t0) * hypot(bx - ax, by - ay))")
    )
    assert_same_rows(
        lengths_df, [tuple(map(float, segment)) for segment in segments if segment[-1]]
    )
