"""Test nearest-neighbour joins, radius counts, clustering and catchments against brute-force results."""

import cmath
import itertools
import math
import random

import pytest

from terranest.operators import box_tree
from terranest.operators.box_tree import (
    POINTS_ON_SPHERE,
    SEGMENTS_IN_PLANE,
    count_within_radius,
    nearest,
)
from terranest.operators.clustering import cluster_points
from terranest.operators.voronoi import compute_voronoi_areas
from terranest.places.queries import settlement_catchments
from terranest.schemas import GEOM_TYPE
from tests.exact import components, distance_to_segment, edges_of, locate_point
from tests.jts import to_jts
from tests.support import (
    area,
    assert_same_rows,
    box,
    create_df,
    metres,
    normal,
    read_rows,
    random_star_polygon,
)

PROBES_SCHEMA = "id bigint, x double, y double"
POINTS_SCHEMA = "item bigint, ax double, ay double"


@pytest.fixture
def deep_tree(monkeypatch):
    monkeypatch.setattr(box_tree, "FAN_OUT", 4)


def random_positions(seed: int, count: int) -> list[tuple[float, float]]:
    """Generate a mix of densely clustered, antimeridian, polar, uniformly spread and duplicate positions."""
    rng = random.Random(seed)
    samplers = [
        lambda: (rng.gauss(15, 0.004), rng.gauss(-4, 0.004)),
        lambda: (rng.gauss(15, 0.04), rng.gauss(-4, 0.04)),
        lambda: (rng.gauss(0, 0.03) % 360 - 180, rng.gauss(60, 0.02)),
        lambda: (rng.uniform(-180, 180), 90 - abs(rng.gauss(0, 0.02))),
        lambda: (rng.uniform(-180, 180), rng.uniform(-90, 90)),
        lambda: (15.0, -4.0),
    ]
    return [rng.choice(samplers)() for _ in range(count)]


def with_ids(positions) -> list[tuple]:
    return [(i, *position) for i, position in enumerate(positions)]


def test_nearest_point_on_sphere(spark, deep_tree):
    probes = random_positions(1, 200)
    items = random_positions(2, 400)
    result_df = nearest(
        create_df(spark, PROBES_SCHEMA, with_ids(probes)),
        create_df(spark, POINTS_SCHEMA, with_ids(items)),
        POINTS_ON_SPHERE,
        key=["id"],
    )
    best_matches = [
        min((metres(probe, item), item_id) for item_id, item in enumerate(items))
        for probe in probes
    ]
    assert_same_rows(
        result_df,
        [
            (probe_id, item_id, distance)
            for probe_id, (distance, item_id) in enumerate(best_matches)
        ],
    )


def test_nearest_segment_with_max_distance_and_join_key(spark, deep_tree):
    rng = random.Random(3)
    starts = [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(300)]
    items = [
        (i, i % 7 // 3, x, y, x + rng.randint(-4, 4), y + rng.randint(-4, 4))
        for i, (x, y) in enumerate(starts)
    ]
    probes = [(i, i % 4, rng.randint(-9, 69), rng.randint(-9, 69)) for i in range(300)]
    result_df = nearest(
        create_df(spark, "id bigint, layer int, x double, y double", probes),
        create_df(
            spark,
            "item bigint, layer int, ax double, ay double, bx double, by double",
            items,
        ),
        SEGMENTS_IN_PLANE,
        key=["id"],
        on=["layer"],
        within=5.5,
        tie=0.01,
    )
    expected = []
    for probe_id, layer, *probe in probes:
        candidates = [
            (item_id, distance_to_segment(probe, coords[:2], coords[2:]))
            for item_id, item_layer, *coords in items
            if item_layer == layer
        ]
        candidates = [
            (item_id, distance) for item_id, distance in candidates if distance <= 5.5
        ]
        expected += [
            (probe_id, item_id, d)
            for item_id, d in candidates
            if d <= min(distance for _, distance in candidates) + 0.01
        ][:1]
    assert_same_rows(result_df, expected)


def test_count_within_radius(spark, deep_tree):
    points = random_positions(4, 500)
    result_df = count_within_radius(
        create_df(spark, PROBES_SCHEMA, with_ids(points)),
        create_df(spark, POINTS_SCHEMA, with_ids(points)),
        800,
        key=["id"],
    )
    neighbour_ids = [
        [item_id for item_id, other in enumerate(points) if metres(point, other) <= 800]
        for point in points
    ]
    assert_same_rows(
        result_df,
        [(probe_id, ids[0], len(ids)) for probe_id, ids in enumerate(neighbour_ids)],
    )


def test_clusters_match_connected_components(spark):
    points = random_positions(5, 700)
    pairs = itertools.combinations_with_replacement(range(len(points)), 2)
    expected = components(
        (a, b) for a, b in pairs if metres(points[a], points[b]) <= 1000
    )
    assert_same_rows(
        cluster_points(create_df(spark, PROBES_SCHEMA, with_ids(points)), 1000).select(
            "id", "cluster_id"
        ),
        expected.items(),
    )


def voronoi_catchment_area(spark, geom: dict, site: tuple, sites: list[tuple]) -> float:
    """Return the area of ``geom`` inside the Voronoi cell of ``site``, built by half-plane clipping a large square."""
    centre = complex(*site)
    cell = [centre + 50 * corner for corner in (1, 1j, -1, -1j)]
    for other_site in (complex(*other) for other in sites if other != site):
        bisector_offsets = [
            ((vertex - centre) / (other_site - centre)).real - 0.5 for vertex in cell
        ]
        edges, cell = (
            itertools.pairwise(
                [*zip(cell, bisector_offsets), (cell[0], bisector_offsets[0])]
            ),
            [],
        )
        for (a, offset_a), (b, offset_b) in edges:
            cell += [a] * (offset_a <= 0) + (
                [a + (b - a) * offset_a / (offset_a - offset_b)]
                if offset_a * offset_b < 0
                else []
            )
    hull = to_jts(
        spark, area([[(vertex.real, vertex.imag) for vertex in cell]])
    ).convexHull()
    return to_jts(spark, geom).intersection(hull).getArea()


def test_subdividing_dense_polygons_preserves_voronoi_areas(spark):
    rng = random.Random(6)
    geoms = [
        random_star_polygon(rng, 0, 0, 1, 60, holed=True),
        box(-1, -1, 1, 1),
        box(0, 0, 3, 1),
    ]
    clustered_sites = [
        (rng.gauss(0.35, sigma), rng.gauss(0, sigma)) for sigma in (0.01, 0.3) * 50
    ]
    cocircular_sites = [
        (point.real, point.imag)
        for point in (cmath.rect(0.5, math.tau * i / 10) for i in range(10))
    ]
    sites = [
        [p for p in clustered_sites if locate_point(p, edges_of(geoms[0])) == "inside"],
        cocircular_sites,
        [(1, 0.5)],
    ]
    result_df = compute_voronoi_areas(
        create_df(spark, f"area_id bigint, geom {GEOM_TYPE}", enumerate(geoms)),
        create_df(
            spark,
            "area_id bigint, site_id bigint, x double, y double",
            [
                (area_id, *site)
                for area_id in range(3)
                for site in with_ids(sites[area_id])
            ],
        ),
        sites_per_box=12,
    )
    expected = [
        (
            area_id,
            site_id,
            voronoi_catchment_area(spark, geoms[area_id], site, sites[area_id]),
        )
        for area_id in range(3)
        for site_id, site in enumerate(sites[area_id])
    ]
    assert_same_rows(result_df, expected)


def test_settlement_catchments(spark, data_dir):
    villages = {
        place["id"]: (place["geom"]["xmin"], place["geom"]["ymin"])
        for place in read_rows(data_dir, "osm_places")
        if place["geom"]["kind"] == "point"
        and normal(place["place"]) in ("village", "hamlet")
    }
    expected = []
    for boundary in (
        b for b in read_rows(data_dir, "osm_boundaries") if b["hierarchy_level"] == 8
    ):
        geom, edges = boundary["geom"], edges_of(boundary["geom"])
        contained_ids = sorted(
            place_id
            for place_id, position in villages.items()
            if locate_point(position, edges) == "inside"
        )
        sites = [villages[place_id] for place_id in contained_ids]
        for i, place_id in enumerate(contained_ids):
            catchment_area = (
                0.0
                if sites[i] in sites[:i]
                else voronoi_catchment_area(spark, geom, sites[i], sites)
            )
            expected.append(
                (
                    boundary["id"],
                    place_id,
                    len(contained_ids),
                    catchment_area / to_jts(spark, geom).getArea(),
                )
            )
    assert_same_rows(settlement_catchments(spark, data_dir), expected)


def test_cocircular_sites_exceeding_box_capacity_get_correct_areas(spark, monkeypatch):
    monkeypatch.setattr("terranest.operators.voronoi._DEEPEST", 2)
    vertices = [cmath.rect(1, math.tau * (i + 0.5) / 80) for i in range(80)]
    site_points = [cmath.rect(0.5, math.tau * i / 80) for i in range(80)]
    polygon_df = create_df(
        spark,
        f"area_id bigint, geom {GEOM_TYPE}",
        [(0, area([[(vertex.real, vertex.imag) for vertex in vertices]]))],
    )
    sites = [
        (0, site_id, point.real, point.imag)
        for site_id, point in enumerate(site_points)
    ]
    result_df = compute_voronoi_areas(
        polygon_df,
        create_df(spark, "area_id bigint, site_id bigint, x double, y double", sites),
    )
    assert_same_rows(
        result_df,
        [(0, site_id, math.sin(math.tau / 80) / 2) for site_id in range(80)],
        tolerance=1e-12,
    )
