"""Tests for geometry anchor points and measurements."""

import math
import random

import pytest

from terranest.functions.anchors import anchor, area_anchor, line_anchor
from terranest.functions.curve import hilbert_index
from terranest.functions.geometry import to_multipolygon_wkt, planar_area, planar_length
from terranest.functions.sphere import area_km2, length_m, mercator_x, mercator_y
from terranest.schemas import GEOM_TYPE
from tests.jts import read_text, to_jts
from tests.support import (
    area,
    assert_same_rows,
    box,
    rectangle_ring,
    create_df,
    line,
    point,
    random_star_polygon,
)

SHAPES_SCHEMA = f"id bigint, geom {GEOM_TYPE}"

AREA_ANCHORS = [
    (box(0, 0, 10, 10), (5, 5)),
    (area([rectangle_ring(0, 0, 10, 10), rectangle_ring(2, 2, 7, 8)]), (8.5, 5)),
    (
        area([[(0, 0), (10, 0), (10, 10), (8, 10), (8, 2), (2, 2), (2, 10), (0, 10)]]),
        (1, 6),
    ),
    (area([[(5, 0), (10, 5), (5, 10), (0, 5)]]), (5, 7.5)),
    (area([rectangle_ring(0, 0, 2, 20)], [rectangle_ring(5, 0, 11, 1)]), (8, 0.5)),
    (area([rectangle_ring(5, 0, 7, 2)], [rectangle_ring(0, 0, 2, 2)]), (6, 1)),
    (area([[(3, 1), (9, 1)]]), (3, 1)),
]
LINE_ANCHORS = [
    (line((0, 0), (10, 0)), (5, 0)),
    (line((0, 0), (1, 0), (2, 0), (10, 0)), (5, 0)),
    (line((0, 0), (6, 0), (6, 2)), (4, 0)),
    (line((0, 0), (0, 0), (3, 4)), (1.5, 2)),
    (line((0, 0), (4, 0), (4, 4), (0, 4), (0, 0)), (4, 4)),
    (line((2, 2), (2, 2)), (2, 2)),
]


def test_anchors_of_known_shapes(spark):
    shapes, expected = zip(*AREA_ANCHORS, *LINE_ANCHORS, (point(7, -3), (7, -3)))
    anchors_df = create_df(spark, SHAPES_SCHEMA, enumerate(shapes)).select(
        "id", anchor()
    )
    assert_same_rows(
        anchors_df,
        [
            (shape_id, *map(float, position))
            for shape_id, position in enumerate(expected)
        ],
        tolerance=0,
    )


@pytest.mark.parametrize(
    ("fraction", "expected"), [(0, (0, 0)), (0.25, (2, 0)), (1, (6, 2))]
)
def test_line_anchor_at_custom_fractions(spark, fraction, expected):
    assert (
        create_df(spark, SHAPES_SCHEMA, [(1, line((0, 0), (6, 0), (6, 2)))])
        .select(line_anchor(fraction))
        .first()
        == expected
    )


def test_line_anchor_rejects_out_of_range_fraction():
    with pytest.raises(ValueError, match="between 0 and 1"):
        line_anchor(1.5)


def test_anchors_areas_and_lengths_match_jts(spark):
    rng = random.Random(1)
    shapes = [
        random_star_polygon(
            rng, 25, -7, 10 ** rng.uniform(-3, 1), rng.randint(5, 60), holed=i % 2
        )
        for i in range(80)
    ]
    expected = []
    for shape_id, jts_geom in enumerate(to_jts(spark, geom) for geom in shapes):
        interior_point = jts_geom.getInteriorPoint()
        expected.append(
            (
                shape_id,
                interior_point.getX(),
                interior_point.getY(),
                jts_geom.getArea(),
                jts_geom.getLength(),
            )
        )
    actual_df = create_df(spark, SHAPES_SCHEMA, enumerate(shapes)).select(
        "id", area_anchor(), planar_area(), planar_length()
    )
    assert_same_rows(actual_df, expected, tolerance=1e-12)


def test_spherical_length_and_area(spark):
    shapes_df = create_df(
        spark,
        SHAPES_SCHEMA,
        [(1, line((0, 0), (0, 90), (180, 0), (0, 0))), (2, box(-180, -90, 180, 90))],
    )
    great_circle, globe = (
        shapes_df.orderBy("id").select(length_m(), area_km2()).collect()
    )
    assert great_circle[0] == pytest.approx(math.tau * 6371008.8)
    assert globe[1] == pytest.approx(4 * math.pi * 6371.0088**2)


def test_web_mercator_has_square_extent_and_null_y_at_poles(spark):
    nodes_df = create_df(
        spark,
        "lon double, lat double",
        [(180, 85.0511287798066), (0, 0), (0, 90), (0, -90)],
    )
    expected = [
        (20037508.342789244, 20037508.342789244),
        (0.0, 0.0),
        (0.0, None),
        (0.0, None),
    ]
    assert_same_rows(
        nodes_df.select(mercator_x("lon"), mercator_y("lat")), expected, tolerance=1e-13
    )


def test_wkt_round_trip(spark):
    geom = area(
        [rectangle_ring(0.1 + 0.2, -1e-7, 10, 10), rectangle_ring(2, 2, 3, 3)],
        [rectangle_ring(20, 0, 21, 1 / 3)],
    )
    wkt = (
        create_df(spark, SHAPES_SCHEMA, [(1, geom)])
        .select(to_multipolygon_wkt())
        .first()[0]
    )
    assert read_text(spark, wkt).equalsExact(to_jts(spark, geom))


def test_consecutive_cells_in_hilbert_order_are_adjacent(spark):
    centres = [
        (22.5 * i - 168.75, 22.5 * j - 168.75) for i in range(16) for j in range(16)
    ]
    sorted_centres = (
        create_df(spark, "x double, y double", centres)
        .orderBy(hilbert_index("x", "y"))
        .collect()
    )
    assert {math.dist(a, b) for a, b in zip(sorted_centres, sorted_centres[1:])} == {
        22.5
    }
