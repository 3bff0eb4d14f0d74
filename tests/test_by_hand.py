"""Test reports on a small synthetic release against hand-computed expected rows."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from terranest.catalog import get_named_queries
from terranest.changes.successors import find_unit_successors
from terranest.plans.cleaning import clean_release
from terranest.sources.tables import Release, read_table
from tests.support import (
    NOON,
    area,
    assert_same_rows,
    box,
    rectangle_ring,
    create_df,
    line,
    metres,
    write_folder,
)

_ = None
KM_PER_DEGREE = 6371.0088 * math.pi / 180
# ID, name, level and bounding box, then the stored locality, neighborhood, municipality, city, province and country IDs.
UNITS = [
    (1, "land", 2, (0, 0, 40, 30), _, _, _, _, _, _),
    (10, "west", 4, (0, 0, 20, 20), _, _, _, _, _, 1),
    (11, "east", 4, (20, 0, 40, 20), _, _, _, _, _, _),
    (20, "town", 6, (0, 0, 10, 10), _, _, _, _, 10, 1),
    (21, "lost", 6, (50, 0, 52, 2), _, _, _, _, 10, 1),
    (30, "", 7, (0, 0, 8, 8), _, _, _, 20, 10, 1),
    (40, "hill", 8, (0, 0, 6, 6), _, _, 30, 20, 10, 1),
    (41, "dale", 8, (0, 0, 6, 6), _, _, 99, 20, 10, 1),
    (50, "ab", 9, (0, 0, 4, 4), _, 40, 30, 20, 10, 1),
    (50, "ab", 9, (0, 0, 4, 4), _, 40, 30, 20, 10, 1),
    (51, "ab", 9, (4, 0, 6, 2), _, 41, 30, 20, 10, 1),
    (52, "aé", 9, (4, 4, 6, 6), _, 40, 30, 20, 10, 1),
    (53, "aé", 9, (4, 4, 6, 6), _, 40, 30, 20, 10, 1),
    (60, _, 10, (0, 0, 2, 2), 50, 40, _, 20, 10, 1),
]
# ID, name, highway class and south endpoint (each road is one degree long), then the stored unit IDs from bloc to country.
ROADS = [
    (100, "main", "path", (1, 0.5), 60, 50, 40, 30, 20, 10, 1),
    (101, "main", "path", (3, 1), _, 50, 40, 30, 20, 10, 1),
    (101, "main", "path", (3, 1), _, 50, 40, 30, 20, 10, 1),
    (102, "main", "lane", (5, 4.5), _, 50, 40, _, 20, 10, 1),
    (102, "main", "lane", (5, 4.5), _, 53, 40, 30, 20, 10, 1),
    (103, "ring", "path", (9, 1), _, _, _, _, 20, 10, 1),
    (104, "", "path", (30, 1), _, _, _, _, _, 77, _),
    (105, "far", "path", (60, 1), _, _, _, _, _, _, _),
]
# ID, province, city, neighborhood, locality and street, then the coordinates.
REQUESTS = [
    (1, " WEST", _, "Hill ", "AB", " Main", 1, 1),
    (1, " WEST", _, "Hill ", "AB", " Main", 1, 1),
    (2, _, "town", "dale", "ab", "ring", 5, 5),
    (3, _, _, "dale", "ab", "far", 20, 5),
    (4, _, "town", _, "ab", "ring", 51, 1),
    (5, "east", _, _, "ab", _, 45, 5),
    (6, _, _, _, "ae", _, 181, 5),
    (7, "west", _, _, "  ", "main", 1, _),
]
BOUNDARIES = [
    (1, 2, "Land", area([rectangle_ring(0, 0, 40, 30)])),
    (2, 4, "Kinshasa", area([rectangle_ring(0, 0, 20, 20)])),
    (3, 4, "East", area([rectangle_ring(20, 0, 40, 20)[::-1]])),
    (4, 5, " District ", box(1, 1, 2, 2)),
    (5, 7, _, box(22, 2, 30, 10)),
    (6, 8, "Under", box(23, 3, 24, 4)),
    (7, 9, "Skipper", box(1, 1, 2, 2)),
    (8, 4, "Corner", box(40, 20, 50, 30)),
]
EXPECTED = {
    "address_validation": [
        (1, "valid", 1, 50),
        (2, "valid", 1, 51),
        (3, "valid", 1, 51),
        (4, "ambiguous", 2, _),
        (5, "mismatch", 0, _),
        (6, "unknown", 0, _),
        (7, "incomplete", 0, _),
    ],
    "street_validation": [
        (1, 50, "in_locality", 3, 100),
        (2, 51, "in_city", 1, 103),
        (3, 51, "not_found", 0, _),
    ],
    "geocode_addresses": [
        (1, 9, 50, 100, 1.0, 1.0),
        (2, 9, 51, _, 5.0, 1.0),
        (3, 9, 51, _, 5.0, 1.0),
        (4, 6, 20, 103, 9.0, 1.5),
        (5, 4, 11, _, 30.0, 10.0),
        (6, _, _, _, _, _),
        (7, 4, 10, 100, 1.0, 1.0),
    ],
    "reverse_geocode": [
        (1, "found", 60, 50, 40, 30, 20, 10, 1, _),
        (2, "found", _, 52, 40, 30, 20, 10, 1, "aé"),
        (3, "found", _, _, _, _, _, _, 1, "land"),
        (4, "found", _, _, _, _, 21, _, _, "lost"),
        (5, "outside", *[_] * 8),
        (6, "no_position", *[_] * 8),
        (7, "no_position", *[_] * 8),
    ],
    "select_lists": [
        (2, _, 1, "land", 1, False, True),
        (4, 1, 10, "west", 1, False, True),
        (6, 10, 21, "lost", 1, False, False),
        (6, 10, 20, "town", 2, False, False),
        (8, 30, 40, "hill", 1, False, True),
        (8, 99, 41, "dale", 1, False, True),
        (9, 40, 50, "ab", 1, False, False),
        (9, 40, 52, "aé", 2, True, False),
        (9, 40, 53, "aé", 3, True, False),
        (9, 41, 51, "ab", 1, False, False),
    ],
    "autocomplete_options": [
        *[
            ("a", 1, 50, "ab", 3),
            ("a", 2, 53, "aé", 1),
            ("a", 3, 51, "ab", 0),
            ("a", 4, 52, "aé", 0),
        ],
        *[
            ("ab", 1, 50, "ab", 3),
            ("ab", 2, 51, "ab", 0),
            ("aé", 1, 53, "aé", 1),
            ("aé", 2, 52, "aé", 0),
        ],
    ],
    "parent_link_audit": [
        (4, 11, _, "no_parent_id"),
        (6, 21, 10, "outside_parent"),
        (8, 41, 99, "parent_missing"),
        (9, 51, 41, "ancestors_differ"),
    ],
    "road_chain_conflicts": [
        (102, 9, 50, "chain_differs"),
        (104, 4, 77, "unit_missing"),
    ],
    "road_length_rollup": [
        ("all", _, _, _, "path", 5, 4, 5 * KM_PER_DEGREE),
        ("all", _, _, _, "lane", 1, 1, KM_PER_DEGREE),
        *(
            (*group, highway, count, count, count * KM_PER_DEGREE)
            for group in [
                ("country", 1, _, _),
                ("province", 1, 10, _),
                ("city", 1, 10, 20),
            ]
            for highway, count in [("path", 3), ("lane", 1)]
        ),
        ("country", _, _, _, "path", 2, 1, 2 * KM_PER_DEGREE),
        *(
            (scope, _, 77, _, "path", 1, 0, KM_PER_DEGREE)
            for scope in ("province", "city")
        ),
        *(
            (scope, _, _, _, "path", 1, 1, KM_PER_DEGREE)
            for scope in ("province", "city")
        ),
    ],
    "street_directory": [
        (10, 60, "main", _, 1, 1000 * KM_PER_DEGREE, "path"),
        (9, 50, "main", "ab", 2, 2000 * KM_PER_DEGREE, "lane,path"),
        (9, 53, "main", "aé", 1, 1000 * KM_PER_DEGREE, "lane"),
        (6, 20, "ring", "town", 1, 1000 * KM_PER_DEGREE, "path"),
    ],
    "dropped_boundaries": [
        (4, 5, "district", "unused_level", 4, 2),
        (5, 7, _, "no_parent", 4, 3),
        (6, 8, "under", "parent_dropped", 4, 3),
        (7, 9, "skipper", "no_parent", 6, 2),
        (8, 4, "corner", "no_parent", _, _),
    ],
    "unit_adjacency": [(2, 3, 4, 1, 20_000 * KM_PER_DEGREE)],
    "clean_release": [
        ("country", 1, "land", _, _, _, _, _, _, _, False),
        ("province", 10, "west", _, _, _, _, _, _, 1, False),
        ("province", 11, "east", _, _, _, _, _, _, 1, True),
        ("city", 20, "town", _, _, _, _, _, 10, 1, False),
        ("municipality", 30, "", _, _, _, _, 20, 10, 1, False),
        ("neighborhood", 40, "hill", _, _, _, 30, 20, 10, 1, False),
        ("neighborhood", 41, "dale", _, _, _, 30, 20, 10, 1, True),
        ("locality", 50, "ab", _, _, 40, 30, 20, 10, 1, False),
        ("locality", 51, "ab", _, _, 41, 30, 20, 10, 1, False),
        ("locality", 52, "aé", _, _, 40, 30, 20, 10, 1, False),
        ("locality", 53, "aé", _, _, 40, 30, 20, 10, 1, False),
        ("bloc", 60, _, _, 50, 40, _, 20, 10, 1, False),
        ("road", 100, "main", 60, 50, 40, 30, 20, 10, 1, False),
        ("road", 101, "main", _, 50, 40, 30, 20, 10, 1, False),
        ("road", 102, "main", _, 53, 40, 30, 20, 10, 1, True),
        ("road", 103, "ring", _, _, _, _, 20, 10, 1, False),
        ("road", 104, "", _, _, _, _, _, 11, 1, True),
        ("road", 105, "far", _, _, _, _, _, _, _, False),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_folder(
        tmp_path_factory.mktemp("by_hand"),
        admin_units=[(*row[:3], box(*row[3]), *row[4:]) for row in UNITS],
        admin_roads=[
            (road_id, name, _, highway, line((x, y), (x, y + 1)), *unit_ids)
            for road_id, name, highway, (x, y), *unit_ids in ROADS
        ],
        address_requests=[
            (row[0], 1, NOON, NOON, *row[1:6], _, *row[6:]) for row in REQUESTS
        ],
        osm_boundaries=[(*row[:3], {}, row[3]) for row in BOUNDARIES],
    )


@pytest.fixture(scope="module")
def reports(spark, folder):
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), get_named_queries()[name]
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(reports, name):
    assert_same_rows(reports[name].result(), EXPECTED[name])


def test_unit_profile_counts_distinct_children_and_roads(spark, folder):
    def expected_profile(
        west: int, south: int, east: int, north: int, n_children: int, n_roads: int
    ) -> tuple:
        area_km2 = (
            6371.0088
            * KM_PER_DEGREE
            * (east - west)
            * (math.sin(math.radians(north)) - math.sin(math.radians(south)))
        )
        perimeter_km = (
            2 * (north - south) * KM_PER_DEGREE
            + sum(metres((west, y), (east, y)) for y in (south, north)) / 1000
        )
        return (
            area_km2,
            perimeter_km,
            n_children,
            n_roads,
            n_roads * KM_PER_DEGREE,
            n_roads * KM_PER_DEGREE / area_km2,
        )

    expected = [
        (8, 40, "hill", *expected_profile(0, 0, 6, 6, 3, 3)),
        (6, 21, "lost", *expected_profile(50, 0, 52, 2, 0, 0)),
    ]
    assert_same_rows(
        get_named_queries()["unit_profile"](spark, folder).filter("id IN (40, 21)"),
        expected,
    )


def test_clean_release_quarantines_orphans_rejects_source_overwrite_and_is_idempotent(
    spark, folder, tmp_path
):
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    with pytest.raises(ValueError, match="both the source and the target"):
        clean_release(Release.read(spark, folder), folder)
    cleaned_once = clean_release(Release.read(spark, folder), first_dir)
    orphan = (21, "lost", 6, box(50, 0, 52, 2), _, _, _, _, 10, 1)
    assert_same_rows(read_table(spark, first_dir, "quarantined_units"), [orphan])
    cleaned_twice = clean_release(cleaned_once, second_dir)
    assert_same_rows(cleaned_twice.units, cleaned_once.units)
    assert_same_rows(cleaned_twice.roads, cleaned_once.roads)


def test_find_unit_successors_applies_each_match_rule(spark):
    def create_units_df(*rows: tuple):
        return create_df(
            spark,
            "country",
            [
                (unit_id, name, level, box(west, 0, east, 1))
                for unit_id, name, level, west, east in rows
            ],
        )

    unchanged = [(1, "land", 2, 0, 40), (2, "west", 4, 0, 35)]
    removed = [
        (10, "a", 6, 0, 2),
        (11, "b", 6, 10, 12),
        (12, "", 6, 20, 22),
        (13, "d", 6, 30, 32),
        (14, "e", 6, 50, 52),
    ]
    added = [
        (10, "a", 7, 5, 6),
        (20, "x", 6, 0, 25),
        (21, "b", 6, 10, 12),
        (22, "", 6, 20, 22),
        (23, "d", 7, 30, 32),
    ]
    old_df = create_units_df(*unchanged, *removed)
    new_df = create_units_df(*unchanged, *added)
    expected = [
        (10, "same_id", 7, 10),
        (11, "same_name", 6, 21),
        (12, "same_level", 6, 20),
        (13, "higher_level", 4, 2),
    ]
    assert_same_rows(
        find_unit_successors(old_df, new_df),
        [(6, *row) for row in [*expected, (14, "none", _, _)]],
    )
