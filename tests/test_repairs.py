"""Test open-ring repair and border alignment."""

import itertools
import math
import random
from collections import defaultdict
from dataclasses import replace
from functools import partial

import pytest

from terranest.extract.features import extract_boundaries
from terranest.functions.geometry import planar_area
from terranest.hierarchy.build import build_hierarchy
from terranest.operators.tiles import tile_areas
from terranest.plans.importing import import_extract
from terranest.quality import alignment, queries
from terranest.quality.alignment import align_borders
from terranest.quality.repair import IS_REPAIRED, repair_boundaries
from terranest.runtime.parallel import run_concurrently
from terranest.sources.pbf import read_extract
from terranest.sources.tables import Elements, read_table
from tests.jts import read_text, to_jts
from tests.support import (
    area,
    assert_same_rows,
    box,
    build_elements,
    create_df,
    read_rows,
    collect_records,
    random_star_polygon,
)


def test_each_repair_strategy(spark):
    shared_way = [(4, 0), (6, 2), (4, 4)]
    outlines = {
        "intact neighbour": [[(4, 0), (9, 0), (9, 4), (4, 4)], shared_way],
        "unlisted way": [[(4, 0), (0, 0), (0, 4), (4, 4)]],
        "two gaps": [
            [(21, 0), (20, 0), (20, 4), (21, 4)],
            [(22, 0), (24, 0), (24, 4), (22, 4)],
        ],
        "spur": [[(30, 0), (34, 0), (34, 4), (30, 0)], [(30, 0), (28, 0)]],
        "mere scrap": [[(40, 0), (45, 0.1), (50, 0)]],
        "one segment": [[(60, 0), (61, 0)]],
    }
    repaired_df = repair_boundaries(build_elements(spark, list(outlines.values())))
    metric_columns = ["n_borrowed", "n_dropped", "n_bridged", "bridged_share"]
    expected_repaired = [
        (2, 1, 0, 0, 0.0, 20.0),
        (3, 0, 0, 2, 0.125, 16.0),
        (4, 0, 1, 0, 0.0, 8.0),
    ]
    expected_rejected = [
        ("too_open", 5, 0, 0, 1, 10 / (10 + 2 * math.hypot(5, 0.1)), None),
        ("no_area", 6, 0, 0, 1, 0.5, None),
    ]
    assert_same_rows(
        repaired_df.select(
            "status", -repaired_df.id - 10**17, *metric_columns, planar_area()
        ),
        [*(("repaired", *row) for row in expected_repaired), *expected_rejected],
    )


def test_repair_recovers_areas_after_ways_are_dropped(spark, sample_dir):
    elements = Elements.read(spark, sample_dir)
    original_areas = dict(
        extract_boundaries(elements).select("id", planar_area()).collect()
    )
    incomplete_elements = replace(
        elements, ways=elements.ways.filter("pmod(xxhash64(id), 15) != 0")
    )
    missing_ids = original_areas.keys() - {
        row.id for row in extract_boundaries(incomplete_elements).select("id").collect()
    }
    repaired_areas = dict(
        repair_boundaries(incomplete_elements)
        .filter(IS_REPAIRED)
        .select("id", planar_area())
        .collect()
    )
    errors = sorted(
        abs(repaired_areas.get(boundary_id, 0) / original_areas[boundary_id] - 1)
        for boundary_id in missing_ids
    )
    assert (
        len(errors) > 30
        and errors[len(errors) // 2] < 0.02
        and errors[len(errors) * 4 // 5] < 0.1
    )


def test_repairing_unit_restores_its_descendants(spark, tmp_path):
    def make_square_ring(half_width: int) -> list:
        return [
            (-half_width, -half_width),
            (half_width, -half_width),
            (half_width, half_width),
            (-half_width, half_width),
            (-half_width, -half_width),
        ]

    build_elements(
        spark,
        [
            [make_square_ring(9)],
            [make_square_ring(8)[:-1]],
            [make_square_ring(7)],
            [make_square_ring(6)],
        ],
        levels=[2, 4, 6, 7],
    ).write(str(tmp_path))
    repaired_df = queries.repair_boundaries(spark, str(tmp_path))
    assert_same_rows(
        repaired_df.select("hierarchy_level", "in_hierarchy", "n_descendants"),
        [(4, True, 2)],
    )


def test_import_can_store_repaired_boundaries(spark, odd_dir, tmp_path):
    extract_path = f"{odd_dir}/osm_pbf_blocks.parquet"
    ids = [
        row.id
        for row in import_extract(
            spark, extract_path, str(tmp_path), repair=True
        ).boundaries.collect()
    ]
    assert (
        len(ids)
        == len(set(ids))
        > extract_boundaries(read_extract(spark, extract_path)).count()
    )


def run_align_borders(spark, units: list[tuple[int, dict]], **options) -> list[dict]:
    boundaries_df = create_df(
        spark,
        "osm_boundaries",
        [
            (unit_id, level, None, {}, geom)
            for unit_id, (level, geom) in enumerate(units)
        ],
    )
    return collect_records(
        align_borders(boundaries_df, build_hierarchy(boundaries_df), **options)
    )


def test_alignment_fixes_each_defect_type(spark):
    units = {
        "country": (2, box(0, 0, 12, 4)),
        "overhangs and leaves a sliver": (4, box(-1, 0, 3.99, 4)),
        "is overlapped by a smaller sibling": (4, box(4, 0, 10, 4)),
        "smaller sibling": (4, box(9, 0, 12, 2)),
        "its duplicate": (4, box(9, 0, 12, 2)),
        "follows its parent into the sliver": (6, box(0, 0, 3.99, 4)),
    }
    rows = [
        (row["id"], row["parent_id"], row["status"], row["area_after"])
        for row in run_align_borders(spark, list(units.values()))
    ]
    expected = [
        (0, None, "unchanged", 48.0),
        (1, 0, "trimmed", 16.0),
        (2, 0, "trimmed", 22.0),
        (3, 0, "unchanged", 6.0),
    ]
    assert_same_rows(
        rows,
        [
            *expected,
            (4, 0, "removed", 0.0),
            (5, 1, "grown", 16.0),
            (None, 0, "remainder", 4.0),
        ],
    )


@pytest.mark.parametrize("extra_vertices", [0, 20_000])
def test_wide_gap_is_preserved_regardless_of_vertex_density(spark, extra_vertices):
    def make_province(west: float, east: float) -> tuple[int, dict]:
        y_coords = [4 * i / (extra_vertices + 1) for i in range(extra_vertices + 2)]
        return 4, area(
            [[*((east, y) for y in y_coords), *((west, y) for y in reversed(y_coords))]]
        )

    rows = run_align_borders(
        spark, [(2, box(0, 0, 8, 4)), make_province(0, 3.97), make_province(5.5, 8)]
    )
    expected = [
        (0, "unchanged", 32.0),
        (1, "unchanged", 15.88),
        (2, "unchanged", 10.0),
        (None, "remainder", 6.12),
    ]
    assert_same_rows(
        [(row["id"], row["status"], row["area_after"]) for row in rows], expected
    )


def test_child_absorbs_own_sliver_and_adjacent_parent_sliver(spark):
    rows = run_align_borders(
        spark, [(2, box(0, 0, 4, 4)), (4, box(0, 0, 3.99, 4)), (6, box(0, 0, 3.98, 4))]
    )
    assert_same_rows(
        [(row["area_after"], len(row["geom"]["parts"])) for row in rows],
        [(16.0, 1)] * 3,
    )


def test_later_passes_search_only_descendants_of_units_assigned_a_sliver(
    spark, monkeypatch
):
    searched_ids = []

    def tile_areas_spy(areas_df, smallest_cell):
        searched_ids.append(sorted(row.id for row in areas_df.select("id").collect()))
        return tile_areas(areas_df, smallest_cell)

    monkeypatch.setattr(alignment, "tile_areas", tile_areas_spy)
    units_with_slivers = [(2, box(0, 0, 4, 4)), (4, box(0, 0, 3.99, 4))]
    units_with_slivers += [(level, box(0, 0, 3.98, 4)) for level in (6, 7, 8, 9, 10)]
    rows = run_align_borders(
        spark, [*units_with_slivers, *((level, box(5, 0, 7, 2)) for level in (2, 4, 6))]
    )
    assert_same_rows(
        [(row["id"], row["area_after"]) for row in rows],
        list(enumerate([16.0] * 7 + [4.0] * 3)),
    )
    assert searched_ids == [[1, 2, 3, 4, 5, 6, 8, 9], [2, 3, 4, 5, 6]]


def test_alignment_is_independent_of_box_size(spark, sample_dir):
    def align(table: str, vertices_per_box: int):
        boundaries_df = read_table(spark, sample_dir, table)
        return align_borders(
            boundaries_df,
            build_hierarchy(boundaries_df),
            vertices_per_box=vertices_per_box,
        ).drop("geom")

    cases = itertools.product(["osm_boundaries", "traced_boundaries"], [400, 4000])
    for small_box_df, large_box_df in itertools.batched(
        run_concurrently(spark, [partial(align, *case) for case in cases]), 2
    ):
        assert_same_rows(small_box_df, large_box_df)


def test_raises_when_borders_at_one_point_exceed_box_capacity(spark):
    triangles = [
        (2, area([[(0.3, 0.3), (1, y), (1, y + 0.5)]])) for y in range(-30, 30)
    ]
    with pytest.raises(ValueError, match="more borders meet at 0.[23]"):
        run_align_borders(spark, triangles, vertices_per_box=60)


def assert_children_tile_their_parents(rows: list[dict]) -> None:
    """Assert that children fully cover their parent and sum to its area, which rules out overlaps and overhangs."""
    children_by_parent = defaultdict(list)
    for row in rows:
        if row["shape"] and row["parent_id"] is not None:
            children_by_parent[row["hierarchy_level"], row["parent_id"]].append(
                row["shape"]
            )
    assert children_by_parent
    for (level, parent_id), children in children_by_parent.items():
        parent_candidates = [
            row
            for row in rows
            if row["id"] == parent_id and row["hierarchy_level"] < level
        ]
        parent = max(parent_candidates, key=lambda row: row["hierarchy_level"])["shape"]
        assert sum(child.getArea() for child in children) == pytest.approx(
            parent.getArea(), rel=1e-6
        )
        uncovered = parent.buffer(0.0)
        for child in children:
            uncovered = uncovered.difference(child.buffer(1e-9))
        assert uncovered.getArea() < 1e-6 * parent.getArea()


@pytest.mark.parametrize("seed", [1, 2])
def test_aligned_random_polygons_tile_their_parents_across_many_boxes(spark, seed):
    rng = random.Random(seed)
    units = [(2, random_star_polygon(rng, 20, -5, 6, 80, holed=True))]
    for level, step in ((4, 2), (6, 1)):
        centres = itertools.product(range(17, 24, step), range(-8, -1, step))
        units += [
            (
                level,
                random_star_polygon(
                    rng, x, y, 0.8 * step, 12, holed=rng.random() < 0.2
                ),
            )
            for x, y in centres
        ]
    rows = run_align_borders(spark, units, sliver_share=0.1, vertices_per_box=90)
    assert_children_tile_their_parents(
        [row | {"shape": row["geom"] and to_jts(spark, row["geom"])} for row in rows]
    )


def test_aligned_boundaries_tile_their_parents_at_every_level(spark, data_dir):
    rows = collect_records(queries.align_borders(spark, data_dir))
    rows = [
        row | {"shape": row["outline"] and read_text(spark, row["outline"])}
        for row in rows
    ]
    assert_children_tile_their_parents(rows)
    original_geoms = {
        row["id"]: row["geom"] for row in read_rows(data_dir, "osm_boundaries")
    }
    for row in (row for row in rows if row["status"] == "unchanged"):
        assert (
            row["shape"]
            .symDifference(to_jts(spark, original_geoms[row["id"]]))
            .getArea()
            < 1e-6 * row["area_before"]
        )
