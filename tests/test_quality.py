"""Test the quality reports that have no reference SQL statement against JTS and brute-force results."""

import itertools
import re
from datetime import timedelta

from terranest.extract.features import extract_boundaries
from terranest.levels import CHILD_LEVELS
from terranest.quality import queries
from terranest.sources.tables import Elements
from tests.exact import distance_to_segment, edges_of, locate_point
from tests.jts import boxes_intersect, to_jts
from tests.support import (
    assert_same_rows,
    point,
    read_rows,
    collect_records,
    get_rings,
    run_statement,
)


def read_boundary_shapes(spark, folder: str) -> list[dict]:
    boundaries = sorted(read_rows(folder, "osm_boundaries"), key=lambda row: row["id"])
    return [row | {"shape": to_jts(spark, row["geom"])} for row in boundaries]


def test_boundary_overlaps(spark, data_dir):
    expected = []
    for a, b in itertools.combinations(read_boundary_shapes(spark, data_dir), 2):
        if a["hierarchy_level"] == b["hierarchy_level"] and boxes_intersect(
            a["geom"], b["geom"]
        ):
            overlap_ratio = a["shape"].intersection(b["shape"]).getArea() / min(
                a["shape"].getArea(), b["shape"].getArea()
            )
            expected += [(a["id"], b["id"], a["hierarchy_level"], overlap_ratio)] * (
                overlap_ratio >= 0.02
            )
    assert_same_rows(queries.boundary_overlaps(spark, data_dir), expected)


def test_child_overhang(spark, data_dir):
    shapes = {row["id"]: row["shape"] for row in read_boundary_shapes(spark, data_dir)}
    links = {
        (level.number, row["id"], row[level.parent.id_column])
        for row in collect_records(run_statement("rebuild_hierarchy", data_dir))
        for level in CHILD_LEVELS
        if level.number == row["hierarchy_level"]
    }
    expected = [
        (
            *link,
            shapes[link[1]].difference(shapes[link[2]]).getArea()
            / shapes[link[1]].getArea(),
        )
        for link in links
    ]
    assert_same_rows(queries.child_overhang(spark, data_dir), expected)


def test_level_coverage(spark, data_dir):
    rows = read_boundary_shapes(spark, data_dir)
    expected = []
    for level in CHILD_LEVELS:
        for parent in (
            row for row in rows if row["hierarchy_level"] == level.parent.number
        ):
            uncovered = parent["shape"]
            for child in rows:
                if child["hierarchy_level"] == level.number and boxes_intersect(
                    parent["geom"], child["geom"]
                ):
                    uncovered = uncovered.difference(child["shape"])
            expected.append(
                (
                    parent["id"],
                    level.parent.number,
                    1 - uncovered.getArea() / parent["shape"].getArea(),
                )
            )
    assert_same_rows(queries.level_coverage(spark, data_dir), expected)


def test_subarea_check(spark, data_dir):
    imported_boundaries = {
        -row["id"] - 10**17: row
        for row in collect_records(extract_boundaries(Elements.read(spark, data_dir)))
    }
    relations = {
        row["id"]: row["members"] for row in read_rows(data_dir, "osm_relations")
    }

    def get_expected_status(parent: dict, child_id: int) -> str:
        if child_id not in imported_boundaries:
            return "not_imported" if child_id in relations else "missing"
        if (
            imported_boundaries[child_id]["hierarchy_level"]
            <= parent["hierarchy_level"]
        ):
            return "level_order"
        interior_point = to_jts(
            spark, imported_boundaries[child_id]["geom"]
        ).getInteriorPoint()
        return (
            "ok"
            if to_jts(spark, parent["geom"]).contains(interior_point)
            else "outside"
        )

    expected = {
        (
            parent_id,
            member["ref"],
            get_expected_status(imported_boundaries[parent_id], member["ref"]),
        )
        for parent_id in imported_boundaries
        for member in relations[parent_id]
        if (member["type"], member["role"]) == ("relation", "subarea")
    }
    assert_same_rows(queries.subarea_check(spark, data_dir), expected)


def test_unit_freshness(spark, odd_dir):
    nodes = {node["id"]: node for node in read_rows(odd_dir, "osm_nodes")}.values()
    recent_cutoff = max(node["edited_at"] for node in nodes) - timedelta(days=365)
    expected = []
    for row in collect_records(extract_boundaries(Elements.read(spark, odd_dir))):
        candidates = [
            node
            for node in nodes
            if boxes_intersect(point(node["lon"], node["lat"]), row["geom"])
        ]
        contained_nodes = [
            node
            for node in candidates
            if locate_point((node["lon"], node["lat"]), edges_of(row["geom"]))
            == "inside"
        ]
        edit_times, user_ids = [node["edited_at"] for node in contained_nodes], {
            node["uid"] for node in contained_nodes
        } - {None}
        counts = (
            len(contained_nodes),
            len(user_ids),
            sum(edited_at >= recent_cutoff for edited_at in edit_times),
        )
        expected.append(
            (row["id"], row["hierarchy_level"], *counts, max(edit_times, default=None))
        )
    assert_same_rows(queries.unit_freshness(spark, odd_dir), expected)


def is_within_tolerance(ring: list, start: int, end: int) -> bool:
    return all(
        distance_to_segment(vertex, ring[start], ring[end]) <= 0.01
        for vertex in ring[start + 1 : end]
    )


def test_simplified_outlines_are_within_tolerance_with_near_minimal_vertex_count(
    spark, data_dir
):
    geoms = {row["id"]: row["geom"] for row in read_rows(data_dir, "osm_boundaries")}
    simplified_rows = queries.simplify_boundaries(spark, data_dir).collect()
    min_total_vertices = 0
    assert sorted(row.id for row in simplified_rows) == sorted(geoms)
    for row in simplified_rows:
        rings = get_rings(geoms[row.id])
        simplified_rings = [
            [tuple(map(float, v.split())) for v in text.split(",")]
            for text in re.findall(r"\(([^()]+)\)", row.outline)
        ]
        assert (row.n_before, row.n_after) == (
            sum(map(len, rings)),
            sum(map(len, simplified_rings)),
        )
        for ring, simplified_ring in zip(rings, simplified_rings, strict=True):
            assert (
                len(simplified_ring) >= 4
                and simplified_ring[0] == simplified_ring[-1] == ring[0]
            )
            retained_indices = itertools.accumulate(
                simplified_ring[1:-1],
                lambda prev_index, vertex, ring=ring: ring.index(
                    vertex, prev_index + 1
                ),
                initial=0,
            )
            assert all(
                is_within_tolerance(ring, *span)
                for span in itertools.pairwise([*retained_indices, len(ring) - 1])
            )
            min_vertices = [1]
            for end in range(1, len(ring)):
                min_vertices.append(
                    1
                    + min(
                        min_vertices[start]
                        for start in range(end)
                        if is_within_tolerance(ring, start, end)
                    )
                )
            min_total_vertices += max(min_vertices[-1], 4)
    assert sum(row.n_after for row in simplified_rows) <= 1.5 * min_total_vertices
