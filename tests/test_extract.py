"""Tests for extracting features from OSM elements: ring assembly, admin level parsing and end-to-end import."""

import pytest

from terranest.extract import queries
from terranest.extract.assembly import build_relation_areas, way_lines
from terranest.extract.features import (
    extract_boundaries,
    extract_way_places,
    parse_admin_level,
)
from terranest.functions.geometry import planar_area
from terranest.plans import queries as plans
from terranest.plans.importing import import_extract
from terranest.sources.pbf import read_extract
from terranest.sources.tables import Elements, Features
from tests.jts import read_text, to_jts
from tests.pbf_writer import data_block, header_block
from tests.support import (
    assert_same_rows,
    rectangle_ring,
    build_elements,
    create_df,
    read_rows,
    collect_records,
    run_statement,
    list_features_via_sql,
)


def close_ring(ring) -> list:
    return [*ring, ring[0]]


def test_rings_are_assembled_nested_and_split_at_touch_points(spark):
    def make_arc(x: int) -> list:
        return [(0, 0), (x, 5), (0, 10)]

    cases = {
        "halves in opposite directions": (
            [[(0, 0), (9, 0), (9, 9)], [(0, 0), (0, 9), (9, 9)]],
            [1],
            81,
        ),
        "island in a lake": (
            [close_ring(rectangle_ring(n, n, 10 - n, 10 - n)) for n in (3, 0, 4, 1)],
            [2, 2],
            100 - 64 + 16 - 4,
        ),
        "figure of eight": (
            [
                [(0, 0), (2, 0), (2, 2)],
                [(2, 2), (4, 2), (4, 4)],
                [(4, 4), (2, 2)],
                [(2, 2), (0, 0)],
            ],
            [1, 1],
            4,
        ),
        "hole that touches its shell": (
            [
                close_ring(rectangle_ring(0, 0, 8, 8)),
                close_ring([(0, 0), (4, 2), (2, 4)]),
            ],
            [2],
            58,
        ),
        "rings that meet twice": (
            [make_arc(-4), make_arc(1), make_arc(-1), make_arc(4)],
            None,
            30,
        ),
        "ring that encloses nothing": ([[(0, 0), (3, 3), (0, 0)]], [1], 0),
    }
    open_ring = [[(0, 0), (9, 0), (9, 9)]]
    elements = build_elements(
        spark, [lines for lines, _, _ in cases.values()] + [open_ring, []]
    )
    areas_df = build_relation_areas(
        elements.relations, way_lines(elements.ways, elements.nodes)
    )
    areas_by_id = {
        row["id"]: row
        for row in collect_records(areas_df.withColumn("size", planar_area()))
    }
    assert len(areas_by_id) == len(cases)
    for relation_id, (case, (_, rings_per_part, expected_area)) in enumerate(
        cases.items(), 1
    ):
        assert areas_by_id[relation_id]["size"] == expected_area, case
        assert rings_per_part in (
            None,
            [len(part) for part in areas_by_id[relation_id]["geom"]["parts"]],
        ), case
        assert (
            expected_area == 0
            or to_jts(spark, areas_by_id[relation_id]["geom"]).isValid()
        ), case


def test_relation_areas_match_jts(spark, sample_dir):
    node_coords = {
        node["id"]: f"{node['lon']!r} {node['lat']!r}"
        for node in read_rows(sample_dir, "osm_nodes")
    }
    way_nodes = {
        way["id"]: [n for n in way["refs"] if n in node_coords]
        for way in read_rows(sample_dir, "osm_ways")
    }
    way_nodes = {
        way_id: nodes
        for way_id, nodes in way_nodes.items()
        if len({node_coords[n] for n in nodes}) > 1
    }
    expected = {}
    for relation in read_rows(sample_dir, "osm_relations"):
        lines = [
            way_nodes[way_id]
            for way_id in {m["ref"] for m in relation["members"] if m["type"] == "way"}
            & way_nodes.keys()
        ]
        endpoints = sorted(
            endpoint for nodes in lines for endpoint in (nodes[0], nodes[-1])
        )
        if lines and endpoints[::2] == endpoints[1::2]:
            linework = ", ".join(
                f"({', '.join(node_coords[n] for n in nodes)})" for nodes in lines
            )
            polygonizer = (
                spark._jvm.org.locationtech.jts.operation.polygonize.Polygonizer(True)
            )
            polygonizer.add(read_text(spark, f"MULTILINESTRING ({linework})"))
            geometry = polygonizer.getGeometry()
            n_shells = geometry.getNumGeometries()
            envelope = geometry.getEnvelopeInternal()
            bbox = (
                envelope.getMinX(),
                envelope.getMinY(),
                envelope.getMaxX(),
                envelope.getMaxY(),
            )
            expected[relation["id"]] = (
                n_shells,
                geometry.getBoundary().getNumGeometries() - n_shells,
                geometry.getArea(),
                *bbox,
            )
    assert_same_rows(
        queries.relation_areas(spark, sample_dir),
        [(relation_id, *row) for relation_id, row in expected.items()],
    )


def test_parse_admin_level_accepts_only_integral_values(spark):
    valid_levels = {
        " 4 ": 4,
        "04": 4,
        "4.0": 4,
        "1e1": 10,
        "+.4E1": 4,
        "400e-2": 4,
        "-2147483648": -(2**31),
        "0e-999": 0,
    }
    invalid_levels = [
        "4.5",
        "4;6",
        "0x4",
        "4d",
        "NaN",
        "",
        ".",
        "e1",
        "\t4",
        "4\n",
        "2147483648",
        "1e999",
        "1e-999",
    ]
    expected = valid_levels | dict.fromkeys(
        [*invalid_levels, "4.00000000000000000001", "٤", None]
    )
    assert_same_rows(
        create_df(spark, "text string", zip(expected)).select(
            "text", parse_admin_level("text")
        ),
        expected.items(),
    )


def test_extract_way_places_can_exclude_open_ways(spark, odd_dir):
    area_ids = [
        row["id"]
        for row in collect_records(run_statement("extract_way_places", odd_dir))
        if row["kind"] == "area"
    ]
    assert_same_rows(
        extract_way_places(Elements.read(spark, odd_dir), keep_open=False).select("id"),
        zip(area_ids),
    )


def test_boundaries_preserve_all_tags_and_exact_id(spark):
    (boundary,) = collect_records(
        extract_boundaries(
            build_elements(spark, [[close_ring(rectangle_ring(0, 0, 1, 1))]])
        )
    )
    assert (boundary["id"], boundary["tags"]) == (
        -100000000000000001,
        {"boundary": "administrative", "admin_level": "2"},
    )


def test_import_overwrites_existing_tables_with_extracted_features(
    spark, data_dir, tiny_dir, tmp_path
):
    decoded_dir = str(tmp_path / "decoded")
    target_dir = str(tmp_path / "raw")
    read_extract(spark, f"{data_dir}/osm_pbf_blocks.parquet").write(decoded_dir)
    Features.read(spark, tiny_dir).write(target_dir)
    assert_same_rows(
        plans.import_extract(spark, data_dir, target_dir),
        list_features_via_sql(decoded_dir),
    )


def test_import_writes_nothing_when_extract_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        import_extract(spark, str(tmp_path / "absent.osm.pbf"), str(tmp_path / "raw"))
    assert not (tmp_path / "raw").exists()


def test_import_projects_node_only_extract_to_web_mercator(spark, tmp_path):
    village = {"id": 1, "lon": 180, "lat": 0, "tags": {"place": "village"}}
    (tmp_path / "one.osm.pbf").write_bytes(
        header_block() + data_block([village], metadata=False)
    )
    features = import_extract(
        spark, str(tmp_path / "one.osm.pbf"), str(tmp_path / "raw"), web_mercator=True
    )
    assert_same_rows(
        features.places.select("geom.xmin", "geom.ymin"), [(20037508.342789244, 0.0)]
    )
    assert features.roads.isEmpty() and features.boundaries.isEmpty()
