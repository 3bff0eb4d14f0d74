"""Test the output of the write jobs after an initial run, a rerun and an interrupted run."""

import csv
import io
import json
import logging
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from terranest.hierarchy.build import CityMirror, build_hierarchy
from terranest.hierarchy.checks import KeyViolationError, find_key_violations
from terranest.levels import LEVELS, UNIT_COLUMNS
from terranest.plans import workflow
from terranest.plans.checking import check
from terranest.plans.graph_loading import export_graph, load_graph, refresh_graph
from terranest.plans.publishing import (
    copy_domain_tables,
    publish_raw_tables,
    restore_raw_tables,
)
from terranest.plans.rebuilding import rebuild
from terranest.sources.graph_csv import GRAPH_FILES, ROADS, read_graph_csv
from terranest.sources.tables import Features, Release, read_table
from tests.support import (
    assert_same_rows,
    box,
    create_df,
    line,
    collect_records,
    run_statement,
)

BOUNDARIES = [
    (1, 2, " République X ", (0, 0, 40, 40)),
    (2, 2, "Voisin", (40, 0, 50, 40)),
    (10, 4, " Kinshasa ", (0, 0, 20, 20)),
    (11, 4, "ÉQUATEUR", (20, 0, 40, 20)),
    (12, 4, "Ailleurs", (60, 0, 70, 10)),
    (15, 5, "District", (20, 0, 30, 20)),
    (20, 6, "Mbandaka", (20, 0, 30, 10)),
    (30, 7, "Gombe", (0, 0, 10, 10)),
    (31, 7, "Wangata", (24, 0, 32, 6)),
    (32, 7, "Sans Ville", (32, 12, 38, 18)),
    (40, 8, "Golf", (0, 0, 6, 6)),
    (41, 8, None, (24, 0, 28, 4)),
    (42, 8, "Orphelin", (33, 13, 35, 15)),
    (50, 9, "Cellule A", (0, 0, 4, 4)),
    (51, 9, "Village B", (24, 0, 26, 2)),
    (52, 9, "  ", (4, 4, 6, 6)),
    (60, 10, "Bloc 1", (0, 0, 2, 2)),
]
REAL_CITY_IN_CAPITAL = (21, 6, "Ville", (0, 0, 12, 12))
ROAD_UNITS = {
    (100, " Av. du Port ", None, ((0, 1), (2, 1))): (60, 50, 40, 30, 10, 10, 1),
    (101, None, "N1", ((22, 15), (28, 15))): (None, None, None, None, None, 11, 1),
    (102, None, None, ((0, 1), (2, 1))): None,
    (103, "Frontière", None, ((20, 12), (20, 18))): (
        None,
        None,
        None,
        None,
        None,
        None,
        1,
    ),
    (104, "Loin", None, ((60, 30), (70, 30))): (None,) * 7,
    (105, "Débord", None, ((31, 1), (31, 5))): (None, None, None, 31, None, 11, 1),
    (106, " ", None, ((3, 2.5), (3, 3.5))): (None, 50, 40, 30, 10, 10, 1),
    (107, 'Rue "A", B', None, ((1, 1), (1, 29))): (None, None, None, None, 10, 10, 1),
}


def boundaries(spark, *extra_rows):
    return create_df(
        spark,
        "osm_boundaries",
        [(*unit, {}, box(*bounds)) for *unit, bounds in [*BOUNDARIES, *extra_rows]],
    )


def roads(spark):
    return create_df(
        spark,
        "osm_roads",
        [
            (road_id, "Primary", name, ref, {}, line(*endpoints))
            for road_id, name, ref, endpoints in ROAD_UNITS
        ],
    )


@pytest.fixture(scope="module")
def release_dir(spark, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("release"))
    rebuild(boundaries(spark), roads(spark), output_dir, strict=True)
    return output_dir


@pytest.fixture
def release(spark, release_dir) -> Release:
    return Release.read(spark, release_dir)


def test_level_tables_have_geometry_and_only_their_own_ancestors(spark, release_dir):
    def read_level_table(table: str):
        return spark.read.parquet(f"{release_dir}/{table}.parquet")

    assert read_level_table("country").columns == [
        "id",
        "name",
        "hierarchy_level",
        "geom",
    ]
    assert read_level_table("bloc").columns[4:] == [
        "locality_id",
        "neighborhood_id",
        "city_id",
        "province_id",
        "country_id",
    ]
    expected = [
        (10, "kinshasa", 6, box(0, 0, 20, 20), 10, 1),
        (20, "mbandaka", 6, box(20, 0, 30, 10), 11, 1),
    ]
    assert_same_rows(read_level_table("city"), expected)


def test_roads_are_stored_with_geometry_and_midpoint_units(release):
    expected = [
        (road[0], line(*road[3]), *unit_ids)
        for road, unit_ids in ROAD_UNITS.items()
        if unit_ids
    ]
    assert_same_rows(release.roads.select("id", "geom", *UNIT_COLUMNS), expected)


def test_rebuild_logs_duplicate_ids_and_overwrites_tables_and_views(
    spark, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING, "terranest"):
        rebuild(boundaries(spark, REAL_CITY_IN_CAPITAL), roads(spark), str(tmp_path))
    assert (
        "locality: 2 repeated ids" in caplog.text
        and "road: 2 repeated ids" in caplog.text
    )
    assert spark.table("address_units").count() == 5

    assert rebuild(boundaries(spark), roads(spark), str(tmp_path)).units.count() == 14
    labels = [
        (50, "cellule a, golf, kinshasa, kinshasa"),
        (51, "village b, mbandaka, équateur"),
    ]
    for flat_df in (
        spark.table("address_units_flat"),
        read_table(spark, str(tmp_path), "address_units_flat"),
    ):
        assert_same_rows(flat_df, [*labels, (52, ", golf, kinshasa, kinshasa")])


def test_real_city_replaces_mirrored_city_with_only_if_missing(spark):
    hierarchy_df = build_hierarchy(
        boundaries(spark, REAL_CITY_IN_CAPITAL), CityMirror(only_if_missing=True)
    )
    assert_same_rows(
        hierarchy_df.filter("hierarchy_level = 7").select("id", "city_id"),
        [(30, 21), (31, 20)],
    )


def test_bloc_in_two_municipalities_produces_duplicate_rows(spark):
    hierarchy_df = build_hierarchy(boundaries(spark, (33, 7, "Twin", (0, 0, 10, 10))))
    assert_same_rows(
        hierarchy_df.filter("id = 60"),
        [(10, 60, "bloc 1", 50, 40, None, 10, 10, 1)] * 2,
    )


def test_strict_mode_fails_on_null_or_duplicate_keys(spark):
    keys_df = create_df(
        spark,
        "table_name string, id bigint",
        [("city", 1), ("province", 1), ("road", None), ("city", 1)],
    )
    assert_same_rows(find_key_violations(keys_df), [("city", 1, 2), ("road", None, 1)])
    with pytest.raises(KeyViolationError, match="city: 1 repeated"):
        find_key_violations(keys_df, strict=True)


def test_check_prints_four_reports_for_release_with_missing_units(spark, release):
    output = io.StringIO()
    counts_df = check(
        boundaries(spark),
        replace(release, units=release.units.filter("id NOT IN (20, 60)")),
        output,
    )
    reports = output.getvalue().strip().split("\n\n")
    levels, row_counts, orphans, sample = (
        [row.split() for row in report.splitlines()[2:]] for report in reports
    )
    assert [row[0] for row in levels] == ["2", "4", "5", "6", "7", "8", "9", "10"]
    assert row_counts[-2:] == [["bloc", "0"], ["road", "7"]] and orphans[2] == [
        "municipality->city",
        "1",
    ]
    assert sample[1] == [
        "51",
        "village",
        "b",
        "-",
        "wangata",
        "-",
        "équateur",
        "république",
        "x",
    ]
    assert counts_df.count() == 21


def test_refresh_overwrites_graph_unless_export_fails(
    spark, release, tiny_dir, tmp_path
):
    output_dirs = str(tmp_path / "csv"), str(tmp_path / "graph")
    refresh_graph(Release.read(spark, tiny_dir), *output_dirs)
    graph = refresh_graph(release, *output_dirs)
    failing_release = replace(
        release,
        roads=release.roads.withColumn(
            "name", F.raise_error("lost disk").cast("string")
        ),
    )
    with pytest.raises(Exception, match="lost disk"):
        refresh_graph(failing_release, *output_dirs)

    assert [df.count() for df in graph.by_name().values()] == [13, 7, 12, 6]
    assert_same_rows(
        graph.admins.filter("id = 10"),
        [(10, "kinshasa", 6, "city", ["Admin", "City", "Province"])],
    )
    assert_same_rows(
        graph.has_child.filter("parent_id = child_id"), [(10, 10, "HAS_CITY")]
    )


def test_special_characters_round_trip_as_standard_csv(spark, release, tmp_path):
    fragments = [
        "",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "é\U0001f30d",
        "﻿",
        "null",
        "\x00",
    ]
    names = sorted({a + b + c for a in fragments for b in fragments for c in fragments})
    rows = [(-(2**63) + i, name, name[::-1], name) for i, name in enumerate(names)]
    exported_dfs = export_graph(
        replace(release, roads=create_df(spark, "admin_roads", rows)), str(tmp_path)
    )
    assert_same_rows(exported_dfs[ROADS].drop("sequence").fillna(""), rows)

    for file in GRAPH_FILES:
        texts = (
            part.read_bytes().decode() for part in (tmp_path / file.name).glob("part-*")
        )
        parts = [
            list(csv.reader(io.StringIO(text, newline=""), strict=True))
            for text in texts
        ]
        assert {tuple(part[0]) for part in parts} == {file.header}
        if file == ROADS:
            assert (
                sorted(
                    (int(road_id), *fields)
                    for part in parts
                    for road_id, *fields in part[1:]
                )
                == rows
            )


def test_plain_csv_files_load_in_order_and_skip_malformed_records(spark, tmp_path):
    # Some of these records are deliberately corrupted for the test.
    contents = {
        "admin_nodes.csv": [
            "1,old,6,city",
            "id,name,hierarchy_level,type",
            '1,"new,\nname",4,',
            "2,,x,t",
            "3,short",
            "x,a,2,t",
        ],
        "admin_edges.csv": ["1,2,A", "1,2,A", "1,3,A", "2,1,", "2,1,A,extra"],
        "roads.csv": ['1,"",N1,null', f"{2**63},a,b,c"],
        "road_admin_edges.csv": ["1,2", "2,2"],
    }
    for file in GRAPH_FILES:
        (tmp_path / file.name).write_text(
            "\r\n".join([",".join(file.header), *contents[file.name]])
        )
    graph = load_graph(read_graph_csv(spark, str(tmp_path)), str(tmp_path / "graph"))
    admins = [
        (1, "new,\nname", 4, None, ["Admin", "City", "Province"]),
        (2, None, None, "t", ["Admin"]),
    ]
    for df, expected in zip(
        graph.by_name().values(),
        [admins, [(1, None, "N1", "null")], [(1, 2, "A")], [(1, 2)]],
    ):
        assert_same_rows(df, expected)


def test_copy_overwrites_only_domain_tables(spark, release, tiny_dir, tmp_path):
    location = tmp_path / "the app's tables"
    (location / "city.parquet").mkdir(parents=True)
    (location / "city.parquet" / "part-of-a-stopped-run").write_text("half a file")
    copy_domain_tables(Release.read(spark, tiny_dir), "apps", str(location))
    spark.range(3).write.saveAsTable("apps.customers")

    without_blocs = replace(release, units=release.units.filter("hierarchy_level < 10"))
    copy_domain_tables(without_blocs, "apps")
    for table, expected_df in without_blocs.by_name().items():
        assert_same_rows(spark.table(f"apps.{table}"), expected_df)
    assert spark.table("apps.customers").count() == 3
    with pytest.raises(ValueError, match="both the source and the target"):
        copy_domain_tables(Release.read(spark, str(location)), "apps")


def test_published_dataset_restores_all_columns_and_rejects_self_overwrite(
    spark, odd_dir, tiny_dir, tmp_path
):
    for source_dir in (tiny_dir, odd_dir):
        publish_raw_tables(Features.read(spark, source_dir), str(tmp_path))
    restored = restore_raw_tables(spark, str(tmp_path))
    with pytest.raises(ValueError, match="both the source and the target"):
        publish_raw_tables(restored, str(tmp_path))
    for name, df in restored.by_name().items():
        assert_same_rows(df, read_table(spark, odd_dir, name))


def test_workflow_resumes_or_restarts(spark, odd_dir, tiny_dir, tmp_path, monkeypatch):
    extract_path = f"{odd_dir}/osm_pbf_blocks.parquet"
    target_dir = str(tmp_path)
    executed_steps = []

    def fail_step(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(workflow, "rebuild", fail_step)
        workflow.refresh_all(spark, extract_path, target_dir)
    assert (
        json.loads((tmp_path / "_progress.json").read_text())["complete"] == 1
        and not (tmp_path / "csv").exists()
    )
    with pytest.raises(ValueError, match="rebuild is not complete"):
        workflow.refresh_all(spark, extract_path, target_dir, start_at="graph")

    monkeypatch.setattr(
        workflow, "import_extract", lambda *_: executed_steps.append("import")
    )
    graph = workflow.refresh_all(spark, extract_path, target_dir)
    release = Release.read(spark, target_dir)
    expected_units = run_statement("rebuild_hierarchy", target_dir)
    assert {row["hierarchy_level"] for row in collect_records(expected_units)} == {
        level.number for level in LEVELS
    }
    assert_same_rows(release.units.select(*expected_units.column_names), expected_units)
    assert_same_rows(
        release.roads.drop("geom"),
        run_statement("road_admin", target_dir).drop_columns("deepest_id"),
    )
    release.units.write.parquet(f"{target_dir}/stacked/admin_units.parquet")
    release.roads.write.parquet(f"{target_dir}/stacked/admin_roads.parquet")
    assert_same_rows(
        graph.listing(), run_statement("refresh_graph", f"{target_dir}/stacked")
    )

    monkeypatch.setattr(
        workflow, "rebuild", lambda *_: executed_steps.append("rebuild")
    )
    monkeypatch.setattr(
        workflow, "refresh_graph", lambda *_: executed_steps.append("graph")
    )
    workflow.refresh_all(spark, extract_path, target_dir)
    workflow.refresh_all(spark, extract_path, target_dir, start_at="graph")
    workflow.refresh_all(spark, extract_path, target_dir, mirror=CityMirror(names=None))
    workflow.refresh_all(spark, f"{tiny_dir}/osm_pbf_blocks.parquet", target_dir)
    assert executed_steps == ["graph", "rebuild", "graph", "import", "rebuild", "graph"]


def test_workflow_writes_nothing_when_extract_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        workflow.refresh_all(
            spark, str(tmp_path / "absent.osm.pbf"), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()
