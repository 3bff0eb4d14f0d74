"""End-to-end tests that run the CLI commands in the order an operator would."""

import pytest

from terranest.catalog import get_named_queries
from terranest.cli import main
from terranest.graph.model import Graph
from terranest.sources.tables import Release, read_table
from tests.pbf_writer import write_files
from tests.support import assert_same_rows, read_rows, run_statement


def test_pipeline_from_import_to_query(spark, tiny_dir, tmp_path, capsys):
    extract_dir = write_files(
        read_rows(tiny_dir, "osm_pbf_blocks"), tmp_path / "extract"
    )
    raw_dir, dataset_dir, release_dir, csv_dir, graph_dir, output_dir = (
        str(tmp_path / name) for name in "abcdef"
    )
    main(["import", extract_dir, raw_dir])
    main(["publish", raw_dir, dataset_dir])
    main(
        [
            "rebuild",
            dataset_dir,
            release_dir,
            "--mirror-all",
            "--only-if-missing",
            "--cluster-roads",
        ]
    )
    main(["graph", release_dir, csv_dir, graph_dir])
    main(["check", dataset_dir, release_dir])
    main(["copy", release_dir, "from_the_command_line"])
    main(["query", "address_labels", release_dir, "--output", output_dir])
    main(
        [
            "sql",
            release_dir,
            "SELECT count(*) > 0 AS is_linked FROM road JOIN city ON city.id = city_id",
        ]
    )

    release = Release.read(spark, release_dir)
    assert_same_rows(
        Graph.read(spark, graph_dir).admins.select("id"),
        release.units.select("id").distinct(),
    )
    assert_same_rows(spark.table("from_the_command_line.road"), release.roads)
    assert_same_rows(
        spark.read.parquet(output_dir),
        read_table(spark, release_dir, "address_units_flat"),
    )
    stdout = capsys.readouterr().out
    assert "Sample chains" in stdout and "|true" in stdout


def test_export_and_load_as_separate_steps(spark, tiny_dir, tmp_path):
    main(["export", tiny_dir, str(tmp_path / "csv")])
    main(["load", str(tmp_path / "csv"), str(tmp_path)])
    roads_df = Release.read(spark, tiny_dir).roads
    assert_same_rows(
        Graph.read(spark, str(tmp_path)).roads.select("id"),
        roads_df.select("id").distinct(),
    )


def test_streaming_graph_upsert_matches_batch_load(spark, tiny_dir, tmp_path):
    main(["stream", "stream_graph_upsert", tiny_dir, str(tmp_path)])
    assert_same_rows(
        Graph.read(spark, str(tmp_path)).listing(),
        run_statement("load_graph", tiny_dir),
    )


def test_missing_extract_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["refresh", str(tmp_path / "absent.osm.pbf"), str(tmp_path / "out")])
    assert capsys.readouterr().err.startswith("terranest refresh: no map extract at")


def test_list_shows_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert list(descriptions) == list(get_named_queries())
