"""Test that streaming queries match their batch results regardless of micro-batch boundaries and restarts."""

import pyarrow.parquet as pq
import pytest

from terranest.catalog import get_named_queries
from terranest.runtime.session import ROCKSDB_STATE_CONFIG
from terranest.streaming import edits
from terranest.streaming.target import StreamTarget, read_stream
from tests.support import (
    arrow_table,
    assert_same_rows,
    run_statement,
    track_parquet_writes,
    settings,
    write_folder,
)

SOURCES = {
    "stream_element_state": "osm_changes",
    "stream_place_upserts": "osm_changes",
    "stream_boundary_alerts": "osm_changes",
    "stream_graph_upsert": "graph_csv_records",
    "stream_validation_hourly": "address_requests",
    "stream_city_demand": "address_requests",
}


def simulate_crash_before_commit(folder) -> None:
    """Delete the latest checkpoint commit and one table's ``_SUCCESS`` marker, if any, to simulate a mid-batch crash."""
    commits_dir = folder / "_checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
        *sorted(folder.glob("*/*-changes/_SUCCESS"))[-1:],
    ]:
        path.unlink(missing_ok=True)


@pytest.mark.parametrize("name", get_named_queries("streaming"))
def test_micro_batches_and_restarts_do_not_change_result(
    spark, odd_tables, odd_dir, tmp_path, name
):
    source_table = SOURCES[name]
    run_query = get_named_queries()[name]
    input_dir = write_folder(
        tmp_path / "data",
        **{table: rows for table, rows in odd_tables.items() if table != source_table},
    )
    source_dir = tmp_path / "data" / f"{source_table}.parquet"
    target = StreamTarget(spark, str(tmp_path / "target"))
    source_dir.mkdir()
    for n in range(3):
        pq.write_table(
            arrow_table(source_table, odd_tables[source_table][n::3]),
            source_dir / f"{n}.parquet",
        )
        result_df = run_query(spark, input_dir, target)
        if n == 1:
            simulate_crash_before_commit(tmp_path / "target")
    assert_same_rows(result_df, run_statement(name, odd_dir))


def test_stream_with_trigger_interval_stays_active(spark, odd_tables, tmp_path):
    source_dir = tmp_path / "osm_changes.parquet"
    target = StreamTarget(spark, str(tmp_path / "target"), "1 second")
    source_dir.mkdir()
    query = edits.start_element_state_stream(
        read_stream(spark, str(tmp_path), "osm_changes", files_per_batch=1), target
    )
    try:
        pq.write_table(
            arrow_table("osm_changes", odd_tables["osm_changes"][:1]),
            tmp_path / "complete",
        )
        (tmp_path / "complete").rename(source_dir / "late.parquet")
        query.processAllAvailable()
        assert query.isActive and edits.element_state(target).read().count() == 1
    finally:
        query.stop()


def test_pending_edges_are_not_rewritten_until_missing_endpoint_arrives(
    spark, tmp_path, monkeypatch
):
    source_dir = tmp_path / "graph_csv_records.parquet"
    target = StreamTarget(spark, str(tmp_path / "target"))
    source_dir.mkdir()
    dangling_edges = [(n, "admin_edges.csv", f"1,{n},A") for n in range(500)]
    for n, batch in enumerate(
        [
            dangling_edges,
            [(500, "admin_nodes.csv", "7,,4,")],
            [(501, "admin_nodes.csv", "1,,2,")],
        ]
    ):
        pq.write_table(
            arrow_table("graph_csv_records", batch), source_dir / f"{n}.parquet"
        )
        writes = track_parquet_writes(monkeypatch)
        graph_df = get_named_queries()["stream_graph_upsert"](
            spark, str(tmp_path), target
        )
        assert max(row_count for _, row_count in writes) <= 2 * len(batch)
    assert_same_rows(
        graph_df.filter("kind = 'HAS_CHILD'").select("id", "target_id"),
        [(1, 1), (1, 7)],
    )


def test_micro_batch_reads_only_affected_node_partitions(spark, tmp_path):
    nodes = [{"id": n << 30, "version_no": 2, "tags": {}} for n in range(3)]
    input_dir = write_folder(tmp_path, osm_nodes=nodes)
    target = StreamTarget(spark, str(tmp_path / "target"))
    (tmp_path / "osm_changes.parquet").mkdir()
    for version, expected in ((1, []), (3, [(0, 3)])):
        change = {
            "change_id": version,
            "element_type": "node",
            "element_id": 0,
            "version_no": version,
        }
        changes_table = arrow_table(
            "osm_changes",
            [change | {"change_kind": "modify", "tags": {"place": "town"}}],
        )
        pq.write_table(
            changes_table, tmp_path / "osm_changes.parquet" / f"{version}.parquet"
        )
        places_df = get_named_queries()["stream_place_upserts"](
            spark, input_dir, target
        )
        assert_same_rows(places_df.select("id", "version_no"), expected)
        unaffected_files = [
            *tmp_path.glob("target/node_versions/*/key_range=[1-9]*/part-*"),
            tmp_path / "osm_nodes.parquet",
        ]
        assert len(unaffected_files) == 3
        for path in unaffected_files:
            path.write_text(
                "deliberately corrupted for the test, so that reading it would fail"
            )


def test_state_store_defaults_to_rocksdb_unless_configured(spark, tmp_path):
    (provider_key, rocksdb_provider), _ = ROCKSDB_STATE_CONFIG.items()
    stream_df = spark.readStream.format("rate").load()
    target = StreamTarget(spark, str(tmp_path))
    with settings(spark, {provider_key: "chosen.Provider"}):
        target.writer(stream_df)
        assert spark.conf.get(provider_key) == "chosen.Provider"
        spark.conf.unset(provider_key)
        target.writer(stream_df)
        assert spark.conf.get(provider_key) == rocksdb_provider
