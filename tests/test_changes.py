"""Test that incremental updates from a change feed match a full rebuild from the updated map."""

import pytest
from terranest.extract.features import extract_boundaries
from terranest.plans import queries
from terranest.sources import versioned
from terranest.sources.tables import ELEMENT_TYPES, Elements, read_table
from terranest.sources.versioned import DELETED, VersionedTable
from tests.support import (
    assert_same_rows,
    create_df,
    collect_records,
    run_statement,
    write_folder,
)


def write_updated_map(folder: str, target_dir) -> str:
    rows = collect_records(run_statement("updated_elements", folder))
    return write_folder(
        target_dir,
        **{
            f"osm_{element_type}s": [
                r for r in rows if r["element_type"] == element_type
            ]
            for element_type in ELEMENT_TYPES
        },
    )


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def two_rebuilds(
    request, spark, tmp_path_factory
) -> tuple[str, list[str], list[list[dict]]]:
    """Return the data folder, plus the boundary folders and hierarchy rows before and after applying its change feed."""
    data_dir = request.getfixturevalue(request.param)
    make_temp_dir = lambda: tmp_path_factory.mktemp("map")
    snapshots = (
        Elements.read(spark, folder)
        for folder in (data_dir, write_updated_map(data_dir, make_temp_dir()))
    )
    raw_dirs = [
        write_folder(
            make_temp_dir(),
            osm_boundaries=collect_records(extract_boundaries(elements)),
        )
        for elements in snapshots
    ]
    return (
        data_dir,
        raw_dirs,
        [
            collect_records(run_statement("rebuild_hierarchy", raw_dir))
            for raw_dir in raw_dirs
        ],
    )


def test_versioned_table_merges_compacts_and_ignores_incomplete_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 2)
    schema = "id bigint, name string"
    table = VersionedTable(spark, str(tmp_path), schema, ["id"])
    change_schema = f"{schema}, {DELETED} boolean"
    assert not table.exists() and table.read().isEmpty()
    table.replace(create_df(spark, schema, [(1, "a"), (2, "b"), (3, "c")]))
    table.merge(
        create_df(
            spark, change_schema, [(1, None, True), (2, "b2", False), (9, None, True)]
        )
    )

    (tmp_path / "0000000002-changes").mkdir()
    (tmp_path / "0000000002-changes" / "part-0").write_text("half a file")
    assert_same_rows(table.read(), [(2, "b2"), (3, "c")])
    table.merge(
        create_df(spark, change_schema, [(1, "back", False), (2, None, True)]),
        version=2,
    )
    table.merge(create_df(spark, schema, [(7, "replayed")]), version=2)
    assert_same_rows(table.read(), [(1, "back"), (3, "c")])

    table.merge(create_df(spark, schema, [(4, "d")]))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "0000000003-whole")),
        [(1, "back"), (3, "c"), (4, "d")],
    )
    assert_same_rows(table.read(before=2), [(2, "b2"), (3, "c")])


def test_small_merges_avoid_full_rewrite_and_lookups_prune_key_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 2)
    monkeypatch.setattr(versioned, "KEYS_PER_RANGE", 10_000)
    table = VersionedTable(
        spark, str(tmp_path), "id bigint, value bigint", ["id"], by_range=True
    )
    table.replace(spark.range(50_000).selectExpr("id", "xxhash64(id) AS value"))
    for i in range(5):
        table.merge(
            create_df(
                spark,
                f"id bigint, value bigint, {DELETED} boolean",
                [(i, None, True), (20_000, i, False)],
            )
        )

    assert [path.name for path in tmp_path.glob("*-whole")] == [
        "0000000000-whole"
    ] and len(table.superseded()) >= 3
    assert (
        table.read().count() == 49_995
        and table.read_near(create_df(spark, "id bigint", [])).count() <= 1
    )
    pruned_df = table.read_near(create_df(spark, "id bigint", [(20_000,), (10**9,)]))
    assert (
        pruned_df.count() == 10_000
        and pruned_df.filter("id = 20000").first().value == 4
    )
