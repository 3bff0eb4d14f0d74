"""Test reading OSM PBF extracts from files and from a table of blocks."""

import pytest
from pyspark.sql import functions as F

from terranest.extract.queries import pbf_scan
from terranest.sources.pbf import read_blocks, read_extract, scan_extract
from tests.pbf_writer import block, data_block, field, header_block, write_files
from tests.support import NOON, assert_same_rows, read_rows, collect_records

EDIT_METADATA = {"version_no": 7, "edited_at": NOON, "uid": 42}
NODES = [
    {
        "id": 2**40,
        "lon": -179.999999,
        "lat": 89.5,
        "tags": {"name": "Écluse\n金", "note": ""},
        **EDIT_METADATA,
    },
    {"id": 3, "lon": 15.313, "lat": -4.325, "tags": {}, **EDIT_METADATA, "uid": None},
]
WAYS = [
    {"id": 3, "refs": [2**40, 3, 3], "tags": {"highway": "path"}, **EDIT_METADATA},
    {"id": 4, "refs": [], "tags": {}, **EDIT_METADATA},
]
MEMBERS = [
    {"type": "way", "ref": 3, "role": "outer"},
    {"type": "relation", "ref": 1, "role": ""},
]
RELATIONS = [
    {"id": 3, "members": MEMBERS, "tags": {"": "x"}, **EDIT_METADATA},
    {"id": 9, "members": [], "tags": {}, **EDIT_METADATA},
]


@pytest.mark.parametrize(
    "style",
    [
        {},
        {"dense": False, "compress": False},
        {"granularity": 1000, "offset": -5_000_000},
    ],
    ids=str,
)
def test_elements_round_trip(spark, tmp_path, style):
    path = tmp_path / "a map 100%.osm.pbf"
    path.write_bytes(
        header_block()
        + block("Unknown", b"skipped")
        + data_block(NODES, WAYS, RELATIONS, **style)
    )
    assert [
        collect_records(df) for df in read_extract(spark, str(path)).by_name().values()
    ] == [NODES, WAYS, RELATIONS]


def test_scan_lists_each_element_once_as_text(spark, odd_dir, odd_tables):
    expected = set()
    for kind in ("node", "way", "relation"):
        for row in odd_tables[f"osm_{kind}s"]:
            refs = ",".join(map(str, row["refs"])) if kind == "way" else None
            members = (
                ",".join("{type}:{ref}:{role}".format(**m) for m in row["members"])
                if kind == "relation"
                else None
            )
            tags = "\n".join(
                f"{key}={value}" for key, value in sorted(row["tags"].items())
            )
            expected.add(
                (kind, row["id"], row.get("lon"), row.get("lat"), refs, members, tags)
            )
    assert_same_rows(pbf_scan(spark, odd_dir), expected)


def test_files_and_block_table_yield_same_elements(spark, sample_dir, tmp_path):
    pbf_dir = write_files(read_rows(sample_dir, "osm_pbf_blocks"), tmp_path)
    (tmp_path / "README.txt").write_text("not a map")
    assert_same_rows(
        scan_extract(spark, pbf_dir),
        scan_extract(spark, f"{sample_dir}/osm_pbf_blocks.parquet"),
        0,
    )


def test_single_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "one.osm.pbf").write_bytes(
        header_block() + data_block(NODES) * 4 * spark.sparkContext.defaultParallelism
    )
    partition_ids_df = (
        read_blocks(spark, f"{tmp_path}/*.osm.pbf")
        .select(F.spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("name", ["absent.osm.pbf", "absent.parquet", "*.pbf", ""])
def test_missing_extract_fails_fast(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        scan_extract(spark, str(tmp_path / name))


# These files are deliberately corrupted for the test.
MALFORMED = {
    "empty": b"",
    "text": b"<?xml version='1.0'?>",
    "cut short": (header_block() + data_block(NODES))[:-3],
    "no header": data_block(NODES),
    "unknown feature": header_block("HistoricalInformation"),
    "bad checksum": (header_block() + data_block(NODES))[:-3] + b"xxx",
    "overlong field": header_block()
    + block("OSMData", field(1, b"") + field(2, field(3, b"\x08\x01\x42\x09\x02"))),
    "unknown string": header_block()
    + block("OSMData", field(1, b"") + field(2, field(3, b"\x08\x01\x10\x05\x18\x05"))),
}


@pytest.mark.parametrize("fault", MALFORMED)
def test_malformed_file_error_includes_file_name(spark, tmp_path, fault):
    (tmp_path / "broken.osm.pbf").write_bytes(MALFORMED[fault])
    with pytest.raises(Exception, match=r"broken\.osm\.pbf is not (a )?well-formed"):
        scan_extract(spark, str(tmp_path)).collect()
