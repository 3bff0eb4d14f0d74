"""Tests for splitting CSV files into records. Many of the input lines are deliberately malformed."""

import logging
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terranest.graph.model import Graph
from terranest.plans.graph_loading import load_graph_with_audit
from terranest.sources.csv_records import (
    read_byte_range,
    read_records,
    with_line_numbers,
)
from terranest.sources.graph_csv import ADMIN_NODES, read_graph_csv
from terranest.sources.tables import read_table
from tests.support import assert_same_rows

FIELD_PATTERN = rb'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
RECORD = re.compile(FIELD_PATTERN + rb"(?:," + FIELD_PATTERN + rb")*(?:\r?\n|\Z)")
LINE = re.compile(rb"[^\n]*\n?")
PIECES = [b'"', b'"\n', b"\n", b"\r\n", b"\r", b",", b"a", b',"', b'",', b"long" * 20]


def split_records_sequentially(
    data: bytes, max_record_bytes: int
) -> list[tuple[bytes, int]]:
    records, offset = [], 0
    while offset < len(data):
        record_match = RECORD.match(data, offset)
        text = (
            record_match
            if record_match and len(record_match[0]) <= max_record_bytes
            else LINE.match(data, offset)
        )[0]
        records.append((re.sub(rb"\r?\n\Z", b"", text), text[:-1].count(b"\n") + 1))
        offset += len(text)
    return records


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.builds(
            bytes.__mul__, st.sampled_from(PIECES), st.sampled_from([1, 1, 1, 31])
        )
    ),
    st.integers(5, 60),
)
def test_byte_ranges_of_any_size_match_sequential_read(fragments, split_size):
    data = b"".join(fragments)
    splits = (
        read_byte_range(pa.BufferReader(data), start, start + split_size, longest=12)
        for start in range(0, len(data), split_size)
    )
    assert [
        (row["record_text"], row["n_lines"])
        for split in splits
        for row in split.to_pylist()
    ] == split_records_sequentially(data, 12)


def test_file_is_split_across_partitions_with_continuous_line_numbers(spark, tmp_path):
    record_texts = [f'{n},"first\n{n},line\n",N1,path' for n in range(3000)]
    (tmp_path / "roads.csv").write_text("\n".join(record_texts))
    records_df = read_records(
        spark, str(tmp_path / "roads.csv"), bytes_per_task=5000
    ).withColumn("file", F.lit("roads"))
    assert records_df.select(F.spark_partition_id()).distinct().count() > 1
    numbered_df = with_line_numbers(records_df, per="file").select(
        "record_id", "record_text"
    )
    assert_same_rows(
        numbered_df, [(3 * n + 1, text) for n, text in enumerate(record_texts)]
    )


def test_unclosed_quote_rejects_only_one_line_and_audit_covers_every_record(
    spark, tmp_path, caplog
):
    outcomes = {
        "admin_nodes.csv": {
            "1,a,2,country": "loaded",
            '2,b"c,4,province': "bad",
            '3,"d"e,4,province': "bad",
            '4,"open,6,city': "bad",
            "5,old,6,city": "superseded",
            "5,new,6,city": "loaded",
            "6,f,6,city": "loaded",
            '7,"two\nlines",6,city': "loaded",
        },
        "admin_edges.csv": {
            "1,5,A": "loaded",
            '1,5,"A"': "repeated",
            "1,5,B": "loaded",
            "1,4,A": "dangling",
        },
        "roads.csv": {"id,name,ref,highway": "header", "": "bad", "9,,,path": "loaded"},
        "road_admin_edges.csv": {
            "9,7": "loaded",
            "09,7": "repeated",
            "1,7": "dangling",
        },
    }
    for file_name, lines in outcomes.items():
        (tmp_path / file_name).write_text("".join(f"{line}\n" for line in lines))
    expected_rows = [
        (file_name, n, outcomes[file_name][text], text)
        for file_name in outcomes
        for n, text in enumerate(outcomes[file_name], 1)
    ]
    target_dir = str(tmp_path / "graph")
    with caplog.at_level(logging.WARNING, "terranest"):
        assert_same_rows(
            load_graph_with_audit(spark, str(tmp_path), target_dir).drop(
                "id", "target_id"
            ),
            [row[:3] for row in expected_rows],
        )
    assert "admin_nodes.csv: skipped 3 bad records" in caplog.text
    assert_same_rows(
        read_table(spark, target_dir, "quarantined_records"),
        [r for r in expected_rows if r[2] in ("bad", "dangling")],
    )
    expected_admins = [(1, "a"), (5, "new"), (6, "f"), (7, "two\nlines")]
    assert_same_rows(
        Graph.read(spark, target_dir).admins.select("id", "name"), expected_admins
    )
    assert {
        row.id for row in read_graph_csv(spark, str(tmp_path))[ADMIN_NODES].collect()
    } == {1, 5, 6, 7}
