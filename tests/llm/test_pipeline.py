"""Test the pipeline stages end to end, and every query on an empty corpus."""

import random
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from terranest.llm.__main__ import QUERIES
from terranest.llm.corpus import TABLE_COLUMNS
from terranest.runtime import files
from terranest.runtime.parallel import run_concurrently
from tests.llm.support import (
    read_column,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)


def test_each_stage_filters_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = {n: random_text(rng, 100) for n in range(100)} | {
        100: random_text(rng, 100_000),
        None: random_text(rng, 100),
    }
    # "grubnix" is a toxic word made up for this test.
    toxic = {n: f"{random_text(rng, 100)} grubnix" for n in range(200, 230)}
    non_alphabetic = {300: None, 301: "", 302: "1 2 3"}
    duplicates = {400: clean[0].upper(), 401: apply_random_edits(rng, clean[1], 1)}
    foreign_doc = (303, random_text(rng, 100, "κα λη με ρα"))
    ids, texts = zip(
        *(clean | toxic | non_alphabetic | duplicates).items(),
        (2, clean[2]),
        foreign_doc,
    )
    columns = {
        "doc_id": ids,
        "text": texts,
        "lang": [None, *["aa"] * (len(ids) - 2), None],
    }
    columns |= {
        "source": pa.nulls(len(ids), pa.string()),
        "n_chars": pa.nulls(len(ids), pa.int64()),
    }
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    labels = {"doc_id": [*range(80), *range(200, 220)], "toxic": [0] * 80 + [1] * 20}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    expected_by_stage = [
        [*clean, 2, *toxic, *duplicates],
        [*clean, 2, *duplicates],
        [*clean],
    ]
    for (name, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage(spark, with_conflicting_columns(docs_df), str(tmp_path)).write.parquet(
            str(tmp_path / name)
        )
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert tuple(docs_df.columns) == TABLE_COLUMNS["documents"]
        assert sorted((row.doc_id for row in docs_df.collect()), key=str) == sorted(
            expected_ids, key=str
        )
    pieces = corpus_pipeline.STAGES[-1][1](
        spark, with_conflicting_columns(docs_df), str(tmp_path)
    ).collect()
    token_counts = {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert token_counts.keys() == clean.keys() and sum(
        piece.length for piece in pieces
    ) == sum(token_counts.values())


def test_stages_read_previous_output_and_intermediate_tables_are_deleted(
    spark, tiny_dir, monkeypatch
):
    input_paths = []

    def shift_ids(_spark, docs_df, _data_dir):
        input_paths.append(docs_df.inputFiles()[0])
        return docs_df.withColumn("doc_id", docs_df.doc_id + 1)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("shift", shift_ids)] * 3)
    shifted_rows = corpus_pipeline.run(spark, tiny_dir).collect()
    assert sorted(row.doc_id - 3 for row in shifted_rows) == sorted(
        read_column(tiny_dir, "documents", "doc_id")
    )
    assert [files.exists(spark, path) for path in input_paths] == [True, False, False]


def test_empty_input_produces_empty_output(spark, tiny_dir, tmp_path):
    for name in TABLE_COLUMNS:
        pq.write_table(
            pq.read_schema(f"{tiny_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    tasks = [
        partial(query, spark, str(tmp_path))
        for query in (corpus_pipeline.run, *QUERIES.values())
    ]
    assert [result.collect() for result in run_concurrently(spark, tasks)] == [
        []
    ] * len(tasks)
