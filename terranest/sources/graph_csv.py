"""Read and write the four CSV files used to export the hierarchy to a graph database.

The files follow RFC 4180: a double-quoted field may contain commas, line breaks and doubled
quotes. Backslashes and leading or trailing whitespace are treated as literal text.
"""

import functools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terranest.functions.fragments import evaluate_once
from terranest.operators.joins import union_by_name
from terranest.runtime.parallel import run_concurrently
from terranest.sources.csv_records import BYTES_PER_TASK, FIELD_PATTERN, read_records


@dataclass(frozen=True)
class GraphFile:
    """Layout of a graph CSV file: its name, header, the column each field maps to, and required columns."""

    name: str
    header: tuple[str, ...]
    columns: tuple[str, ...]
    required: tuple[str, ...]


ADMIN_NODES = GraphFile(
    "admin_nodes.csv",
    header=("id", "name", "hierarchy_level", "type"),
    columns=("id", "name", "hierarchy_level", "type"),
    required=("id",),
)
ADMIN_EDGES = GraphFile(
    "admin_edges.csv",
    header=("parent_id", "child_id", "rel_type"),
    columns=("id", "target_id", "type"),
    required=("id", "target_id", "type"),
)
ROADS = GraphFile(
    "roads.csv",
    header=("id", "name", "ref", "highway"),
    columns=("id", "name", "ref", "highway"),
    required=("id",),
)
ROAD_ADMIN_EDGES = GraphFile(
    "road_admin_edges.csv",
    header=("road_id", "admin_osm_id"),
    columns=("id", "target_id"),
    required=("id", "target_id"),
)
GRAPH_FILES = (ADMIN_NODES, ADMIN_EDGES, ROADS, ROAD_ADMIN_EDGES)
VERTEX_FILES = (ADMIN_NODES, ROADS)

RECORD_TYPES = {
    "id": "bigint",
    "target_id": "bigint",
    "name": "string",
    "hierarchy_level": "int",
    "type": "string",
    "ref": "string",
    "highway": "string",
}

type GraphRecords = Mapping[GraphFile, DataFrame]

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_UNQUOTED_FIELDS = f"""transform(
    regexp_extract_all(concat(record_text, ','), r'{FIELD_PATTERN},', 1),
    field -> IF(startswith(field, '"'), replace(substring(field, 2, length(field) - 2), '""', '"'), field))"""


def parse_records(
    records: DataFrame, graph_files: Sequence[GraphFile] = GRAPH_FILES
) -> DataFrame:
    """Parse the given files' ``record_id``, ``file_name``, ``record_text`` rows into typed columns and a ``status``.

    The status is ``header``, ``bad`` or ``ok``; the typed columns are null unless it is ``ok``. A record
    is bad if it has malformed quoting, the wrong number of fields or a missing required value.
    """

    def case_by_file(branch_sql: Callable[[GraphFile], object]) -> str:
        branches = " ".join(
            f"WHEN '{file.name}' THEN {branch_sql(file)}" for file in graph_files
        )
        return f"CASE file_name {branches} END"

    def build_column_expr(column: str) -> str:
        position = case_by_file(
            lambda file: file.columns.index(column) if column in file.columns else -1
        )
        return f"{_cast_integer(f'get(fields, {position})', RECORD_TYPES[column])} AS {column}"

    fields = f"IF({case_by_file(_is_well_formed)}, {_UNQUOTED_FIELDS}, NULL)"
    status = f"""CASE WHEN record_text = {case_by_file(lambda file: repr(",".join(file.header)))} THEN 'header'
                      WHEN {case_by_file(_has_required_fields)} THEN 'ok'
                      ELSE 'bad' END"""
    masked_columns = (
        f"IF(status = 'ok', {column}, NULL) AS {column}" for column in RECORD_TYPES
    )
    return (
        records.filter(F.col("file_name").isin([file.name for file in graph_files]))
        .withColumn("fields", F.expr(evaluate_once(fields)))
        .selectExpr(
            "*",
            f"inline(array(struct({', '.join(map(build_column_expr, RECORD_TYPES))})))",
        )
        .withColumn("status", F.expr(status))
        .selectExpr("record_id", "file_name", "status", *masked_columns)
    )


def filter_valid_records(records: DataFrame) -> GraphRecords:
    """Return the ``ok`` records as one typed DataFrame per file. ``sequence`` gives the write order."""
    return {file: _parse_valid_records(records, file) for file in GRAPH_FILES}


def write_graph_csv(records: GraphRecords, folder: str) -> None:
    """Overwrite the four CSV outputs. Each is a directory of part files that all start with the header."""

    def write(file: GraphFile) -> None:
        df = records[file].select(*file.columns).toDF(*file.header)
        df.write.mode("overwrite").options(**_CSV_OPTIONS, lineSep="\n").csv(
            f"{folder}/{file.name}"
        )

    run_concurrently(
        records[ROADS].sparkSession,
        [functools.partial(write, file) for file in GRAPH_FILES],
    )


def read_file(
    spark: SparkSession,
    folder: str,
    file: GraphFile,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Read one graph CSV file, or its directory of part files, as raw records for ``parse_records``."""
    return read_records(spark, f"{folder}/{file.name}", bytes_per_task).withColumn(
        "file_name", F.lit(file.name)
    )


def read_graph_csv(spark: SparkSession, folder: str) -> GraphRecords:
    """Read the four files or part-file directories, dropping headers and bad records like ``filter_valid_records``."""

    def read(file: GraphFile) -> DataFrame:
        return _parse_valid_records(read_file(spark, folder, file), file)

    return dict(
        zip(
            GRAPH_FILES,
            run_concurrently(
                spark, [functools.partial(read, file) for file in GRAPH_FILES]
            ),
        )
    )


def list_records(records: GraphRecords) -> DataFrame:
    """Union the records of all files under a common schema, with a ``file_name`` column."""
    df = union_by_name(
        records[file].selectExpr(f"'{file.name}' AS file_name", *file.columns)
        for file in GRAPH_FILES
    )
    return df.select("file_name", *RECORD_TYPES)


def _parse_valid_records(records: DataFrame, file: GraphFile) -> DataFrame:
    return (
        parse_records(records, [file])
        .filter("status = 'ok'")
        .selectExpr(*file.columns, "record_id AS sequence")
    )


def _cast_integer(expr: str, data_type: str) -> str:
    if data_type == "string":
        return f"IF({expr} = '', NULL, {expr})"
    return rf"IF({expr} RLIKE r'\A-?[0-9]+\z', try_cast({expr} AS {data_type}), NULL)"


def _is_well_formed(file: GraphFile) -> str:
    record_pattern = ",".join([FIELD_PATTERN] * len(file.header))
    return rf"record_text RLIKE r'\A{record_pattern}\z'"


def _has_required_fields(file: GraphFile) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in file.required)
