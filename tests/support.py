"""Helpers for building small test tables and comparing results, ignoring row order and floating-point error."""

import cmath
import contextlib
import functools
import itertools
import math
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terranest.schemas import TABLE_SCHEMAS
from terranest.sources.tables import Elements
from terranest.statements import statement

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)

type Ring = Sequence[tuple[float, float]]


def shape(kind: str, parts: Sequence[Sequence[Ring]]) -> dict:
    xs, ys = zip(
        *(map(float, vertex) for part in parts for ring in part for vertex in ring)
    )
    nested_parts = [
        [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in part]
        for part in parts
    ]
    return {
        "kind": kind,
        "parts": nested_parts,
        "xmin": min(xs),
        "ymin": min(ys),
        "xmax": max(xs),
        "ymax": max(ys),
    }


def point(x: float, y: float) -> dict:
    return shape("point", [[[(x, y)]]])


def line(*vertices: tuple[float, float]) -> dict:
    return shape("line", [[vertices]])


def area(*polygons: Sequence[Ring]) -> dict:
    """Build an area geometry from polygons, each a shell followed by its holes. Rings are closed automatically."""
    return shape(
        "area", [[[*ring, ring[0]] for ring in polygon] for polygon in polygons]
    )


def rectangle_ring(west: float, south: float, east: float, north: float) -> Ring:
    return [(west, south), (east, south), (east, north), (west, north)]


def box(*bounds: float) -> dict:
    return area([rectangle_ring(*bounds)])


def random_star_polygon(
    rng: random.Random,
    x: float,
    y: float,
    radius: float,
    n_vertices: int,
    holed: bool = False,
) -> dict:
    """Generate a random star-shaped polygon around (x, y), optionally with a hole at the centre."""

    def random_ring(max_radius: float) -> Ring:
        offsets = [
            cmath.rect(max_radius * rng.uniform(0.5, 1), math.tau * i / n_vertices)
            for i in range(n_vertices)
        ]
        return [
            (round(x + offset.real, 7), round(y + offset.imag, 7))
            for offset in offsets[:: rng.choice([1, -1])]
        ]

    return area(
        [random_ring(radius), random_ring(radius / 4)]
        if holed
        else [random_ring(radius)]
    )


def get_rings(geom: dict) -> list[Ring]:
    return [
        [(vertex["x"], vertex["y"]) for vertex in ring]
        for part in geom["parts"]
        for ring in part
    ]


def metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    x1, y1, x2, y2 = map(math.radians, (*a, *b))
    haversine = (
        math.sin((y2 - y1) / 2) ** 2
        + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    )
    return 2 * 6371008.8 * math.asin(min(1, math.sqrt(haversine)))


def normal(text: str | None) -> str | None:
    return text and text.strip(" ").lower()


@functools.cache
def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns. ``schema`` is a table name or DDL string."""
    resolved_schema = arrow_schema(TABLE_SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(
        [
            r if isinstance(r, dict) else dict(zip(resolved_schema.names, r))
            for r in rows
        ],
        resolved_schema,
    )


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def build_elements(
    spark: SparkSession, outlines: Sequence[Sequence[Ring]], levels: Sequence[int] = ()
) -> Elements:
    """Build OSM elements with one administrative relation per outline, with IDs from 1. Identical lines share a way."""
    node_ids, way_ids, relations = {}, {}, []
    for relation_id, (lines, level) in enumerate(
        itertools.zip_longest(outlines, levels), 1
    ):
        refs = [
            tuple(node_ids.setdefault(vertex, len(node_ids) + 1) for vertex in vertices)
            for vertices in lines
        ]
        members = [
            {
                "type": "way",
                "ref": way_ids.setdefault(way, len(way_ids) + 1),
                "role": "",
            }
            for way in refs
        ]
        relations.append(
            (
                relation_id,
                members,
                {"boundary": "administrative", "admin_level": str(level or 2)},
            )
        )
    return Elements(
        create_df(
            spark,
            "osm_nodes",
            [(node_id, *vertex, {}) for vertex, node_id in node_ids.items()],
        ),
        create_df(
            spark, "osm_ways", [(way_id, refs, {}) for refs, way_id in way_ids.items()]
        ),
        create_df(spark, "osm_relations", relations),
    )


def write_folder(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(arrow_table(table_name, rows), folder / f"{table_name}.parquet")
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist(
        maps_as_pydicts="strict"
    )


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def track_parquet_writes(monkeypatch) -> list[tuple[Path, int]]:
    """Patch the Parquet writer and return a list that records the folder and row count of each subsequent write."""
    writes = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        folder = Path(path.removeprefix("file:"))
        writes.append(
            (
                folder,
                sum(pq.read_metadata(part).num_rows for part in folder.rglob("part-*")),
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return writes


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_statement(name: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            if (path := Path(folder, f"{table}.parquet")).exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
            else:
                connection.register(table, arrow_table(table, []))
        return connection.sql(statement(name)).to_arrow_table()


def list_features_via_sql(folder: str) -> list[tuple]:
    """List all features that the reference SQL statements extract from the OSM elements in a folder."""
    bbox_columns = ["xmin", "ymin", "xmax", "ymax"]
    lines_by_id = {
        row["id"]: row for row in collect_records(run_statement("way_lines", folder))
    }
    rows = itertools.chain(
        (
            {"table": "osm_boundaries", "kind": "area"} | row
            for row in collect_records(run_statement("extract_boundaries", folder))
        ),
        (
            {"table": "osm_places", "category": row["place"]} | row
            for row in collect_records(run_statement("extract_places", folder))
        ),
        (
            {"table": "osm_roads", "kind": "line", "category": row["highway"]}
            | lines_by_id[row["id"]]
            | row
            for row in collect_records(run_statement("extract_roads", folder))
        ),
    )
    columns = [
        "table",
        "id",
        "hierarchy_level",
        "category",
        "name",
        "ref",
        "n_tags",
        "kind",
        *bbox_columns,
    ]
    return [tuple(map(row.get, columns)) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that two DataFrames, Arrow tables or lists of tuples hold the same rows (with duplicates) in any order."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _close(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def _sorted_rows(rows) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        return repr([None if isinstance(v, float) else v for v in row]), [
            v for v in row if isinstance(v, float)
        ]

    if isinstance(rows, DataFrame | pa.Table):
        rows = [row.values() for row in collect_records(rows)]
    utc_rows = (
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)
        for row in rows
    )
    return sorted(utc_rows, key=floats_last_key)


def _close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
