"""Read OSM PBF extracts into DataFrames.

An extract is either one or more ``.osm.pbf`` files, given as a file, directory or glob pattern, or a
``.parquet`` table containing the blocks of such files. Blocks are compressed independently, so they
are the unit of parallelism and a single file can be decoded across the whole cluster.
"""

import functools
import itertools
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terranest.runtime import files
from terranest.runtime.parallel import repartition_if_few_files
from terranest.runtime.scratch import (
    materialise_with_aggregate,
    materialise_partitioned,
)
from terranest.runtime.storage import Storage
from terranest.schemas import LAST_EDIT_FIELDS, MEMBERS_TYPE, TABLE_SCHEMAS, TAGS_TYPE
from terranest.sources.pbf_block import LENGTH_BYTES, decode_block, read_blob_header
from terranest.sources.tables import ELEMENT_TYPES, Elements

ELEMENT_SCHEMA = (
    "element_type string, id bigint, lon double, lat double, refs array<bigint>, "
    f"members {MEMBERS_TYPE}, tags {TAGS_TYPE}, {LAST_EDIT_FIELDS}"
)
BYTES_PER_TASK = 16 << 20

_USUAL_HEADER, _LARGEST_HEADER = 256, 64 << 10
_DECODING_ERRORS = (ValueError, IndexError, KeyError, TypeError, zlib.error)


def scan_extract(spark: SparkSession, path: str) -> DataFrame:
    """Return all elements of an extract in ``ELEMENT_SCHEMA``, without deduplicating across files."""
    return decode_blocks(read_blocks(spark, path))


def read_extract(spark: SparkSession, path: str) -> Elements:
    """Decode an extract once and return its node, way and relation tables."""
    tables = materialise_partitioned(
        scan_extract(spark, path), "element_type", ELEMENT_TYPES
    )
    return Elements(*tables).conformed()


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw blocks of an extract.

    Raises ``FileNotFoundError`` eagerly if there is no extract at ``path``, and ``ValueError`` if it
    is on a filesystem that tasks cannot open.
    """
    if _is_block_table(path):
        _extract_files(spark, path)
        return repartition_if_few_files(
            spark.read.schema(TABLE_SCHEMAS["osm_pbf_blocks"]).parquet(path)
        )
    storage = Storage.of(spark, path)
    file_names = _extract_files(spark, path).inputFiles()
    block_index, total_bytes = materialise_with_aggregate(
        spark.createDataFrame(pa.table({"file_name": file_names})).mapInArrow(
            functools.partial(_index_file_blocks, storage=storage),
            "file_name string, block_id bigint, size bigint",
        ),
        F.sum("size"),
    )
    num_partitions = max(
        total_bytes // BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    sorted_index = block_index.repartitionByRange(
        num_partitions, "file_name", "block_id"
    ).sortWithinPartitions("file_name", "block_id")
    return sorted_index.mapInArrow(
        functools.partial(_fetch_blocks, storage=storage),
        TABLE_SCHEMAS["osm_pbf_blocks"],
    )


def decode_blocks(blocks: DataFrame) -> DataFrame:
    """Decode blocks into elements. A malformed block fails the job with an error that identifies it."""
    schema = StructType.fromDDL(ELEMENT_SCHEMA)
    return blocks.mapInArrow(
        functools.partial(_decode_batches, schema=to_arrow_schema(schema)), schema
    )


def extract_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash that changes when a file in the extract is added, removed or rewritten."""
    listing = _extract_files(spark, path)
    return listing.selectExpr(
        "string(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def _is_block_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _extract_files(spark: SparkSession, path: str) -> DataFrame:
    if files.glob_paths(spark, path):
        glob_filter = "*" if _is_block_table(path) else "*.pbf"
        listing = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", glob_filter)
            .load(path)
        )
        if listing.inputFiles():
            return listing
    raise FileNotFoundError(f"no map extract at {path}")


def _index_file_blocks(
    batches: Iterator[pa.RecordBatch], storage: Storage
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name in batch["file_name"].to_pylist():
            try:
                with storage.open(file_name) as file:
                    offsets, sizes = zip(*_iter_block_extents(file))
            except _DECODING_ERRORS as error:
                raise ValueError(
                    f"{file_name} is not a well-formed map extract: {error}"
                ) from error
            yield pa.record_batch(
                {
                    "file_name": [file_name] * len(sizes),
                    "block_id": offsets,
                    "size": sizes,
                }
            )


def _iter_block_extents(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Yield the offset and size of each block by parsing the headers and skipping the payloads."""
    offset, file_size = 0, file.size()
    while offset < file_size:
        prefix = file.read_at(_USUAL_HEADER, offset)
        header_size = int.from_bytes(prefix[:LENGTH_BYTES])
        if header_size > _LARGEST_HEADER:
            raise ValueError(f"no block starts at byte {offset}")
        if len(prefix) < LENGTH_BYTES + header_size:
            prefix = file.read_at(LENGTH_BYTES + header_size, offset)
        block_type, blob_size = read_blob_header(prefix[LENGTH_BYTES:][:header_size])
        block_size = LENGTH_BYTES + header_size + blob_size
        if offset == 0 and block_type != b"OSMHeader":
            raise ValueError("the first block is not a header")
        if blob_size < 0 or offset + block_size > file_size:
            raise ValueError(f"the block at byte {offset} is cut short")
        yield offset, block_size
        offset += block_size


def _fetch_blocks(
    batches: Iterator[pa.RecordBatch], storage: Storage
) -> Iterator[pa.RecordBatch]:
    extents = (extent for batch in batches for extent in batch.to_pylist())
    for file_name, file_extents in itertools.groupby(
        extents, key=lambda extent: extent["file_name"]
    ):
        with storage.open(file_name) as file:
            for extent in file_extents:
                payload = file.read_at(extent["size"], extent["block_id"])
                yield pa.record_batch(
                    {
                        "block_id": [extent["block_id"]],
                        "file_name": [file_name],
                        "payload": [payload],
                    }
                )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, file_name, payload in zip(
            batch["block_id"], batch["file_name"], batch["payload"]
        ):
            try:
                for element_type, columns in decode_block(payload.as_py()):
                    num_rows = len(columns["id"])
                    columns["element_type"] = pa.repeat(element_type, num_rows)
                    arrays = [
                        columns.get(field.name) or pa.nulls(num_rows, field.type)
                        for field in schema
                    ]
                    yield pa.record_batch(arrays, schema=schema)
            except _DECODING_ERRORS as error:
                raise ValueError(
                    f"block {block_id} of {file_name} is not well-formed: {error}"
                ) from error
