"""Split CSV files into records in parallel by byte range, with support for multiline quoted fields.

A record ends at the first line feed outside a quoted field. If its quoting violates RFC 4180, or is
not closed within ``MAX_RECORD_BYTES``, the record is limited to its first line, so an unbalanced
quote never corrupts another record. Only a line with an odd number of quotes can open or close a
multiline record, so each task can find its first record boundary with a short lookbehind.
"""

import functools
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terranest.runtime import files
from terranest.runtime.arrays import append_columns
from terranest.runtime.scratch import materialise
from terranest.runtime.storage import Storage

BYTES_PER_TASK = 16 << 20
MAX_RECORD_BYTES = 1 << 20
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",\r\n]*+)'

_VALID_RECORD_PATTERN = re.compile(
    rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+(?:\r?\n)?".replace('("', '(?:"').encode()
)
_RECORD_SCHEMA = (
    "line_no bigint, n_lines bigint, record_text binary, path string, start bigint"
)


def read_records(
    spark: SparkSession, path: str, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Read a file or directory into rows of ``record_text`` (without the line terminator) and ``n_lines``.

    ``record_id`` is a struct that sorts by file path, then by position in the file.
    """
    read_ranges = functools.partial(
        _read_byte_ranges, storage=Storage.of(spark, path), size=bytes_per_task
    )
    listing = spark.read.format("binaryFile").load(path).filter("length > 0")
    splits = listing.selectExpr(
        "_metadata.file_path",
        f"explode(sequence(0L, length - 1, {bytes_per_task}L)) AS start",
    )
    if num_full_splits := files.size(spark, path) // bytes_per_task:
        splits = splits.repartition(num_full_splits + 1)
    return splits.mapInArrow(read_ranges, _RECORD_SCHEMA).selectExpr(
        "struct(path, start, line_no) AS record_id",
        "n_lines",
        "make_valid_utf8(string(record_text)) AS record_text",
    )


def with_line_numbers(records: DataFrame, per: str) -> DataFrame:
    """Replace ``record_id`` with the record's 1-based starting line number within each group of column ``per``."""
    records = materialise(records.select("*", "record_id.path", "record_id.start"))
    range_key = [per, "path", "start"]
    line_offset = F.sum("lines").over(
        Window.partitionBy(per).orderBy("path", "start")
    ) - F.col("lines")
    ranges = (
        records.groupBy(*range_key)
        .agg(F.sum("n_lines").alias("lines"))
        .select(*range_key, line_offset.alias("before"))
    )
    numbered = records.join(ranges, range_key).withColumn(
        "record_id", F.expr("before + record_id.line_no")
    )
    return numbered.drop("path", "start", "before")


def read_byte_range(
    file: pa.NativeFile, start: int, end: int, longest: int = MAX_RECORD_BYTES
) -> pa.RecordBatch:
    """Read the records that begin in ``[start, end)``. ``line_no`` is 1 for the first record in the range."""
    lookbehind, lookahead = 2 * longest, 2 * longest
    while True:
        read_offset = max(start - lookbehind, 0)
        data = file.read_at(
            min(end + lookahead, file.size()) - read_offset, read_offset
        )
        line_offsets = np.r_[
            0,
            np.flatnonzero(np.frombuffer(data, np.uint8)[:-1] == ord("\n")) + 1,
            len(data),
        ]
        spans, is_unambiguous = _find_multiline_spans(
            data, line_offsets, start - read_offset, longest
        )
        if read_offset and not is_unambiguous:
            lookbehind *= 2
        elif line_offsets[-2] < end - read_offset and end + lookahead < file.size():
            lookahead *= 2
        else:
            break

    is_record_start = np.ones(len(line_offsets), bool)
    for first, last in spans:
        is_record_start[first + 1 : last + 1] = False
    start_lines = np.flatnonzero(is_record_start)
    first, last = np.searchsorted(
        line_offsets[start_lines[:-1]], [start - read_offset, end - read_offset]
    )
    start_lines = start_lines[first : last + 1]
    byte_array = np.frombuffer(data, np.uint8)
    starts = line_offsets[start_lines[:-1]]
    ends = line_offsets[start_lines[1:]]
    has_newline = byte_array[ends - 1] == ord("\n")
    ends = (
        ends
        - has_newline
        - (has_newline & (ends - starts > 1) & (byte_array[ends - 2] == ord("\r")))
    )
    offsets = pa.py_buffer(
        np.r_[0, np.column_stack([starts, ends]).ravel()].astype(np.int32)
    )
    gaps_and_records = pa.Array.from_buffers(
        pa.binary(), 2 * len(starts), [None, offsets, pa.py_buffer(data)]
    )
    texts = gaps_and_records.take(np.arange(1, len(gaps_and_records), 2))
    return pa.record_batch(
        {
            "line_no": start_lines[:-1] - start_lines[0] + 1,
            "n_lines": np.diff(start_lines),
            "record_text": texts,
        }
    )


def _find_multiline_spans(
    data: bytes, line_offsets: np.ndarray, start: int, longest: int
) -> tuple[list[tuple[int, int]], bool]:
    """Return each multiline record's first and last line, and whether the spans from ``start`` on are unambiguous.

    A line may match both the end of one record and the start of another. Such lines form a chain and
    are paired from its first line, so the chain that reaches ``start`` must be fully within ``data``.
    """
    quote_counts = np.searchsorted(
        np.flatnonzero(np.frombuffer(data, np.uint8) == ord('"')), line_offsets
    )
    spans = []
    chain_offset = None
    is_unambiguous = True
    for first, last in itertools.pairwise(
        np.flatnonzero(np.diff(quote_counts) % 2).tolist()
    ):
        span_start = line_offsets[first]
        span_end = line_offsets[last + 1]
        if span_end - span_start > longest or not _VALID_RECORD_PATTERN.fullmatch(
            data, span_start, span_end
        ):
            chain_offset = None
            continue
        chain_offset = line_offsets[first + 1] if chain_offset is None else chain_offset
        is_unambiguous &= not (
            span_start < start < span_end and chain_offset <= longest
        )
        if not spans or spans[-1][1] != first:
            spans.append((first, last))
    return spans, is_unambiguous


def _read_byte_ranges(
    batches: Iterator[pa.RecordBatch], storage: Storage, size: int
) -> Iterator[pa.RecordBatch]:
    for path, start in (row.values() for batch in batches for row in batch.to_pylist()):
        with storage.open(path) as file:
            records = read_byte_range(file, start, start + size)
        for chunk in pa.Table.from_batches([records]).to_batches(max_chunksize=50_000):
            yield append_columns(
                chunk,
                {
                    "path": pa.repeat(path, len(chunk)),
                    "start": pa.repeat(start, len(chunk)),
                },
            )
