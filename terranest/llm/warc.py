"""WARC web archive source and sink. Each task reads or writes whole files, streaming records sequentially."""

import functools
import io
import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terranest.llm.batches import CHUNK_BYTES, map_in_chunks, sanitize_text
from terranest.llm.warc_records import (
    build_gzip_record,
    scan_records,
    format_sha1_digest,
)
from terranest.operators.joins import skew_safe_join
from terranest.runtime import files
from terranest.runtime.scratch import materialise
from terranest.runtime.storage import Storage

RECORD_SCHEMA = (
    "file string, offset bigint, status string, fields map<string, string>, http_head string, "
    "payload binary, payload_bytes bigint, payload_digest string"
)
# Standard WARC profile for revisit records whose payload is identical to that of the referenced record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    level: int = 3,
) -> None:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new or empty folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    is written as a response and the rest as revisit records without a payload. Only duplicate payloads
    are joined back to the pages, so the pages are not shuffled as long as that side measures as small.

    A null ``html`` is written as an empty payload. A null ``url`` or ``page_id`` omits that header
    field, and a null id sorts lowest. Every row produces a record, and rows tied for the largest id
    are all responses. Empty input writes no files, and other columns are ignored.
    """
    spark = pages.sparkSession
    storage = Storage.of(spark, folder)
    output_folder = files.create_folder(spark, folder)
    rows = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        sanitize_text("html").cast("binary").alias("payload"),
    )
    rows = rows.withColumns(
        {"url": F.make_valid_utf8("url"), "content": F.unhex(F.sha2("payload", 256))}
    )
    duplicate_payloads = materialise(
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = functools.partial(
        _write_file, storage=storage, folder=output_folder, date=date, level=level
    )
    records = skew_safe_join(rows, duplicate_payloads, "content", "left")
    map_in_chunks(records, "payload", write_partition, "file string").write.format(
        "noop"
    ).save(mode="append")


def read_archives(
    spark: SparkSession, path: str, max_payload_bytes: int = 256 << 20
) -> DataFrame:
    """Read the records of the ``.warc.gz`` files at a file path, folder or glob into ``RECORD_SCHEMA``.

    ``fields`` holds the header fields, keyed by lower-case name. Payload size and digest are computed
    from the bytes stored in the record. Payloads over ``max_payload_bytes`` are verified but returned
    as null. Corrupt records never fail the job; ``status`` is either ``ok`` or one of ``bad_gzip``,
    ``truncated``, ``bad_header``, ``bad_length``, ``bad_block_digest`` or ``bad_payload_digest``.
    """
    storage = Storage.of(spark, path)
    schema = StructType.fromDDL(RECORD_SCHEMA)
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    read_partition = functools.partial(
        _read_files,
        storage=storage,
        schema=to_arrow_schema(schema),
        largest=max_payload_bytes,
    )
    return listing.select("_metadata.file_path").mapInArrow(read_partition, schema)


def resolve_archived_pages(records: DataFrame) -> DataFrame:
    """Return one row per response, revisit or corrupt record, resolving revisits to their original payload.

    The output has ``page_id``, the full payload's ``payload_bytes`` and ``payload_digest`` (without
    the algorithm prefix), ``record_type``, ``refers_to`` (a revisit's original page), ``url`` and
    ``status``. A revisit whose response is missing or corrupt gets the status ``no_original``.
    """
    metadata = materialise(
        records.selectExpr(
            "try_cast(fields['page-id'] AS bigint) AS page_id",
            "fields['warc-type'] AS record_type",
            "if(record_type = 'revisit', fields['warc-refers-to'], fields['warc-record-id']) AS holder",
            "struct(payload_bytes, substring_index(payload_digest, ':', -1) AS payload_digest) AS own",
            "fields['warc-target-uri'] AS url",
            "status",
        ).where("record_type IN ('response', 'revisit') OR status != 'ok'")
    )
    responses = metadata.where("record_type = 'response' AND status = 'ok'").groupBy(
        "holder"
    )
    originals = responses.agg(
        F.max("page_id").alias("refers_to"), F.max("own").alias("full")
    )
    revisits = skew_safe_join(
        metadata.where("record_type = 'revisit'"), originals, "holder", "left"
    )
    resolved_revisits = revisits.withColumn(
        "status", F.expr("if(full IS NULL AND status = 'ok', 'no_original', status)")
    )
    non_revisits = metadata.where("record_type IS DISTINCT FROM 'revisit'").withColumn(
        "full", F.col("own")
    )
    return resolved_revisits.unionByName(non_revisits, allowMissingColumns=True).select(
        "page_id", "full.*", "record_type", "refers_to", "url", "status"
    )


def _write_file(
    batches: Iterator[pa.RecordBatch],
    storage: Storage,
    folder: str,
    date: str,
    level: int,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    path = f"{folder}/pages-{TaskContext.get().partitionId():08d}.warc.gz"
    with storage.create(path) as file:
        for batch in itertools.chain([first_batch], batches):
            for page in batch.to_struct_array():
                file.write(_build_page_record(**page.as_py(), date=date, level=level))
    yield pa.record_batch({"file": [path]})


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: bytes,
    original: int | None,
    date: str,
    level: int,
) -> bytes:
    def build_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{record_page_id} {content.hex()}').urn}>"

    is_revisit = original is not None and original != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url),
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(original) if is_revisit else None,
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return build_gzip_record(
        fields,
        _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload),
        level,
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], storage: Storage, schema: pa.Schema, largest: int
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        with io.BufferedReader(storage.open(path), CHUNK_BYTES) as file:
            buffer, buffered_bytes = [], 0
            for record in scan_records(file, largest):
                buffer.append({"file": path, **record})
                buffered_bytes += record.get("payload_bytes", 0)
                if buffered_bytes >= CHUNK_BYTES or len(buffer) >= 1000:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, schema)
