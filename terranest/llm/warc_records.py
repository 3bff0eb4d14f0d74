"""Serialise and parse web archive (WARC, ISO 28500) records, each stored as a separate gzip member."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_END = b"\r\n\r\n"
_COMPRESSED_READ_BYTES = 1 << 13
_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 20
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format."""
    return _format_digest(hashlib.sha1(data))


def build_gzip_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialise a record as a gzip member, omitting ``None`` fields and adding the block's length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, _RECORD_END]),
        level,
        _GZIP_WBITS,
    )


def scan_records(file: io.BufferedIOBase, max_payload_bytes: int) -> Iterator[dict]:
    """Yield an archive's records in file order, each with its ``offset`` and ``status``.

    A contiguous byte range that fails to decompress yields one row, and reading resumes at the next
    valid gzip member.
    """
    offset, in_corrupt_range = 0, False
    while file.read(1):
        file.seek(offset)
        member = io.BufferedReader(_GzipMemberReader(file))
        try:
            record = _read_record(member, max_payload_bytes)
            while member.read(_COMPRESSED_READ_BYTES):
                pass
        except (zlib.error, EOFError) as error:
            if not in_corrupt_range:
                yield {
                    "offset": offset,
                    "status": (
                        "truncated" if isinstance(error, EOFError) else "bad_gzip"
                    ),
                }
            in_corrupt_range = True
            _seek_next_member(file, offset + 1)
        else:
            yield {"offset": offset, **record}
            in_corrupt_range = False
        offset = file.tell()


class _GzipMemberReader(io.RawIOBase):
    """Streams and decompresses the gzip member at the file's position. Once read, the file is positioned just past it."""

    def __init__(self, file: io.BufferedIOBase):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                _COMPRESSED_READ_BYTES
            )
            if not compressed:
                raise EOFError("the file ends within a gzip member")
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(data)] = data
        return len(data)


def _seek_next_member(file: io.BufferedIOBase, offset: int) -> None:
    """Seek to the next gzip magic number at or after ``offset``, or to EOF if there is none."""
    while True:
        file.seek(offset)
        data = file.read(_COMPRESSED_READ_BYTES)
        if (magic_idx := data.find(_GZIP_MAGIC)) >= 0:
            file.seek(offset + magic_idx)
        if magic_idx >= 0 or len(data) < _COMPRESSED_READ_BYTES:
            return
        offset += len(data) - len(_GZIP_MAGIC)


def _read_record(member: io.BufferedReader, max_payload_bytes: int) -> dict:
    header = _read_header(member, _MAX_HEADER_BYTES)
    fields = _fields(header)
    content_length = fields.get("content-length", "")
    if (
        not header.startswith(b"WARC/")
        or not content_length.isdecimal()
        or len(content_length) > 18
    ):
        return {"status": "bad_header"}

    remaining = int(content_length)
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_header = (
        _read_header(member, min(remaining, _MAX_HEADER_BYTES)) if is_http else b""
    )
    block_hash = _create_hasher(fields.get("warc-block-digest"))
    payload_hash = _create_hasher(fields.get("warc-payload-digest"))
    block_hash.update(http_header)
    payload_bytes = remaining = remaining - len(http_header)
    chunks = []
    while chunk := member.read(min(remaining, _CHUNK_BYTES)):
        block_hash.update(chunk)
        payload_hash.update(chunk)
        remaining -= len(chunk)
        if payload_bytes <= max_payload_bytes:
            chunks.append(chunk)

    # The payload digest of a revisit or segment covers bytes stored in other records, so it can't be verified here.
    has_full_payload = (
        fields.get("warc-type") != "revisit" and "warc-segment-number" not in fields
    )
    if remaining or member.read(len(_RECORD_END) + 1) != _RECORD_END:
        status = "bad_length"
    elif not _digest_matches(fields.get("warc-block-digest"), block_hash):
        status = "bad_block_digest"
    elif has_full_payload and not _digest_matches(
        fields.get("warc-payload-digest"), payload_hash
    ):
        status = "bad_payload_digest"
    else:
        status = "ok"
    return {
        "status": status,
        "fields": fields,
        "http_head": http_header.decode("latin-1") if is_http else None,
        "payload": b"".join(chunks) if payload_bytes <= max_payload_bytes else None,
        "payload_bytes": payload_bytes - remaining,
        "payload_digest": _format_digest(payload_hash),
    }


def _read_header(member: io.BufferedReader, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, but no more than ``max_bytes`` bytes."""
    header = bytearray()
    while line := member.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    split_lines = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.strip().lower(): value.strip(" \t")
        for name, colon, value in split_lines
        if colon
    }


def _parse_digest_algorithm(expected_digest: str | None) -> str:
    return (expected_digest or "").partition(":")[0].lower().replace("-", "")


def _create_hasher(expected_digest: str | None):
    return hashlib.new(
        _parse_digest_algorithm(expected_digest)
        if _parse_digest_algorithm(expected_digest) in _DIGEST_ALGORITHMS
        else "sha1"
    )


def _format_digest(hasher) -> str:
    return f"{hasher.name}:{base64.b32encode(hasher.digest()).decode()}"


def _digest_matches(expected_digest: str | None, hasher) -> bool:
    """Check a base32 or hex digest against the computed one. A missing digest or unsupported algorithm passes."""
    if _parse_digest_algorithm(expected_digest) != hasher.name:
        return True
    value = expected_digest.partition(":")[2].rstrip("=")
    return (
        value.upper() == _format_digest(hasher).partition(":")[2].rstrip("=")
        or value.lower() == hasher.hexdigest()
    )
