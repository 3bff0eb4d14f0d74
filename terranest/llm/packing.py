"""Harmonic bin packing of tokenised documents into fixed-capacity sequences.

A piece with more than ``capacity / (k + 1)`` and at most ``capacity / k`` tokens is in size class
``k``, and a sequence of that class holds exactly ``k`` pieces. Each task only needs one open
sequence per class and is independent of other tasks, so the tokens are never shuffled.
"""

import functools
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from terranest.llm.batches import map_in_chunks, with_deterministic_order, sanitize_text

_INTEGER_COLUMNS = (
    "doc_id",
    "doc_tokens",
    "start",
    "length",
    "sequence_id",
    "offset",
    "size_class",
)
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)


def pack(
    documents: DataFrame,
    capacity: int = 4096,
    classes: int = 64,
    slack: int = 8,
    id_bytes: int = 4,
    encode: Callable[[pa.Array], pa.Array] | None = None,
) -> DataFrame:
    """Split documents (``doc_id``, packed ``ids``) into pieces and assign each piece to a sequence.

    If ``encode`` is given, documents have a ``text`` column instead, which is tokenised in the packing task.

    Returns one row per piece: ``doc_id``, ``doc_tokens``, the ``start`` and ``length`` of its ``ids``
    in the document, its ``sequence_id``, its ``offset`` in that sequence (pieces are contiguous), and
    the sequence's ``size_class``. Sequence ids are unique but not consecutive.

    A piece that would leave more than ``slack`` tokens of its slot unused is split to exactly fill a
    slot of the next class, and the remainder goes to a class with much smaller slots. Pieces too short
    for any of the ``classes``, and pieces in sequences still open at the end of a task, are
    concatenated into sequences with a null size class.

    Each row is packed independently, including duplicates and rows with a null ``doc_id``. Null or
    empty ``ids`` produce no pieces, empty input produces empty output, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    content = sanitize_text("text") if encode else F.col("ids")
    ordered_df = with_deterministic_order(
        documents.select(F.col("doc_id").cast("bigint"), content.alias("content"))
    )
    sizes = {
        "capacity": capacity,
        "classes": classes,
        "slack": slack,
        "id_bytes": id_bytes,
    }
    return map_in_chunks(
        ordered_df,
        "content",
        functools.partial(_pack_partition, encode, **sizes),
        from_arrow_schema(_PIECES_SCHEMA),
    )


def _pack_partition(
    encode: Callable | None, batches: Iterator[pa.RecordBatch], **sizes: int
) -> Iterator[pa.RecordBatch]:
    packer = _Packer(TaskContext.get().partitionId() << 32, **sizes)
    for doc_ids, content in (batch.columns for batch in batches):
        for doc_id, ids in zip(
            doc_ids.to_pylist(), (encode(content) if encode else content).to_pylist()
        ):
            packer.add(doc_id, ids or b"")
        yield packer.take_placed()
    packer.finish()
    yield packer.take_placed()


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: memoryview


class _Packer:
    """Packing state for a single task, with one open sequence per size class."""

    def __init__(
        self,
        first_sequence_id: int,
        capacity: int,
        classes: int,
        slack: int,
        id_bytes: int,
    ):
        self._sequence = first_sequence_id
        self._capacity = capacity
        self._classes = classes
        self._slack, self._id_bytes = slack, id_bytes
        self._open: dict[int | None, list[_Piece]] = defaultdict(list)
        self._room = capacity
        self._placed: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        num_tokens = len(ids) // self._id_bytes
        remainder = _Piece(doc_id, num_tokens, 0, num_tokens, memoryview(ids))
        while remainder.length > self._capacity // (self._classes + 1):
            size_class = max(self._capacity // remainder.length, 1)
            if (
                self._capacity // size_class - remainder.length > self._slack
                and size_class < self._classes
            ):
                size_class += 1
            piece, remainder = self._cut(remainder, self._capacity // size_class)
            self._open[size_class].append(piece)
            if len(self._open[size_class]) == size_class:
                self._close(size_class)
        self._lay_end_to_end(remainder)

    def finish(self) -> None:
        for size_class in range(1, self._classes + 1):
            for piece in self._open.pop(size_class, []):
                self._lay_end_to_end(piece)
        self._close(None)

    def take_placed(self) -> pa.RecordBatch:
        records, self._placed = self._placed, []
        return pa.RecordBatch.from_struct_array(
            pa.array(records, pa.struct(_PIECES_SCHEMA))
        )

    def _lay_end_to_end(self, remainder: _Piece) -> None:
        while remainder.length:
            if self._room < remainder.length and self._room <= self._slack:
                self._close(None)
                self._room = self._capacity
            piece, remainder = self._cut(remainder, self._room)
            self._open[None].append(piece)
            self._room -= piece.length

    def _cut(self, piece: _Piece, max_length: int) -> tuple[_Piece, _Piece]:
        doc_id, doc_tokens, start, length, ids = piece
        head_length = min(max_length, length)
        return (
            _Piece(
                doc_id,
                doc_tokens,
                start,
                head_length,
                ids[: head_length * self._id_bytes],
            ),
            _Piece(
                doc_id,
                doc_tokens,
                start + head_length,
                length - head_length,
                ids[head_length * self._id_bytes :],
            ),
        )

    def _close(self, size_class: int | None) -> None:
        offset = 0
        for piece in self._open.pop(size_class, []):
            self._placed.append(
                (*piece[:-1], self._sequence, offset, size_class, bytes(piece.ids))
            )
            offset += piece.length
        self._sequence += 1
