"""Read and write binary shards of token ids in training order.

Documents are concatenated and split into fixed-length sequences. A keyed permutation assigns each
sequence a global slot, and each range of slots is written to one headerless file of fixed-size
records. A trainer reads the files sequentially and can resume from any slot with a single seek.
"""

import dataclasses
import functools
import itertools
import json
from collections.abc import Callable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terranest.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    flatten_bytes,
    map_in_chunks,
    sanitize_text,
)
from terranest.llm.feistel import FeistelPermutation
from terranest.runtime import files
from terranest.runtime.arrays import sizes_to_offsets
from terranest.runtime.scratch import materialise, scratch_scope
from terranest.runtime.storage import Storage

_MANIFEST = "manifest.json"
_PADDING_BYTE = 0xFF
_CODEC = ("zstd", 3)
_SEQUENCES_SCHEMA = "part bigint, number bigint, compressed binary"


@dataclasses.dataclass(frozen=True)
class ShardLayout:
    """The manifest of a shard folder. It is written last, so its presence means all shards are complete."""

    key: str
    sequences: int
    sequence_length: int
    sequences_per_shard: int
    id_bytes: int

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Read the layout from the manifest of a fully written folder."""
        return cls(**json.loads(files.read_text(spark, f"{folder}/{_MANIFEST}")))

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.id_bytes

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the corpus to its slot."""
        return FeistelPermutation(self.sequences, self.key)

    def slots_of(self, shard: int) -> range:
        """Return the range of slots stored in a shard."""
        return range(self.sequences)[
            shard * self.sequences_per_shard : (shard + 1) * self.sequences_per_shard
        ]


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:08d}.bin"


def write_shards(
    documents: DataFrame,
    folder: str,
    key: str,
    sequence_length: int = 4096,
    sequences_per_shard: int = 2048,
    id_bytes: int = 2,
    encode: Callable[[pa.Array], pa.Array] | None = None,
) -> ShardLayout:
    """Write the packed ``ids`` of all documents to a new or empty folder, in a shuffled order seeded by ``key``.

    If ``encode`` is given, documents have a ``text`` column instead, which is tokenised in the splitting task.

    The last sequence of each input partition is padded with the largest id that fits in ``id_bytes``.
    All rows are written, including duplicates. Null or empty ``ids`` are skipped, empty input produces
    a layout with no shards, and other columns are ignored. The output is deterministic for a given
    key and input partitioning.

    Slots depend on the total sequence count, so the compressed sequences are first materialised in a
    scratch table. As a result, ``ids`` are computed only once regardless of input size, and losing an
    executor cannot change the sequence numbering.
    """
    if min(sequence_length, sequences_per_shard) < 1:
        raise ValueError(
            "a sequence must hold at least one token, and a shard at least one sequence"
        )
    spark = documents.sparkSession
    storage = Storage.of(spark, folder)
    output_folder = files.create_folder(spark, folder)
    content_df = documents.select(
        (sanitize_text("text") if encode else F.col("ids")).alias("content")
    )
    split_partition = functools.partial(
        _split_into_sequences, stride=sequence_length * id_bytes, encode=encode
    )
    with scratch_scope(spark):
        sequences_df = materialise(
            map_in_chunks(content_df, "content", split_partition, _SEQUENCES_SCHEMA)
        )
        partition_ids, counts = (
            column.to_numpy()
            for column in sequences_df.groupBy("part").count().toArrow()
        )
        partition_offsets = sizes_to_offsets(np.bincount(partition_ids, counts))
        layout = ShardLayout(
            key,
            int(partition_offsets[-1]),
            sequence_length,
            sequences_per_shard,
            id_bytes,
        )
        (
            sequences_df.select(
                _shuffled_slot(layout.order, partition_offsets).alias("slot"),
                "compressed",
            )
            .repartitionById(
                max(layout.shards, 1), F.expr(f"int(slot div {sequences_per_shard})")
            )
            .sortWithinPartitions("slot")
            .mapInArrow(
                functools.partial(
                    _write_shard, layout=layout, storage=storage, folder=output_folder
                ),
                "shard bigint",
            )
            .write.format("noop")
            .save(mode="append")
        )
    files.write_text(
        spark, f"{folder}/{_MANIFEST}", json.dumps(dataclasses.asdict(layout))
    )
    return layout


def read_shards(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Read the sequences starting at ``first_slot``, without reading any earlier data.

    Returns ``slot``, ``shard``, the ``byte_offset`` within the shard, the original ``sequence_no``
    in the corpus, ``n_tokens`` (excluding padding), and the packed ``ids`` (including padding).
    """
    layout = ShardLayout.read(spark, folder)
    first_shard = min(first_slot // layout.sequences_per_shard, layout.shards)
    location_kwargs = {
        "storage": Storage.of(spark, folder),
        "folder": files.to_uri(spark, folder),
    }
    return spark.range(
        first_shard, layout.shards, numPartitions=max(layout.shards - first_shard, 1)
    ).mapInArrow(
        functools.partial(
            _read_shards, layout=layout, first_slot=first_slot, **location_kwargs
        ),
        "slot bigint, shard bigint, byte_offset bigint, sequence_no bigint, n_tokens bigint, ids binary",
    )


def _split_into_sequences(
    batches: Iterator[pa.RecordBatch], stride: int, encode: Callable | None
) -> Iterator[pa.RecordBatch]:
    """Split a partition into compressed sequences, keyed by partition id (``part``) and local index (``number``)."""
    codec = pa.Codec(*_CODEC)
    partition_id = TaskContext.get().partitionId()

    def build_batch(data: np.ndarray, start_index: int) -> pa.RecordBatch:
        compressed = pa.array(
            [codec.compress(ids, asbytes=True) for ids in data.reshape(-1, stride)],
            pa.binary(),
        )
        indices = start_index + np.arange(len(compressed))
        return pa.record_batch(
            {
                "part": np.full(len(indices), partition_id),
                "number": indices,
                "compressed": compressed,
            }
        )

    remainder, num_emitted = np.empty(0, np.uint8), 0
    for content in (batch["content"] for batch in batches):
        buffer = np.concatenate(
            [remainder, flatten_bytes(encode(content) if encode else content)[0]]
        )
        full_sequences, remainder = np.split(
            buffer, [len(buffer) - len(buffer) % stride]
        )
        yield build_batch(full_sequences, num_emitted)
        num_emitted += len(full_sequences) // stride
    if len(remainder):
        yield build_batch(
            np.pad(
                remainder, (0, stride - len(remainder)), constant_values=_PADDING_BYTE
            ),
            num_emitted,
        )


def _shuffled_slot(
    permutation: FeistelPermutation, partition_offsets: np.ndarray
) -> Column:
    """Compute each sequence's slot, given the number of sequences preceding each partition."""

    @F.arrow_udf("bigint")
    def compute_slot(partition_ids: pa.Array, indices: pa.Array) -> pa.Array:
        return pa.array(
            permutation.forward(
                partition_offsets[partition_ids.to_numpy()] + indices.to_numpy()
            )
        )

    return compute_slot("part", "number")


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    layout: ShardLayout,
    storage: Storage,
    folder: str,
) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec(*_CODEC)
    batches_by_shard = itertools.groupby(
        batches, lambda batch: batch["slot"][0].as_py() // layout.sequences_per_shard
    )
    for shard, shard_batches in batches_by_shard:
        with storage.create(f"{folder}/{shard_name(shard)}") as file:
            slots = []
            for batch in shard_batches:
                file.write(
                    b"".join(
                        codec.decompress(ids, layout.stride)
                        for ids in batch["compressed"].to_pylist()
                    )
                )
                slots += batch["slot"].to_pylist()
            if slots != list(layout.slots_of(shard)):
                raise RuntimeError(f"shard {shard} did not get exactly its own slots")
        yield pa.record_batch({"shard": [shard]})


def _read_shards(
    batches: Iterator[pa.RecordBatch],
    layout: ShardLayout,
    storage: Storage,
    folder: str,
    first_slot: int,
) -> Iterator[pa.RecordBatch]:
    batch_size = CHUNK_BYTES // layout.stride + 1
    id_dtype = np.dtype(f"<u{layout.id_bytes}")
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        slot_range = layout.slots_of(shard)
        with storage.open(f"{folder}/{shard_name(shard)}") as file:
            for start in range(
                max(slot_range.start, first_slot), slot_range.stop, batch_size
            ):
                slots = np.arange(start, min(start + batch_size, slot_range.stop))
                offsets = (slots - slot_range.start) * layout.stride
                ids = np.frombuffer(
                    file.read_at(len(slots) * layout.stride, offsets[0]), id_dtype
                )
                token_mask = (
                    ids.reshape(len(slots), layout.sequence_length)
                    != np.iinfo(id_dtype).max
                )
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "shard": np.full(len(slots), shard),
                        "byte_offset": offsets,
                        "sequence_no": layout.order.backward(slots),
                        "n_tokens": np.count_nonzero(token_mask, axis=1),
                        "ids": to_binary_array(
                            ids, np.arange(len(slots) + 1) * layout.sequence_length
                        ),
                    }
                )
