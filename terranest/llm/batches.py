"""Helpers for processing text in size-bounded Arrow chunks and sizing shuffles from their input."""

import itertools
import math
import threading
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terranest.runtime import files
from terranest.runtime.arrays import sizes_to_offsets
from terranest.runtime.scratch import materialise

CHUNK_BYTES = 2 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_STALL_TIMEOUT_SECONDS = 2.0


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators see text in this form."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size, excluding the last row, is at most ``limit``."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(sizes)]))


def text_chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return the ``chunk_slices`` of a string or binary array, sized by byte length."""
    return chunk_slices(np.diff(flatten_bytes(texts)[1]), limit)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF to whole texts, in chunks of about ``CHUNK_BYTES``.

    Use this when the output is much smaller than the input. Several such columns share one Python worker.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk].cast(pa.string())) for chunk in text_chunk_slices(texts)]
        )

    _limit_arrow_batch_bytes(SparkSession.active())
    return F.arrow_udf(apply, return_type)(sanitize_text(text))


def apply_large_output_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: Column | str
) -> Column:
    """Apply ``func`` to each batch as an iterator Arrow UDF, for output about as large as the input."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return prefetch_on_stall(lambda inputs: map(func, inputs), batches)

    _limit_arrow_batch_bytes(SparkSession.active())
    return F.arrow_udf(apply, return_type)(column)


def map_in_chunks(
    df: DataFrame, column: str, func: Callable, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with batches limited to about ``CHUNK_BYTES`` of a text or binary ``column``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch[chunk]
            for batch in batches
            for chunk in text_chunk_slices(batch[column])
        )

    _limit_arrow_batch_bytes(df.sparkSession)
    return df.mapInArrow(lambda batches: prefetch_on_stall(apply, batches), schema)


def prefetch_on_stall(
    func: Callable[[Iterator], Iterator],
    batches: Iterator,
    patience: float = _STALL_TIMEOUT_SECONDS,
) -> Iterator:
    """Yield from ``func(batches)``, prefetching an input batch every ``patience`` seconds while output is blocked.

    Input and output share one socket. Some Linux kernels stop accepting ACKs once its receive
    buffer has overflowed, which would deadlock a worker that only writes.
    """
    prefetched = deque()

    def iter_inputs() -> Iterator:
        while (
            batch := prefetched.popleft() if prefetched else next(batches, None)
        ) is not None:
            yield batch

    def prefetch(consumed: threading.Event) -> None:
        while not consumed.wait(patience):
            prefetched.extend(itertools.islice(batches, 1))

    with ThreadPoolExecutor(1) as executor:
        for result in func(iter_inputs()):
            future = executor.submit(prefetch, consumed := threading.Event())
            try:
                yield result
            finally:
                consumed.set()
            future.result()


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap Spark's Arrow batch size unless the session already sets it, since batches are held off-heap."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * CHUNK_BYTES)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[values.offset :][
        : len(values) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` at ``offsets`` and return the raw bytes of each segment as a binary array."""
    offsets_buffer = pa.array(
        np.asarray(offsets, np.int64) * values.itemsize, pa.int32()
    ).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys in sorted arrays."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def with_deterministic_order(df: DataFrame) -> DataFrame:
    """Return ``df`` with a row order in each partition that is stable across task retries.

    File scans are already deterministic. Shuffle output arrives in any order, so it is materialised first.
    """
    has_shuffle = "Exchange" in df._jdf.queryExecution().executedPlan().toString()
    return materialise(df) if has_shuffle else df


def estimate_num_partitions(df: DataFrame, bytes_per_task: int) -> int:
    """Return the session's shuffle partition count, raised if needed to cap input file bytes at ``bytes_per_task``."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not files.count_input_files(df):
        return shuffle_partitions
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    return max(
        shuffle_partitions,
        math.ceil(
            sum(int(str(scan.stats().sizeInBytes())) for scan in scans) / bytes_per_task
        ),
    )
