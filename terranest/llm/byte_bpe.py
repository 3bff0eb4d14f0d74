"""Byte-level BPE as a tree reduction.

Encodings form a monoid: the product of two is the encoding of their concatenated texts. A text is split
into short leaves, which are encoded and then combined recursively up the tree. BPE merges therefore
run on short spans, unless a change propagates a long way, as in a run of one repeated character.

The product re-encodes only a window around the boundary, doubling it until the first and last
``GUARD_SIZE`` tokens are unchanged. Tokens outside the window are then final, for two reasons:

* Whether the split pattern splits between two characters depends on at most four characters before
  and two after. A guard spans at least eight, so every position has been evaluated with its full
  context in the left half, the window or the right half.
* Within a match of the pattern, tokens are the BPE encoding of their bytes if and only if every
  adjacent pair is. Each adjacent pair in the product was also adjacent in one of those three spans.
"""

import base64
import functools
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from terranest.llm.batches import apply_large_output_udf, flatten_bytes, sanitize_text
from terranest.llm.byte_merges import BytePairMerger, build_split_pattern
from terranest.runtime.arrays import sizes_to_offsets

GUARD_SIZE = 32
LEAF_CHARACTERS = 512
LEAF_IDS = 2048


def encode(
    text: Column | str, ranks_file: Path | str, leaf_size: int = LEAF_CHARACTERS
) -> Column:
    """Encode text to token ids with a ``.tiktoken`` rank file, using leaves of at most ``leaf_size`` characters.

    There are no special tokens. Null or empty text yields an empty array. Rows are encoded independently,
    so duplicate rows and other columns do not affect the result.
    """
    return apply_large_output_udf(
        TreeCodec(ranks_file, leaf_size).encode_all, "array<int>", sanitize_text(text)
    )


def decode(
    ids: Column | str, ranks_file: Path | str, leaf_size: int = LEAF_IDS
) -> Column:
    """Decode token ids to bytes. The result is null if the array is null or contains a null or unknown id."""
    return apply_large_output_udf(
        TreeCodec(ranks_file, leaf_size).decode_all, "binary", ids
    )


class TreeCodec:
    """A divide-and-conquer BPE codec. The rank file is serialised with the job and parsed by each task."""

    def __init__(self, ranks_file: Path | str, leaf_size: int = LEAF_CHARACTERS):
        if leaf_size < 1:
            raise ValueError("a leaf must hold at least one character")
        self._rank_lines = Path(ranks_file).read_bytes()
        self._pattern = build_split_pattern()
        self._leaf_size = leaf_size

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each text in an Arrow array to a list of token ids."""
        encoded = self.encode(*texts.to_pylist())
        return pa.ListArray.from_arrays(
            sizes_to_offsets([*map(len, encoded)]),
            np.frombuffer(b"".join(encoded), np.int32),
        )

    def decode_all(self, rows: pa.Array) -> pa.Array:
        """Decode each list of token ids in an Arrow array to bytes."""
        return pa.array(
            [self.decode(row.values) if row.is_valid else None for row in rows],
            pa.binary(),
        )

    def encode(self, *texts: str) -> list[array]:
        """Encode each text by encoding its leaves and combining the results."""
        leaf_starts = [range(0, len(text) or 1, self._leaf_size) for text in texts]
        leaves = (
            text[start : start + self._leaf_size]
            for text, starts in zip(texts, leaf_starts)
            for start in starts
        )
        encoded = self._merger.encode_each(leaves)
        return [self._product(encoded, len(starts)) for starts in leaf_starts]

    def join(self, left: array, right: array) -> array:
        """Combine the encodings of two texts into the encoding of their concatenation."""
        radius = GUARD_SIZE + GUARD_SIZE // 4
        while True:
            start = self._whole_character(left, len(left) - radius, -1)
            end = self._whole_character(right, radius, 1)
            window = left[start:] + right[:end]
            reencoded = self._merger.encode(
                b"".join(map(self._bytes_of.__getitem__, window)).decode()
            )
            stable_left = start == 0 or reencoded[:GUARD_SIZE] == window[:GUARD_SIZE]
            stable_right = (
                end == len(right) or reencoded[-GUARD_SIZE:] == window[-GUARD_SIZE:]
            )
            if stable_left and stable_right:
                return left[:start] + reencoded + right[end:]
            radius *= 2

    def decode(self, ids: pa.Array) -> bytes | None:
        """Decode token ids to bytes by recursively decoding each half and concatenating the results."""
        if len(ids) > self._leaf_size:
            halves = self.decode(ids[: len(ids) // 2]), self.decode(
                ids[len(ids) // 2 :]
            )
            return None if None in halves else b"".join(halves)
        try:
            tokens = self._tokens.take(ids)
        except pa.ArrowIndexError:
            return None
        return None if tokens.null_count else flatten_bytes(tokens)[0].tobytes()

    def _product(self, leaves: Iterator[array], count: int) -> array:
        """Tree-reduce the next ``count`` encoded leaves into one encoding."""
        if count == 1:
            return next(leaves)
        return self.join(
            self._product(leaves, count // 2), self._product(leaves, count - count // 2)
        )

    def _whole_character(self, ids: array, index: int, step: int) -> int:
        """Return the nearest token index on a UTF-8 character boundary, scanning from ``index`` by ``step``."""
        index = min(max(index, 0), len(ids))
        while 0 < index < len(ids) and self._bytes_of[ids[index]][0] & 0xC0 == 0x80:
            index += step
        return index

    @functools.cached_property
    def _ranks(self) -> dict[bytes, int]:
        lines = (
            line.rpartition(b" ") for line in self._rank_lines.splitlines() if line
        )
        return {base64.b64decode(token): int(rank) for token, _, rank in lines}

    @functools.cached_property
    def _merger(self) -> BytePairMerger:
        return BytePairMerger(self._ranks, self._pattern)

    @functools.cached_property
    def _bytes_of(self) -> list[bytes | None]:
        tokens = {rank: token for token, rank in self._ranks.items()}
        return [tokens.get(rank) for rank in range(max(tokens) + 1)]

    @functools.cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(self._bytes_of, pa.binary())
