"""Byte-pair encoding of short text spans: the leaves and boundary windows of ``byte_bpe``.

A span is pre-tokenized into pieces. Within a piece, the adjacent pair with the lowest merge rank is
merged, leftmost first, until no pair forms a token. A piece that is already a token is not split.
"""

import heapq
import itertools
import re
from array import array
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import tiktoken

from terranest.llm.batches import to_binary_array, flatten_bytes, find_run_starts
from terranest.runtime.arrays import sizes_to_offsets

# Pre-tokenization regex for the public rank files, with placeholders for letters, numbers and whitespace.
_SPLIT_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}+", "N": r"\p{N}+", "S": r"\s+"}

REMEMBERED_PIECES = 1 << 18

_MAX_CACHED_PIECE_LENGTH = 64
_SPANS_PER_BATCH = 1024
_NO_TOKEN = 1 << 30


def build_split_pattern() -> str:
    """Build the split regex with character classes expanded to match ``tiktoken``, since Unicode versions differ."""
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}

    def expand_class(pattern: str) -> str:
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        chars = bytes(matcher.encode_ordinary(all_chars)).decode()
        range_starts = find_run_starts(
            np.frombuffer(chars.encode("utf-32-le"), "<u4") - np.arange(len(chars))
        )
        return "".join(
            f"{chars[start]}-{chars[end - 1]}"
            for start, end in zip(range_starts, np.roll(range_starts, -1))
        )

    return _SPLIT_PATTERN_TEMPLATE.format_map(
        {name: expand_class(pattern) for name, pattern in _CHARACTER_CLASSES.items()}
    )


class BytePairMerger(dict):
    """Maps a piece to its packed token ids. Short pieces are cached, and the whole cache is cleared when full."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        super().__init__()
        self._ranks = ranks
        self._pattern = re.compile(pattern)
        # Ranges above U+FFFF are scanned linearly and most spans don't need them, so keep a BMP-only pattern.
        self._basic_pattern = re.compile(
            re.sub("[\U00010000-\U0010ffff]-.", "", pattern)
        )
        self._of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs, self._unions = np.array(
            [*sorted(merges), (_NO_TOKEN << 32 | _NO_TOKEN, _NO_TOKEN)]
        ).T.copy()

    def encode(self, span: str) -> array:
        """Return the token ids of a single span."""
        return self._ids_of(self._split(span))

    def encode_each(self, spans: Iterable[str]) -> Iterator[array]:
        """Yield the token ids of each span, merging uncached pieces in vectorised batches."""
        for batch in itertools.batched(map(self._split, spans), _SPANS_PER_BATCH):
            if len(self) > REMEMBERED_PIECES:
                self.clear()
            uncached = set(
                itertools.filterfalse(
                    self.__contains__, itertools.chain.from_iterable(batch)
                )
            )
            if to_merge := [
                p
                for p in uncached
                if len(p) <= _MAX_CACHED_PIECE_LENGTH and p.encode() not in self._ranks
            ]:
                self.update(
                    zip(
                        to_merge,
                        self._merge_side_by_side(to_merge).to_numpy(
                            zero_copy_only=False
                        ),
                    )
                )
            yield from map(self._ids_of, batch)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        ids = array(
            "i",
            [self._ranks[data]] if data in self._ranks else self._merge_by_heap(data),
        ).tobytes()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids

    def _split(self, span: str) -> list[str]:
        is_bmp_only = len(span.encode("utf-16-le")) == 2 * len(span)
        return (self._basic_pattern if is_bmp_only else self._pattern).findall(span)

    def _ids_of(self, pieces: list[str]) -> array:
        return array("i", b"".join(map(self.__getitem__, pieces)))

    def _merge_side_by_side(self, pieces: list[str]) -> pa.Array:
        """Return the packed token ids of short pieces. Each iteration applies one merge to every unfinished piece."""
        data, offsets = flatten_bytes(pa.array(pieces, pa.string()))
        tokens = np.insert(self._of_byte[data], offsets[1:], _NO_TOKEN)
        piece_indices = np.arange(len(pieces)).repeat(np.diff(offsets) + 1)
        pair_ranks = self._union(tokens, np.roll(tokens, -1))
        finished = []
        while len(tokens):
            starts = find_run_starts(piece_indices)
            best_merges = np.minimum.reduceat(
                pair_ranks << 32 | np.arange(len(tokens)), starts
            )
            can_merge = best_merges >> 32 != _NO_TOKEN
            merge_pos = best_merges[can_merge] & 0xFFFFFFFF
            is_active = can_merge.repeat(np.diff(starts, append=len(tokens)))
            is_final = ~is_active & (tokens != _NO_TOKEN)
            finished.append((piece_indices[is_final], tokens[is_final]))
            tokens[merge_pos], is_active[merge_pos + 1] = pair_ranks[merge_pos], False
            pair_ranks[merge_pos - 1] = self._union(
                tokens[merge_pos - 1], tokens[merge_pos]
            )
            pair_ranks[merge_pos] = self._union(
                tokens[merge_pos], tokens[merge_pos + 2]
            )
            piece_indices = piece_indices[is_active]
            tokens = tokens[is_active]
            pair_ranks = pair_ranks[is_active]
        piece_indices, tokens = map(np.concatenate, zip(*finished))
        return to_binary_array(
            tokens[np.argsort(piece_indices, kind="stable")].astype(np.int32),
            sizes_to_offsets(np.bincount(piece_indices)),
        )

    def _union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._unions[indices], _NO_TOKEN)

    def _merge_by_heap(self, data: bytes) -> list[int]:
        """Return the token ids of a single piece, using a min-heap to run in O(n log n) time."""
        size, heap = len(data), []
        next_start = array("i", range(1, size + 2))
        prev_start = array("i", range(-1, size))
        pair_ranks = array("i", [_NO_TOKEN]) * size

        def push_pair(start: int) -> None:
            end = next_start[next_start[start]]
            rank = pair_ranks[start] = (
                self._ranks.get(data[start:end], _NO_TOKEN)
                if end <= size
                else _NO_TOKEN
            )
            if rank != _NO_TOKEN:
                heapq.heappush(heap, rank * size + start)

        for start in range(size):
            push_pair(start)
        while heap:
            rank, start = divmod(heapq.heappop(heap), size)
            if pair_ranks[start] == rank:
                right = next_start[start]
                next_start[start], next_start[right], pair_ranks[right] = (
                    next_start[right],
                    0,
                    _NO_TOKEN,
                )
                prev_start[next_start[start]] = start
                push_pair(start)
                if start:
                    push_pair(prev_start[start])
        return [
            self._ranks[data[start:end]]
            for start, end in zip(range(size), next_start)
            if end
        ]
