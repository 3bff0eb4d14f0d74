"""Vectorised tokenization and word hashing for batches of texts, without creating a Python object per word."""

import string
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from terranest.llm.batches import to_binary_array, flatten_bytes
from terranest.runtime.arrays import sizes_to_offsets, concat_ranges

_NON_WHITESPACE_TABLE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def tokenize_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, lower-casing ASCII letters only."""
    data, offsets = _to_space_delimited_bytes(pc.ascii_lower(texts))
    return _extract_tokens(
        data, offsets, _compute_byte_mask(data, _NON_WHITESPACE_TABLE)
    )


def tokenize_letters(texts: pa.Array, categories: str = "LM") -> pa.ListArray:
    """Split each text into lower-case runs of characters in the Unicode ``categories`` (default: letters and marks)."""

    def is_token_char(code_point: int) -> bool:
        return unicodedata.category(chr(code_point))[0] in categories

    data, offsets = _to_space_delimited_bytes(pc.utf8_lower(texts))
    token_mask = _compute_byte_mask(data, bytes(map(is_token_char, range(256))))
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    is_letter = np.bincount(code_points) > 0
    is_letter[is_letter] = [
        is_token_char(code_point) for code_point in np.flatnonzero(is_letter)
    ]
    token_mask[non_ascii_idx] = is_letter[code_points][
        np.cumsum(data[non_ascii_idx] >= 0xC0) - 1
    ]
    return _extract_tokens(data, offsets, token_mask)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. Strings can be any length."""
    data, offsets = flatten_bytes(words)
    lengths = np.diff(offsets)
    chunk_counts = lengths // 8 + 1
    chunk_offsets = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunks = sliding_byte_windows(data, np.uint64)[
        np.repeat(offsets[:-1], chunk_counts) + chunk_offsets
    ]
    chunks &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths, chunk_counts) - chunk_offsets, 8)
    ]
    mixed = mix64(chunks + mix64(chunk_offsets.view(np.uint64)))
    return mix64(
        np.add.reduceat(mixed, sizes_to_offsets(chunk_counts)[:-1])
        + lengths.view(np.uint64)
    )


def sliding_byte_windows(data: np.ndarray, dtype: type) -> np.ndarray:
    """Return the little-endian ``dtype`` value at each byte offset from 0 to ``len(data)``, zero-padding the end."""
    window_dtype = np.dtype(dtype).newbyteorder("<")
    return np.ndarray(
        len(data) + 1,
        window_dtype,
        np.append(data, np.zeros(window_dtype.itemsize, np.uint8)),
        strides=(1,),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def _to_space_delimited_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return flatten_bytes(pc.binary_join_element_wise(texts.cast(pa.string()), "", " "))


def _compute_byte_mask(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(lookup_table), bool)


def _extract_tokens(
    data: np.ndarray, offsets: np.ndarray, token_mask: np.ndarray
) -> pa.ListArray:
    starts, ends = np.flatnonzero(np.diff(token_mask, prepend=False)).reshape(-1, 2).T
    words = to_binary_array(data[token_mask], sizes_to_offsets(ends - starts)).view(
        pa.string()
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), words)
