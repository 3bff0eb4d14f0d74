"""Encode full texts with a ``tokenizers`` definition into token ids packed as little-endian integers."""

import functools
import json
import operator
import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from terranest.llm.batches import (
    to_binary_array,
    apply_large_output_udf,
    flatten_bytes,
    sanitize_text,
)

MAX_CACHE_BYTES = 8 << 20

# Normalizer and pre-tokenizer settings of lower-casing tokenizers with end-of-word suffixes.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# These steps turn a run of Latin-1 letters into one lower-case pre-token, separate from any trailing punctuation.
_PUNCTUATION = '!"#$%&()*+,./:;?'
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]*$"
# Byte-level vocabularies map non-printable bytes to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.array(
    [256 + _UNPRINTABLE.index(n) if n in _UNPRINTABLE else n for n in range(256)], "<u2"
)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def token_ids(
    text: Column | str, tokenizer_file: Path | str, end_id: int, id_bytes: int = 4
) -> Column:
    """Return a column of token ids packed by ``Encoder``. A null or empty text encodes to just ``end_id``."""
    return apply_large_output_udf(
        Encoder(tokenizer_file, end_id, id_bytes).encode, "binary", sanitize_text(text)
    )


class _WordCache:
    """Caches token ids per word. The whole cache is cleared once its words exceed ``MAX_CACHE_BYTES``."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def of(self, words: pa.Array) -> pa.Array:
        n_cached = len(self._words) if self._words.nbytes <= MAX_CACHE_BYTES else 0
        dict_encoded = pa.concat_arrays(
            [self._words[:n_cached], words]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids[:n_cached], self._encode(self._words[n_cached:])]
        )
        return self._ids.take(dict_encoded.indices[n_cached:])


class Encoder:
    """A tokenizer whose definition is read on the driver and serialised to the executors.

    If tokenization does not depend on adjacent words, each task encodes a distinct word only once.
    """

    def __init__(self, tokenizer_file: Path | str, end_id: int, id_bytes: int = 4):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id = end_id
        self._id_type = np.dtype(f"<u{id_bytes}")
        config = json.loads(self._definition)
        self._by_word = (
            config["normalizer"]
            == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
            and config["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
            and all(
                token["content"][0] == "<" and " " not in token["content"]
                for token in config["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text without adding special tokens and append ``end_id``, using ``id_bytes`` (2 or 4) per id."""
        ids = (
            self._encode_by_word(texts) if self._by_word else self._encode_texts(texts)
        )
        return pc.binary_join_element_wise(ids, self._packed([[self._end_id]])[0], b"")

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        distinct_words = dict_encoded.dictionary
        is_plain = pc.match_substring_regex(distinct_words, _PLAIN_WORD_PATTERN)
        letters = pc.if_else(is_plain, pc.ascii_rtrim(distinct_words, _PUNCTUATION), "")
        data, offsets = flatten_bytes(distinct_words)
        split_offsets = np.column_stack(
            [offsets[:-1], offsets[:-1] + pc.binary_length(letters).to_numpy()]
        )
        remainders = to_binary_array(data, np.append(split_offsets, len(data)))[
            1::2
        ].view(pa.string())

        letters_cache, remainders_cache = self._known
        ids = pc.binary_join_element_wise(
            letters_cache.of(pc.utf8_lower(letters)),
            remainders_cache.of(remainders),
            b"",
        )
        data, offsets = flatten_bytes(ids.take(dict_encoded.indices))
        return to_binary_array(data, offsets[words.offsets.to_numpy()])

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @functools.cached_property
    def _known(self) -> tuple[_WordCache, _WordCache]:
        return _WordCache(self._encode_letters), _WordCache(self._encode_texts)

    def _encode_letters(self, words: pa.Array) -> pa.Array:
        data, _ = flatten_bytes(pc.binary_join_element_wise(words, "", "-"))
        byte_level_words = (
            _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le").split("-")[:-1]
        )
        get_ids = functools.partial(map, operator.attrgetter("id"))
        return self._packed(
            map(get_ids, map(self._tokenizer.model.tokenize, byte_level_words))
        )

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        return self._packed(
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )

    def _packed(self, sequences: Iterable[Iterable[int]]) -> pa.Array:
        ids, offsets = [], [0]
        for sequence in sequences:
            ids += sequence
            offsets.append(len(ids))
        return to_binary_array(np.array(ids, self._id_type), offsets)
