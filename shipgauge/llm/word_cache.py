"""Cache token ids by word to avoid tokenizing the same word repeatedly.

Byte-level BPE splits text with a regex and encodes each match independently. Most of those
boundaries can be detected from two adjacent bytes, so the split is vectorised and only cache
misses reach the tokenizer. The token ids are identical to those from encoding the whole text.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shipgauge.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    build_list_array,
    flatten_list_array,
)

# Pre-tokenization regex of common byte-level BPE vocabularies. split_words is safe only for it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ASCII_WHITE_SPACE = b" \t\n\x0b\x0c\r"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _build_byte_mask(byte_values: bytes | range) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_WHITE_SPACE = _build_byte_mask(_ASCII_WHITE_SPACE)
_IS_NON_WHITE_SPACE = _build_byte_mask(range(0x21, 0x100)) & ~_build_byte_mask(
    _WHITE_SPACE_LEAD_BYTES
)
_IS_LETTER = _build_byte_mask(ascii_letters.encode())
_IS_NON_LETTER = _build_byte_mask(range(0x80)) & ~_IS_LETTER


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat word array and return it with each text's offset into that array.

    Every boundary is also a ``SPLIT_PATTERN`` boundary: before the last whitespace character
    preceding a non-whitespace one, and after an ASCII letter that ends a run of letters.
    """
    data, offsets = flatten_binary_array(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _IS_WHITE_SPACE[data[:-1]] & _IS_NON_WHITE_SPACE[data[1:]]
    is_boundary[offsets[offsets > 0] - 1] = False
    is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _IS_NON_LETTER[data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class WordCache:
    """Encodes texts with ``encode_words``, caching up to ``max_bytes`` of words and token ids.

    When the cache is full, the newer half is evicted, since frequent words tend to appear early.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[list[int]]],
        max_bytes: int = 32 << 20,
    ) -> None:
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids for each text. Null text produces an empty list."""
        words, word_offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._find_or_add(dict_encoded.dictionary)
        ids, offsets = flatten_list_array(
            self._ids.take(cache_indices).take(dict_encoded.indices)
        )
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            midpoint = len(self._words) // 2
            self._words, self._ids = self._words[:midpoint], self._ids[:midpoint]
        return build_list_array(ids, offsets[word_offsets])

    def _find_or_add(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and inserting cache misses."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        is_miss = cache_indices < 0
        misses = words.filter(is_miss)
        cache_indices[is_miss] = len(self._words) + np.arange(len(misses))
        ids = pa.array(
            self._encode_words(misses.cast(pa.large_string()).to_pylist()),
            self._ids.type,
        )
        extended = pa.concat_arrays([self._words, misses]), pa.concat_arrays(
            [self._ids, ids]
        )
        self._words, self._ids = extended
        return cache_indices
