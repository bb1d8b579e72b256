"""Vectorized word tokenization for batches of texts, with no per-word Python loop."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.arrays import flat_bytes, sizes_to_offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Matches non-ASCII punctuation, or captures one character of a script written without spaces.
_WORD_BOUNDARY_PATTERN = (
    r"[^\x00-\x7F\pL\pN\pM]|([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_on_whitespace(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class RollingHash:
    """Karp-Rabin rolling hash that hashes any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values), _HASH_BASE, np.uint64).cumprod()
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(np.multiply(powers, values, out=powers), out=self._sums[1:])
        self._inverses = np.full(
            len(values) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each slice. Equal slices have equal hashes regardless of position."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


class HashedWords:
    """64-bit hashes of the lowercased alphanumeric tokens in a batch of texts.

    Case, punctuation and whitespace are ignored. In Chinese, Japanese and Thai, each character is
    treated as a word. The hashes for text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``.
    """

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _WORD_BOUNDARY_PATTERN, r" \1 "
        )
        data, text_offsets = flat_bytes(pc.utf8_replace_slice(normalized, 0, 0, " "))
        boundaries = np.flatnonzero(
            np.diff(_IS_WORD_BYTE.take(data), prepend=False, append=False)
        )
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._rolling = RollingHash(data)
        self.offsets = np.searchsorted(self._starts, text_offsets)
        self.hashes = mix64(self._rolling.of(self._starts, self._ends))

    def stems(self, word_indices: np.ndarray, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` bytes of each selected word, returning 0 for shorter words."""
        starts = self._starts[word_indices]
        ends = self._ends[word_indices]
        prefix_hashes = self._rolling.of(starts, np.minimum(starts + n_bytes, ends))
        return mix64(prefix_hashes + np.uint64(n_bytes)) * (ends - starts >= n_bytes)
