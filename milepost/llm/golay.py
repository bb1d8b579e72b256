"""Fuzzy hashing of 23-bit words using the perfect binary Golay code.

Every word is within Hamming distance 3 of exactly one of 4096 codewords. Decoding a word and its 23
single-bit flips yields either one or six codewords. Two words within Hamming distance 2 have one of
these variants in common, so they always share at least one codeword.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def bit_patterns(n_bits: int, max_weight: int) -> list[int]:
    """Return all ``n_bits``-bit integers with at most ``max_weight`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for weight in range(max_weight + 1)
        for bits in combinations(range(n_bits), weight)
    ]


def _syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (_GENERATOR << shift)
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to six XOR masks giving nearby codewords, repeated if there is only one."""
    error_patterns = np.array(bit_patterns(WORD_BITS, 3))
    error_patterns = error_patterns[np.argsort(_syndromes(error_patterns))]
    bit_flips = np.array(bit_patterns(WORD_BITS, 1))
    corrections = (
        bit_flips ^ error_patterns[_syndromes(error_patterns[:, None] ^ bit_flips)]
    )
    return np.array([np.resize(sorted(set(row)), 6) for row in corrections.tolist()])


_CORRECTIONS = _build_correction_table()


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return six 12-bit indices of nearby codewords per word, possibly with duplicates."""
    return (words[:, None] ^ _CORRECTIONS[_syndromes(words)]) >> _CHECK_BITS
