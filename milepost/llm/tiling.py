"""Greedy string tiling of two token sequences with running Karp-Rabin matching (Wise, 1993)."""

from collections.abc import Iterator

import numpy as np

from milepost.llm.arrays import sizes_to_offsets
from milepost.llm.words import RollingHash


class _TokenSequence:
    """A token sequence with a mask marking the tokens already covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._rolling = RollingHash(tokens.view(np.uint64))

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all fully unmarked windows of the given length."""
        n_marked = sizes_to_offsets(self.marked)
        starts = np.flatnonzero(n_marked[length:] == n_marked[:-length])
        return starts, self._rolling.of(starts, starts + length)


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, ...]]:
    """Repeatedly mark the longest common run of at least ``min_match`` unmarked tokens.

    Returns ``(pattern_start, text_start, length)`` for each tile, in the order found. Ties are
    broken by the earliest position in the pattern, then in the text.
    """
    sequences = (_TokenSequence(pattern), _TokenSequence(text))
    tiles = []
    max_length = min(len(pattern), len(text))
    while length := _longest_match_length(*sequences, min_match, max_length):
        for starts in _iter_matches(*sequences, length):
            for sequence, start in zip(sequences, starts, strict=True):
                sequence.marked[start : start + length] = True
            tiles.append((*starts, length))
        max_length = min(length - 1, np.count_nonzero(~sequences[0].marked))
    return tiles


def _longest_match_length(
    pattern: _TokenSequence, text: _TokenSequence, low: int, high: int
) -> int:
    """Binary search for the longest match, trying ``high`` first. Return 0 if none reach ``low``."""
    best_length, length = 0, high
    while low <= high:
        if next(_iter_matches(pattern, text, length), None):
            best_length, low = length, length + 1
        else:
            high = length - 1
        length = (low + high) // 2
    return int(best_length)


def _iter_matches(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> Iterator[tuple[int, int]]:
    """Yield start offsets of matching windows, skipping any the caller marks during iteration."""
    pattern_starts, pattern_hashes = pattern.free_windows(length)
    text_starts, text_hashes = text.free_windows(length)
    in_text = np.isin(pattern_hashes, text_hashes)
    for start, window_hash in zip(
        pattern_starts[in_text], pattern_hashes[in_text], strict=True
    ):
        pattern_window = slice(start, start + length)
        if pattern.marked[pattern_window].any():
            continue
        for text_start in text_starts[text_hashes == window_hash]:
            text_window = slice(text_start, text_start + length)
            is_equal = np.array_equal(
                pattern.tokens[pattern_window], text.tokens[text_window]
            )
            if is_equal and not text.marked[text_window].any():
                yield int(start), int(text_start)
                break
