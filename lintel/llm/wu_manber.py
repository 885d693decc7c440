"""Multi-pattern search for fixed-length word sequences.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). This variant operates on
words instead of characters, and skipped words are never hashed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from lintel.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges
from lintel.llm.words import Words

# The scan is sequential, so it is vectorised across cursors that each cover this many words.
_WORDS_PER_LANE = 128
_HIGH_32_MASK = np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class PatternTable:
    """An index of ``length``-word patterns, each identified by its start position in a source.

    ``shifts`` is the shift table: the safe skip distance for each block of words. ``keys`` is
    sorted and packs the hash of each pattern's last block into the high 32 bits and its prefix
    hash into the low 32, so patterns sharing a suffix form a bucket ordered by prefix hash.
    """

    length: int
    shifts: np.ndarray
    keys: np.ndarray
    starts: np.ndarray

    @classmethod
    def build(cls, source: Words, starts: np.ndarray, length: int) -> "PatternTable":
        block_size = _block_size(length)
        max_shift = min(length - block_size + 1, 255)
        n_slots = 1 << int(4 * len(starts) * max_shift).bit_length()
        shifts = np.full(n_slots, max_shift, np.uint8)
        block_slots = _hash_runs(
            source, np.arange(len(source) - block_size + 1), block_size
        ) % np.uint64(n_slots)
        for shift in reversed(range(max_shift)):
            shifts[block_slots[starts + length - block_size - shift]] = shift
        keys = _bucket_keys(source, starts, length)
        order = np.argsort(keys)
        return cls(length, shifts, keys[order], starts[order])

    def search(self, source: Words, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's start in ``words`` and in ``source``. Matches never span texts."""
        positions = self._unskipped(words)
        positions = positions[
            words.text_of(positions) == words.text_of(positions + self.length - 1)
        ]
        keys = _bucket_keys(words, positions, self.length)
        lower_bounds = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - lower_bounds
        positions = np.repeat(positions, counts)
        pattern_starts = self.starts[concat_ranges(lower_bounds, counts)]
        for offset in range(self.length):
            is_match = pc.equal(
                words.spellings(positions + offset),
                source.spellings(pattern_starts + offset),
            )
            is_match = is_match.to_numpy(zero_copy_only=False)
            positions = positions[is_match]
            pattern_starts = pattern_starts[is_match]
        return positions, pattern_starts

    def _unskipped(self, words: Words) -> np.ndarray:
        """Return the starts of candidate windows, whose last block may match a pattern's suffix."""
        block_size = _block_size(self.length)
        n_windows = len(words) - self.length + 1
        cursors = np.arange(0, n_windows, _WORDS_PER_LANE)
        limits = np.minimum(cursors + _WORDS_PER_LANE, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            suffix_hashes = _hash_runs(
                words, cursors + self.length - block_size, block_size
            )
            shifts = self.shifts[suffix_hashes % np.uint64(len(self.shifts))]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)


def _block_size(length: int) -> int:
    """Choose the block size. Longer blocks are more selective but reduce the maximum shift."""
    return min(3, (length + 2) // 3)


def _hash_runs(words: Words, starts: np.ndarray, run_length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(run_length):
        hashes = hashes * GOLDEN_RATIO_64 + words.hashes(starts + offset)
    return mix64(hashes)


def _bucket_keys(words: Words, starts: np.ndarray, length: int) -> np.ndarray:
    block_size = _block_size(length)
    suffix_hashes = _hash_runs(words, starts + length - block_size, block_size)
    return (suffix_hashes & _HIGH_32_MASK) | (
        _hash_runs(words, starts, length - block_size) & ~_HIGH_32_MASK
    )
