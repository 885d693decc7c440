"""Shingle sets, MinHash signatures and a sequential Bayesian similarity test.

The test is the pruning step of BayesLSH; see Satuluri and Parthasarathy, "Bayesian Locality
Sensitive Hashing for Fast Similarity Search" (2012). Signatures keep one byte of each minimum,
as in Li and König, "b-Bit Minwise Hashing" (2010).
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from lintel.batches import iter_slices
from lintel.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct_per_run,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from lintel.llm.words import NON_WHITESPACE, split_words

SLICE_BYTES = 1 << 19

_HASHES_PER_BATCH = 32
_SIMILARITY_GRID = np.linspace(0, 1, 2001)[1::2]


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH, configured by a Jaccard similarity threshold and a false negative rate.

    A pair exactly at ``threshold`` is missed by all bands with at most ``miss_probability``, and
    is pruned with about the same probability. More similar pairs are far less likely to be missed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")

    @property
    def bands(self) -> int:
        collision_prob = self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_probability, 1 - collision_prob))
            if collision_prob < 1
            else 1
        )

    @property
    def hashes(self) -> int:
        return _HASHES_PER_BATCH * math.ceil(
            self.bands * self.band_rows / _HASHES_PER_BATCH
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets."""
        words = split_words(texts, NON_WHITESPACE)
        n_words = np.diff(words.offsets)
        padding = self.shingle_words - 1
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        windows = np.zeros(max(len(padded) - padding, 0), np.uint64)
        for position in range(self.shingle_words):
            windows *= GOLDEN_RATIO_64
            windows += padded[position : position + len(windows)]
        counts = np.maximum(n_words - padding, n_words > 0)
        starts = concat_ranges(
            words.offsets[:-1] + padding * np.arange(len(texts)), counts
        )
        return distinct_per_run(mix64(windows[starts]), lengths_to_offsets(counts))

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per set with its minimum under each permutation, or zeros if empty."""
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        non_empty = np.flatnonzero(np.diff(offsets))
        multipliers = np.random.default_rng(self.seed).integers(
            0, 2**32, self.hashes, np.uint32
        )
        minima = np.zeros((len(offsets) - 1, self.hashes), np.uint32)
        starts = offsets[non_empty]
        for column, multiplier in enumerate(multipliers | 1):
            np.multiply(values, multiplier, out=permuted)
            minima[non_empty, column] = np.minimum.reduceat(permuted, starts)
        return minima

    def buckets(self, minima: np.ndarray) -> np.ndarray:
        """Return one row per set with its 64-bit LSH bucket id in each band."""
        bucket_ids = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            bucket_ids = mix64(
                bucket_ids * GOLDEN_RATIO_64
                + minima[:, row * self.bands : (row + 1) * self.bands]
            )
        return bucket_ids.view(np.int64)

    def matches_needed(self) -> list[int]:
        """Return the minimum cumulative matches needed to pass pruning after each batch of hashes.

        A pair is pruned when, under a uniform prior, the posterior probability that its
        similarity reaches the threshold falls below the batch's share of ``miss_probability``.
        """
        match_prob = _SIMILARITY_GRID + (1 - _SIMILARITY_GRID) / 256
        meets_threshold = _SIMILARITY_GRID >= min(self.threshold, _SIMILARITY_GRID[-1])
        checkpoints = range(_HASHES_PER_BATCH, self.hashes + 1, _HASHES_PER_BATCH)
        min_matches = []
        for num_compared in checkpoints:
            matches = np.arange(num_compared + 1)[:, None]
            weights = matches * np.log(match_prob) + (
                num_compared - matches
            ) * np.log1p(-match_prob)
            weights = np.exp(weights - weights.max(1, keepdims=True))
            posterior = weights[:, meets_threshold].sum(1) / weights.sum(1)
            min_matches.append(
                int(np.argmax(posterior >= self.miss_probability / len(checkpoints)))
            )
        return min_matches


def survives_pruning(
    signatures: np.ndarray, needed: list[int], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of signature pairs that reach the ``needed`` match count after every batch."""
    active = np.arange(len(left))
    matches = np.zeros(len(left), np.int32)
    for batch, min_matches in enumerate(needed):
        hashes = signatures[
            :, batch * _HASHES_PER_BATCH : (batch + 1) * _HASHES_PER_BATCH
        ]
        equal = hashes[left[active]] == hashes[right[active]]
        matches += np.bitwise_count(equal.view(np.uint64)).sum(1, np.int32)
        passed = matches >= min_matches
        active, matches = active[passed], matches[passed]
        if not len(active):
            break
    mask = np.zeros(len(left), bool)
    mask[active] = True
    return mask


class ShingleSets:
    """Full shingle sets for exact Jaccard comparisons. Every text must have at least one shingle."""

    def __init__(self, texts: pa.Array, minhash: MinHash):
        chunks = [
            minhash.shingle_sets(texts[rows])
            for rows in iter_slices(texts, SLICE_BYTES)
        ]
        self.signatures = np.vstack(
            [minhash.minima(*chunk).astype(np.uint8) for chunk in chunks]
        )
        self._sizes = np.concatenate([np.diff(offsets) for _, offsets in chunks])
        codes, uniques = pd.factorize(
            np.concatenate([shingles for shingles, _ in chunks])
        )
        self._sets = np.split(codes, lengths_to_offsets(self._sizes)[1:-1])
        self._marked = np.zeros(len(uniques), bool)
        self._threshold = Fraction(minhash.threshold).limit_denominator(1_000_000)

    def similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of pairs meeting the Jaccard threshold. Pairs should be grouped by ``left``."""
        intersection = np.zeros(len(left), np.int64)
        offsets = run_offsets(left).tolist()
        for start, end in zip(offsets, offsets[1:]):
            left_set, right_indices = self._sets[left[start]], right[start:end]
            self._marked[left_set] = True
            in_left_set = self._marked[
                np.concatenate([self._sets[index] for index in right_indices.tolist()])
            ]
            intersection[start:end] = np.add.reduceat(
                in_left_set, lengths_to_offsets(self._sizes[right_indices])[:-1]
            )
            self._marked[left_set] = False
        union = self._sizes[left] + self._sizes[right] - intersection
        return (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )
