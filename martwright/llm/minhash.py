"""MinHash signatures, LSH banding, and a sequential Bayesian test for pruning candidate pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Signatures are compared one batch of
hashes at a time. After ``m`` matches in ``n`` comparisons, a uniform prior on the match rate gives
the posterior Beta(m + 1, n - m + 1). A pair is pruned as soon as the posterior mass at or above
the threshold falls below the miss probability.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import combine_hashes, mix64, sorted_distinct, window_hashes
from martwright.llm.words import TokenisedTexts

NUM_HASHES = 256
HASHES_PER_BATCH = 32
# Signatures store one byte per MinHash value, so different values collide with this probability.
COLLISION_PROBABILITY = 1 / 256

_MULTIPLIERS = (
    mix64(mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64))).astype(np.uint32) | 1
)
_SHINGLES_PER_BATCH = 512


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ASCII-lowercased word shingles.

    A text with fewer than ``shingle_words`` words yields a single shingle containing all of them.
    A text with no words yields none.
    """
    words = TokenisedTexts.split(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = window_hashes(hashes, shingle_words)
    return [
        (
            sorted_distinct(shingles[start : end - shingle_words + 1])
            if end - start >= shingle_words
            else window_hashes(hashes[start:end], end - start)
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


def minhash_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return each set's minimum hash under each of the ``NUM_HASHES`` permutations."""
    minhashes = np.full((len(sets), NUM_HASHES), np.iinfo(np.uint32).max, np.uint32)
    for row, shingles in zip(minhashes, sets):
        values = shingles.astype(np.uint32) | 1
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = values[start : start + _SHINGLES_PER_BATCH, None] * _MULTIPLIERS
            np.minimum(row, permuted.min(axis=0), out=row)
    return minhashes


def signatures(smallest: np.ndarray) -> np.ndarray:
    """Hash each MinHash value down to one byte (b-bit MinHash)."""
    return mix64(smallest.astype(np.uint64)).astype(np.uint8)


class SimilarityTest:
    """Three-stage test of whether two sets have a Jaccard similarity of at least ``threshold``.

    LSH banding and Bayesian pruning each have a false negative rate of at most roughly
    ``miss_probability`` for pairs at the threshold, and a much lower one for more similar pairs.
    The final verification is exact.
    """

    def __init__(self, threshold: float, miss_probability: float):
        if not (0 < threshold <= 1 and 0 < miss_probability < 1):
            raise ValueError(
                "the threshold and the miss probability must lie between 0 and 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.band_rows, self.bands = _choose_lsh_bands(threshold, miss_probability)
        match_rate = threshold + (1 - threshold) * COLLISION_PROBABILITY
        self.least_matches = [
            _min_matches(
                num_compared,
                match_rate,
                miss_probability * HASHES_PER_BATCH / NUM_HASHES,
            )
            for num_compared in range(
                HASHES_PER_BATCH, NUM_HASHES + 1, HASHES_PER_BATCH
            )
        ]

    def buckets(self, smallest: np.ndarray) -> np.ndarray:
        """Return each set's LSH bucket key per band. Sets sharing a bucket are candidate pairs."""
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = combine_hashes(
                keys, smallest[:, row * self.bands : (row + 1) * self.bands]
            )
        return keys.view(np.int64)

    def survivors(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices of signature pairs that pass the Bayesian test after every batch."""
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in enumerate(self.least_matches):
            if not len(active):
                break
            hash_slice = slice(batch * HASHES_PER_BATCH, (batch + 1) * HASHES_PER_BATCH)
            matches += (left[active, hash_slice] == right[active, hash_slice]).sum(
                axis=1
            )
            active = active[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return active

    def is_similar(self, intersection_size, left_size, right_size):
        """Check the Jaccard threshold in exact integer arithmetic on NumPy arrays or Spark columns."""
        union_size = left_size + right_size - intersection_size
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


def _choose_lsh_bands(threshold: float, miss_probability: float) -> tuple[int, int]:
    """Return (rows per band, band count) for the longest bands that meet ``miss_probability``."""
    for rows in range(NUM_HASHES, 0, -1):
        for bands in range(1, NUM_HASHES // rows + 1):
            if (1 - threshold**rows) ** bands <= miss_probability:
                return rows, bands
    raise ValueError(
        f"{NUM_HASHES} hashes cannot reach this miss probability at this threshold"
    )


def _min_matches(num_compared: int, rate: float, miss_probability: float) -> int:
    """Return the fewest matches for which P(match rate >= ``rate``) reaches ``miss_probability``.

    This tail of the Beta posterior equals P(Binomial(num_compared + 1, rate) <= matches).
    """
    trials = num_compared + 1
    pmf = (
        math.comb(trials, m) * rate**m * (1 - rate) ** (trials - m)
        for m in range(num_compared)
    )
    return sum(tail < miss_probability for tail in accumulate(pmf))
