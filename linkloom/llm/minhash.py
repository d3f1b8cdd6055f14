"""Shingle sets, MinHash signatures, and a sequential Bayesian test for pruning candidate pairs.

The test follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from linkloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    splitmix64,
    concat_ranges,
    segment_sums,
)
from linkloom.llm.binomial import binomial_lower_bound
from linkloom.llm.words import hash_words

HASH_TYPE = np.dtype("<u2")
# The bands that a document shares with another are stored as a bitmask in a single integer.
MAX_BANDS = 63


@dataclass(frozen=True)
class MinHashScheme:
    """Similarity threshold and MinHash LSH parameters for linking near-duplicate texts.

    Two texts are linked if the Jaccard similarity of their sets of ``shingle_words`` consecutive
    words is at least ``threshold``. ``miss_probability`` bounds the error of each of the two
    filters: that a pair at the threshold shares no band, and that a pruned pair is a true link.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_probability: float = 1e-5
    band_hashes: int = 5
    batch_hashes: int = 64

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1"
            )
        if self.n_bands > MAX_BANDS:
            raise ValueError(
                f"These settings need {self.n_bands} bands; lower band_hashes"
            )

    @cached_property
    def n_bands(self) -> int:
        """The minimum number of LSH bands that satisfies ``miss_probability``."""
        band_miss_probability = 1 - self.threshold**self.band_hashes
        return math.ceil(
            math.log(self.miss_probability) / math.log(band_miss_probability)
        )

    @cached_property
    def n_batches(self) -> int:
        """The number of hash batches in a signature."""
        return math.ceil(self.n_bands * self.band_hashes / self.batch_hashes)

    @cached_property
    def min_matches(self) -> list[int]:
        """The minimum number of matching hashes a pair needs after each batch to stay a candidate.

        Under a uniform prior, m matches in n hashes give the similarity a Beta(m + 1, n - m + 1)
        posterior. Its mass above the threshold t is P(Binomial(n + 1, t) <= m). Collisions between
        truncated hashes only add matches, so they never cause a pair to be pruned.
        """
        batch_miss_probability = self.miss_probability / self.n_batches
        hash_counts = (
            self.batch_hashes * (batch + 1) for batch in range(self.n_batches)
        )
        return [
            binomial_lower_bound(n + 1, self.threshold, batch_miss_probability)
            for n in hash_counts
        ]

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def is_link(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether the Jaccard similarity meets the threshold, using exact integer arithmetic."""
        numerator, denominator = self._ratio
        return denominator * intersection >= numerator * union

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, and the per-text bounds."""
        words, bounds = hash_words(texts)
        n_words = np.diff(bounds)
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        starts = concat_ranges(bounds[:-1], counts)
        text_ends = np.repeat(bounds[1:], counts)
        shingles = np.zeros(len(starts), np.uint64)
        for positions in (starts + offset for offset in range(self.shingle_words)):
            shingles = splitmix64(
                shingles + words.take(positions, mode="clip") * (positions < text_ends)
            )
        bounds = lengths_to_bounds(counts)
        for text_shingles in np.split(shingles, bounds[1:-1]):
            text_shingles.sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[bounds[:-1][counts > 0]] = True
        return shingles[is_first], lengths_to_bounds(segment_sums(is_first, bounds))

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each set's MinHash signature: a 16-bit hash of its minimum per permutation."""
        n_hashes = self.n_batches * self.batch_hashes
        multipliers = (
            splitmix64(
                np.arange(1, n_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).astype(np.uint32)
            | 1
        )
        non_empty = np.flatnonzero(np.diff(bounds))
        values = shingles.astype(np.uint32)
        starts = bounds[non_empty]
        min_hashes = np.zeros((n_hashes, len(bounds) - 1), np.uint64)
        min_hashes[:, non_empty] = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
        return splitmix64(min_hashes.T).astype(HASH_TYPE, order="C")

    def survivors(
        self, signatures: np.ndarray, query_idx: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` that pass the test against ``query_idx``, most similar first."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, required_matches in enumerate(self.min_matches):
            if not len(candidates):
                break
            hashes = signatures[
                :, batch * self.batch_hashes : (batch + 1) * self.batch_hashes
            ]
            matches += (hashes[candidates] == hashes[query_idx]).sum(1)
            keep_mask = matches >= required_matches
            candidates = candidates[keep_mask]
            matches = matches[keep_mask]
        return candidates[np.argsort(-matches, kind="stable")]
