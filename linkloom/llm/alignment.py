"""Alignment of hashed words: batched longest common subsequence (LCS) and skip-gram matching."""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np

from linkloom.llm.arrays import GOLDEN_GAMMA, concat_ranges
from linkloom.llm.latent_space import N_TERMS, to_term_ids

# Word offsets of each skip-gram: three words, with up to two skipped between consecutive ones.
_SKIPGRAM_OFFSETS = np.array(
    [(0, step, step + next_step) for step, next_step in product((1, 2, 3), repeat=2)]
)
_WORDS_PER_BATCH = 1 << 16


class WordSlices(NamedTuple):
    """A batch of slices into a shared ``words`` array."""

    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return self.ends - self.starts

    def only(self, indices: np.ndarray) -> WordSlices:
        return WordSlices(self.words, self.starts[indices], self.ends[indices])

    def padded(self, offsets: np.ndarray, fill_value: int) -> np.ndarray:
        """Gather the words at ``offsets`` in each slice, using ``fill_value`` if out of bounds."""
        in_bounds = (offsets >= 0) & (offsets < self.sizes[:, None])
        words = self.words.take(self.starts[:, None] + offsets, mode="clip")
        return np.where(in_bounds, words, np.uint64(fill_value))


def compute_overlap_weights(
    items: WordSlices, texts: WordSlices, idf: np.ndarray
) -> np.ndarray:
    """Return the IDF weight of the multiset intersection of terms for each pair of slices.

    This is an upper bound on the weight of any common subsequence, and far cheaper to compute.
    """

    def count_terms(slices: WordSlices) -> tuple[np.ndarray, np.ndarray]:
        keys = np.repeat(np.arange(len(slices.starts)) * N_TERMS, slices.sizes)
        keys += to_term_ids(slices.words[concat_ranges(slices.starts, slices.sizes)])
        return np.unique(keys.astype(np.uint32), return_counts=True)

    totals = np.zeros(len(items.starts))
    for pairs in _split_into_batches(np.arange(len(totals)), items.sizes + texts.sizes):
        (keys, counts), (text_keys, text_counts) = count_terms(
            items.only(pairs)
        ), count_terms(texts.only(pairs))
        positions = np.searchsorted(text_keys, keys)
        is_common = np.append(text_keys, -1)[positions] == keys
        counts = np.minimum(counts, np.append(text_counts, 0)[positions]) * is_common
        totals[pairs] = np.bincount(
            keys // N_TERMS, counts * idf[keys % N_TERMS], len(pairs)
        )
    return totals


def align(
    items: WordSlices,
    texts: WordSlices,
    bands: np.ndarray,
    heads: np.ndarray,
    idf: np.ndarray,
) -> np.ndarray:
    """Compute a banded alignment between each item and its text.

    The two rows of ``bands`` are the minimum and maximum offset of a word's position in the text
    from its position in the item. The four rows of the result are the LCS length, the maximum IDF
    weight of a common subsequence, that weight for the item's first ``heads`` words, and the
    length of the longest contiguous match.
    """
    widths = bands[1] - bands[0] + 1
    results = np.zeros((4, len(heads)))
    # Bucket pairs by shape so each batch shares its arrays and is vectorised one word at a time.
    buckets = 64 * np.frexp(items.sizes)[1] + np.frexp(widths)[1]
    for bucket in np.unique(buckets):
        for pairs in _split_into_batches(
            np.flatnonzero(buckets == bucket), items.sizes + widths
        ):
            batch = items.only(pairs), texts.only(pairs), bands[0, pairs], widths[pairs]
            results[:, pairs] = _align_banded_batch(*batch, heads[pairs], idf)
    return results


def _align_banded_batch(
    items: WordSlices,
    texts: WordSlices,
    band_starts: np.ndarray,
    widths: np.ndarray,
    heads: np.ndarray,
    idf: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Run the standard LCS dynamic program, with one table column per diagonal of the band."""
    n_pairs = len(band_starts)
    n_words = items.sizes.max()
    width = widths.max()
    item = items.padded(np.arange(n_words), 0)
    text = texts.padded(band_starts[:, None] + np.arange(n_words + width), 1)
    weights = idf[to_term_ids(item)]
    in_band = np.arange(width) < widths[:, None]
    lcs_length = np.zeros((n_pairs, width + 1), np.int32)
    max_weight = np.zeros((n_pairs, width + 1))
    run_length, longest_run = np.zeros((2, n_pairs, width), np.int32)
    prefix_weights = np.zeros((n_words + 1, n_pairs))
    for pos in range(n_words):
        is_equal = (text[:, pos : pos + width] == item[:, pos, None]) & in_band
        for table, gains in (
            (lcs_length, is_equal),
            (max_weight, is_equal * weights[:, pos, None]),
        ):
            extended = np.maximum(table[:, 1:], table[:, :-1] + gains)
            np.maximum.accumulate(extended, axis=1, out=table[:, :-1])
        run_length = (run_length + 1) * is_equal
        np.maximum(longest_run, run_length, out=longest_run)
        prefix_weights[pos + 1] = max_weight[:, -2]
    return (
        lcs_length[:, -2],
        prefix_weights[-1],
        prefix_weights[heads, np.arange(n_pairs)],
        longest_run.max(1),
    )


def _split_into_batches(pairs: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    batch_ids = np.cumsum(sizes[pairs] + 1) // _WORDS_PER_BATCH
    return np.split(pairs, np.flatnonzero(np.diff(batch_ids)) + 1)


def match_shared_skipgrams(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words of each sequence that belong to a skip-gram found anywhere in the other."""
    (left_positions, left_hashes), (right_positions, right_hashes) = _build_skipgrams(
        left
    ), _build_skipgrams(right)
    return (
        left[np.unique(left_positions[np.isin(left_hashes, right_hashes)])],
        right[np.unique(right_positions[np.isin(right_hashes, left_hashes)])],
    )


def _build_skipgrams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the three word positions and the hash of every skip-gram."""
    positions = (np.arange(len(words))[:, None, None] + _SKIPGRAM_OFFSETS).reshape(
        -1, 3
    )
    positions = positions[positions[:, 2] < len(words)]
    first, second, third = words[positions].T
    return positions, (first * GOLDEN_GAMMA + second) * GOLDEN_GAMMA + third
