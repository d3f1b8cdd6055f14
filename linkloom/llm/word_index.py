"""Find all text windows that share an n-gram, or enough word weight, with an indexed item.

An item's most frequent words are assumed to be present everywhere, so only its remaining words and
its n-grams are looked up. Each match votes for every window it starts in, capped at the number of
occurrences in the item. The votes are an upper bound on the overlap between a window and the item,
so there can be false positives but no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from linkloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
)
from linkloom.llm.latent_space import HALF_PASSAGE_WORDS, PASSAGE_WORDS, Passages

# Fraction of the required weight that is not looked up. Trades lookups for false positives.
_ASSUMED_PRESENT_THRESHOLD = 0.65
_VOTE_THRESHOLD = 1 << 20
_NGRAM_VOTES = 1 << 36
_MATCH_BATCH_SIZE = 1 << 17


def window_margin(n_words: np.ndarray | int) -> np.ndarray:
    """Return how many words a window extends past each end of an item of length ``n_words``."""
    return np.maximum(PASSAGE_WORDS, n_words // 2)


class WordIndex:
    """Inverted index over the words and n-grams of ``items``, with per-word ``weights``.

    A window matches an item if the words they share reach the item's ``min_weights`` entry, or if
    they share an n-gram of the length given in ``ngram_sizes``.
    """

    def __init__(
        self,
        items: Passages,
        weights: np.ndarray,
        min_weights: np.ndarray,
        ngram_sizes: np.ndarray,
    ) -> None:
        self.items = items
        self.n_words = np.diff(items.bounds)
        self.run_lengths = np.union1d(ngram_sizes, [1])
        item_ids = segment_ids(items.bounds)
        # Many words have the same weight, so also use frequency in the items to identify rare ones.
        word_ids, _ = pd.factorize(items.words)
        order = np.argsort(
            weights - np.log(np.bincount(word_ids)[word_ids]), kind="stable"
        )
        cum_weights = (
            pd.Series(weights[order], order)
            .groupby(item_ids[order])
            .cumsum()
            .sort_index()
        )
        is_rare = (
            cum_weights.to_numpy() >= _ASSUMED_PRESENT_THRESHOLD * min_weights[item_ids]
        )
        remaining = min_weights - np.bincount(
            item_ids, weights * ~is_rare, len(min_weights)
        )
        votes = (
            _VOTE_THRESHOLD * weights / np.maximum(remaining[item_ids], weights)
        ).astype(np.int64) + 1
        postings = [
            pd.DataFrame({"item": item_ids, "key": items.words, "votes": votes})[
                is_rare
            ]
        ]
        for n in self.run_lengths:
            n_ngrams = np.where(
                ngram_sizes == n, np.maximum(self.n_words - n + 1, 0), 0
            )
            starts = concat_ranges(items.bounds[:-1], n_ngrams)
            ngrams = _ngram_hashes(items.words, n)[starts]
            postings.append(
                pd.DataFrame(
                    {"item": item_ids[starts], "key": ngrams, "votes": _NGRAM_VOTES}
                )
            )
        grouped = pd.concat(postings).groupby(["item", "key"])["votes"]
        entries = grouped.agg(["max", "size"]).reset_index()
        self.item, self.votes, self.copies = (
            entries[["item", "max", "size"]].to_numpy(np.int64).T
        )
        self.key, self.keys = pd.factorize(entries["key"])

    def stretches(self, texts: Passages) -> Iterator[np.ndarray]:
        """Yield batches of candidate windows as four rows: text, item, shift and n-gram match flag.

        The shift is the offset at which the item would start in the text, in half passages.
        """
        lookups = [
            self.keys.get_indexer(_ngram_hashes(texts.words, n))
            for n in self.run_lengths
        ]
        keys = np.concatenate([key[key >= 0] for key in lookups])
        offsets = np.concatenate([np.flatnonzero(key >= 0) for key in lookups])
        rows = np.searchsorted(texts.bounds, offsets, "right") - 1
        positions = offsets - texts.bounds[rows]
        key_order = np.argsort(keys, kind="stable")
        key_bounds = lengths_to_bounds(np.bincount(keys, minlength=len(self.keys)))
        n_matches = np.diff(key_bounds)[self.key]
        entries = np.flatnonzero(n_matches)
        items = self.item[entries]
        batch_ids = (
            np.cumsum(np.bincount(items, n_matches[entries]))[items]
            // _MATCH_BATCH_SIZE
        )
        for batch in np.split(entries, np.flatnonzero(np.diff(batch_ids)) + 1):
            match = key_order[
                concat_ranges(key_bounds[self.key[batch]], n_matches[batch])
            ]
            entry = np.repeat(batch, n_matches[batch])
            yield self._with_enough_votes(texts, entry, rows[match], positions[match])

    def _with_enough_votes(
        self, texts: Passages, entry: np.ndarray, row: np.ndarray, position: np.ndarray
    ) -> np.ndarray:
        item = self.item[entry]
        n_words = self.n_words[item]
        padding = self.items.counts[item] - 1
        start = np.maximum(
            (position - n_words - window_margin(n_words)) // HALF_PASSAGE_WORDS + 1,
            -padding,
        )
        end = np.minimum(
            (position + window_margin(n_words)) // HALF_PASSAGE_WORDS + 1,
            texts.counts[row],
        )
        lag_idx = np.maximum(np.arange(len(entry)) - self.copies[entry], -1)
        exceeds_cap = (lag_idx >= 0) & (entry[lag_idx] == entry) & (row[lag_idx] == row)
        start = np.where(exceeds_cap, np.maximum(start, end[lag_idx]), start)

        # Flatten the shifts of all (item, text) pairs onto one axis and sum votes with a sweep line.
        stride = texts.counts.max(initial=1) + padding.max(initial=0)
        origin = (item * len(texts.counts) + row) * stride + padding
        endpoints = np.concatenate([origin + start, origin + end])
        order = np.argsort(endpoints, kind="stable")
        votes = np.cumsum(
            np.concatenate([self.votes[entry], -self.votes[entry]])[order]
        )
        endpoints = endpoints[order]
        qualifying = np.flatnonzero(votes >= _VOTE_THRESHOLD)
        n_shifts = endpoints[qualifying + 1] - endpoints[qualifying]
        pair, padded_shift = np.divmod(
            concat_ranges(endpoints[qualifying], n_shifts), stride
        )
        item, row = np.divmod(pair, len(texts.counts))
        has_ngram = np.repeat(votes[qualifying] >= _NGRAM_VOTES, n_shifts)
        return np.array(
            [row, item, padded_shift - self.items.counts[item] + 1, has_ngram]
        )


def _ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for every ``n`` consecutive word hashes."""
    hashes = word_hashes
    for offset in range(1, min(n, len(word_hashes) + 1)):
        hashes = hashes[:-1] * GOLDEN_GAMMA + word_hashes[offset:]
    return hashes
