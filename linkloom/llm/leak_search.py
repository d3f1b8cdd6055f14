"""Rules that define a leaked benchmark item, and the search for leaks in a batch of texts.

Each stage is more expensive than the previous one and sees fewer candidate pairs: index lookup,
bag-of-words overlap between a text span and the item, and finally common subsequence alignment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linkloom.llm.alignment import (
    WordSlices,
    align,
    compute_overlap_weights,
    match_shared_skipgrams,
)
from linkloom.llm.arrays import (
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from linkloom.llm.latent_index import LatentIndex
from linkloom.llm.latent_space import (
    HALF_PASSAGE_WORDS,
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    to_term_ids,
)
from linkloom.llm.word_index import WordIndex, window_margin

LEAKS_SCHEMA = (
    "doc_id bigint, item_id bigint, cosine double, similarity double, n_common int,"
    " longest_run int, has_answer boolean, is_reordered boolean"
)
_PAIRS_PER_BATCH = 4096
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LeakRules:
    """Thresholds that decide whether a span of a document matches a benchmark item.

    *Similarity* is the IDF-weighted fraction of the item covered by a common subsequence. Each word
    must be within ``window_margin`` of its position in an exact copy. A leak has at least
    ``min_words`` words in common with the item and at least one of:

    - a similarity of ``min_similarity``,
    - ``min_run`` consecutive words of the item,
    - the full answer, and ``min_similarity_with_answer`` with the rest of the item, or
    - ``min_clause_similarity`` of the item in shared clauses, in any order, around a *hit*.

    A hit is a passage that has a latent cosine similarity of at least ``min_cosine`` with an item
    passage and contains at least ``min_overlap`` of that passage's terms. An item without an answer
    is treated as a completion task, with its last ``closing_words`` words as the answer.

    An item shorter than ``min_words`` words leaks only if it appears in full, and is ignored if its
    words are so common that it would match more than ``max_chance`` of all text positions by chance.
    This is a fraction, so it is independent of the corpus size. Set it to 1 to count every full copy.
    """

    min_cosine: float = 0.45
    min_overlap: float = 0.25
    min_words: int = 8
    min_similarity: float = 0.6
    min_run: int = 13
    min_similarity_with_answer: float = 0.4
    min_clause_similarity: float = 0.7
    closing_words: int = 4
    max_chance: float = 1e-7


class LeakEvidence(NamedTuple):
    """Match metrics for a leak. ``longest_run`` is None when ``is_reordered`` is true."""

    similarity: float
    n_common: int
    longest_run: int | None
    has_answer: bool
    is_reordered: bool


class LeakSearcher:
    """Searches document batches for one block of benchmark items, using latent and word indexes.

    A *shift* is the offset, in half passages, at which an item would start in a text.
    """

    def __init__(self, space: LatentSpace, rules: LeakRules, block: pa.Table) -> None:
        self.space = space
        self.rules = rules
        self.item_ids = block["item_id"].to_pylist()
        self.items = items = Passages.of(block["text"].combine_chunks())
        self.latent_index = LatentIndex(space.embed(items))
        self.passage_bounds = lengths_to_bounds(items.counts)

        n_words = np.diff(items.bounds)
        weights = self._weights(items.words)
        n_answer = np.diff(Passages.of(block["answer"].combine_chunks()).bounds)
        n_answer = np.where(n_answer > 0, n_answer, rules.closing_words)
        self.n_question = np.maximum(n_words - n_answer, 0)
        self.slack = window_margin(n_words)
        self.reach = n_words + self.slack

        # Lower bounds across all rules: a span needs either a minimum weight or a minimum run length.
        is_question = (
            concat_ranges(0, n_words) < self.n_question[segment_ids(items.bounds)]
        )
        question_weights = segment_sums(weights * is_question, items.bounds)
        self.totals = segment_sums(weights, items.bounds)
        self.needed_in_question = rules.min_similarity_with_answer * question_weights
        min_weight_with_answer = (
            self.needed_in_question + self.totals - question_weights
        )
        min_weight = np.minimum(
            rules.min_similarity * self.totals, min_weight_with_answer
        )
        random_match_prob = np.exp(-self.totals - n_words * math.log(PASSAGE_WORDS))
        is_short = n_words < rules.min_words
        self.counts_whole = (
            is_short & (random_match_prob <= rules.max_chance) & (n_words > 0)
        )
        self.needed = np.where(is_short, np.inf, min_weight)
        min_run_lengths = np.where(self.counts_whole, n_words, rules.min_run)
        self.word_index = WordIndex(items, weights, self.needed, min_run_lengths)

    def leaks_in(self, batch: pa.RecordBatch) -> dict:
        """Find leaks in a batch of ``doc_id`` and ``text`` rows, as ``LEAKS_SCHEMA`` columns."""
        texts = Passages.of(batch["text"])
        vectors = self.space.embed(texts)
        text_passage, item_passage = self._hits(texts, vectors)
        pair = (texts.owner[text_passage], self.items.owner[item_passage])
        start = texts.start[text_passage]
        shift = (start - self.items.start[item_passage]) // HALF_PASSAGE_WORDS
        run_flags = np.zeros_like(start)
        shifts = np.hstack(
            [[*pair, shift, run_flags], *self.word_index.stretches(texts)]
        )
        matches: dict[tuple[int, int], LeakEvidence] = {}
        self._add_in_order(
            matches,
            texts,
            _merge_into_regions(shifts, self.slack // HALF_PASSAGE_WORDS),
        )
        self._add_reordered(
            matches,
            texts,
            _merge_into_regions(np.array([*pair, start, run_flags]), self.reach),
        )

        leaks = []
        doc_ids = batch["doc_id"].to_pylist()
        bounds = lengths_to_bounds(texts.counts)
        for (row, item), evidence in matches.items():
            item_slice = slice(*self.passage_bounds[item : item + 2])
            cosine = self.latent_index.best(
                vectors[bounds[row] : bounds[row + 1]], item_slice
            )
            leaks.append((doc_ids[row], self.item_ids[item], cosine, *evidence))
        column_names = [field.split()[0] for field in LEAKS_SCHEMA.split(",")]
        return {
            name: [leak[i] for leak in leaks] for i, name in enumerate(column_names)
        }

    def _hits(self, texts: Passages, vectors: np.ndarray) -> np.ndarray:
        """Return all hits as two rows: text passage indices and item passage indices."""
        hits = [np.empty((2, 0), np.int64)]
        for candidates in self.latent_index.search(vectors, self.rules.min_cosine):
            for pairs in np.split(
                candidates,
                range(_PAIRS_PER_BATCH, candidates.shape[1], _PAIRS_PER_BATCH),
                1,
            ):
                overlap = self._overlap(
                    texts.terms[pairs[0]], self.items.terms[pairs[1]]
                )
                hits.append(pairs[:, overlap >= self.rules.min_overlap])
        return np.hstack(hits)

    def _overlap(self, text_terms: np.ndarray, item_terms: np.ndarray) -> np.ndarray:
        item_terms = item_terms.T.copy()
        is_present = np.zeros(item_terms.shape, bool)
        for column in text_terms.T.copy():
            is_present |= item_terms == column
        weights = self.space.idf[item_terms]
        return (weights * is_present).sum(0) / weights.sum(0)

    def _add_in_order(
        self, matches: dict, texts: Passages, regions: np.ndarray
    ) -> None:
        """Bisect each region for a shift that satisfies a rule, and record it in ``matches``.

        The midpoint is tried first, since that is where a copy would be. If it fails, one alignment
        over the whole region can rule out all its shifts; otherwise both halves are searched.
        """
        while regions.size:
            row, item, first, last, n_runs = regions
            middle = (first + last) // 2
            for i, evidence in self._aligned(
                texts, np.array([row, item, middle, middle, n_runs])
            ):
                matches.setdefault((row[i], item[i]), evidence)
            is_unmatched = np.array(
                [pair not in matches for pair in zip(row.tolist(), item.tolist())]
            )
            remaining = regions[:, is_unmatched & (first < last)]
            row, item, first, last, n_runs = remaining[
                :, [i for i, _ in self._aligned(texts, remaining)]
            ]
            middle = (first + last) // 2
            halves = [row, item, first, middle - 1, n_runs], [
                row,
                item,
                middle + 1,
                last,
                n_runs,
            ]
            regions = np.hstack(halves)[:, np.append(first < middle, middle < last)]

    def _aligned(
        self, texts: Passages, regions: np.ndarray
    ) -> Iterator[tuple[int, LeakEvidence]]:
        """Yield the index and evidence of each region whose banded alignment satisfies a rule."""
        rules, (row, item, first, last, n_runs) = self.rules, regions
        low, high = (
            first * HALF_PASSAGE_WORDS - self.slack[item],
            last * HALF_PASSAGE_WORDS + self.slack[item],
        )
        max_weight = self._held(
            texts, row, item, (low, last * HALF_PASSAGE_WORDS + self.reach[item])
        )
        candidates = np.flatnonzero((n_runs > 0) | (max_weight >= self.needed[item]))
        row, item, low, high = (column[candidates] for column in (row, item, low, high))
        item_slices = _full_text_slices(self.items, item)
        question_lengths = self.n_question[item]
        n_common, weight, question_weight, longest_run = align(
            item_slices,
            _full_text_slices(texts, row),
            np.array([low, high]),
            question_lengths,
            self.space.idf,
        )
        similarity = np.minimum((weight + _ROUNDING_TOLERANCE) / self.totals[item], 1.0)
        is_full_copy = self.counts_whole[item] & (longest_run == item_slices.sizes)
        is_match = (similarity >= rules.min_similarity) | (longest_run >= rules.min_run)
        may_match = is_match | (
            question_weight + _ROUNDING_TOLERANCE >= self.needed_in_question[item]
        )
        for i in np.flatnonzero(
            may_match & (is_full_copy | (n_common >= rules.min_words))
        ):
            end = high[i] + item_slices.ends[i] - item_slices.starts[i]
            has_answer = self._has_answer(
                item[i], texts.words_of(row[i])[max(low[i], 0) : end]
            )
            if is_match[i] or has_answer:
                counts = int(n_common[i]), int(longest_run[i])
                yield candidates[i], LeakEvidence(
                    similarity[i], *counts, has_answer, False
                )

    def _add_reordered(
        self, matches: dict, texts: Passages, regions: np.ndarray
    ) -> None:
        """Record leaks where the item's clauses appear, in any order, around a region of hits."""
        rules, (rows, items, first, last, _) = self.rules, regions
        span = (
            np.maximum(first - self.reach[items], 0),
            last + PASSAGE_WORDS + self.reach[items],
        )
        min_weight = rules.min_clause_similarity * self.totals[items]
        is_candidate = self._held(texts, rows, items, span) >= min_weight
        for row, item, start, end in np.transpose([rows, items, *span])[
            is_candidate
        ].tolist():
            if (row, item) in matches:
                continue
            span_words = texts.words_of(row)[start:end]
            # Take the minimum of both sides, or one text phrase would match all its repeats in the item.
            shared_words = match_shared_skipgrams(self.items.words_of(item), span_words)
            weight, n_common = min(
                (self._weights(words).sum(), len(words)) for words in shared_words
            )
            similarity = min(weight / self.totals[item], 1.0)
            if (
                similarity >= rules.min_clause_similarity
                and n_common >= rules.min_words
            ):
                has_answer = self._has_answer(item, span_words)
                matches[row, item] = LeakEvidence(
                    similarity, n_common, None, has_answer, True
                )

    def _held(
        self,
        texts: Passages,
        row: np.ndarray,
        item: np.ndarray,
        span: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Return an upper bound on each item's weighted overlap with a text span, ignoring order."""
        start, end = np.clip(span, 0, np.diff(texts.bounds)[row]) + texts.bounds[row]
        span_slices = WordSlices(texts.words, start, end)
        return (
            compute_overlap_weights(
                _full_text_slices(self.items, item), span_slices, self.space.idf
            )
            + _ROUNDING_TOLERANCE
        )

    def _has_answer(self, item: int, span_words: np.ndarray) -> bool:
        answer = self.items.words_of(item)[self.n_question[item] :]
        return len(answer) > 0 and answer.tobytes() in span_words.tobytes()

    def _weights(self, words: np.ndarray) -> np.ndarray:
        return self.space.idf[to_term_ids(words)].astype(float)


def _full_text_slices(texts: Passages, indices: np.ndarray) -> WordSlices:
    return WordSlices(texts.words, texts.bounds[indices], texts.bounds[indices + 1])


def _merge_into_regions(candidates: np.ndarray, max_gaps: np.ndarray) -> np.ndarray:
    """Merge nearby positions per text-item pair, given as rows of text, item, position and flag.

    The result has rows of text, item, first position, last position and the sum of the flags.
    """
    row, item, position, flag = candidates[:, np.lexsort(candidates[2::-1])]
    is_boundary = np.ones(len(row) + 1, bool)
    is_boundary[1:-1] = (np.diff(row) != 0) | (np.diff(item) != 0)
    is_boundary[1:-1] |= np.diff(position) > max_gaps[item[1:]]
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    n_flags = segment_sums(flag, np.flatnonzero(is_boundary))
    return np.array(
        [row[is_first], item[is_first], position[is_first], position[is_last], n_flags]
    )
