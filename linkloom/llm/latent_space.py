"""Latent semantic analysis of passages: TF-IDF over hashed terms, reduced by a randomised SVD.

The SVD follows Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011). The
passage-term matrix is never materialised. Each task multiplies its rows by a thin dense matrix, and
only those products, whose size is independent of the corpus size, are aggregated.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkloom.llm.arrays import lengths_to_bounds, segment_ids, concat_ranges
from linkloom.llm.tasks import (
    WIDE_BATCH_BYTES,
    map_batches,
    map_text_batches,
    slice_by_bytes,
)
from linkloom.llm.words import hash_words

N_TERMS = 1 << 15
# Pads the last passage of a text and has zero weight.
PADDING_TERM = N_TERMS
# Passages overlap by half, so any 17 consecutive words fall within a single passage.
HALF_PASSAGE_WORDS = 16
PASSAGE_WORDS = 2 * HALF_PASSAGE_WORDS

_SEPARATORS = (" " + string.punctuation).encode() + bytes(range(32))
# Non-ASCII whitespace and punctuation: Latin-1, general punctuation and East Asian scripts.
_UNICODE_SEPARATORS = (
    r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}\x{ff01}-\x{ff0f}]"
)
# With those separators removed, Latin-1 text is already normalised and space-delimited.
_NON_LATIN_1 = r"[^\x00-\x{ff}]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_OVERSAMPLING = 8
_ROWS_PER_BATCH = 256
_SUM_STRIPES = 8


@dataclass(frozen=True)
class Passages:
    """Overlapping passages of a batch of texts, stored as hashed ``words`` split by ``bounds``."""

    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Passages:
        """Tokenise texts into words, ignoring case, punctuation and Unicode normalisation form.

        In Chinese and Japanese, which are written without spaces, each character is a word.
        """
        normalised = _normalise_unicode(
            pc.replace_substring_regex(texts, _UNICODE_SEPARATORS, " ")
        )
        return cls(*hash_words(pc.utf8_lower(normalised), _SEPARATORS))

    def words_of(self, text_idx: int) -> np.ndarray:
        """Return the hashed words of one text."""
        return self.words[self.bounds[text_idx] : self.bounds[text_idx + 1]]

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of passages in each text."""
        n_words = np.diff(self.bounds)
        return np.maximum((n_words - 1) // HALF_PASSAGE_WORDS, n_words > 0)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that each passage belongs to."""
        return segment_ids(lengths_to_bounds(self.counts))

    @cached_property
    def start(self) -> np.ndarray:
        """The word offset of each passage within its text."""
        return concat_ranges(0, self.counts) * HALF_PASSAGE_WORDS

    @cached_property
    def halves(self) -> np.ndarray:
        """The term ids of each half passage. A text with n passages has n + 1 halves.

        Terms are deduplicated within a half, so a repeated word can't dominate its neighbours.
        """
        half_bounds = lengths_to_bounds(self.counts + 1) * HALF_PASSAGE_WORDS
        terms = np.full(half_bounds[-1], PADDING_TERM, np.int32)
        terms[concat_ranges(half_bounds[:-1], np.diff(self.bounds))] = to_term_ids(
            self.words
        )
        return _deduplicate_terms(terms.reshape(-1, HALF_PASSAGE_WORDS))

    @cached_property
    def first_half(self) -> np.ndarray:
        """The row index in ``halves`` of each passage's first half."""
        return np.arange(len(self.owner)) + self.owner

    @cached_property
    def terms(self) -> np.ndarray:
        """The term ids of each passage."""
        return np.hstack(
            [self.halves[self.first_half], self.halves[self.first_half + 1]]
        )


@dataclass(frozen=True)
class LatentSpace:
    """An LSA model with one ``idf`` weight and one ``basis`` row per term."""

    idf: np.ndarray
    basis: np.ndarray

    @cached_property
    def term_vectors(self) -> np.ndarray:
        """The IDF-weighted vector that one occurrence of each term adds to a passage."""
        return self.idf[:, None] * self.basis

    def embed(self, passages: Passages) -> np.ndarray:
        """Return each passage's unit vector, or zero if all its terms are out of vocabulary."""
        vectors = self._summed(passages)
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        vectors /= np.where(norms > 0, norms, 1)[:, None]
        return vectors

    def _summed(self, passages: Passages) -> np.ndarray:
        half_vectors = _sum_term_vectors(self.term_vectors, passages.halves)
        return (half_vectors[:-1] + half_vectors[1:])[passages.first_half]


def to_term_ids(words: np.ndarray) -> np.ndarray:
    """Map each hashed word to its term id."""
    return (words & np.uint64(N_TERMS - 1)).view(np.int64)


def _normalise_unicode(texts: pa.Array) -> pa.Array:
    """Normalise texts to NFKC and put spaces around each character of an unspaced script."""
    has_non_latin_1 = pc.match_substring_regex(texts, _NON_LATIN_1)
    if not has_non_latin_1.true_count:
        return texts
    normalised = [
        unicodedata.normalize("NFKC", text)
        for text in texts.filter(has_non_latin_1).to_pylist()
    ]
    spaced = pc.replace_substring_regex(
        pa.array(normalised, texts.type), _UNSPACED_SCRIPTS, r" \0 "
    )
    return pc.replace_with_mask(texts, has_non_latin_1, spaced)


def _deduplicate_terms(terms: np.ndarray) -> np.ndarray:
    terms = np.sort(terms, axis=1)
    terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = PADDING_TERM
    return terms


def inverse_frequencies(documents: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's IDF over all passages of the ``text`` column, and the passage count."""

    def count_terms(batch: pa.RecordBatch) -> dict:
        counts = np.zeros(N_TERMS + 1, np.int64)
        for chunk in slice_by_bytes(batch["text"]):
            terms = _deduplicate_terms(Passages.of(batch["text"][chunk]).terms)
            counts[:PADDING_TERM] += np.bincount(terms.ravel(), minlength=N_TERMS)[
                :PADDING_TERM
            ]
            counts[PADDING_TERM] += len(terms)
        return {"term": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_text_batches(
        documents.select("text"), count_terms, "term int, n bigint", WIDE_BATCH_BYTES
    )
    terms, totals = partial_counts.groupBy("term").sum("n").toArrow().columns
    counts = np.bincount(terms.to_numpy(), totals.to_numpy(), N_TERMS + 1)
    idf = np.log((counts[PADDING_TERM] + 2) / (counts + 1)).astype(np.float32)
    idf[PADDING_TERM] = 0
    return idf, int(counts[PADDING_TERM])


def fit_latent_space(
    texts: DataFrame,
    idf: np.ndarray,
    rank: int,
    strong: float = 1.0,
    power_iterations: int = 0,
) -> LatentSpace:
    """Fit the top right singular vectors of the L2-normalised TF-IDF passages of each ``text``.

    Passages are weighted by the ``weight`` column. Components whose squared singular value exceeds
    ``strong`` are scaled down to it, so that features shared by many texts, such as their language,
    don't dominate cosine similarity. Power iterations bring the result closer to an exact SVD.
    """
    shape = (N_TERMS + 1, rank + _OVERSAMPLING)
    basis = np.random.default_rng(0).integers(0, 2, shape, np.int8) * 2 - 1
    for _ in range(power_iterations + 1):
        product = _accumulate(
            texts, _GramProducts(idf, basis).add_covariance, shape, np.float32
        )
        basis = _orthonormalise(product)
    gram = _accumulate(
        texts, _GramProducts(idf, basis).add_gram, (shape[1], shape[1]), np.float64
    )
    eigenvalues, components = (factor[..., -rank:] for factor in np.linalg.eigh(gram))
    components = components / np.sqrt(np.maximum(eigenvalues / strong, 1))
    return LatentSpace(idf, _matmul_float16(basis, components))


def _matmul_float16(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the product as float16, which suffices for a basis and halves the data sent to tasks."""
    chunks = np.array_split(left, _SUM_STRIPES)
    return np.vstack(
        [(chunk.astype(float) @ right).astype(np.float16) for chunk in chunks]
    )


def _orthonormalise(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space, padded with zero columns."""
    chunks = (chunk.astype(float) for chunk in np.array_split(matrix, _SUM_STRIPES))
    eigenvalues, eigenvectors = np.linalg.eigh(sum(chunk.T @ chunk for chunk in chunks))
    eigenvalues[eigenvalues <= 1e-12 * eigenvalues.max()] = np.inf
    return _matmul_float16(matrix, eigenvectors / np.sqrt(eigenvalues))


class _GramProducts(LatentSpace):
    """Accumulates A'AB and B'A'AB for a batch's weighted unit TF-IDF rows A and the ``basis`` B."""

    def add_covariance(self, batch: pa.RecordBatch, total: np.ndarray) -> None:
        passages, scales, projected = self._project(batch)
        projected *= scales
        # A half belongs to up to two passages. Sum both contributions to update its terms once.
        contributions = np.zeros((len(passages.halves), total.shape[1]), np.float32)
        contributions[passages.first_half] = projected
        contributions[1:] += contributions[:-1]
        positions = np.flatnonzero(passages.halves != PADDING_TERM)
        terms = passages.halves.ravel()[positions].astype(np.uint16)
        order = np.argsort(terms, kind="stable")
        for term_ids, sums in _sums_by_term(
            terms[order], positions[order] // HALF_PASSAGE_WORDS, contributions
        ):
            sums *= self.idf[term_ids, None]
            total[term_ids] += sums

    def add_gram(self, batch: pa.RecordBatch, total: np.ndarray) -> None:
        *_, projected = self._project(batch)
        total += projected.T @ projected

    def _project(
        self, batch: pa.RecordBatch
    ) -> tuple[Passages, np.ndarray, np.ndarray]:
        passages = Passages.of(batch["text"])
        terms = np.sort(passages.terms, axis=1)
        squared_idf = self.idf[terms] ** 2
        # A term that occurs in both halves adds four times its squared IDF to the squared norm.
        squared_idf[:, 1:][terms[:, 1:] == terms[:, :-1]] *= 3
        weights = batch["weight"].to_numpy()[passages.owner]
        scales = np.sqrt(weights / squared_idf.sum(1)).astype(np.float32)[:, None]
        projected = self._summed(passages)
        projected *= scales
        return passages, scales, projected


def _sums_by_term(
    terms: np.ndarray, rows: np.ndarray, vectors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum ``vectors[rows]`` grouped by ``terms``, yielding batches of term ids and their sums.

    ``terms`` must be sorted. Terms of similar frequency are bucketed together and padded with zero
    rows to the same length, so that their sums can be vectorised.
    """
    vectors = np.vstack([vectors, np.zeros_like(vectors[:1])])
    counts = np.bincount(terms)
    term_ids = np.flatnonzero(counts)
    counts = counts[term_ids]
    starts = lengths_to_bounds(counts)[:-1]
    widths = 1 << np.ceil(np.log2(counts)).astype(int)
    for width in np.unique(widths):
        bucket = np.flatnonzero(widths == width)
        offsets = np.arange(counts[bucket].max())
        padded_rows = rows.take(starts[bucket, None] + offsets, mode="clip")
        padded_rows[offsets >= counts[bucket, None]] = len(vectors) - 1
        step = max(_ROWS_PER_BATCH // len(offsets), 1)
        chunks = (padded_rows[i : i + step].T for i in range(0, len(bucket), step))
        yield term_ids[bucket], np.vstack(
            [vectors.take(chunk, axis=0).sum(0) for chunk in chunks]
        )


def _sum_term_vectors(vectors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Sum the term vectors for each row of ``terms``."""
    total = np.zeros((len(terms), vectors.shape[1]), np.float32)
    for start in range(0, len(terms), _ROWS_PER_BATCH):
        chunk = total[start : start + _ROWS_PER_BATCH]
        for column in terms[start : start + _ROWS_PER_BATCH].T:
            chunk += vectors.take(column, axis=0)
    return total


def _accumulate(
    texts: DataFrame,
    add_batch: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple,
    dtype: type,
) -> np.ndarray:
    """Accumulate one array per partition with ``add_batch``, then sum the arrays by stripe."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                add_batch(batch[chunk], total)
        for stripe_id, stripe in enumerate(np.array_split(total.ravel(), _SUM_STRIPES)):
            yield {"stripe": [stripe_id], "values": [stripe.tobytes()]}

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe_id, values in zip(batch["stripe"].to_pylist(), batch["values"]):
                totals[stripe_id] = totals.get(stripe_id, 0) + np.frombuffer(
                    values.as_buffer(), dtype
                )
        yield {
            "stripe": list(totals),
            "values": [total.tobytes() for total in totals.values()],
        }

    schema = "stripe int, values binary"
    stripes = map_batches(texts, aggregate_partition, schema).repartitionById(
        _SUM_STRIPES, "stripe"
    )
    total = np.zeros(shape, dtype)
    for stripe_id, values in map_batches(
        stripes, merge_stripes, schema
    ).toLocalIterator():
        np.array_split(total.ravel(), _SUM_STRIPES)[stripe_id][:] = np.frombuffer(
            values, dtype
        )
    return total
