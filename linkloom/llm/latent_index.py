"""Approximate nearest-neighbour search over unit vectors, using an inverted file (IVF) index.

The vectors are clustered into cells by spherical k-means, and a query probes only the cells whose
centroids are nearly as similar to it as the nearest one. The number of cells and their size both
grow with the square root of the number of vectors, and so, roughly, does the cost of a query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from linkloom.llm.arrays import lengths_to_bounds, segment_sums

CELLS_PER_SQRT_N = 3
# A query probes the cells whose cosine similarity exceeds this fraction of the best cell's.
PROBE_RATIO = 0.7
_ITERATIONS = 4
_QUERIES_PER_BATCH = 8192


class LatentIndex:
    """IVF index of ``vectors`` sorted by cell, with cell ``bounds`` and input indices (``numbers``)."""

    def __init__(self, vectors: np.ndarray) -> None:
        n_cells = min(
            len(vectors), math.ceil(CELLS_PER_SQRT_N * math.sqrt(len(vectors)))
        )
        self.centres = vectors[
            np.random.default_rng(0).permutation(len(vectors))[:n_cells]
        ]
        for _ in range(_ITERATIONS):
            cell_ids = np.zeros(len(vectors), np.int64)
            for chunk in _batch_slices(vectors):
                cell_ids[chunk] = (vectors[chunk] @ self.centres.T).argmax(1)
            self.numbers = np.argsort(cell_ids, kind="stable")
            self.vectors = vectors[self.numbers]
            self.bounds = np.unique(lengths_to_bounds(np.bincount(cell_ids)))
            totals = segment_sums(self.vectors, self.bounds)
            self.centres = totals / np.maximum(
                np.linalg.norm(totals, axis=1, keepdims=True), 1e-9
            )
        self._places = np.argsort(self.numbers)

    def search(self, queries: np.ndarray, min_cosine: float) -> Iterator[np.ndarray]:
        """Yield a two-row array per query batch: query indices and their matching vector indices."""
        for chunk in _batch_slices(queries):
            batch = queries[chunk]
            matches = [np.empty((2, 0), np.int64)]
            for probe_mask, (start, end) in zip(
                self.visits(batch), pairwise(self.bounds.tolist())
            ):
                query_indices = probe_mask.nonzero()[0]
                cosines = batch.take(query_indices, axis=0) @ self.vectors[start:end].T
                if len(hits := (cosines.ravel() >= min_cosine).nonzero()[0]):
                    rows, cols = np.divmod(hits, end - start)
                    matches.append(
                        [chunk.start + query_indices[rows], self.numbers[start + cols]]
                    )
            yield np.hstack(matches)

    def visits(self, queries: np.ndarray) -> np.ndarray:
        """Return a cell-by-query boolean mask of the cells that each query probes."""
        cosines = self.centres @ queries.T
        return cosines > PROBE_RATIO * cosines.max(0, initial=0)

    def best(self, queries: np.ndarray, indices: slice) -> float:
        """Return the maximum cosine similarity between any query and the vectors at ``indices``."""
        vectors = self.vectors[self._places[indices]]
        return max(
            float((queries[chunk] @ vectors.T).max())
            for chunk in _batch_slices(queries)
        )


def _batch_slices(vectors: np.ndarray) -> list[slice]:
    return [
        slice(start, start + _QUERIES_PER_BATCH)
        for start in range(0, len(vectors), _QUERIES_PER_BATCH)
    ]
