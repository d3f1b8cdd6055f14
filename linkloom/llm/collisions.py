"""Approximate nearest neighbour search over unit vectors by LSH collision counting.

Vectors are projected onto random lines, and a vector collides with those in a window centred on it.
Similar vectors collide in most projections and unrelated ones in few. See Huang et al.,
"Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search" (2015). A vector's
*sketch* holds its projections, quantised to one byte each. The search only needs the sketches.

A window in a single projection still contains a third of all vectors. Each *sweep* therefore
partitions the sketches into small cells by random hyperplane hashing, sorts each cell by one
projection, and compares only within each window. The number of sweeps is chosen so that a similar
pair is compared in at least one of them.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

from linkloom.llm.arrays import concat_ranges, union_pairs
from linkloom.llm.binomial import binomial_lower_bound

# Quantisation steps per standard deviation, so one byte covers four deviations on either side.
QUANTISATION_STEPS = 32
CELL_ROWS = 8
# Maximum members per window that are explicitly paired with the query. See ``find_candidate_pairs``.
MAX_LISTED_MEMBERS = 8
_PAIRS_PER_BATCH = 1 << 13
_VISITS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class CollisionScheme:
    """LSH parameters for finding pairs with cosine >= ``threshold`` at the target ``recall``."""

    threshold: float = 0.93
    recall: float = 0.9999
    n_lines: int = 64
    # Window half-width, as a multiple of the distance between vectors at the threshold.
    reach: float = 1.5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.recall < 1 and 32 <= self.n_lines < 256
        ):
            raise ValueError(
                "Threshold and recall must lie between 0 and 1, lines from 32 to 255"
            )

    @property
    def risk(self) -> float:
        """Allowed miss rate at the threshold for each stage: partitioning, sweeps and counting."""
        return (1 - self.recall) / 3

    @property
    def half_window(self) -> int:
        """Maximum distance, in quantisation steps, at which two projected values collide."""
        return math.ceil(
            QUANTISATION_STEPS * self.reach * math.sqrt(2 - 2 * self.threshold)
        )

    @cached_property
    def min_collisions(self) -> int:
        """Highest collision count threshold that still meets the target recall."""
        return binomial_lower_bound(
            self.n_lines, math.erf(self.reach / math.sqrt(2)), self.risk
        )

    def n_divisions(self, bits: int) -> int:
        """Return the number of partitioning rounds with ``bits`` sign bits needed for the recall."""
        return _min_attempts_for_recall(self, bits, math.inf)

    def n_sweeps(self, bits: int) -> int:
        """Return the number of rounds needed when a pair must share both a cell and a window."""
        return _min_attempts_for_recall(
            self, bits, self.half_window / QUANTISATION_STEPS
        )

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the quantised random projections of each unit vector."""
        directions = np.random.default_rng(0).standard_normal(
            (self.n_lines, unit_vectors.shape[1])
        )
        return np.clip(
            np.floor(QUANTISATION_STEPS * (unit_vectors @ directions.T)), -128, 127
        ).astype(np.int8)

    def counts(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Count the projections in which each pair of sketches collides."""
        unsigned = sketches.view(np.uint8)
        counts = np.empty(len(left), np.uint8)
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            # A value below the window wraps around to a large unsigned number.
            offsets = (
                unsigned.take(right[batch], 0)
                - unsigned.take(left[batch], 0)
                + self.half_window
            )
            counts[batch] = (
                (offsets <= 2 * self.half_window).view(np.uint8).sum(1, dtype=np.uint8)
            )
        return counts


@cache
def _min_attempts_for_recall(
    scheme: CollisionScheme, bits: int, half_window: float
) -> int:
    """Return the fewest attempts that keep the miss rate at the threshold within ``scheme.risk``.

    The cosine of two sketches is distributed around that of their vectors like a sample
    correlation, which is normal after the Fisher transformation. Quantisation lowers it slightly.
    """
    z_scores = np.linspace(-7, 7, 141)
    densities = np.exp(-(z_scores**2) / 2)
    fisher_mean = math.atanh(scheme.threshold - 1 / (12 * QUANTISATION_STEPS**2))
    cosines = np.tanh(fisher_mean + z_scores / math.sqrt(scheme.n_lines - 2))
    window_probs = [
        math.erf(half_window / math.sqrt(4 - 4 * cosine)) for cosine in cosines
    ]
    miss_probs = 1 - (1 - np.arccos(cosines) / math.pi) ** bits * window_probs

    def meets_recall(n: int) -> bool:
        return np.average(miss_probs**n, weights=densities) <= scheme.risk

    return bisect_left(range(1 << 30), True, key=meets_recall)


def compute_cell_codes(
    centred: np.ndarray, bits: int, seed: tuple[int, int]
) -> np.ndarray:
    """Hash each row from ``centre_sketches`` to an integer using ``bits`` random hyperplanes.

    The dot products only involve small integers, so they are identical in every task.
    """
    planes = np.round(
        8 * np.random.default_rng(seed).standard_normal((centred.shape[1], bits))
    )
    return (centred @ planes.astype(np.float32) > 0) @ (1 << np.arange(bits))


def centre_sketches(sketches: np.ndarray) -> np.ndarray:
    """Return the midpoint of each quantisation bin, in units of half a step."""
    return 2 * sketches.astype(np.float32) + 1


def find_candidate_pairs(
    scheme: CollisionScheme, sketches: np.ndarray, components: np.ndarray
) -> np.ndarray:
    """Return a (2, n) array of the pairs with enough collisions, excluding those in one component.

    Windows dense with similar vectors would yield too many pairs to list, so a pair found beyond
    ``MAX_LISTED_MEMBERS`` merges its two components instead. All pairs within a component are
    implicit candidates and are skipped. ``components`` maps each row to the lowest row index in its
    component, and is updated in place.
    """
    n = len(sketches)
    centred = centre_sketches(sketches)
    bits = ((n - 1) // CELL_ROWS).bit_length()
    pair_keys = np.empty(0, np.int64)
    for sweep in range(scheme.n_sweeps(bits)):
        sort_keys = (
            compute_cell_codes(centred, bits, (1, sweep)) * 1024
            + sketches[:, sweep % scheme.n_lines]
        )
        pairs = np.sort(_sweep_windows(scheme, sketches, sort_keys, components), axis=0)
        pair_keys = np.sort(np.append(pair_keys, pairs[0] * n + pairs[1]))
        pair_keys = pair_keys[np.diff(pair_keys, prepend=-1) > 0]
    pairs = np.array(np.divmod(pair_keys, n))
    return pairs[:, components[pairs[0]] != components[pairs[1]]]


def _sweep_windows(
    scheme: CollisionScheme,
    sketches: np.ndarray,
    sort_keys: np.ndarray,
    components: np.ndarray,
) -> np.ndarray:
    """Compare each sketch with the later members of its window; symmetry covers the earlier ones."""
    sort_keys, order = np.divmod(
        np.sort(sort_keys * len(sort_keys) + np.arange(len(sort_keys))), len(sort_keys)
    )
    ends = np.searchsorted(sort_keys, sort_keys + scheme.half_window, "right")

    def find_colliding_pairs(
        queries: np.ndarray, starts: np.ndarray, stride: int
    ) -> np.ndarray:
        n_members = np.clip(ends[queries] - starts, 0, stride)
        pairs = order[
            np.array([np.repeat(queries, n_members), concat_ranges(starts, n_members)])
        ]
        pairs = pairs[:, components[pairs[0]] != components[pairs[1]]]
        return pairs[:, scheme.counts(sketches, *pairs) >= scheme.min_collisions]

    queries, stride = np.arange(len(order)), MAX_LISTED_MEMBERS
    listed_pairs, starts = (
        find_colliding_pairs(queries, queries + 1, stride),
        queries + 1 + stride,
    )
    while (is_active := starts < ends[queries]).any():
        queries, starts, ordered_components = (
            queries[is_active],
            starts[is_active],
            components[order],
        )
        run_ends = np.flatnonzero(np.diff(ordered_components, append=-1)) + 1
        next_run_starts = run_ends[np.searchsorted(run_ends, starts, "right")]
        starts = np.where(
            ordered_components[starts] == ordered_components[queries],
            next_run_starts,
            starts,
        )
        stride = min(2 * stride, _VISITS_PER_BATCH // len(queries) + 1)
        union_pairs(components, *find_colliding_pairs(queries, starts, stride))
        starts = starts + stride
    return listed_pairs
