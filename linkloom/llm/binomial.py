"""Binomial tail bound used to calibrate near-duplicate searches."""

from __future__ import annotations

import math


def binomial_lower_bound(trials: int, p: float, alpha: float) -> int:
    """Return the largest ``k`` such that ``P(X < k) <= alpha`` for ``X ~ Binomial(trials, p)``."""
    cdf = 0.0
    for k in range(trials):
        cdf += math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        if cdf > alpha:
            return k
    return trials
