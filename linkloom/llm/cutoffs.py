"""Rank the top N rows of a table without a full sort, when N is too large for a top-k.

The cutoff is found by bisection: first the lowest selected score, then the highest selected id
among the rows tied on that score. Each step is an exact count over the materialised scores, which
shuffles only one row of partial counts per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.ordering import with_positions

# Each job counts at every midpoint this many bisections can reach, as that is cheaper than a rescan.
BISECTIONS_PER_PASS = 4
_MAX_ID = 2**63 - 1


def rank_top_n(scored: DataFrame, n: int, is_eligible: Column) -> DataFrame:
    """Add a 1-based ``rank`` for the top ``n`` eligible rows, and null for all other rows.

    Rows are ranked by integer ``score`` descending, then by ``doc_id`` with nulls last. ``scored``
    must be materialised and have at least ``n`` eligible rows.
    """
    unranked = scored.withColumn("rank", F.lit(None).cast("bigint"))
    if not n:
        return unranked
    sort_keys = [-F.col("score"), F.coalesce("doc_id", F.lit(_MAX_ID))]
    eligible = scored.filter(is_eligible)
    score_cutoff, n_ahead = find_nth_smallest(eligible, sort_keys[0], n)
    id_cutoff, _ = find_nth_smallest(
        eligible.filter(sort_keys[0] == score_cutoff), sort_keys[1], n - n_ahead
    )
    wins_tiebreak = (sort_keys[0] == score_cutoff) & (sort_keys[1] <= id_cutoff)
    is_selected = is_eligible & ((sort_keys[0] < score_cutoff) | wins_tiebreak)
    rank = F.when(F.col("position") <= n, F.col("position")).alias("rank")
    selected = with_positions(scored.filter(is_selected), [*sort_keys, *scored.columns])
    return selected.select(*scored.columns, rank).union(unranked.filter(~is_selected))


def find_nth_smallest(df: DataFrame, value: Column, n: int) -> tuple[int, int]:
    """Return the ``n``-th smallest integer ``value`` and the number of rows strictly below it.

    ``df`` is scanned repeatedly, so it should be materialised.
    """
    low, high, n_rows = df.agg(F.min(value), F.max(value), F.count(value)).first()
    if not 0 < n <= n_rows:
        raise ValueError(f"Can't take {n} of {n_rows} rows")
    n_below, n_intervals = 0, 1 << BISECTIONS_PER_PASS
    while low < high:
        pivots = sorted(
            {low + (high - low) * i // n_intervals for i in range(1, n_intervals)}
        )
        counts = df.agg(*(F.count_if(value <= pivot) for pivot in pivots)).first()
        for pivot, n_at_or_below in zip(pivots, counts):
            if n_at_or_below >= n:
                high = pivot
                break
            low, n_below = pivot + 1, n_at_or_below
    return low, n_below
