"""Filter and sort ranks for the report of significant pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Report defaults: pages with at least 5x the uniform rank, after the first and last iteration.
REPORT_FACTOR = 5.0
REPORT_ITERATIONS = (1, 8)


def is_significant(rank: Column, n: int, factor: float = REPORT_FACTOR) -> Column:
    """Return whether a rank is at least ``factor`` / N. No rank is significant if N is 0."""
    return rank >= (factor / n if n else float("inf"))


def filter_significant(
    ranks: DataFrame, n: int, factor: float = REPORT_FACTOR
) -> DataFrame:
    """Keep the rows whose ``rank`` is at least ``factor`` times the uniform rank 1/N."""
    return ranks.filter(is_significant(F.col("rank"), n, factor))


def sort_ranks(ranks: DataFrame) -> DataFrame:
    """Sort by ``iteration`` if present, then by descending rank, breaking ties by title."""
    return ranks.orderBy(*_iteration_columns(ranks), F.desc("rank"), "title")


def sort_titles(ranks: DataFrame) -> DataFrame:
    """Sort in snapshot order: by ``iteration`` if present, then by title."""
    return ranks.orderBy(*_iteration_columns(ranks), "title")


def _iteration_columns(ranks: DataFrame) -> list[str]:
    return ["iteration"] if "iteration" in ranks.columns else []
