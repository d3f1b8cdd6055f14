"""Deduplicate, validate and compare saved rank snapshots.

Unless stated otherwise ``ranks`` has one row per ``iteration`` and ``title``, with its ``rank``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.lineage import checkpoint
from linkloom.operators.ordering import top_k, with_tie_ranges, with_positions
from linkloom.operators.report import is_significant

# The minimum possible rank is 0.15/N. The tolerance allows for rounding in written ranks.
RANK_FLOOR = 0.149999


def latest_ranks(parsed: DataFrame) -> DataFrame:
    """Deduplicate parsed snapshot lines, keeping the last valid rank per iteration and title."""
    valid_lines = parsed.filter("valid")
    return valid_lines.groupBy("iteration", "title").agg(
        F.max_by("rank", "line_id").alias("rank")
    )


def build_leaderboard(ranks: DataFrame) -> DataFrame:
    """Add each title's ``position``, its ``place`` (shared by ties) and its ``percentile``."""
    ranked = with_tie_ranges(ranks, "rank", "title", ["iteration"])
    n_at_or_below = F.col("group_size") - F.col("first_place") + 1
    return ranked.select(
        "iteration",
        "title",
        "rank",
        "position",
        F.col("first_place").alias("place"),
        (100.0 * n_at_or_below / F.col("group_size")).alias("percentile"),
    )


def compute_rank_movers(
    ranks: DataFrame, n: int, first_iteration: int, last_iteration: int
) -> DataFrame:
    """Compare each title's rank and place in two iterations, flagging report entries and exits."""

    def value_at(iteration: int, column: str) -> Column:
        return F.max(F.when(F.col("iteration") == iteration, F.col(column)))

    def is_reported(column: str) -> Column:
        return is_significant(F.col(column), n)

    status = (
        F.when(is_reported("rank_first") & is_reported("rank_last"), "stayed")
        .when(is_reported("rank_last"), "entered")
        .when(is_reported("rank_first"), "left")
        .otherwise("outside")
    )
    return (
        build_leaderboard(
            ranks.filter(F.col("iteration").isin(first_iteration, last_iteration))
        )
        .groupBy("title")
        .agg(
            value_at(first_iteration, "rank").alias("rank_first"),
            value_at(last_iteration, "rank").alias("rank_last"),
            value_at(first_iteration, "place").alias("place_first"),
            value_at(last_iteration, "place").alias("place_last"),
        )
        .withColumns(
            {"gain": F.col("place_first") - F.col("place_last"), "status": status}
        )
    )


def compute_concentration(ranks: DataFrame) -> DataFrame:
    """Compute the rank share of the top 1% of titles and the Gini coefficient per iteration."""
    ranked = with_positions(ranks, [F.desc("rank"), "title"], ["iteration"])
    rank = F.col("rank")
    position = F.col("position")
    group_size = F.col("group_size")
    # In the sum of pairwise differences, a rank is added once for every title below it and
    # subtracted once for every title above it.
    pairwise_diff_sum = F.sum((group_size + 1 - 2 * position) * rank)
    top_rank_sum = F.sum(F.when((position - 1) * 100 < group_size, rank))
    return ranked.groupBy("iteration").agg(
        F.count("*").alias("n_titles"),
        F.sum(rank).alias("rank_sum"),
        F.try_divide(top_rank_sum, F.sum(rank)).alias("top_share"),
        F.try_divide(pairwise_diff_sum, F.count("*") * F.sum(rank)).alias("gini"),
    )


def compute_rank_agreement(ranks: DataFrame, k: int) -> DataFrame:
    """Compare iteration pairs: common titles, L1 distance, Spearman correlation, top-k overlap."""
    ranks = checkpoint(ranks)
    pair_cols = ["iteration_a", "iteration_b"]
    iteration_pairs = _with_later_iterations(
        ranks.select("iteration").distinct(), ranks
    )
    top_ranks = top_k(ranks, ["iteration"], [F.desc("rank"), "title"], k).drop("place")
    overlap = (
        _join_common_titles(top_ranks, ranks)
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("top_overlap"))
    )

    unpivoted = _join_common_titles(ranks, ranks).select(
        *pair_cols,
        "title",
        F.posexplode(F.array("rank_a", "rank_b")).alias("side", "rank"),
    )
    ranked = with_tie_ranges(
        checkpoint(unpivoted), "rank", "title", [*pair_cols, "side"]
    )
    # Twice the offset of a tie group's mean place from the midpoint: an integer, and 0 if all tie.
    offset = (
        F.col("first_place") + F.col("last_place") - F.col("group_size") - 1
    ).cast("double")
    a, b = F.col("offset_a"), F.col("offset_b")
    pair_metrics = (
        ranked.groupBy(*pair_cols, "title")
        .agg(
            (F.max("rank") - F.min("rank")).alias("difference"),
            F.min_by(offset, "side").alias("offset_a"),
            F.max_by(offset, "side").alias("offset_b"),
        )
        .groupBy(*pair_cols)
        .agg(
            F.count("*").alias("n_common"),
            F.sum("difference").alias("distance"),
            F.try_divide(F.sum(a * b), F.sqrt(F.sum(a * a) * F.sum(b * b))).alias(
                "spearman"
            ),
        )
    )
    return (
        iteration_pairs.join(pair_metrics, pair_cols, "left")
        .join(overlap, pair_cols, "left")
        .fillna(0, ["n_common", "distance", "top_overlap"])
        .withColumn("top_overlap", F.col("top_overlap").cast("int"))
    )


def validate_snapshots(
    parsed: DataFrame, iterations: DataFrame, expected: DataFrame, n: int
) -> DataFrame:
    """Return validation findings for snapshot lines, given the titles ``expected`` per iteration."""
    actual_rows = parsed.filter("valid").select("iteration", "title", "rank")
    expected_rows = expected.distinct().withColumn(
        "iteration", F.explode(_iteration_array(iterations))
    )
    title_stats = (
        actual_rows.unionByName(expected_rows, allowMissingColumns=True)
        .groupBy("iteration", "title")
        .agg(
            F.count("rank").alias("n_lines"),
            F.min("rank").alias("lowest"),
            F.bool_or(F.col("rank").isNull()).alias("is_due"),
        )
    )
    violations = F.array(
        F.when(F.col("n_lines") == 0, "missing"),
        F.when(~F.col("is_due"), "stray"),
        F.when(F.col("n_lines") > 1, "repeated"),
        F.when(F.col("lowest") < (RANK_FLOOR / n if n else 0.0), "below_floor"),
    )
    finding = F.explode(F.array_compact(violations)).alias("finding")
    return title_stats.select("iteration", "title", finding, "n_lines")


def _iteration_array(df: DataFrame) -> Column:
    """Return the distinct iteration numbers in ``df`` as an array-valued scalar subquery."""
    return df.agg(F.collect_set("iteration")).scalar()


def _with_later_iterations(df: DataFrame, all_ranks: DataFrame) -> DataFrame:
    """Rename ``iteration`` to ``iteration_a`` and pair each row with every later ``iteration_b``."""
    paired = df.withColumnRenamed("iteration", "iteration_a").withColumn(
        "iteration_b", F.explode(_iteration_array(all_ranks))
    )
    return paired.filter(F.col("iteration_a") < F.col("iteration_b"))


def _join_common_titles(ranks: DataFrame, all_ranks: DataFrame) -> DataFrame:
    earlier = _with_later_iterations(
        ranks.withColumnRenamed("rank", "rank_a"), all_ranks
    )
    later = ranks.withColumnsRenamed({"iteration": "iteration_b", "rank": "rank_b"})
    return earlier.join(later, ["iteration_b", "title"])
