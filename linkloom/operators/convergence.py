"""Watching ranks from one iteration to the next: how far they move, and where they come from."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.columns import round_to_significant_digits
from linkloom.operators.compact import compacted, with_titles
from linkloom.operators.graph import STEPS_PER_CHECKPOINT, Graph, Step, own_value
from linkloom.operators.ordering import top_k
from linkloom.operators.rank import (
    DAMPING,
    ITERATIONS,
    validate_rank_params,
    apply_damping,
    inflow,
    init_ranks,
    make_rank_step,
    union_iterations,
)
from linkloom.operators.report import is_significant
from linkloom.operators.skew import broadcast_if_small

ROUNDING_TOLERANCE = 1e-12


def ranks_until_settled(
    graph: Graph, tolerance: float, damping: float = DAMPING
) -> DataFrame:
    """Iterate until all ranks together move by less than ``tolerance``; adds ``iterations``."""
    _validate_convergence_params(tolerance, damping)
    graph, dictionary = compacted(graph)
    ranks = _initial_state(graph)
    step = _rank_step_with_delta(graph, damping)
    iterations = 0
    while True:
        ranks, moved = graph.measure(step(ranks), total=F.sum("change"))
        iterations += 1
        if moved["total"] < tolerance:
            settled = ranks.select(
                "title", "rank", F.lit(iterations).alias("iterations")
            )
            return with_titles(settled, dictionary)


def approximate_converged_ranks(
    graph: Graph, total_error: float, page_error: float, damping: float = DAMPING
) -> DataFrame:
    """Iterate only until the ranks are close enough to those of endless iterations.

    Each iteration shrinks the change by at least the damping, so d / (1 - d) times the sources'
    last change bounds the error that is left. The run stops when that is within ``total_error`` of
    all rank, and the same measure is within ``page_error`` for nearly every significant page.
    """
    _validate_convergence_params(min(total_error, page_error), damping)
    n = graph.n_sources
    error = F.col("change") * damping / (1 - damping)
    significant = is_significant(F.col("rank"), n)
    measures = {
        "rank": F.sum("rank"),
        "error": F.sum(F.when(F.col("is_source"), error)),
        "significant": F.count_if(significant),
        "unsure": F.count_if(significant & (error > page_error * F.col("rank"))),
    }
    ranks = _initial_state(graph)
    step = _rank_step_with_delta(graph, damping)
    while True:
        ranks, now = graph.measure(
            graph.advance(ranks, step, STEPS_PER_CHECKPOINT), **measures
        )
        is_close = now["error"] <= total_error * (now["rank"] - now["error"])
        if is_close and now["unsure"] <= 0.02 * now["significant"]:
            return ranks.select("title", "rank")


def audit_iterations(
    graph: Graph, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Per iteration: how much rank there is, where it lies and how far it has just moved."""
    validate_rank_params(iterations, damping)

    def snapshots() -> Iterator[DataFrame]:
        ranks = _initial_state(graph)
        step = _rank_step_with_delta(graph, damping)
        while True:
            ranks = graph.save(step(ranks))
            yield ranks

    def held_by(vertices: Column) -> Column:
        return F.sum(F.when(vertices, F.col("rank")).otherwise(0.0))

    def denoised(change: Column) -> Column:
        return F.when(change < ROUNDING_TOLERANCE, 0.0).otherwise(change)

    return (
        union_iterations(range(1, iterations + 1), snapshots())
        .groupBy("iteration")
        .agg(
            F.sum("rank").alias("rank_sum"),
            held_by(F.col("is_source")).alias("source_sum"),
            held_by(~F.col("is_source")).alias("dangling_sum"),
            denoised(F.sum("change")).alias("total_change"),
            denoised(F.max("change")).alias("max_change"),
            F.count_if(is_significant(F.col("rank"), graph.n_sources)).alias(
                "n_significant"
            ),
        )
    )


def top_contributions(
    graph: Graph,
    pages: int,
    links: int,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """For the best ``pages``, the ``links`` that brought each the most in the last iteration."""
    validate_rank_params(iterations, damping)
    step = make_rank_step(graph, graph.n_sources, damping)
    before = graph.repeat(
        init_ranks(graph.sources(), graph.n_sources), step, iterations - 1
    )
    best = (
        graph.save(step(before))
        .orderBy(round_to_significant_digits("rank").desc(), "title")
        .limit(pages)
    )
    given = (
        graph.attach(before)
        .withColumn("contribution", damping * F.col("rank") / F.col("out_degree"))
        .withColumn("rounded", round_to_significant_digits("contribution"))
        .selectExpr(
            "title AS src", "contribution", "rounded", "explode(links) AS title"
        )
        .join(broadcast_if_small(best), "title")
    )
    largest = top_k(given, ["title"], [F.desc("rounded"), "src"], links)
    return graph.save(largest.select("title", "place", "rank", "src", "contribution"))


def _initial_state(graph: Graph) -> DataFrame:
    return init_ranks(graph.sources(), graph.n_sources).withColumn(
        "is_source", F.lit(True)
    )


def _rank_step_with_delta(graph: Graph, damping: float) -> Step:
    """An iteration that also gives each vertex's ``change`` and whether it ``is_source``."""
    rank = apply_damping(inflow(), graph.n_sources, damping)
    return graph.step(
        rank.alias("rank"),
        F.abs(rank - F.coalesce(own_value("rank"), F.lit(0.0))).alias("change"),
        F.bool_or(F.col("is_own") & F.col("is_source")).alias("is_source"),
    )


def _validate_convergence_params(tolerance: float, damping: float) -> None:
    if tolerance <= 0 or not 0 <= damping < 1:
        raise ValueError(
            "Ranks settle only with a positive tolerance and a damping below 1"
        )
