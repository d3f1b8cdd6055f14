"""The damped random-surfer rank.

With N the number of sources and d the damping, every source starts at 1/N and an iteration gives
every vertex ``(1 - d) / N + d * sum(rank / out_degree of the vertices linking to it)``. Targets
without links of their own are ranked too, but pass nothing on, so ranks need not add up to 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import Graph, Step
from linkloom.operators.skew import HotKeys

# The standard run.
DAMPING = 0.85
ITERATIONS = 8


def validate_rank_params(iterations: int, damping: float) -> None:
    """Refuse settings that describe no run, before any work is done."""
    if iterations < 1:
        raise ValueError(f"There must be at least one iteration, not {iterations}")
    if not 0 <= damping <= 1:
        raise ValueError(f"Damping must lie between 0 and 1, not {damping}")


def uniform_rank(n: int) -> float:
    """1/N. A graph without sources has no rows for the value to matter to."""
    return 1 / max(n, 1)


def apply_damping(inflow: Column, n: int, damping: float = DAMPING) -> Column:
    """The rank of a vertex that has received ``inflow`` along its links."""
    return (1 - damping) / max(n, 1) + damping * inflow


def inflow(value: str = "rank") -> Column:
    """Aggregate over the rows of ``Graph.send``: the shares of ``value`` that a vertex receives."""
    return F.sum(F.col(value) * F.col("share"))


def init_ranks(adjacency: DataFrame, n: int) -> DataFrame:
    """The state before the first iteration: the stored ``rank`` of each row, or 1, divided by N."""
    stored = F.col("rank") if "rank" in adjacency.columns else F.lit(1.0)
    return adjacency.withColumn("rank", stored / max(n, 1))


def scatter_rank(state: DataFrame) -> DataFrame:
    """An equal ``contribution`` of each row's ``rank`` to every ``title`` in its ``links``."""
    shares = state.select(
        "links", F.try_divide("rank", F.size("links")).alias("contribution")
    )
    return shares.select(F.explode("links").alias("title"), "contribution")


def retain_sources(contributions: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Add a contribution of nothing to every source, so that it is ranked even if unlinked."""
    return contributions.unionByName(
        adjacency.select("title", F.lit(0.0).alias("contribution"))
    )


def sum_contributions(
    contributions: DataFrame, n: int, damping: float = DAMPING
) -> DataFrame:
    """The new ``rank`` of each ``title``, from the contributions it received."""
    rank = apply_damping(F.sum("contribution"), n, damping)
    return contributions.groupBy("title").agg(rank.alias("rank"))


def iterate_rank_state(state: DataFrame, n: int, damping: float = DAMPING) -> DataFrame:
    """One iteration over rows that each carry their own ``rank``, as lines of a state file do."""
    return sum_contributions(retain_sources(scatter_rank(state), state), n, damping)


def attach_ranks(
    adjacency: DataFrame, ranks: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """The next state: each adjacency row with its title's ``rank``, or null if it has none.

    Pass the ``hot`` titles, those with very many rows, if they are already known.
    """
    if hot is None:
        hot = HotKeys.find(adjacency, "title")
    rows = adjacency.drop("rank")
    return hot.join(rows, ranks.select("title", "rank"), "title", rows.columns, "left")


def make_rank_step(graph: Graph, n: int, damping: float = DAMPING) -> Step:
    """The iteration from one table of ranks, which must hold all sources, to the next."""
    return graph.step(apply_damping(inflow(), n, damping).alias("rank"), keep_all=False)


def damped_ranks(
    graph: Graph,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    *,
    n: int | None = None,
    start: DataFrame | None = None,
) -> DataFrame:
    """``title`` and ``rank`` of every vertex after a fixed number of iterations.

    ``n`` replaces the number of sources as N, and ``start`` the uniform ranks of the sources.
    """
    validate_rank_params(iterations, damping)
    n = graph.n_sources if n is None else n
    ranks = (
        init_ranks(graph.sources(), n)
        if start is None
        else start.select("title", "rank")
    )
    return graph.repeat(ranks, make_rank_step(graph, n, damping), iterations)


def iter_ranks(
    graph: Graph, first: DataFrame, n: int, damping: float = DAMPING
) -> Iterator[DataFrame]:
    """Yield ``first`` and then the ranks of one further iteration at a time, each checkpointed."""
    ranks = first
    step = make_rank_step(graph, n, damping)
    while True:
        ranks = graph.save(ranks)
        yield ranks
        ranks = step(ranks)


def rank_history(
    graph: Graph,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    *,
    n: int | None = None,
    first: DataFrame | None = None,
) -> DataFrame:
    """``iteration``, ``title`` and ``rank`` for every iteration from 1 and every vertex.

    ``first`` gives the ranks of iteration 1 for a run that doesn't start from uniform ranks.
    """
    validate_rank_params(iterations, damping)
    n = graph.n_sources if n is None else n
    if first is None:
        first = make_rank_step(graph, n, damping)(init_ranks(graph.sources(), n))
    return union_iterations(
        range(1, iterations + 1), iter_ranks(graph, first, n, damping)
    )


def union_iterations(numbers: Iterable[int], tables: Iterable[DataFrame]) -> DataFrame:
    """One table for each of ``numbers``, put together with that number as their ``iteration``."""
    tagged = (
        table.select(F.lit(number).alias("iteration"), "*")
        for number, table in zip(numbers, tables)
    )
    return reduce(DataFrame.unionByName, tagged)
