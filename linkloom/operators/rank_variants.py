"""Other ways to score a graph than the standard run of ``rank``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators import layers
from linkloom.operators.graph import STEPS_PER_CHECKPOINT, Graph, own_value
from linkloom.operators.rank import (
    DAMPING,
    ITERATIONS,
    validate_rank_params,
    apply_damping,
    damped_ranks,
    inflow,
    init_ranks,
    uniform_rank,
)
from linkloom.operators.skew import broadcast_if_small

MOMENTS_PER_PASS = 16


def personalized_ranks(
    graph: Graph,
    restart: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Ranks for readers who start and restart by the weights in each column of ``restart``.

    The result has the same columns, and a row for every ``title`` that such a reader can reach.
    """
    validate_rank_params(iterations, damping)
    lanes = [name for name in restart.columns if name != "title"]
    columns = []
    for lane in lanes:
        weight = F.coalesce(own_value(f"{lane}_restart"), F.lit(0.0))
        rank = (1 - damping) * weight + damping * inflow(lane)
        columns += [rank.alias(lane), weight.alias(f"{lane}_restart")]
    start = restart.withColumns({f"{lane}_restart": F.col(lane) for lane in lanes})
    return graph.repeat(start, graph.step(*columns), iterations).select("title", *lanes)


def trusted_ranks(
    graph: Graph,
    trusted: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Each vertex's ``rank``, and the part of it that starts at the distinct ``trusted`` titles."""
    uniform = F.lit(uniform_rank(graph.n_sources))
    restart = (
        graph.vertices()
        .join(trusted.withColumn("trusted_rank", uniform), "title", "left")
        .select("title", uniform.alias("rank"), "trusted_rank")
        .fillna(0.0)
    )
    ranks = personalized_ranks(graph, restart, iterations, damping)
    return ranks.withColumn("trusted_share", F.try_divide("trusted_rank", "rank"))


def ranks_by_damping(
    graph: Graph, dampings: Mapping[str, float], iterations: int = ITERATIONS
) -> DataFrame:
    """A column of ranks for each named damping factor, all from the same passes."""
    n = graph.n_sources
    for damping in dampings.values():
        validate_rank_params(iterations, damping)
    columns = [
        apply_damping(inflow(name), n, damping).alias(name)
        for name, damping in dampings.items()
    ]
    start = graph.sources().withColumns(dict.fromkeys(dampings, F.lit(uniform_rank(n))))
    return graph.repeat(start, graph.step(*columns, keep_all=False), iterations)


def ranks_over_time(
    edges: DataFrame,
    moments: Sequence[int],
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """``moment``, ``title`` and ``rank`` in a growing graph, each moment ranked with its own N.

    Each of the stored, distinct ``edges`` exists from the integer ``since`` on. The links are laid
    out once, with that number as their weight, and each moment is a column of the same passes.
    """
    validate_rank_params(iterations, damping)
    graph = Graph.from_weighted_edges(edges.selectExpr("src", "dst", "since AS weight"))
    result = edges.limit(0).selectExpr("since AS moment", "src AS title", "0D AS rank")
    for first in range(0, len(moments), MOMENTS_PER_PASS):
        batch = moments[first : first + MOMENTS_PER_PASS]
        result = result.unionByName(
            _ranks_at_moments(graph, edges, batch, iterations, damping)
        )
    return result


def _ranks_at_moments(
    graph: Graph,
    edges: DataFrame,
    moments: Sequence[int],
    iterations: int,
    damping: float,
) -> DataFrame:
    lanes = {f"lane_{n}": moment for n, moment in enumerate(moments)}
    counts = (
        F.expr(f"count_if(since <= {at}) AS {lane}_degree")
        for lane, at in lanes.items()
    )
    degrees, sizes = graph.measure(
        edges.groupBy(F.col("src").alias("title")).agg(*counts),
        **{lane: F.expr(f"count_if({lane}_degree > 0)") for lane in lanes},
    )
    columns = []
    for lane, at in lanes.items():
        degree = own_value(f"{lane}_degree")
        sent = F.expr(
            f"sum(IF(is_own OR link_weight > {at}, NULL, {lane} / {lane}_degree))"
        )
        # Null for a vertex that has no link yet, in either direction.
        inflow_then = F.coalesce(sent, F.when(degree > 0, 0.0))
        rank = apply_damping(inflow_then, sizes[lane], damping)
        columns += [rank.alias(lane), degree.alias(f"{lane}_degree")]
    start = degrees.withColumns(
        {lane: F.lit(uniform_rank(sizes[lane])) for lane in lanes}
    )
    ranks = graph.repeat(start, graph.step(*columns, keep_all=False), iterations)
    entries = ", ".join(
        f"struct({at} AS moment, {lane} AS rank)" for lane, at in lanes.items()
    )
    return ranks.selectExpr("title", f"inline(array({entries}))").filter(
        "rank IS NOT NULL"
    )


def layer_ranks(
    graph: Graph, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """``layer``, ``title`` and ``rank`` in a layered graph, each layer ranked with its own N.

    Ranks are proportional to 1/N, so the layers run together with N = 1 and are scaled afterwards.
    """
    sizes = (
        graph.sources()
        .groupBy(layers.layer_of().alias("layer"))
        .agg(F.count("*").alias("n"))
    )
    return (
        damped_ranks(graph, iterations, damping, n=1)
        .withColumn("layer", layers.layer_of())
        .join(broadcast_if_small(sizes), "layer")
        .select("layer", layers.title_of().alias("title"), F.expr("rank / n AS rank"))
    )


def probability_ranks(
    graph: Graph, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Ranks that add up to 1, because what reaches a dead end is spread over all vertices."""
    validate_rank_params(iterations, damping)
    n_vertices = graph.vertices().count()
    uniform = uniform_rank(n_vertices)
    ranks = init_ranks(graph.sources(), n_vertices)
    stranded = (n_vertices - graph.n_sources) * uniform
    for _ in range(iterations):
        rank = apply_damping(inflow() + stranded * uniform, n_vertices, damping)
        step = (
            graph.send(ranks.select("title", "rank"), keep_all=False)
            .groupBy("title")
            .agg(rank.alias("rank"), F.bool_or("is_own").alias("is_source"))
        )
        ranks, mass = graph.measure(
            step, stranded=F.expr("sum(IF(is_source, 0, rank))")
        )
        stranded = mass["stranded"]
    return ranks.select("title", "rank")


def hub_and_authority_scores(
    graph: Graph, reverse: Graph, iterations: int = ITERATIONS
) -> DataFrame:
    """Kleinberg's ``hub`` and ``authority`` score of every ``title``, each adding up to 1.

    Scaling commutes with the sums, so it is done only at checkpoints, to keep the numbers in range.
    """
    validate_rank_params(iterations, DAMPING)
    total = F.sum("score")

    def summed(over: Graph, scores: DataFrame) -> DataFrame:
        sent = over.attach(scores).selectExpr("explode(links) AS title", "score")
        return sent.groupBy("title").agg(total.alias("score"))

    def scaled(scores: DataFrame) -> DataFrame:
        saved, size = graph.measure(scores, total=total)
        return saved.withColumn("score", F.try_divide("score", F.lit(size["total"])))

    hubs = graph.sources().withColumn("score", F.lit(1.0))
    for done in range(1, iterations):
        hubs = summed(reverse, summed(graph, hubs))
        if 2 * done % STEPS_PER_CHECKPOINT == 0:
            hubs = scaled(hubs)
    authorities = scaled(summed(graph, hubs))
    hubs = scaled(summed(reverse, authorities))
    return (
        hubs.withColumnRenamed("score", "hub")
        .join(authorities.withColumnRenamed("score", "authority"), "title", "full")
        .fillna(0.0)
    )
