"""The graph as seen from the portals of each topic.

Topics are handled a batch at a time, each in a column of its own, so that one pass over the links
serves the whole batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import compress, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import Graph, own_value, received_value
from linkloom.operators.lineage import checkpoint, staged
from linkloom.operators.rank import DAMPING, ITERATIONS
from linkloom.operators.rank_variants import personalized_ranks
from linkloom.operators.searches import search_levels
from linkloom.operators.shortcuts import shortest_distances
from linkloom.operators.skew import skew_join

TOPICS_PER_PASS = 16
# Nearly all of a wiki lies within so many clicks, and mostly chains lie beyond.
NEAR_CLICKS = 20


def topic_ranks(
    graph: Graph,
    portals: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """``topic``, ``title`` and positive ``rank`` for a reader who restarts at a topic's portals."""

    def ranks_of(seeds: DataFrame, sizes: list[int]) -> tuple[DataFrame, list[Column]]:
        lanes = seeds.columns[1:]
        shares = (
            (F.col(lane).cast("int") / size).alias(lane)
            for lane, size in zip(lanes, sizes)
        )
        ranks = personalized_ranks(
            graph, seeds.select("title", *shares), iterations, damping
        )
        return ranks, [F.struct(F.col(lane).alias("rank")) for lane in lanes]

    return _map_topic_batches(graph, portals, "rank double", ranks_of).filter(
        F.col("rank") > 0
    )


def click_depths(
    graph: Graph, portals: DataFrame, near_clicks: int = NEAR_CLICKS
) -> DataFrame:
    """The fewest ``clicks`` from a ``topic``'s portals to each ``title``, and ``via`` where.

    The search takes one pass per click up to ``near_clicks``. What lies further is reached with
    shortcuts along chains; the result is the same wherever that begins.
    """

    def depths_of(seeds: DataFrame, _: list[int]) -> tuple[DataFrame, list[Column]]:
        lanes = seeds.columns[1:]
        is_portal = (f"IF({lane}, title, NULL) AS {lane}" for lane in lanes)
        start = seeds.selectExpr("title", "0 AS batch", *is_portal)
        search = search_levels(graph, start, 1, "min(IF({lane} IS NULL, NULL, sender))")
        levels = list(islice(search, near_clicks + 1))
        routes = reduce(
            DataFrame.union,
            (_frontier_to_routes(x, lanes, n) for n, x in enumerate(levels)),
        )
        if len(levels) > near_clicks:
            frontiers = levels[-1].agg(*map(F.count, lanes)).first()
            near = routes.select("title", *compress(lanes, frontiers))
            far = _find_far_routes(graph, near, near_clicks)
            routes = routes.unionByName(far, allowMissingColumns=True)
        return routes, [F.col(lane) for lane in lanes]

    depths = _map_topic_batches(graph, portals, "clicks int, via string", depths_of)
    return depths.filter(F.col("clicks").isNotNull())


def _frontier_to_routes(level: DataFrame, lanes: list[str], clicks: int) -> DataFrame:
    """A level of the search with a struct of ``clicks`` and ``via`` in each lane that arrived."""
    route = f"struct({clicks} AS clicks, IF({clicks} = 0, NULL, {{0}}) AS via)"
    return level.selectExpr(
        "title",
        *(
            f"IF({lane} IS NULL, NULL, {route.format(lane)}) AS {lane}"
            for lane in lanes
        ),
    )


def _find_far_routes(graph: Graph, near: DataFrame, depth: int) -> DataFrame:
    """The routes of more than ``depth`` clicks, found in what the ``near`` ones have left."""
    lanes = near.columns[1:]
    reached = near.groupBy("title").agg(
        *(F.min(f"{lane}.clicks").alias(lane) for lane in lanes)
    )
    is_open = " OR ".join(f"coalesce({lane}, {depth}) = {depth}" for lane in lanes)
    known = staged(graph.vertices().join(reached, "title", "left").filter(is_open))
    rest = graph.with_sources(known.select("title"))
    edges = skew_join(
        rest.edges(), known.selectExpr("title AS dst"), "dst", ["src"], "left_semi"
    )

    def route(lane: str) -> Column:
        offer = F.expr(
            f"IF({lane} IS NULL, NULL, struct({lane} + 1 AS clicks, sender AS via))"
        )
        return F.when(own_value(lane) > depth, F.min(received_value(offer))).alias(lane)

    return rest.save(
        rest.step(*map(route, lanes))(shortest_distances(staged(edges), known))
    )


def _map_topic_batches(
    graph: Graph,
    portals: DataFrame,
    fields: str,
    compute: Callable[[DataFrame, list[int]], tuple[DataFrame, list[Column]]],
) -> DataFrame:
    """Run ``compute`` on each batch of topics, and turn its structs of ``fields`` into rows.

    It is given the portals with a true or false column per topic, and each topic's portal count.
    """
    named = portals.select("topic", "title").distinct()
    usable = checkpoint(named.join(graph.vertices(), "title", "left_semi"))
    nothing = F.lit(None).cast(f"struct<{fields}>").alias("value")
    result = usable.limit(0).select("title", "topic", nothing)
    for sizes in iter_topic_batches(usable):
        flags = (
            F.bool_or(F.col("topic") == topic).alias(f"lane_{index}")
            for index, topic in enumerate(sizes)
        )
        seeds = usable.filter(F.col("topic").isin(*sizes)).groupBy("title").agg(*flags)
        table, values = compute(seeds, list(sizes.values()))
        entries = (
            F.struct(F.lit(topic).alias("topic"), value.alias("value"))
            for topic, value in zip(sizes, values)
        )
        result = result.unionByName(table.select("title", F.inline(F.array(*entries))))
    return result.select("topic", "title", "value.*")


def iter_topic_batches(rows: DataFrame) -> Iterator[dict[str, int]]:
    """The number of rows of each ``topic``, for at most ``TOPICS_PER_PASS`` topics at a time."""
    remaining = sizes = rows.groupBy("topic").count()
    while batch := remaining.orderBy("topic").take(TOPICS_PER_PASS):
        yield dict(batch)
        if len(batch) < TOPICS_PER_PASS:
            return
        remaining = sizes.filter(F.col("topic") > batch[-1]["topic"])
