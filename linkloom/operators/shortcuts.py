"""Shortest distances in high-diameter graphs, where one iteration per hop would be too slow.

A *chain* is a path where each page has exactly one outgoing edge besides the back edge, such as a
series of pages with "next" and "previous" links. Path doubling adds shortcut edges spanning 2, 4,
8, ... hops along the chains. Each represents a real path, so all distances stay exact, and a chain
of n pages is traversed in about log n iterations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import Graph, own_value
from linkloom.operators.lineage import save_with_metrics, staged
from linkloom.operators.skew import skew_join


def shortest_distances(edges: DataFrame, initial_distances: DataFrame) -> DataFrame:
    """Propagate each column of ``initial_distances`` along materialized, distinct ``edges``.

    ``initial_distances`` has one row per ``title``, with null where a search hasn't reached it.
    The result has the same columns, with the minimum distance to every reachable vertex.
    """
    distance_cols = [name for name in initial_distances.columns if name != "title"]
    graph = Graph.from_weighted_edges(staged(with_shortcut_edges(edges)))
    min_distances = {
        name: F.min(F.col(name) + F.col("link_weight")) for name in distance_cols
    }
    unchanged_flags = (
        distance.eqNullSafe(own_value(name)) for name, distance in min_distances.items()
    )
    step = graph.step(
        *(distance.alias(name) for name, distance in min_distances.items()),
        F.array_contains(F.array(*unchanged_flags), False).alias("changed"),
        active="changed",
    )
    converged, _ = graph.settle(
        initial_distances.withColumn("changed", F.lit(True)), step
    )
    return converged.drop("changed")


def with_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Return the original and shortcut edges as ``src``, ``dst`` and ``weight`` (hop count)."""
    edge_dfs = [edges.select("src", "dst", F.lit(1).alias("weight"))]
    paths, metrics = save_with_metrics(
        _with_next_edge(edges), staged, n=F.count("next")
    )
    length = 1
    # A simple path of twice the current length contains at least ``length`` extendable paths.
    while metrics["n"] >= length:
        paths, metrics = save_with_metrics(
            _double_paths(paths, metrics["n"]), staged, n=F.count("next")
        )
        length *= 2
        edge_dfs.append(paths.select("start.src", "dst", F.lit(length)))
    all_edges = reduce(DataFrame.union, edge_dfs).filter("src != dst")
    return all_edges.groupBy("src", "dst").agg(F.min("weight").alias("weight"))


def _with_next_edge(edges: DataFrame) -> DataFrame:
    """Convert each edge to a one-hop path: ``start`` edge, ``dst`` and ``next`` chain edge."""
    neighbor_stats = edges.groupBy("src").agg(
        F.count("*").alias("n"), F.min("dst"), F.max("dst")
    )
    low_degree_vertices = neighbor_stats.filter("n <= 2").toDF(
        "dst", "n", "one", "other"
    )
    next_hop_sql = "CASE WHEN other = src THEN nullif(one, src) WHEN n = 1 OR one = src THEN other END"
    paths = skew_join(
        edges.select("src", "dst"), low_degree_vertices, "dst", ["src"], "left"
    )
    return paths.withColumn("onward", F.expr(next_hop_sql)).selectExpr(
        "struct(src, dst) AS start",
        "dst",
        "IF(onward IS NULL, NULL, struct(dst AS src, onward AS dst)) AS next",
    )


def _double_paths(paths: DataFrame, n_extendable: int) -> DataFrame:
    """Extend each path that has a ``next`` edge with the path that starts at that edge."""
    prefixes = paths.filter("next IS NOT NULL").select("start", "next")
    suffixes = paths.selectExpr("start AS next", "dst", "next AS after")
    joined = skew_join(prefixes, suffixes, "next", ["start"], max_rows=n_extendable)
    return joined.selectExpr("start", "dst", "after AS next")
