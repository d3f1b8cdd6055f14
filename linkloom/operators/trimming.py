"""Prune trees from a directed graph to reduce the input to cycle detection.

A node is on no cycle if its chain of single parents ends at a node with no parent. The same holds
for single children. Chains are followed by pointer jumping, so a tree of depth d is removed in
log2(d) joins, whereas repeatedly removing its roots would take d.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.lineage import save_with_metrics, staged
from linkloom.operators.skew import skew_join


def prune_trees(links: DataFrame) -> tuple[DataFrame, int]:
    """Prune trees from materialized ``src``, ``dst`` links; return the rest and their count.

    All cycles are preserved. Pruning can expose more trees, so it repeats as long as each pass at
    least halves the number of links.
    """
    n_links = links.count()
    prev_n_links = 2 * n_links
    while 0 < 2 * n_links <= prev_n_links:
        prev_n_links = n_links
        for parent_col, child_col in (("src", "dst"), ("dst", "src")):
            if n_links:
                tree_nodes = _find_tree_nodes(
                    links.select(parent_col, child_col).toDF("parent", "child")
                ).toDF(parent_col)
                remaining = skew_join(
                    links, tree_nodes, parent_col, [child_col], "left_anti", n_links
                )
                links, metrics = save_with_metrics(
                    remaining.select("src", "dst"), staged, n=F.count("*")
                )
                n_links = metrics["n"]
    return links, n_links


def _find_tree_nodes(links: DataFrame) -> DataFrame:
    """Return each ``node`` that has no ``parent``, or whose only parent is itself a tree node."""
    endpoints = links.selectExpr(
        "stack(2, child, parent, parent, NULL) AS (node, above)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("above").alias("above"), F.count("above").alias("n")
    )
    nodes = nodes.filter("n <= 1").drop("n")
    n_rooted = 0
    is_rooted = F.col("above").isNull()
    while True:
        nodes, metrics = save_with_metrics(
            nodes, staged, rooted=F.count_if(is_rooted), open=F.count("above")
        )
        # A tree has nodes at every depth, so if a jump finds no new ones, no longer jump will.
        if not metrics["open"] or metrics["rooted"] == n_rooted:
            return nodes.filter(is_rooted).select("node")
        ancestors = nodes.toDF("above", "further")
        jumped = skew_join(
            nodes.filter(~is_rooted),
            ancestors,
            "above",
            ["node"],
            max_rows=metrics["open"],
        )
        nodes = nodes.filter(is_rooted).union(jumped.select("node", "further"))
        n_rooted = metrics["rooted"]
