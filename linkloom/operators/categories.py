"""Aggregate over category subtrees, including subcategories at any depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.components import summarize_components, label_strong_components
from linkloom.operators.graph import Graph
from linkloom.operators.hierarchy import ReachabilityIndex
from linkloom.operators.layers import two_directions
from linkloom.operators.lineage import checkpoint, staged
from linkloom.operators.skew import skew_join
from linkloom.operators.trimming import prune_trees

CATEGORY_PREFIX = "Category:"


def parse_category_name(name: str) -> Column:
    """Extract the category name from the page title column ``name``; null for non-categories."""
    suffix = F.nullif(F.substr(name, F.lit(len(CATEGORY_PREFIX) + 1)), F.lit(""))
    return F.when(F.col(name).startswith(CATEGORY_PREFIX), suffix)


def category_members(links: DataFrame) -> DataFrame:
    """Checkpoint and return distinct (``category``, member ``title``) pairs in unfiltered ``links``."""
    members = links.select(
        parse_category_name("dst").alias("category"), F.col("src").alias("title")
    )
    return checkpoint(members.filter("category IS NOT NULL").distinct())


def compute_subtree_totals(members: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return the subcategory count, distinct page count and rank sum under each non-empty category.

    Categories may have multiple parents and form cycles. Categories in a cycle share one subtree,
    so they are condensed into a single node of a ``ReachabilityIndex``. Subtrees are never
    materialized.
    """
    members = members.withColumn("below", parse_category_name("title"))
    subcategory_links = staged(
        members.filter("below != category").selectExpr("category src", "below dst")
    )
    nodes = _condense_cycles(members, subcategory_links)

    def map_to_node(df: DataFrame, name: str, other_col: str) -> DataFrame:
        joined = skew_join(
            df, nodes.selectExpr(f"category AS {name}", "node"), name, [other_col]
        )
        return joined.selectExpr(f"node AS {name}", other_col).distinct()

    links = map_to_node(
        staged(map_to_node(subcategory_links, "dst", "src")), "src", "dst"
    ).filter("src != dst")
    reachability = ReachabilityIndex.of(nodes.filter("category = node"), links)

    pages = map_to_node(members.filter("below IS NULL"), "category", "title").groupBy(
        "title"
    )
    pages = pages.agg(F.sort_array(F.collect_list("category")).alias("nodes"))
    pages = pages.join(ranks, "title", "left")
    page_metrics = pages.selectExpr("nodes", "0 AS categories", "1 AS pages", "rank")
    totals = reachability.totals(
        page_metrics.union(nodes.selectExpr("array(node)", "1", "0", "0D"))
    )
    return skew_join(
        nodes.filter("has_members"), totals, "node", ["category"]
    ).selectExpr(
        "category",
        "categories - 1 AS n_subcategories",
        "pages AS n_pages",
        "rank AS rank_sum",
    )


def _condense_cycles(members: DataFrame, subcategory_links: DataFrame) -> DataFrame:
    """Return each ``category`` with its ``has_members`` flag and representative ``node``.

    The representative is the first category in its strongly connected component.
    """
    stacked = members.selectExpr(
        "stack(2, category, true, below, false) AS (title, has_members)"
    )
    categories = (
        stacked.dropna().groupBy("title").agg(F.max("has_members").alias("has_members"))
    )
    core_links, n_links = prune_trees(subcategory_links)
    graph = Graph.from_links(two_directions(core_links), 2 * n_links)
    nodes = categories.join(
        summarize_components(label_strong_components(graph), "node"), "title", "left"
    )
    return staged(
        nodes.selectExpr("title category", "has_members", "coalesce(node, title) node")
    )
