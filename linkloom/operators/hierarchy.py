"""Roll-ups over the descendants of each DAG node, without materializing the transitive closure.

The DAG is decomposed into disjoint *paths*. A node's *position* (the ``place`` column) is its path
and its height above the path's end. Anything reachable from a position is also reachable from all
higher positions on that path. Each node therefore stores only its lowest ancestor on each path
(Jagadish, 1990), values are assigned to those positions, and a total is a cumulative sum up a path.

Each path continues into the largest subtree (heavy path decomposition). In a tree of n nodes, any
node then has at most log2(n) ancestor paths regardless of depth, and in any graph it has no more
ancestor paths than ancestors. The loops use pointer jumping to double the distance covered in each
iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.lineage import save_with_metrics, staged
from linkloom.operators.skew import skew_join, get_rows_per_salt

# A link into a path is propagated down to this many positions per round, then deduplicated.
_POSITIONS_PER_BATCH = 16


@dataclass(frozen=True)
class ReachabilityIndex:
    """Each ``node``'s position (``place``) and its lowest ancestor (``above``) on every path.

    A position counts as its own ancestor.
    """

    places: DataFrame
    entrances: DataFrame

    @classmethod
    def of(cls, nodes: DataFrame, links: DataFrame) -> ReachabilityIndex:
        """Build the index from distinct ``node`` rows and their parent-to-child links.

        The links run from ``src`` to ``dst`` and must be acyclic.
        """
        links, metrics = save_with_metrics(
            links.select("src", "dst"), staged, n=F.count("*")
        )
        parents = staged(_build_spanning_forest(links, metrics["n"]))
        positions, max_height = _places(
            _find_heavy_children(nodes.select("node"), parents)
        )
        ancestors = _transitive_path_ancestors(
            _direct_path_ancestors(positions, links, metrics["n"], max_height)
        )
        return cls(positions, ancestors.union(positions.select("place", "place")))

    def totals(self, items: DataFrame) -> DataFrame:
        """For every ``node``, sum the ``items`` that belong to it or to any of its descendants.

        Each item has the sorted, distinct ``nodes`` it belongs to; its other columns are summed.
        An item counts once per node, even if reachable by several routes. Nulls count as 0.
        """
        value_cols = [name for name in items.columns if name != "nodes"]
        node_sets = items.groupBy("nodes").agg(*_sum_columns(value_cols))
        memberships = node_sets.withColumn(
            "id", F.monotonically_increasing_id()
        ).selectExpr(
            "id", *value_cols, "size(nodes) = 1 AS is_alone", "explode(nodes) AS node"
        )
        memberships = staged(memberships)
        ancestors = staged(
            skew_join(self.entrances, self.places, "place", ["above"]).drop("place")
        )
        # The index has one ancestor per node and path, so only multi-node sets need the minimum.
        single_node = skew_join(
            ancestors, memberships.filter("is_alone"), "node", ["above"]
        )
        multi_node = skew_join(
            memberships.filter("NOT is_alone"), ancestors, "node", ["id"]
        )
        min_height = F.min("above.height").alias("height")
        multi_node = multi_node.groupBy("id", "above.path", *value_cols).agg(min_height)
        position_sums = (
            single_node.select("above.*", *value_cols)
            .union(multi_node.select("path", "height", *value_cols))
            .groupBy("path", "height")
            .agg(*_sum_columns(value_cols))
        )
        node_sums = self.places.select("node", "place.*").join(
            position_sums, ["path", "height"], "left"
        )
        return _cumulative_path_sums(node_sums.fillna(0, value_cols), value_cols)


def _build_spanning_forest(links: DataFrame, n_links: int) -> DataFrame:
    """Pick one ``parent`` per node, preferring the one with fewest children for longer paths."""
    child_counts = links.groupBy("src").agg(F.count("*").alias("n_children"))
    candidates = skew_join(links, child_counts, "src", ["dst"], max_rows=n_links)
    parent = F.expr("min(struct(n_children, src)).src AS parent")
    return candidates.groupBy(F.col("dst").alias("node")).agg(parent)


def _find_heavy_children(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``child`` with the largest subtree, or null for a leaf."""
    # ``size`` counts the subtree's nodes at a depth less than the current jump to ``ancestor``.
    sizes = parents.selectExpr("node", "parent AS ancestor", "1L AS size")
    n_active = parents.count()
    while n_active:
        active = sizes.filter("ancestor IS NOT NULL")
        next_hops = active.selectExpr("node AS ancestor", "ancestor AS further")
        jumped = skew_join(active, next_hops, "ancestor", ["node"], max_rows=n_active)
        updates = (
            jumped.selectExpr("node", "further AS ancestor", "0L AS size")
            .union(sizes.selectExpr("node", "NULL", "size"))
            .union(active.selectExpr("ancestor", "NULL", "size"))
        )
        sizes = updates.groupBy("node").agg(
            F.max("ancestor").alias("ancestor"), *_sum_columns(["size"])
        )
        sizes, metrics = save_with_metrics(sizes, staged, n=F.count("ancestor"))
        n_active = metrics["n"]
    children = parents.join(sizes, "node").selectExpr(
        "parent AS node", "size", "node AS child"
    )
    heavy_children = children.groupBy("node").agg(
        F.expr("max(struct(size, child)).child AS child")
    )
    return nodes.join(heavy_children, "node", "left")


def _places(heavy_children: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``node``'s position and the maximum height. A path's ID is its last node."""
    nodes = heavy_children.selectExpr(
        "node",
        "coalesce(child, node) AS path",
        "IF(child IS NULL, 0L, 1L) AS height",
        "child IS NOT NULL AS is_open",
    )
    while True:
        nodes, metrics = save_with_metrics(
            nodes, staged, n_open=F.count_if("is_open"), top=F.max("height")
        )
        if not metrics["n_open"]:
            return (
                nodes.selectExpr("node", "struct(path, height) AS place"),
                metrics["top"],
            )
        # All unresolved nodes point the same distance down their paths, so join keys are unique.
        next_hops = nodes.selectExpr(
            "node AS path", "struct(path, height, is_open) AS onward"
        )
        jumped = nodes.filter("is_open").join(next_hops, "path")
        jumped = jumped.selectExpr(
            "node", "onward.path", "height + onward.height", "onward.is_open"
        )
        nodes = nodes.filter("NOT is_open").union(jumped)


def _direct_path_ancestors(
    positions: DataFrame, links: DataFrame, n_links: int, max_height: int
) -> DataFrame:
    """Find each position's lowest ancestor on every path that is one cross-path link away."""
    links = staged(
        skew_join(
            links, positions.toDF("src", "above"), "src", ["dst"], max_rows=n_links
        )
    )
    links = skew_join(
        links, positions.toDF("dst", "place"), "dst", ["src"], max_rows=n_links
    )
    ancestors = links.filter("above.path != place.path").selectExpr(
        "place.path AS own_path",
        "place.height AS own_height",
        "above.path",
        "above.height",
    )
    stride = 1
    while stride <= max(max_height, 1):
        min_height = f"greatest(own_height - {(_POSITIONS_PER_BATCH - 1) * stride}, 0)"
        heights = F.expr(f"explode(sequence(own_height, {min_height}, {-stride}L))")
        propagated = ancestors.withColumn("own_height", heights).groupBy(
            *ancestors.columns[:-1]
        )
        ancestors = propagated.agg(F.min("height").alias("height"))
        stride *= _POSITIONS_PER_BATCH
    return ancestors.selectExpr(
        "struct(own_path AS path, own_height AS height) AS place",
        "struct(path, height) AS above",
    )


def _transitive_path_ancestors(ancestors: DataFrame) -> DataFrame:
    """Extend ``_direct_path_ancestors`` to any number of cross-path hops (``changes``)."""
    ancestors = ancestors.withColumn("changes", F.lit(1))
    max_hops = 1
    while True:
        is_frontier = F.col("changes") == max_hops
        ancestors, metrics = save_with_metrics(
            ancestors, staged, n=F.count_if(is_frontier)
        )
        if not metrics["n"]:
            return ancestors.drop("changes")
        frontier = ancestors.filter(is_frontier)
        next_hops = ancestors.toDF("above", "further", "more")
        extended = skew_join(
            frontier, next_hops, "above", ["place"], max_rows=metrics["n"]
        )
        # An ancestor on the same path is redundant, since the position itself is lower.
        extended = extended.filter("further.path != place.path")
        candidates = ancestors.union(
            extended.selectExpr("place", "further", "changes + more")
        )
        best = F.expr("min(struct(above.height, changes)) AS best")
        ancestors = candidates.groupBy("place", "above.path").agg(best)
        ancestors = ancestors.selectExpr(
            "place", "struct(path, best.height) above", "best.changes"
        )
        max_hops *= 2


def _cumulative_path_sums(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Compute cumulative sums up each path, splitting long paths into segments across tasks."""
    df = df.withColumn(
        "stretch", F.expr(f"height DIV {get_rows_per_salt(df.sparkSession)}")
    )
    df, keys = staged(df), ["path", "stretch"]
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in value_cols)
    )
    segments = (
        df.groupBy(*keys)
        .agg(*_sum_columns(value_cols))
        .select(*keys, offsets.alias("carried"))
    )
    segment_window = Window.partitionBy(*keys).orderBy("height")
    totals = (
        (
            F.sum(name).over(segment_window)
            + F.coalesce(F.col("carried")[name], F.lit(0))
        ).alias(name)
        for name in value_cols
    )
    return df.join(segments, keys).select("node", *totals)


def _sum_columns(names: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
