"""Weakly connected components, strongly connected components and bow-tie decomposition.

All three use min-label propagation: assign each vertex a unique number, then find for each vertex
the minimum number among the vertices that can reach it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators import layers
from linkloom.operators.graph import STEPS_PER_CHECKPOINT, Graph, Step, own_value
from linkloom.operators.lineage import checkpoint, staged
from linkloom.operators.links import symmetrize_links, adjacency_to_edges
from linkloom.operators.skew import skew_join

# Most link graphs converge within this many steps. Deeper graphs justify the extra cost of
# contraction or pointer jumping.
MAX_PROPAGATION_STEPS = 16
_PIVOT = -1


def label_weak_components(graph: Graph, vertices: DataFrame | None = None) -> DataFrame:
    """Return each ``title`` and its component ``label`` for a ``symmetrize_links`` graph.

    If labels have not converged after ``MAX_PROPAGATION_STEPS``, contract the vertices that share a
    label and recurse on the much smaller graph. ``vertices`` optionally supplies vertex numbers.
    """
    if vertices is None:
        vertices = with_vertex_numbers(graph, graph.sources())
    state, step = _init_label_propagation(graph, vertices)
    state, converged = graph.settle(state, step, MAX_PROPAGATION_STEPS)
    labels = state.select("title", "label")
    if converged:
        return labels
    messages = (
        graph.send(labels).select("title", F.col("label").alias("src")).distinct()
    )
    label_edges = graph.hubs.join(
        messages, labels.toDF("title", "dst"), "title", ["src"]
    )
    contracted = Graph.from_links(
        staged(label_edges.filter("src != dst").select("src", "dst"))
    )
    label_map = label_weak_components(
        contracted, contracted.sources().withColumn("number", F.col("title"))
    )
    merged = skew_join(
        labels, label_map.toDF("label", "wider"), "label", ["title"], "left"
    )
    return checkpoint(
        merged.select("title", F.coalesce("wider", "label").alias("label"))
    )


def subgraph_by_label(graph: Graph, labels: DataFrame) -> Graph:
    """Return the subgraph of links whose endpoints have the same ``label`` in ``labels``."""
    return Graph.from_links(*_filter_links_by_label(graph, labels))


def summarize_components(
    labels: DataFrame, name_col: str, **aggregations: Column
) -> DataFrame:
    """Name each component after its minimum title, and add ``n_members`` and ``aggregations``."""
    components = labels.groupBy("label").agg(
        F.min("title").alias(name_col),
        F.count("*").alias("n_members"),
        *(agg_expr.alias(column) for column, agg_expr in aggregations.items()),
    )
    members = skew_join(labels.select("title", "label"), components, "label", ["title"])
    return members.select("title", name_col, "n_members", *aggregations)


def label_strong_components(graph: Graph) -> DataFrame:
    """Return each ``title`` and its strong component ``label`` for a ``two_directions`` graph.

    Find each vertex's minimum ancestor and minimum descendant. If they are the same vertex, it
    labels the component. Among the unresolved vertices, a link whose endpoints differ in either
    value cannot be on a cycle and is dropped. The search then repeats on the remaining subgraph.
    """
    titles = _number_titles(graph)
    # A vertex with no incoming links or no outgoing links cannot be on a cycle.
    remaining = titles.filter("weight > 0")
    resolved = []
    while graph.n_sources:
        min_labels = _min_ancestor_and_descendant(graph, remaining)
        is_resolved = F.col("ancestor") == F.col("descendant")
        resolved.append(
            min_labels.filter(is_resolved).select(
                "title", F.col("ancestor").alias("label")
            )
        )
        graph = _unresolved_subgraph(graph, min_labels.filter(~is_resolved))
        linked_titles = graph.sources().select(layers.title_of().alias("title"))
        remaining = titles.join(linked_titles, "title", "left_semi")
    singleton_labels = titles.select("title", F.col("number").alias("label"))
    all_labels = reduce(DataFrame.unionByName, resolved, singleton_labels)
    return checkpoint(all_labels.groupBy("title").agg(F.min("label").alias("label")))


def with_exit_flag(graph: Graph, labels: DataFrame) -> DataFrame:
    """Add ``has_exit``: whether a ``two_directions`` vertex links to one with a different label."""
    backward_labels = labels.withColumn(
        "title", layers.in_layer(F.lit(layers.BACKWARD), "title")
    )
    flagged = (
        graph.send(backward_labels)
        .groupBy("title")
        .agg(
            own_value("label").alias("label"),
            (F.min("label") != F.max("label")).alias("has_exit"),
        )
    )
    return graph.save(flagged.withColumn("title", layers.title_of()))


def classify_bow_tie(graph: Graph) -> DataFrame:
    """Assign each ``title`` of a ``two_directions`` graph to a bow-tie ``region``.

    Regions are relative to the largest strongly connected component.
    """
    # The highest-weight vertex is nearly always in the core, and the region sizes can confirm it.
    regions, is_core = _classify_by_pivot(graph, _number_titles(graph))
    if graph.n_sources and not is_core:
        regions, _ = _classify_by_pivot(
            graph, _number_titles(graph, _find_core_pivot(graph))
        )

    # Only the unclassified vertices' links are needed to find which connect to a classified vertex.
    remaining = _replicate_to_layers(regions.filter("region IS NULL").select("title"))
    links = adjacency_to_edges(graph.attach(remaining)).select(
        layers.title_of("src").alias("src"), layers.title_of("dst").alias("dst")
    )
    links, counts = graph.measure(symmetrize_links(links), n=F.count("*"))
    components = label_weak_components(Graph.from_links(links, counts["n"])).join(
        regions, "title"
    )
    outer_region = F.when(F.count("region") > 0, "attached").otherwise("apart")
    component_regions = components.groupBy("label").agg(outer_region.alias("region"))
    unclassified = components.filter("region IS NULL").drop("region")
    classified = skew_join(
        unclassified, component_regions, "label", ["title"], max_rows=counts["n"]
    )
    return regions.filter("region IS NOT NULL").unionByName(classified.drop("label"))


def _find_core_pivot(graph: Graph) -> str:
    """Return the minimum title in the largest strongly connected component."""
    sizes = (
        label_strong_components(graph)
        .groupBy("label")
        .agg(F.count("*"), F.min("title"))
    )
    return (
        sizes.toDF("label", "n", "title").orderBy(F.desc("n"), "title").first()["title"]
    )


def _classify_by_pivot(graph: Graph, titles: DataFrame) -> tuple[DataFrame, bool]:
    """Assign each title a ``region`` (core, in, out or null) relative to the pivot.

    Also return whether that core is provably the largest component. Any other component lies within
    one region, so its size is bounded by that region's vertices with incoming and outgoing links.
    """
    from_pivot = F.col("ancestor") == _PIVOT
    to_pivot = F.col("descendant") == _PIVOT
    region = (
        F.when(from_pivot & to_pivot, "core")
        .when(to_pivot, "in")
        .when(from_pivot, "out")
    )
    regions = _min_ancestor_and_descendant(graph, titles).join(titles, "title")
    size_exprs = {
        name
        or "rest": F.count_if(F.col("region").eqNullSafe(name) & (F.col("weight") > 0))
        for name in ("core", "in", "out", None)
    }
    regions, sizes = graph.measure(
        regions.select("title", region.alias("region"), "weight"), **size_exprs
    )
    return regions.drop("weight"), sizes["core"] > max(
        1, sizes["in"], sizes["out"], sizes["rest"]
    )


def with_vertex_numbers(graph: Graph, vertices: DataFrame) -> DataFrame:
    """Add a unique ``number``, assigned in hash order to be independent of the link structure."""
    hash_ordered = vertices.sortWithinPartitions(F.xxhash64("title"), "title")
    return graph.save(
        hash_ordered.withColumn("number", F.monotonically_increasing_id())
    )


def _number_titles(graph: Graph, pivot: str | None = None) -> DataFrame:
    """Number the titles of a ``two_directions`` graph, giving the pivot the lowest number.

    ``weight`` is the smaller of a title's in-degree and out-degree. The pivot defaults to the title
    with the highest weight.
    """
    weight = F.when(F.count("*") == 2, F.min("out_degree")).otherwise(0)
    per_title = graph.out_degrees().groupBy(layers.title_of().alias("title"))
    weights = per_title.agg(weight.alias("weight"))
    titles = with_vertex_numbers(graph, weights)
    if pivot is None:
        top_row = titles.orderBy(F.desc("weight"), "title").first()
        pivot = top_row and top_row["title"]
    number = F.when(F.col("title") == F.lit(pivot), _PIVOT).otherwise(F.col("number"))
    return titles.withColumn("number", number)


def _replicate_to_layers(titles: DataFrame) -> DataFrame:
    """Copy each row into each ``layer`` of ``two_directions``, re-keying ``title`` to match."""
    replicated = titles.withColumn(
        "layer", F.explode(F.lit([layers.FORWARD, layers.BACKWARD]))
    )
    return replicated.withColumn("title", layers.in_layer(F.col("layer"), "title"))


def _min_ancestor_and_descendant(graph: Graph, titles: DataFrame) -> DataFrame:
    """Return each title's minimum ``ancestor`` and ``descendant`` numbers, including its own."""
    # Encode the layer in the least significant bit of the vertex number.
    number = 2 * F.col("number") + (F.col("layer") == layers.BACKWARD).cast("int")
    vertices = _replicate_to_layers(titles).select("title", number.alias("number"))
    min_labels = _propagate_min_labels(graph, vertices)
    return graph.save(
        min_labels.groupBy(layers.title_of().alias("title")).agg(
            F.shiftright(layers.value_in(layers.FORWARD, "label"), 1).alias("ancestor"),
            F.shiftright(layers.value_in(layers.BACKWARD, "label"), 1).alias(
                "descendant"
            ),
        )
    )


def _unresolved_subgraph(graph: Graph, unresolved: DataFrame) -> Graph:
    """Keep the links between ``unresolved`` titles that share both ancestor and descendant."""
    vertices = unresolved.select(
        layers.in_layer(F.lit(layers.FORWARD), "title").alias("title"),
        F.struct("ancestor", "descendant").alias("label"),
    )
    links, max_rows = _filter_links_by_label(graph, vertices)
    title_links = links.select(
        layers.title_of("src").alias("src"), layers.title_of("dst").alias("dst")
    )
    return Graph.from_links(layers.two_directions(title_links), max_rows)


def _filter_links_by_label(graph: Graph, labels: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the links whose endpoints share a label; also return a row count upper bound."""
    labels = labels.select("title", "label")
    labeled_links, counts = graph.measure(
        graph.attach(labels).selectExpr(
            "title AS src", "label", "explode(links) AS dst"
        ),
        n=F.count("*"),
    )
    joined = skew_join(
        labeled_links,
        labels.toDF("dst", "at_dst"),
        "dst",
        ["src"],
        max_rows=counts["n"],
    )
    return staged(joined.filter("label = at_dst").select("src", "dst")), counts["n"]


def _init_label_propagation(
    graph: Graph, vertices: DataFrame
) -> tuple[DataFrame, Step]:
    """Return the initial state and the step that propagates the minimum ``number`` as ``label``."""
    step = graph.step(
        own_value("number").alias("number"),
        F.min("label").alias("label"),
        (F.min("label") < own_value("label")).alias("changed"),
        active="changed",
    )
    return (
        vertices.withColumns({"label": F.col("number"), "changed": F.lit(True)}),
        step,
    )


def _propagate_min_labels(graph: Graph, vertices: DataFrame) -> DataFrame:
    """Label each ``title`` with the minimum ``number`` among itself and its ancestors.

    Only paths within ``vertices`` are considered.
    """
    state, propagate = _init_label_propagation(graph, vertices)

    def step(labels: DataFrame) -> DataFrame:
        return propagate(labels).filter("number IS NOT NULL")

    state, converged = graph.settle(state, step, MAX_PROPAGATION_STEPS)
    while not converged:
        state, converged = graph.settle(
            _jump_pointers(state), step, STEPS_PER_CHECKPOINT
        )
    return state.select("title", "label")


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Apply pointer jumping: replace each label with the label of the vertex it points to.

    This is valid because reachability is transitive. Labels then traverse a long chain in
    increasingly large jumps instead of one link per step.
    """
    parent_labels = state.select(
        F.col("number").alias("label"), F.col("label").alias("further")
    )
    joined = skew_join(state, parent_labels, "label", ["number"])
    changed = F.col("changed") | (F.col("further") < F.col("label"))
    return staged(
        joined.select(
            "title", "number", F.col("further").alias("label"), changed.alias("changed")
        )
    )
