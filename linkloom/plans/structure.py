"""Jobs that analyze and index the structure of the link log graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.columns import join_with_tabs
from linkloom.operators import components, degrees, indexes
from linkloom.operators.cocitation import top_cocited
from linkloom.operators.cores import core_numbers
from linkloom.operators.lineage import checkpoint
from linkloom.operators.links import build_adjacency
from linkloom.operators.topics import click_depths
from linkloom.operators.triangles import triangle_counts
from linkloom.plans.inputs import (
    load_logged_edges,
    load_logged_graph,
    load_logged_links,
    load_bidirectional_graph,
    load_undirected_graph,
)
from linkloom.sources.tables import load_table
from linkloom.sources.versions import publish, publish_table


def build_adjacency_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish an adjacency table of each source in the link log and its distinct targets."""
    adjacency = publish_table(
        build_adjacency(load_logged_links(spark, data_dir)), output
    )
    out_degree = F.size("links").cast("bigint").alias("out_degree")
    return adjacency.select("title", out_degree, join_with_tabs("links").alias("links"))


def link_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the graph in one row before a long run: counts, dangling vertices, max degrees."""
    n_rows = load_table(spark, data_dir, "page_links").agg(F.count("*")).scalar()
    return degrees.graph_summary(page_degrees(spark, data_dir)).select(
        n_rows.alias("n_rows"), "*"
    )


def page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page's outgoing, incoming and reciprocal links."""
    return degrees.vertex_degrees(load_logged_links(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-degree and out-degree histograms with cumulative tail shares, to show skew."""
    return degrees.degree_histogram(page_degrees(spark, data_dir))


def backlink_index(
    spark: SparkSession, data_dir: str, output: str | None = None, chunk_size: int = 500
) -> DataFrame:
    """Publish a backlink index, chunked to bound row size even for the most linked page."""
    chunks = indexes.backlink_chunks(load_logged_edges(spark, data_dir), chunk_size)
    return publish_table(chunks, output).withColumn(
        "sources", join_with_tabs("sources")
    )


def anchor_text_index(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` anchor texts for each page, by number of linking pages."""
    return indexes.top_anchors(load_logged_links(spark, data_dir), k)


def export_numbered_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the graph as ``dictionary`` and ``edges``, for tools that need dense integer IDs."""
    graph = load_logged_graph(spark, data_dir)
    vertex_ids = indexes.number_titles(graph.vertices())
    edges = checkpoint(indexes.number_edges(graph, vertex_ids))
    with publish(spark, output) as folder:
        vertex_ids.write.parquet(f"{folder}/dictionary")
        edges.select("src_id", "dst_id").write.parquet(f"{folder}/edges")
    return edges


def split_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that differ only in case or padding, and so split one page's links and rank."""
    return indexes.title_variants(load_logged_edges(spark, data_dir))


def cocited_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` co-cited pages for each page, for use in its "see also" list."""
    return top_cocited(load_logged_graph(spark, data_dir), k)


def page_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's triangle count and local clustering coefficient.

    High clustering is typical of topic clusters and link farms.
    """
    return triangle_counts(load_undirected_graph(spark, data_dir))


def page_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's core number (k-core decomposition)."""
    return core_numbers(load_undirected_graph(spark, data_dir))


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the graph."""
    labels = components.label_weak_components(load_undirected_graph(spark, data_dir))
    return components.summarize_components(labels, "component")


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components and flag rank sinks (multiple pages, no outgoing edge)."""
    graph = load_bidirectional_graph(spark, data_dir)
    labels = components.with_exit_flag(graph, components.label_strong_components(graph))
    is_rank_sink = (F.count("*") > 1) & ~F.bool_or("has_exit")
    return components.summarize_components(labels, "component", is_trap=is_rank_sink)


def bow_tie_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by bow-tie region relative to the largest strongly connected component."""
    return components.classify_bow_tie(load_bidirectional_graph(spark, data_dir))


def portal_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth and shortest-path predecessor from each topic's portals."""
    return click_depths(
        load_logged_graph(spark, data_dir), load_table(spark, data_dir, "topic_portals")
    )
