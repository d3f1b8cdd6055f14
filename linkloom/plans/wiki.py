"""Jobs over the page table: per-page scores and wiki maintenance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.titles import to_page_name
from linkloom.operators import page_scores
from linkloom.operators.categories import category_members, compute_subtree_totals
from linkloom.operators.graph import Graph
from linkloom.operators.lineage import checkpoint, save_with_metrics, staged
from linkloom.operators.links import (
    canonicalize_links,
    extract_links,
    filter_links,
    page_links,
)
from linkloom.operators.mentions import unlinked_mentions
from linkloom.operators.rank import DAMPING, damped_ranks, uniform_rank
from linkloom.operators.redirects import follow_redirects, apply_redirects
from linkloom.operators.relinking import build_redirect_rewrites, rewrite_links
from linkloom.operators.skew import skew_join
from linkloom.operators.spelling import find_closest_names
from linkloom.plans.inputs import build_page_graph
from linkloom.sources.tables import load_table
from linkloom.sources.versions import publish_table


def rank_page_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute PageRank from the links in the page text and publish the scores by page ID."""
    pages = load_table(spark, data_dir, "wiki_pages")
    return publish_table(
        page_scores.ranks_by_page(pages, damped_ranks(build_page_graph(pages))), output
    )


def rank_existing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank existing pages only, ignoring links to missing pages and counting every page in N."""
    pages = load_table(spark, data_dir, "wiki_pages")
    titles = pages.filter(F.col("title") != "").select(
        to_page_name("title").alias("title")
    )
    page_names, metrics = save_with_metrics(titles.distinct(), n=F.count("*"))
    edges = checkpoint(page_links(pages).distinct())
    valid_edges = skew_join(edges, page_names.toDF("dst"), "dst", ["src"], "left_semi")
    ranks = damped_ranks(Graph.from_links(checkpoint(valid_edges)), n=metrics["n"])
    return page_names.join(ranks, "title", "left").fillna(
        (1 - DAMPING) * uniform_rank(metrics["n"])
    )


def rank_through_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages with redirects resolved, so a link to a redirect counts for its final target."""
    pages = load_table(spark, data_dir, "wiki_pages")
    redirects = follow_redirects(pages)
    normalized_pages = pages.withColumn("title", to_page_name("title"))
    non_redirects = skew_join(
        normalized_pages, redirects.select("title"), "title", ["page_id"], "left_anti"
    )
    links = apply_redirects(checkpoint(page_links(non_redirects).distinct()), redirects)
    return damped_ranks(Graph.from_links(checkpoint(links)))


def rank_by_page_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rank by page kind: article, redirect, other or missing."""
    pages = load_table(spark, data_dir, "wiki_pages")
    return page_scores.rank_per_kind(pages, damped_ranks(build_page_graph(pages)))


def category_top_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the top ``k`` pages per category, using the category links excluded from ranking."""
    return page_scores.top_pages_per_category(
        *_load_category_members_and_ranks(spark, data_dir), k
    )


def category_tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the page count and total rank of each category, including its subcategories."""
    return compute_subtree_totals(*_load_category_members_and_ranks(spark, data_dir))


def ranked_word_index(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Publish an inverted index that maps each word to its top ``k`` pages by rank."""
    pages = load_table(spark, data_dir, "wiki_pages")
    ranks = damped_ranks(build_page_graph(pages))
    return publish_table(page_scores.top_pages_per_word(pages, ranks, k), output)


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List link targets that have no page, ranked by the number of pages linking to them."""
    pages = load_table(spark, data_dir, "wiki_pages")
    return page_scores.find_missing_targets(pages, page_links(pages))


def match_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fixes for broken links by fuzzy matching their targets to existing page names."""
    pages = load_table(spark, data_dir, "wiki_pages")
    candidates = (
        pages.filter("title != ''")
        .select(to_page_name("title").alias("suggestion"))
        .distinct()
    )
    missing_targets = wanted_pages(spark, data_dir).select("title", "n_sources")
    matches = find_closest_names(staged(missing_targets), candidates)
    return matches.select("title", "suggestion", "distance", "n_sources")


def orphan_and_dead_end_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List articles with no incoming links (orphans) or no outgoing links (dead ends)."""
    pages = load_table(spark, data_dir, "wiki_pages")
    return page_scores.find_unconnected_articles(pages, page_links(pages))


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final target, reporting hops, loops and broken redirects."""
    return follow_redirects(load_table(spark, data_dir, "wiki_pages"))


def bypass_redirect_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the page table with links rewritten to bypass redirects, as each hop loses rank."""
    pages = load_table(spark, data_dir, "wiki_pages")
    rewritten_pages = rewrite_links(
        pages, build_redirect_rewrites(pages, follow_redirects(pages))
    )
    return publish_table(rewritten_pages, output).select(
        "page_id", "text", "n_rewritten"
    )


def find_unlinked_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List articles that a page mentions in plain text but never links to, as link suggestions."""
    return unlinked_mentions(load_table(spark, data_dir, "wiki_pages"))


def _load_category_members_and_ranks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    pages = load_table(spark, data_dir, "wiki_pages").select("title", "text")
    links = checkpoint(canonicalize_links(extract_links(pages)).select("src", "dst"))
    return category_members(links), damped_ranks(Graph.from_links(filter_links(links)))
