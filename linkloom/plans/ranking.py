"""Jobs that run PageRank and its variants on the link log graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.times import utc_quarter
from linkloom.operators import convergence, rank_variants
from linkloom.operators.graph import Graph
from linkloom.operators.lineage import checkpoint
from linkloom.operators.links import reverse_links
from linkloom.operators.rank import DAMPING, ITERATIONS, damped_ranks, uniform_rank
from linkloom.operators.topics import topic_ranks
from linkloom.plans.inputs import load_logged_graph, load_logged_links, load_saved_ranks
from linkloom.sources.tables import load_table
from linkloom.sources.versions import publish_table


def rank_edge_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute PageRank from a plain edge table and publish the ranks."""
    return publish_table(
        damped_ranks(load_logged_graph(spark, data_dir), iterations, damping), output
    )


def rank_weighted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank with each edge weighted by its number of occurrences in the link log."""
    links = load_logged_links(spark, data_dir)
    edges = checkpoint(links.groupBy("src", "dst").agg(F.count("*").alias("weight")))
    return damped_ranks(Graph.from_weighted_edges(edges))


def rank_mass_preserving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank as a probability distribution, for users who need ranks that sum to 1."""
    return rank_variants.probability_ranks(load_logged_graph(spark, data_dir))


def rank_damping_sweep(
    spark: SparkSession, data_dir: str, percentages: Sequence[int] = (50, 70, 85, 95)
) -> DataFrame:
    """Compute PageRank for several damping factors at once, for sensitivity analysis."""
    damping_factors = {str(percentage): percentage / 100 for percentage in percentages}
    ranks = rank_variants.ranks_by_damping(
        load_logged_graph(spark, data_dir), damping_factors
    )
    unpivoted = ranks.unpivot("title", list(damping_factors), "damping_pct", "rank")
    return unpivoted.select(F.col("damping_pct").cast("int"), "title", "rank")


def rank_until_converged(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-4
) -> DataFrame:
    """Run PageRank to convergence and return the ranks with the iteration count."""
    ranks = convergence.ranks_until_settled(
        load_logged_graph(spark, data_dir), tolerance
    )
    return ranks.withColumnRenamed("iterations", "rounds")


def rank_warm_start(
    spark: SparkSession, data_dir: str, iterations: int = 3
) -> DataFrame:
    """Refresh the ranks in a few iterations, warm-starting from the last saved snapshot."""
    graph = load_logged_graph(spark, data_dir)
    last_snapshot = load_saved_ranks(spark, data_dir).filter(
        F.col("iteration") == ITERATIONS
    )
    saved_ranks = checkpoint(last_snapshot.select("title", "rank"))
    initial_ranks = (
        graph.sources()
        .join(saved_ranks, "title", "left")
        .fillna(uniform_rank(graph.n_sources))
    )
    return (
        damped_ranks(graph, iterations, start=initial_ranks)
        .join(saved_ranks.withColumnRenamed("rank", "saved"), "title", "left")
        .select("title", F.col("saved").isNotNull().alias("was_saved"), "rank")
    )


def rank_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank per topic, using its portal pages as the teleport set."""
    return topic_ranks(
        load_logged_graph(spark, data_dir), load_table(spark, data_dir, "topic_portals")
    )


def rank_from_trusted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each rank that comes from trusted pages (TrustRank).

    Link farms have a high rank but a low trusted share.
    """
    reviews_by_title = load_table(spark, data_dir, "page_reviews").groupBy("title")
    trusted = reviews_by_title.agg(F.bool_or("is_spam").alias("is_spam")).filter(
        ~F.col("is_spam")
    )
    return rank_variants.trusted_ranks(
        load_logged_graph(spark, data_dir), trusted.select("title")
    )


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HITS hub and authority scores of each page."""
    links = load_logged_links(spark, data_dir)
    graphs = Graph.from_links(links), Graph.from_links(reverse_links(links))
    return rank_variants.hub_and_authority_scores(*graphs)


def quarterly_rank_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the graph as of each quarter end, to track pages over time."""
    dated_links = load_logged_links(spark, data_dir).filter(
        F.col("seen_at").isNotNull()
    )
    dated_links = dated_links.select(
        "src", "dst", F.unix_date(utc_quarter("seen_at")).alias("quarter")
    )
    # Safe to collect to the driver: there is at most one value per calendar quarter.
    quarters = sorted(dated_links.agg(F.collect_set("quarter")).first()[0])
    edges = checkpoint(
        dated_links.groupBy("src", "dst").agg(F.min("quarter").alias("since"))
    )
    ranks = rank_variants.ranks_over_time(edges, quarters)
    return ranks.select(
        F.date_from_unix_date("moment").alias("quarter_start"), "title", "rank"
    )


def audit_rank_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-iteration metrics, including rank lost at dangling vertices and rank deltas."""
    return convergence.audit_iterations(load_logged_graph(spark, data_dir))


def explain_top_ranks(
    spark: SparkSession, data_dir: str, pages: int = 100, links: int = 5
) -> DataFrame:
    """Return the incoming links that contribute most to each top-ranked page."""
    return convergence.top_contributions(
        load_logged_graph(spark, data_dir), pages, links
    )
