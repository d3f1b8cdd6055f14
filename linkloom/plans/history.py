"""Jobs that analyse the files saved by earlier rank runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators import snapshots
from linkloom.operators.indexes import link_differences
from linkloom.operators.lineage import checkpoint
from linkloom.operators.links import adjacency_to_edges
from linkloom.operators.report import REPORT_ITERATIONS, sort_ranks
from linkloom.plans.inputs import (
    load_saved_page_count,
    load_saved_ranks,
    load_valid_adjacency,
)
from linkloom.sources.rank_files import parse_ranks, write_ranks
from linkloom.sources.tables import load_table
from linkloom.sources.versions import publish


def rank_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each full snapshot by descending rank; return every title's place and percentile."""
    ranks = checkpoint(load_saved_ranks(spark, data_dir))
    with publish(spark, output) as output_dir:
        write_ranks(sort_ranks(ranks), output_dir)
    return snapshots.build_leaderboard(ranks)


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each title's place and report membership between the first and last snapshots."""
    n_pages = load_saved_page_count(spark, data_dir)
    return snapshots.compute_rank_movers(
        load_saved_ranks(spark, data_dir), n_pages, *REPORT_ITERATIONS
    )


def compare_rank_snapshots(
    spark: SparkSession, data_dir: str, top: int = 100
) -> DataFrame:
    """Measure pairwise agreement between snapshots to check whether the ordering has converged."""
    return snapshots.compute_rank_agreement(load_saved_ranks(spark, data_dir), top)


def rank_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of rank in each snapshot (top 1% share and Gini coefficient)."""
    return snapshots.compute_concentration(load_saved_ranks(spark, data_dir))


def verify_rank_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate snapshots against their adjacency file.

    Reports entries that are missing, unexpected, duplicated or below the minimum possible rank.
    """
    lines = load_table(spark, data_dir, "rank_lines")
    adjacency = load_valid_adjacency(spark, data_dir, "adjacency_lines")
    expected_titles = adjacency.select(
        F.explode(F.concat(F.array("title"), "links")).alias("title")
    )
    n_pages = load_saved_page_count(spark, data_dir)
    return snapshots.validate_snapshots(
        parse_ranks(lines), lines, expected_titles, n_pages
    )


def diff_adjacency_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source pages whose links differ between the adjacency file and the state file."""
    old_edges, new_edges = (
        adjacency_to_edges(load_valid_adjacency(spark, data_dir, table))
        for table in ("adjacency_lines", "state_lines")
    )
    return link_differences(old_edges, new_edges)
