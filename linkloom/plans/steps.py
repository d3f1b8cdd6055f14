"""Individual PageRank pipeline steps as jobs, for inspecting their output on real data.

The parsing steps read the archived dump, the graph steps read the link log, and the file steps
read the archived files of earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.columns import join_with_tabs
from linkloom.functions.lines import join_link_fields
from linkloom.operators import links, rank, report
from linkloom.operators.graph import Graph
from linkloom.operators.lineage import checkpoint
from linkloom.operators.pages import drop_malformed
from linkloom.plans import inputs, runs
from linkloom.plans.ingest import scan_dump_records
from linkloom.sources import rank_files
from linkloom.sources.tables import load_table
from linkloom.sources.versions import publish


def revision_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ``<revision>`` record in the dump, including those the pipeline ignores."""
    return scan_dump_records(spark, data_dir, "<revision>", "</revision>")


def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page record's title and text, or its rejection reason."""
    is_valid = F.col("reason").isNull()
    page_cols = (
        F.when(is_valid, F.col(name)).alias(name) for name in ("title", "text")
    )
    return inputs.load_parsed_dump(spark, data_dir).select(
        "file_name", *page_cols, "reason"
    )


def record_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each dump file by outcome: ``kept`` or the rejection reason."""
    parsed = inputs.load_parsed_dump(spark, data_dir).drop("text")
    pages, rejects = drop_malformed(checkpoint(parsed))
    valid_outcomes = pages.select("file_name", F.lit("kept").alias("outcome"))
    outcomes = valid_outcomes.union(rejects.select("file_name", "reason"))
    return outcomes.groupBy("file_name", "outcome").agg(F.count("*").alias("n_records"))


def raw_dump_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw links from the dump's pages, before canonicalization."""
    pages, _ = drop_malformed(inputs.load_parsed_dump(spark, data_dir))
    return links.extract_links(pages)


def dump_link_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw link in the dump with its canonical target and occurrence count."""
    raw_link_counts = (
        raw_dump_links(spark, data_dir)
        .groupBy("raw")
        .agg(F.count("*").alias("n_links"))
    )
    return links.canonicalize_links(raw_link_counts)


def kept_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link log rows that pass the edge filter."""
    return inputs.load_logged_links(spark, data_dir)


def page_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build adjacency lists from the page table, merging pages with the same title."""
    return _page_adjacency(spark, data_dir).withColumn("links", join_with_tabs("links"))


def written_adjacency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the page table's adjacency file, usable as input to a run, and return its lines."""
    with publish(spark, output) as folder:
        rank_files.write_adjacency(_page_adjacency(spark, data_dir), folder, "initial")
    return rank_files.read_lines(spark, folder)


def written_page_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the page count file for ``written_adjacency`` and read it back."""
    with publish(spark, output) as folder:
        rank_files.write_page_count(
            links.count_pages(_page_adjacency(spark, data_dir)), folder
        )
    return rank_files.read_page_count(spark, folder)


def usable_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid state file lines that a run would resume from."""
    lines = rank_files.read_adjacency(
        spark, inputs.get_text_folder(spark, data_dir, "state_lines")
    )
    return _format_state(lines.filter("valid"))


def initial_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjacency file lines with their placeholders converted to initial ranks."""
    lines = inputs.load_valid_adjacency(spark, data_dir, "adjacency_lines")
    return _format_state(
        rank.init_ranks(lines, inputs.load_saved_page_count(spark, data_dir))
    )


def sent_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank contribution of each link in the state file to its target."""
    return rank.scatter_rank(_load_state(spark, data_dir))


def all_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``sent_contributions`` plus zero contributions that retain sources with no inlinks."""
    return rank.retain_sources(
        sent_contributions(spark, data_dir), _load_state(spark, data_dir)
    )


def summed_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ``all_contributions`` into ranks."""
    n = rank_files.filter_non_blank_lines(
        load_table(spark, data_dir, "state_lines")
    ).count()
    return rank.sum_contributions(all_contributions(spark, data_dir), n)


def next_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state file lines updated with the ranks from ``summed_contributions``."""
    return _format_state(
        rank.attach_ranks(
            _load_state(spark, data_dir), summed_contributions(spark, data_dir)
        )
    )


def page_graph_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank of every vertex in the page table graph, including missing pages."""
    return rank.damped_ranks(_page_graph(spark, data_dir))


def logged_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank of every vertex in the link log graph after each iteration."""
    return rank.rank_history(inputs.load_logged_graph(spark, data_dir))


def usable_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid snapshot lines that a report would be built from."""
    lines = rank_files.read_ranks(
        spark, inputs.get_text_folder(spark, data_dir, "rank_lines")
    )
    return lines.filter("valid").select("iteration", "title", "rank")


def rewritten_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the saved snapshots without malformed or duplicate lines and read them back."""
    with publish(spark, output) as folder:
        ranks = report.sort_titles(inputs.load_saved_ranks(spark, data_dir))
        rank_files.write_ranks(ranks, f"{folder}/snapshots")
    return runs.read_snapshots(spark, folder)


def significant_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved ranks that meet the report threshold, for every saved iteration."""
    n = inputs.load_saved_page_count(spark, data_dir)
    return report.filter_significant(inputs.load_saved_ranks(spark, data_dir), n)


def sorted_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved ranks sorted in report order."""
    return report.sort_ranks(inputs.load_saved_ranks(spark, data_dir))


def _page_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.build_adjacency(
        links.page_links(load_table(spark, data_dir, "wiki_pages"))
    )


def _page_graph(spark: SparkSession, data_dir: str) -> Graph:
    return inputs.build_page_graph(load_table(spark, data_dir, "wiki_pages"))


def _load_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_valid_adjacency(spark, data_dir, "state_lines").drop(
        "line", "valid"
    )


def _format_state(state: DataFrame) -> DataFrame:
    return state.select("title", "rank", join_link_fields("links").alias("links"))
