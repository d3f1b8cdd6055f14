"""Input loaders shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.graph import Graph
from linkloom.operators.layers import two_directions
from linkloom.operators.lineage import checkpoint
from linkloom.operators.links import symmetrize_links, filter_links, page_links
from linkloom.operators.pages import parse_pages
from linkloom.operators.snapshots import latest_ranks
from linkloom.sources.archives import restore_dump_files, restore_text_file
from linkloom.sources.dumps import scan_records
from linkloom.sources.rank_files import (
    filter_non_blank_lines,
    parse_adjacency,
    parse_ranks,
)
from linkloom.sources.tables import load_table


def get_dump_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived XML dump as files and return their directory."""
    return restore_dump_files(load_table(spark, data_dir, "dump_blocks"))


def load_parsed_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every record of the archived dump with ``parse_pages``."""
    return parse_pages(scan_records(spark, get_dump_folder(spark, data_dir)))


def get_text_folder(spark: SparkSession, data_dir: str, table: str) -> str:
    """Restore an archived line table as text files and return their directory."""
    return restore_text_file(load_table(spark, data_dir, table))


def load_logged_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the link log rows that are valid edges, including duplicates."""
    return filter_links(load_table(spark, data_dir, "page_links"))


def load_logged_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct ``src``, ``dst`` edges of the link log."""
    return load_logged_links(spark, data_dir).select("src", "dst").distinct()


def load_logged_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build the directed graph of the link log."""
    return Graph.from_links(load_logged_links(spark, data_dir))


def load_undirected_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build the undirected graph of the link log by symmetrizing its links."""
    return Graph.from_links(symmetrize_links(load_logged_links(spark, data_dir)))


def load_bidirectional_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build a graph with the link log's edges in one layer and the reversed edges in another."""
    return Graph.from_links(two_directions(load_logged_links(spark, data_dir)))


def build_page_graph(pages: DataFrame) -> Graph:
    """Build the link graph from the texts of ``pages``, scanning the texts only once."""
    return Graph.from_links(checkpoint(page_links(pages)))


def load_valid_adjacency(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Parse an archived adjacency or state file and return its valid lines."""
    return parse_adjacency(load_table(spark, data_dir, table)).filter("valid")


def load_saved_page_count(spark: SparkSession, data_dir: str) -> int:
    """Return the archived run's page count N: the non-blank line count of its adjacency file."""
    return filter_non_blank_lines(
        load_table(spark, data_dir, "adjacency_lines")
    ).count()


def load_saved_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest rank for each iteration and title from the archived snapshots."""
    return latest_ranks(parse_ranks(load_table(spark, data_dir, "rank_lines")))
