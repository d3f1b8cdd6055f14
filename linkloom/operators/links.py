"""Extract link graph edges from page text, and convert between edges and adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions import wikitext
from linkloom.functions.columns import evaluate_once
from linkloom.functions.titles import to_page_name


def extract_links(pages: DataFrame) -> DataFrame:
    """Return one row per link in the ``text`` of each page.

    ``src`` is the page name, ``raw`` the text between the brackets, and ``link_no`` the link's
    1-based index in the page. Columns other than ``title`` and ``text`` are passed through.
    """
    extra_cols = [name for name in pages.columns if name not in ("title", "text")]
    with_src = pages.withColumn("src", to_page_name("title"))
    spans = with_src.select(
        *extra_cols,
        "src",
        F.posexplode(wikitext.extract_link_spans("text")).alias("index", "span"),
    )
    return spans.select(
        *extra_cols,
        (F.col("index") + 1).alias("link_no"),
        "src",
        wikitext.extract_link_body("span").alias("raw"),
    )


def canonicalize_links(raw_links: DataFrame) -> DataFrame:
    """Add ``dst``, the target page name of each ``raw`` link, preserving case and padding."""
    return raw_links.withColumn("dst", evaluate_once(wikitext.parse_link_target("raw")))


def filter_links(links: DataFrame) -> DataFrame:
    """Keep valid edges: a non-empty ``src`` and a different ``dst`` that names an ordinary page.

    Only the target is checked for namespaces and sections, and it need not exist. Duplicates are
    kept.
    """
    src, dst = F.col("src"), F.col("dst")
    return links.filter((src != "") & wikitext.is_valid_target(src, dst))


def page_links(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``src``, ``dst`` and ``extra_cols`` for every valid edge, including duplicates."""
    links = canonicalize_links(
        extract_links(pages.select("title", "text", *extra_cols))
    )
    return filter_links(links).select("src", "dst", *extra_cols)


def with_links(pages: DataFrame) -> DataFrame:
    """Add ``links``: the distinct valid link targets of each page, in code point order."""
    targets = wikitext.filter_valid_targets(
        F.col("src"), wikitext.extract_link_targets("text")
    )
    with_src = pages.withColumn("src", evaluate_once(to_page_name("title")))
    return with_src.withColumn("links", evaluate_once(targets)).drop("src")


def adjacency_to_edges(adjacency: DataFrame) -> DataFrame:
    """Explode adjacency rows (``title``, ``links``) into edges (``src``, ``dst``)."""
    return adjacency.select(
        F.col("title").alias("src"), F.explode("links").alias("dst")
    )


def reverse_links(links: DataFrame) -> DataFrame:
    """Swap the ``src`` and ``dst`` of every link."""
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return every link and its reverse, scanning the input once."""
    reversed_link = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return links.select(F.inline(F.array(F.struct("src", "dst"), reversed_link)))


def build_adjacency(links: DataFrame) -> DataFrame:
    """Return one row per source, with its ``title`` and its distinct targets as sorted ``links``.

    Intended for outputs that require one row per source. Links are deduplicated in parallel before
    grouping, so a group is no larger than its output row. For computations use ``Graph``, which
    never holds all links of a high-degree source in one row.
    """
    edges = links.select(F.col("src").alias("title"), "dst").distinct()
    return edges.groupBy("title").agg(
        F.sort_array(F.collect_list("dst")).alias("links")
    )


def count_pages(adjacency: DataFrame) -> DataFrame:
    """Return a single row with ``n``, the adjacency row count used to scale all ranks."""
    return adjacency.agg(F.count("*").alias("n"))
