"""Resolve redirect chains and apply them to the link graph."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.titles import to_page_name
from linkloom.operators.lineage import SELF_JOINS_PER_STAGING, save_with_metrics, staged
from linkloom.operators.skew import skew_join


def is_redirect() -> Column:
    """Return whether a row of the page table has a redirect target."""
    return F.coalesce(F.col("redirect_to") != "", F.lit(False))


def pages_by_name(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by page name (``title``), keeping the oldest (lowest ``page_id``).

    ``kind`` is ``redirect``, ``article`` or ``other``, and ``target`` is where a redirect points.
    """
    deduplicated = pages.groupBy(to_page_name("title").alias("title")).agg(
        F.min_by("ns", "page_id").alias("ns"),
        F.min_by("redirect_to", "page_id").alias("redirect_to"),
    )
    kind = (
        F.when(is_redirect(), "redirect")
        .when(F.col("ns") == 0, "article")
        .otherwise("other")
    )
    target = F.when(is_redirect(), to_page_name("redirect_to"))
    return deduplicated.select("title", kind.alias("kind"), target.alias("target"))


def follow_redirects(pages: DataFrame) -> DataFrame:
    """Resolve each redirect to a ``status`` (ok, broken or loop), ``final_title`` and ``hops``.

    Uses pointer jumping, so a chain of length n takes log n iterations. If an iteration resolves
    no chain, all remaining chains lead into cycles.
    """
    unique_pages, metrics = save_with_metrics(
        pages_by_name(pages), open=F.count("target")
    )
    target_kinds = unique_pages.select(F.col("title").alias("target"), "kind")
    redirects = unique_pages.filter("kind = 'redirect'").select("title", "target")
    status = F.when(F.col("kind").isNull(), "broken").when(
        F.col("kind") != "redirect", "ok"
    )
    chains = skew_join(
        redirects, target_kinds, "target", ["title"], "left", metrics["open"]
    ).select(
        "title", "target", F.lit(1).cast("bigint").alias("hops"), status.alias("status")
    )
    is_resolved = F.col("status").isNotNull()
    resolved_dfs = []
    for iteration in count(1):
        if iteration % SELF_JOINS_PER_STAGING == 0:
            chains = staged(chains)
        chains, metrics = save_with_metrics(
            chains, ended=F.count_if(is_resolved), open=F.count_if(~is_resolved)
        )
        all_chains = reduce(DataFrame.unionByName, resolved_dfs, chains)
        if not (metrics["ended"] and metrics["open"]):
            break
        resolved_dfs.append(chains.filter(is_resolved))
        chains = _extend_chains(
            chains.filter(~is_resolved), metrics["open"], all_chains
        )
    return all_chains.select(
        "title",
        F.coalesce("status", F.lit("loop")).alias("status"),
        F.when(is_resolved, F.col("target")).alias("final_title"),
        F.when(is_resolved, F.col("hops").cast("int")).alias("hops"),
    )


def apply_redirects(links: DataFrame, redirects: DataFrame) -> DataFrame:
    """Retarget links using ``follow_redirects`` output, dropping self-links and links to loops."""
    final_targets = redirects.select(
        F.col("title").alias("dst"), "status", "final_title"
    )
    dst = F.when(F.col("status").isNull(), F.col("dst")).otherwise(F.col("final_title"))
    retargeted = skew_join(links, final_targets, "dst", ["src"], "left").select(
        "src", dst.alias("dst")
    )
    return retargeted.filter(F.col("src") != F.col("dst"))


def _extend_chains(
    unresolved: DataFrame, n_unresolved: int, all_chains: DataFrame
) -> DataFrame:
    successors = all_chains.selectExpr(
        "title AS target", "struct(target, hops, status) AS onward"
    )
    return skew_join(
        unresolved, successors, "target", ["title"], max_rows=n_unresolved
    ).selectExpr(
        "title", "onward.target", "hops + onward.hops AS hops", "onward.status"
    )
