"""Rewrite the links in page text to bypass redirects.

Bloom filters limit the shuffles to links that may point to a redirect and pages that may change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions import wikitext
from linkloom.operators.lineage import staged
from linkloom.operators.links import canonicalize_links, extract_links
from linkloom.operators.redirects import is_redirect
from linkloom.operators.sieve import BloomFilter
from linkloom.operators.skew import skew_join


def build_redirect_rewrites(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """Return a new ``raw`` body for each link (``page_id``, ``link_no``) to a valid redirect.

    The new body points to the final target from ``follow_redirects`` and keeps the display text.
    A link is rewritten only if it is a valid edge both before and after. Redirect pages are skipped.
    """
    src = F.col("src")
    dst = F.col("dst")
    final_title = F.col("final_title")
    final_targets = redirects.filter(
        (F.col("status") == "ok") & wikitext.is_linkable_name(final_title)
    )
    final_targets = staged(final_targets.selectExpr("title AS dst", "final_title"))
    page_texts = pages.filter(~is_redirect()).select("page_id", "title", "text")
    links = canonicalize_links(extract_links(page_texts)).filter(
        wikitext.is_valid_target(src, dst)
    )
    candidates = staged(BloomFilter.of(final_targets, "dst").passing(links, "dst"))
    matched = skew_join(candidates, final_targets, "dst", ["page_id"]).filter(
        wikitext.is_valid_target(src, final_title)
    )
    return matched.select(
        "page_id", "link_no", wikitext.retarget_link("raw", final_title).alias("raw")
    )


def rewrite_links(pages: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all pages with the link ``changes`` applied to ``text``, adding ``n_rewritten``."""
    change_list = F.collect_list(F.struct("link_no", "raw")).alias("changes")
    changes_by_page = staged(changes.groupBy("page_id").agg(change_list))
    flagged = BloomFilter.of(changes_by_page, "page_id").marked(
        pages, "page_id", "may_change"
    )
    candidates = flagged.filter("may_change").join(changes_by_page, "page_id", "left")
    candidates = candidates.withColumn(
        "text", F.coalesce(wikitext.relinked("text", "changes"), "text")
    )
    all_pages = candidates.unionByName(
        flagged.filter("NOT may_change"), allowMissingColumns=True
    )
    return all_pages.select(
        *pages.columns, F.expr("coalesce(array_size(changes), 0L) AS n_rewritten")
    )
