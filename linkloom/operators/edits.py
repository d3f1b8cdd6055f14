"""Apply an edit feed that contains late, out-of-order and duplicate events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.titles import to_page_name
from linkloom.operators.layers import layered
from linkloom.operators.lineage import checkpoint
from linkloom.operators.links import build_adjacency, page_links, with_links
from linkloom.operators.ordering import top_k, with_positions
from linkloom.operators.skew import HotKeys

PAGE_COLUMNS = ("page_id", "title", "ns", "redirect_to", "rev_id", "edited_at", "text")


def is_deletion() -> Column:
    """Return whether a row of the edit feed deletes its page."""
    return F.col("edit_kind") == "delete"


def pages_to_revisions(pages: DataFrame) -> DataFrame:
    """Convert the page table to the revision schema: the page columns plus ``is_deleted``."""
    return pages.select(*PAGE_COLUMNS, F.lit(False).alias("is_deleted"))


def edits_to_revisions(edits: DataFrame) -> DataFrame:
    """Convert edits to revisions, keeping deletions as tombstones that older edits cannot undo."""
    return edits.select(*PAGE_COLUMNS, is_deletion().alias("is_deleted"))


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each page, breaking ties by lowest ``version`` if present."""
    order = [F.desc("edited_at"), F.desc("rev_id")]
    tie_break = ["version"] if "version" in revisions.columns else []
    return top_k(revisions, ["page_id"], [*order, *tie_break], 1).drop("place")


def filter_live_pages(revisions: DataFrame) -> DataFrame:
    """Filter deleted pages out of the output of ``latest_revisions``."""
    return revisions.filter(~F.col("is_deleted")).drop("is_deleted")


def get_effective_edits(pages: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each page's latest edit as a revision, if it is newer than any stored row."""
    latest = latest_revisions(edits_to_revisions(edits))
    return (
        latest.join(_stored_versions(pages), "page_id", "left")
        .filter(_is_newer_than_stored())
        .drop("stored")
    )


def apply_edits(pages: DataFrame, effective_edits: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``get_effective_edits`` to the page table."""
    unchanged = pages.join(effective_edits.select("page_id"), "page_id", "left_anti")
    return unchanged.unionByName(filter_live_pages(effective_edits))


def links_before_and_after(pages: DataFrame, effective_edits: DataFrame) -> DataFrame:
    """Return the page links in two layers: ``before`` and ``after`` applying ``effective_edits``.

    Unedited pages are parsed once and included in both layers.
    """
    edited = effective_edits.select("page_id", F.lit(["before"]).alias("moments"))
    old_pages = pages.join(edited, "page_id", "left").withColumn(
        "moments", F.coalesce("moments", F.lit(["before", "after"]))
    )
    new_pages = filter_live_pages(effective_edits).withColumn(
        "moments", F.lit(["after"])
    )
    links = checkpoint(page_links(old_pages.unionByName(new_pages), "moments"))
    return layered(links.withColumn("moment", F.explode("moments")), F.col("moment"))


def link_changes(pages: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one row for each link target that an edit added to or removed from its page.

    Each edit is compared with the previous revision. Revisions are joined on their position in the
    page's history, so a page with a very long history is distributed across many tasks.
    """
    columns = ["page_id", "rev_id", "edited_at", "links"]
    edit_texts = edits.withColumn("text", F.when(~is_deletion(), F.col("text")))
    parsed_edits = (
        with_links(edit_texts).select(*columns, F.lit(True).alias("is_edit")).distinct()
    )
    hot_keys = HotKeys.find(edits, "page_id")
    joined = hot_keys.join(
        parsed_edits, _stored_versions(pages), "page_id", ["rev_id"], "left"
    )
    new_revisions = joined.filter(_is_newer_than_stored()).drop("stored")
    edited_pages = pages.join(
        edits.select("page_id").distinct(), "page_id", "left_semi"
    )
    stored_revisions = with_links(edited_pages).select(
        *columns, F.lit(False).alias("is_edit")
    )

    revisions = checkpoint(stored_revisions.unionByName(new_revisions))
    history = with_positions(revisions, ["edited_at", "rev_id"], ["page_id"])
    previous_revisions = history.select(
        "page_id",
        (F.col("position") + 1).alias("position"),
        F.col("links").alias("before"),
    )
    old_links = F.coalesce("before", F.array())
    link_diff = F.create_map(
        F.lit("added"),
        F.array_except("links", old_links),
        F.lit("removed"),
        F.array_except(old_links, "links"),
    )
    return (
        history.filter("is_edit")
        .join(previous_revisions, ["page_id", "position"], "left")
        .select(
            "rev_id",
            "page_id",
            "edited_at",
            F.explode(link_diff).alias("change", "targets"),
        )
        .select(
            "rev_id",
            F.explode("targets").alias("dst"),
            "page_id",
            "edited_at",
            "change",
        )
    )


def adjacency_changes(
    adjacency: DataFrame, pages: DataFrame, effective_edits: DataFrame
) -> DataFrame:
    """Return one row per source whose adjacency list is changed by ``effective_edits``.

    Only pages that match the old or new name of an edited page are parsed. ``links`` holds the new
    targets, and is null for a source that has none left.
    """
    replaced = pages.join(effective_edits.select("page_id"), "page_id", "left_semi")
    titles = replaced.select("title").unionByName(effective_edits.select("title"))
    affected_names = checkpoint(
        titles.select(to_page_name("title").alias("title")).distinct()
    )
    updated_pages = apply_edits(pages, effective_edits).withColumn(
        "title", to_page_name("title")
    )
    hot_keys = HotKeys.find(pages, to_page_name("title"))
    new_adjacency = build_adjacency(
        page_links(
            hot_keys.join(
                updated_pages, affected_names, "title", ["page_id"], "left_semi"
            )
        )
    )
    old_adjacency = adjacency.join(
        affected_names, "title", "left_semi"
    ).withColumnRenamed("links", "before")

    def count_difference(left_col: str, right_col: str) -> Column:
        arrays = (F.coalesce(name, F.array()) for name in (left_col, right_col))
        return F.size(F.array_except(*arrays)).cast("bigint")

    before, links = F.col("before"), F.col("links")
    change_type = (
        F.when(before.isNull(), "insert")
        .when(links.isNull(), "delete")
        .otherwise("update")
    )
    return (
        old_adjacency.join(new_adjacency, "title", "full")
        .filter(~before.eqNullSafe(links))
        .select(
            "title",
            change_type.alias("change"),
            count_difference("links", "before").alias("n_added"),
            count_difference("before", "links").alias("n_removed"),
            "links",
        )
    )


def _revision_version() -> Column:
    return F.struct("edited_at", "rev_id")


def _stored_versions(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", _revision_version().alias("stored"))


def _is_newer_than_stored() -> Column:
    return F.col("stored").isNull() | (_revision_version() > F.col("stored"))
