"""Jobs that incrementally update stored tables from the edit feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.columns import join_with_tabs
from linkloom.operators import edits
from linkloom.operators.graph import Graph
from linkloom.operators.lineage import checkpoint, staged
from linkloom.operators.links import build_adjacency, page_links
from linkloom.operators.ordering import top_k
from linkloom.operators.rank_variants import layer_ranks
from linkloom.sources.keyed_table import KeyedTable
from linkloom.sources.storage import new_scratch_path
from linkloom.sources.tables import SCHEMAS, load_table
from linkloom.sources.versions import is_published, publish_table


def page_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the stored page table. It keeps tombstones, so read it with ``filter_live_pages``."""
    schema = f"{SCHEMAS['wiki_pages']}, is_deleted boolean"
    return KeyedTable(spark, folder, schema, ["page_id"], edits.latest_revisions)


def adjacency_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the stored adjacency table. Deleted source pages have null ``links``."""

    def keep_latest_version(df: DataFrame) -> DataFrame:
        return top_k(df, ["title"], [F.desc("version")], 1)

    return KeyedTable(
        spark,
        folder,
        "title string, links array<string>",
        ["title"],
        keep_latest_version,
    )


def merge_page_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the edit feed into the stored page table, running the initial load first if needed."""
    table = page_table(spark, output or new_scratch_path(spark))
    if not is_published(spark, table.folder):
        table.replace(
            edits.pages_to_revisions(load_table(spark, data_dir, "wiki_pages"))
        )
    revisions = edits.edits_to_revisions(load_table(spark, data_dir, "page_edits"))
    table.merge(edits.latest_revisions(revisions))
    return edits.filter_live_pages(table.read())


def edit_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of the links added or removed by each edit in the feed."""
    pages, page_edits = (
        load_table(spark, data_dir, name) for name in ("wiki_pages", "page_edits")
    )
    return edits.link_changes(pages, page_edits)


def upsert_adjacency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the edit feed into the stored adjacency table and return the changed source pages.

    If the table does not exist, it is first built from the page table.
    """
    pages = load_table(spark, data_dir, "wiki_pages")
    table = adjacency_table(spark, output or new_scratch_path(spark))
    if not is_published(spark, table.folder):
        table.replace(build_adjacency(page_links(pages)))
    effective_edits = staged(
        edits.get_effective_edits(pages, load_table(spark, data_dir, "page_edits"))
    )
    changes = checkpoint(edits.adjacency_changes(table.read(), pages, effective_edits))
    table.merge(changes.select("title", "links"))
    return changes.withColumn("links", join_with_tabs("links"))


def rerank_after_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each rank before and after applying the edit feed, and update the stored rank table.

    Every rank depends on the page count N, so all rows change and the table is republished in full.
    """
    pages = load_table(spark, data_dir, "wiki_pages")
    effective_edits = staged(
        edits.get_effective_edits(pages, load_table(spark, data_dir, "page_edits"))
    )
    ranks = layer_ranks(
        Graph.from_links(edits.links_before_and_after(pages, effective_edits))
    )

    output = output or new_scratch_path(spark)
    for layer in ("before", "after"):
        publish_table(ranks.filter(F.col("layer") == layer).drop("layer"), output)
    pivoted = ranks.groupBy("title").pivot("layer", ["before", "after"]).max("rank")
    return pivoted.toDF("title", "rank_before", "rank_after")
