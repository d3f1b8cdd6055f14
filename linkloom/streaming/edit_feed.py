"""Streaming jobs that consume the edit feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.times import utc_hour
from linkloom.functions.titles import to_page_name
from linkloom.operators.edits import is_deletion, latest_revisions, filter_live_pages
from linkloom.operators.lineage import staged
from linkloom.operators.links import with_links
from linkloom.operators.skew import skew_join
from linkloom.sources.keyed_table import KeyedTable
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming.feeds import Feed, count_once


def follow_current_links(spark: SparkSession, feed: Feed, output: str) -> DataFrame:
    """Maintain a table of each page's title and ``links`` as of its latest revision."""
    schema = (
        "page_id bigint, rev_id bigint, edited_at timestamp, title string, is_deleted boolean,"
        " links array<string>"
    )
    pages_table = KeyedTable(
        spark, f"{output}/pages", schema, ["page_id"], latest_revisions
    )
    revisions = feed.rows(spark, SCHEMAS["page_edits"]).select(
        "page_id",
        "rev_id",
        "edited_at",
        to_page_name("title").alias("title"),
        is_deletion().alias("is_deleted"),
        "text",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pages_table.merge(with_links(latest_revisions(batch_df)).drop("text"), batch_id)

    feed.consume(revisions, output, process_batch)
    return filter_live_pages(pages_table.read())


def follow_watched_edits(
    spark: SparkSession, feed: Feed, output: str, watchlist: DataFrame
) -> DataFrame:
    """Maintain hourly counts of edits and wipes (deletions or blankings) per watched title.

    ``watchlist`` has one row per ``title``, with the ``rank`` to report alongside its counts.
    """

    def merge_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("title", "hour_start").agg(
            F.max_by("rank", "version").alias("rank"),
            F.sum("n_edits").alias("n_edits"),
            F.sum("n_wipes").alias("n_wipes"),
        )

    def count_hourly_edits(df: DataFrame) -> DataFrame:
        hour = utc_hour(F.timestamp_micros("micros")).alias("hour_start")
        return df.groupBy("title", hour, "rank").agg(
            F.count("*").alias("n_edits"), F.count_if("is_wipe").alias("n_wipes")
        )

    schema = "title string, hour_start timestamp, rank double, n_edits bigint, n_wipes bigint"
    counts = KeyedTable(
        spark, f"{output}/counts", schema, ["title", "hour_start"], merge_counts
    )
    day_expr = "micros DIV (24 * 3600 * 1000000L)"
    seen = KeyedTable.of_distinct(
        spark, f"{output}/seen", "micros bigint, rev_id bigint", day_expr
    )
    watchlist = staged(watchlist.select("title", "rank"))
    edits = feed.rows(spark, SCHEMAS["page_edits"]).select(
        "rev_id",
        to_page_name("title").alias("title"),
        F.unix_micros("edited_at").alias("micros"),
        (is_deletion() | F.col("text").eqNullSafe("")).alias("is_wipe"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        watched_edits = skew_join(batch_df.distinct(), watchlist, "title", ["rev_id"])
        count_once(watched_edits, batch_id, seen, counts, count_hourly_edits)

    feed.consume(edits, output, process_batch)
    return counts.read()
