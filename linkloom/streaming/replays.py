"""Replays of the archived tables through the streaming jobs, in several micro-batches.

Use these to backfill a stored table, or to test a job before pointing it at a live folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.columns import join_with_tabs
from linkloom.operators.rank import ITERATIONS
from linkloom.operators.report import filter_significant
from linkloom.plans import inputs
from linkloom.sources.archives import restore_feed
from linkloom.sources.storage import exists, new_scratch_path
from linkloom.sources.tables import load_table
from linkloom.streaming import edit_feed, link_log
from linkloom.streaming.dump_files import follow_dump_edges
from linkloom.streaming.feeds import Feed

NUM_BATCHES = 3


def stream_dump_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the dump files incrementally and return the resulting edge table."""
    feed = _create_batched_feed(spark, inputs.get_dump_folder(spark, data_dir))
    return follow_dump_edges(spark, feed, _require_unused_output(spark, output))


def stream_current_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each edited page's links as of its latest edit, regardless of arrival order."""
    feed = _create_replay_feed(spark, data_dir, "page_edits")
    return edit_feed.follow_current_links(
        spark, feed, _require_unused_output(spark, output)
    ).select(
        "page_id",
        "rev_id",
        "title",
        F.size("links").cast("bigint").alias("out_degree"),
        join_with_tabs("links").alias("links"),
    )


def stream_top_page_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count hourly edits and wipes on the last rank report's pages, where vandalism hurts most."""
    final_ranks = inputs.load_saved_ranks(spark, data_dir).filter(
        F.col("iteration") == ITERATIONS
    )
    watchlist = filter_significant(
        final_ranks, inputs.load_saved_page_count(spark, data_dir)
    )
    feed = _create_replay_feed(spark, data_dir, "page_edits")
    return edit_feed.follow_watched_edits(
        spark, feed, _require_unused_output(spark, output), watchlist
    )


def stream_edge_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per link log edge, with its count and first and last seen timestamps."""
    feed = _create_replay_feed(spark, data_dir, "page_links")
    return link_log.follow_edge_history(
        spark, feed, _require_unused_output(spark, output)
    )


def stream_trending_targets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the pages with a spike in inbound links, per day."""
    feed = _create_replay_feed(spark, data_dir, "page_links")
    return link_log.detect_trending_titles(
        link_log.follow_daily_sources(
            spark, feed, _require_unused_output(spark, output)
        )
    )


def stream_rank_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the rank table published after the last batch of the link log."""
    feed = _create_replay_feed(spark, data_dir, "page_links")
    return link_log.follow_ranks(spark, feed, _require_unused_output(spark, output))


def _create_replay_feed(spark: SparkSession, data_dir: str, table: str) -> Feed:
    return _create_batched_feed(
        spark, restore_feed(load_table(spark, data_dir, table), NUM_BATCHES)
    )


def _create_batched_feed(spark: SparkSession, folder: str) -> Feed:
    n_files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).count()
    return Feed(folder, max(1, math.ceil(n_files / NUM_BATCHES)))


def _require_unused_output(spark: SparkSession, output: str | None) -> str:
    """Return an unused output path, since replaying into a used one would double-count rows."""
    if output and exists(spark, f"{output}/progress"):
        raise FileExistsError(
            f"{output} already holds a stream; replay into a new folder"
        )
    return output or new_scratch_path(spark)
