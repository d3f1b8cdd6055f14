"""Streaming jobs that consume the log of link occurrences."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.functions.times import utc_day
from linkloom.operators.graph import Graph
from linkloom.operators.links import filter_links
from linkloom.operators.rank import damped_ranks
from linkloom.sources.keyed_table import KeyedTable
from linkloom.sources.tables import SCHEMAS
from linkloom.sources.versions import (
    iter_committed_versions,
    new_version,
    get_published_path,
)
from linkloom.streaming.feeds import Feed, count_once

# A trending page must reach both a minimum daily source count and a day-over-day growth factor.
TRENDING_MIN_SOURCES = 5
TRENDING_GROWTH_FACTOR = 3


def follow_edge_history(spark: SparkSession, feed: Feed, output: str) -> DataFrame:
    """Maintain a table of each edge's occurrence count and first and last seen timestamps."""

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("src", "dst").agg(
            F.sum("occurrences").alias("occurrences"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    schema = "src string, dst string, occurrences bigint, first_seen timestamp, last_seen timestamp"
    history = KeyedTable(spark, f"{output}/edges", schema, ["src", "dst"], aggregate)
    events = _read_link_stream(spark, feed).withColumns(
        {
            "occurrences": F.lit(1),
            "first_seen": F.col("seen_at"),
            "last_seen": F.col("seen_at"),
        }
    )
    feed.consume(
        events, output, lambda df, batch_id: history.merge(aggregate(df), batch_id)
    )
    return history.read()


def follow_daily_sources(spark: SparkSession, feed: Feed, output: str) -> DataFrame:
    """Maintain a count of the distinct pages linking to each ``title`` per UTC ``day``."""

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "title").agg(F.sum("n_sources").alias("n_sources"))

    def count_sources(df: DataFrame) -> DataFrame:
        day = F.date_from_unix_date("day_number")
        return sum_counts(df.withColumns({"day": day, "n_sources": F.lit(1)}))

    schema = "day date, title string, n_sources bigint"
    counts = KeyedTable(spark, f"{output}/counts", schema, ["day", "title"], sum_counts)
    event_schema = "day_number int, title string, src string"
    seen = KeyedTable.of_distinct(
        spark, f"{output}/seen", event_schema, part="day_number"
    )
    timestamped_links = _read_link_stream(spark, feed).filter(
        F.col("seen_at").isNotNull()
    )
    events = timestamped_links.select(
        F.unix_date(utc_day("seen_at")).alias("day_number"),
        F.col("dst").alias("title"),
        "src",
    )
    feed.consume(
        events,
        output,
        partial(count_once, seen=seen, counts=counts, tally=count_sources),
    )
    return counts.read()


def detect_trending_titles(daily_sources: DataFrame) -> DataFrame:
    """Return the days on which a title's source count spiked, with the previous day's count.

    Each window partition has at most one row per calendar day, which bounds its size.
    """
    window = Window.partitionBy("title").orderBy("day")
    is_consecutive = F.datediff("day", F.lag("day").over(window)) == 1
    prev_count = F.when(is_consecutive, F.lag("n_sources").over(window)).otherwise(0)
    threshold = F.greatest(
        F.lit(TRENDING_MIN_SOURCES), TRENDING_GROWTH_FACTOR * F.col("n_before")
    )
    return daily_sources.withColumn("n_before", prev_count).filter(
        F.col("n_sources") >= threshold
    )


def follow_ranks(spark: SparkSession, feed: Feed, output: str) -> DataFrame:
    """Maintain the cumulative link graph and republish its PageRank whenever edges are added."""
    edges = KeyedTable.of_distinct(spark, f"{output}/edges", "src string, dst string")
    ranks_path = f"{output}/ranks"

    def refresh_ranks(graph: Graph | None = None) -> None:
        """Recompute stale ranks, labelled with the graph version so a restart detects staleness."""
        graph_version = next(
            (v.number for v in iter_committed_versions(spark, edges.folder)), 0
        )
        ranks_label = next(
            (v.label for v in iter_committed_versions(spark, ranks_path)), None
        )
        if ranks_label != str(graph_version):
            graph = graph or Graph.from_links(edges.stored_rows())
            with new_version(spark, ranks_path, str(graph_version)) as version:
                damped_ranks(graph).write.parquet(version.path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if edges.holds(batch_id):
            refresh_ranks()
            return
        graph, new_edges = Graph.extended(edges.stored_rows(), batch_df)
        if not new_edges.isEmpty():
            edges.merge(new_edges, batch_id)
        refresh_ranks(graph)

    feed.consume(
        _read_link_stream(spark, feed).select("src", "dst"), output, process_batch
    )
    refresh_ranks()
    return spark.read.schema("title string, rank double").parquet(
        get_published_path(spark, ranks_path)
    )


def _read_link_stream(spark: SparkSession, feed: Feed) -> DataFrame:
    return filter_links(feed.rows(spark, SCHEMAS["page_links"])).drop("anchor")
