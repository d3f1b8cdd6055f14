"""Streaming ingestion of XML dump files from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.wikitext import extract_link_targets
from linkloom.operators.lineage import checkpoint
from linkloom.operators.links import filter_links
from linkloom.operators.pages import drop_malformed, parse_pages
from linkloom.sources.dumps import scan_records, get_dump_file_paths
from linkloom.sources.keyed_table import KeyedTable
from linkloom.sources.storage import escape_glob
from linkloom.sources.versions import publish
from linkloom.streaming.feeds import Feed


def follow_dump_edges(spark: SparkSession, feed: Feed, output: str) -> DataFrame:
    """Maintain a table of each edge's ``occurrences`` and the number of files that contain it.

    Each file must arrive atomically, with all its parts. The stream carries only new file paths,
    and each micro-batch reads those files with the batch reader. Records that are not valid pages
    are quarantined in ``<output>/quarantine/batch-<number>``.
    """

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("src", "dst").agg(
            F.sum("occurrences").alias("occurrences"), F.sum("n_files").alias("n_files")
        )

    schema = "src string, dst string, occurrences bigint, n_files bigint"
    edges_table = KeyedTable(
        spark, f"{output}/edges", schema, ["src", "dst"], sum_counts
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch size is bounded by the limit set when it was planned; a restart may have lowered it.
        paths = [
            escape_glob(path) for (path,) in get_dump_file_paths(batch_df).collect()
        ]
        if not paths or edges_table.holds(batch_id):
            return
        pages, rejects = drop_malformed(
            checkpoint(_parse_link_targets(scan_records(spark, paths)))
        )
        with publish(spark, f"{output}/quarantine/batch-{batch_id}") as folder:
            rejects.write.parquet(folder)
        links = pages.selectExpr("file_name", "title AS src", "explode(targets) AS dst")
        per_file_counts = (
            filter_links(links)
            .groupBy("src", "dst", "file_name")
            .agg(F.count("*").alias("occurrences"), F.lit(1).alias("n_files"))
        )
        edges_table.merge(sum_counts(per_file_counts), batch_id)

    feed.consume(feed.paths(spark), output, process_batch)
    return edges_table.read()


def _parse_link_targets(records: DataFrame) -> DataFrame:
    return (
        parse_pages(records)
        .withColumn("targets", extract_link_targets("text"))
        .drop("text")
    )
