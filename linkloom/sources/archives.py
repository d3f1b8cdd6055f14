"""Restore files from archive tables.

Dumps, rank files and feeds are archived as tables. These functions restore the files to a new
directory on the shared file system so that file-based jobs can read them.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.session import get_shuffle_partitions
from linkloom.sources.dumps import PAGE_START
from linkloom.sources.storage import new_scratch_path

MIN_BLOCKS_PER_PART = 200


def restore_text_file(lines: DataFrame) -> str:
    """Write ``line`` as text, partitioned by ``iteration`` if present, and return the directory."""
    output_dir = new_scratch_path(lines.sparkSession)
    partition_cols = ["iteration"] if "iteration" in lines.columns else []
    lines.select(*partition_cols, "line").write.partitionBy(*partition_cols).text(
        output_dir
    )
    return output_dir


def restore_feed(feed: DataFrame, min_files: int) -> str:
    """Write a feed as at least ``min_files`` Parquet files and return the directory."""
    output_dir = new_scratch_path(feed.sparkSession)
    feed.write.option("maxRecordsPerFile", math.ceil(feed.count() / min_files)).parquet(
        output_dir
    )
    return output_dir


def restore_dump_files(blocks: DataFrame, start_tag: str = PAGE_START) -> str:
    """Reassemble dump files from the lines in ``blocks`` and return the output directory.

    Files are written in parts so that no single task writes an entire large file. ``scan_records``
    reads the parts under the original file name, and concatenating them gives the original bytes.
    A new part begins only at a line that starts with ``start_tag``, so records never span parts.
    """
    spark = blocks.sparkSession
    bucketed_blocks, num_ranges = _with_range_ids(blocks)
    # Prepend a newline so that the split pattern can also match the first line of a block.
    prefixed_text = F.concat(F.lit("\n"), "xml_text")
    split_text = F.split(prefixed_text, rf"\n(?=[ \t]*{re.escape(start_tag)})", 2)
    bucketed_blocks = bucketed_blocks.withColumn("halves", split_text)
    text_by_part_sql = """CASE
        WHEN block_id > cut THEN map(range, xml_text)
        WHEN block_id < cut OR cut IS NULL THEN map(earlier, xml_text)
        WHEN halves[0] = '' THEN map(range, xml_text)
        ELSE map(earlier, substr(halves[0], 2), range, halves[1]) END"""
    output_dir = new_scratch_path(spark)
    (
        bucketed_blocks.join(
            _compute_part_boundaries(bucketed_blocks), ["file_name", "range"]
        )
        .selectExpr(
            "'x' || hex(file_name) AS file",
            "block_id",
            f"explode({text_by_part_sql}) AS (n, text)",
        )
        .selectExpr("file", "lpad(n, 9, '0') AS part", "block_id", "text")
        .repartition(num_ranges, "file", "part")
        .sortWithinPartitions("file", "part", "block_id")
        .drop("block_id")
        .write.partitionBy("file", "part")
        .text(output_dir)
    )
    return output_dir


def _with_range_ids(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Add ``range``, an approximate quantile bucket of ``block_id``, and return the bucket count."""
    num_partitions = get_shuffle_partitions(blocks.sparkSession)
    quantiles = ", ".join(
        f"{index}D / {num_partitions}" for index in range(num_partitions)
    )
    num_blocks, bounds = blocks.selectExpr(
        "count(*)",
        f"percentile_approx(double(block_id), array({quantiles}), {10 * num_partitions})",
    ).first()
    stride = math.ceil(num_partitions * MIN_BLOCKS_PER_PART / max(num_blocks, 1))
    bounds = sorted(set((bounds or [0.0])[::stride]))
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="block_id", outputCol="range"
    )
    return bucketizer.transform(blocks).withColumn(
        "range", F.col("range").cast("int")
    ), len(bounds)


def _compute_part_boundaries(bucketed_blocks: DataFrame) -> DataFrame:
    """Return the block that starts a new part, if any, and the previous part per file and range.

    Every file begins in part 0, and its first range is never split.
    """
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_part = F.max(F.expr("IF(cut IS NULL, 0, range)")).over(preceding_window)
    return (
        bucketed_blocks.groupBy("file_name", "range")
        .agg(F.expr("min(IF(size(halves) = 2, block_id, NULL)) AS cut"))
        .withColumn(
            "cut", F.when(F.count("*").over(preceding_window) > 0, F.col("cut"))
        )
        .withColumn("earlier", F.coalesce(previous_part, F.lit(0)))
    )
