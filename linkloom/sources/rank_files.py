"""Read and write PageRank text files: adjacency lists, the page count, snapshots and reports."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions import lines as formats
from linkloom.functions.columns import evaluate_once
from linkloom.sources.storage import create_file, exists

Layout = Literal["initial", "rewritten"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` into a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def filter_non_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop rows whose ``line`` is empty or contains only spaces and control characters."""
    return lines.filter(formats.has_content("line"))


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Add ``title``, ``valid``, ``rank`` and ``links`` to each non-blank adjacency ``line``.

    Both layouts are accepted. A line is valid if it has a parsable rank and at least one link;
    otherwise its rank and links are null.
    """
    tokenized = filter_non_blank_lines(lines).withColumn(
        "fields", evaluate_once(formats.parse_adjacency_fields("line"))
    )
    rank = F.when(F.size("fields") > 2, formats.parse_rank(F.get("fields", 1)))
    is_valid = F.col("rank").isNotNull()
    return tokenized.withColumn("rank", evaluate_once(rank)).select(
        *lines.columns,
        F.get("fields", 0).alias("title"),
        is_valid.alias("valid"),
        "rank",
        F.when(is_valid, F.slice("fields", 3, F.size("fields") - 2)).alias("links"),
    )


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse an adjacency or state file; see ``parse_adjacency``."""
    return parse_adjacency(read_lines(spark, path))


def write_adjacency(
    state: DataFrame, path: str, layout: Layout = "rewritten", *, ordered: bool = True
) -> None:
    """Write ``title`` and ``links``, plus ``rank`` in the rewritten layout, sorted by title.

    Pass ``ordered=False`` to skip the sort when the file is only read by another job.
    """
    if layout == "initial":
        line = formats.format_initial_line("title", "links")
    elif layout == "rewritten":
        line = formats.format_state_line("title", F.col("rank"), "links")
    else:
        raise ValueError(f"Unknown layout {layout!r}")
    _write_lines(state.orderBy("title") if ordered else state, line, path)


def write_page_count(page_count: DataFrame, path: str) -> None:
    """Write the single-row result of ``count_pages``."""
    _write_lines(page_count, formats.format_count_line(F.col("n")), path)


def read_page_count(spark: SparkSession, path: str) -> DataFrame:
    """Read a page count file, returning the count ``n`` and the raw ``line``."""
    page_count = F.substring_index("line", formats.COUNT_PREFIX, -1).cast("bigint")
    return filter_non_blank_lines(read_lines(spark, path)).select(
        page_count.alias("n"), "line"
    )


def parse_ranks(lines: DataFrame) -> DataFrame:
    """Add ``valid``, ``title`` and ``rank`` to each non-blank snapshot ``line``.

    A line is valid if it consists of a title, one tab and a parsable rank; otherwise its title and
    rank are null.
    """
    fields = F.split("line", "\t")
    entry = F.struct(
        formats.strip_padding(F.get(fields, 0)).alias("title"),
        formats.parse_rank(formats.strip_padding(F.get(fields, 1))).alias("rank"),
        F.size(fields).alias("n_fields"),
    )
    title = F.col("entry.title")
    rank = F.col("entry.rank")
    is_valid = (F.col("entry.n_fields") == 2) & (title != "") & rank.isNotNull()
    return (
        filter_non_blank_lines(lines)
        .withColumn("entry", evaluate_once(entry))
        .select(
            *lines.columns,
            is_valid.alias("valid"),
            F.when(is_valid, title).alias("title"),
            F.when(is_valid, rank).alias("rank"),
        )
    )


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse rank files; see ``parse_ranks``.

    ``iteration`` comes from ``iteration=<k>`` partition directories, and is null if there are none.
    """
    return parse_ranks(_read_iteration_lines(spark, path))


def read_written_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Read back ``iteration``, ``title`` and ``rank`` exactly as passed to ``write_ranks``.

    These files need no validation. ``file`` and ``start`` give the order of the input splits.
    """
    rank_text = F.substring_index("line", "\t", -1)
    return _read_iteration_lines(spark, path).select(
        "iteration",
        F.left("line", F.length("line") - F.length(rank_text) - 1).alias("title"),
        rank_text.cast("double").alias("rank"),
        F.regexp_extract("_metadata.file_name", r"\d+", 0).cast("int").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
    )


def write_ranks(ranks: DataFrame, path: str) -> None:
    """Write ``title`` and ``rank`` as unquoted, tab-separated lines, preserving row order.

    If there is an ``iteration`` column, the output is partitioned by it and the rows must already
    be sorted with it as the leading key.
    """
    partition_cols = ["iteration"] if "iteration" in ranks.columns else []
    _write_lines(
        ranks, formats.format_rank_line("title", F.col("rank")), path, partition_cols
    )


def add_empty_snapshots(
    spark: SparkSession, path: str, iterations: Iterable[int]
) -> None:
    """Create an empty file for each iteration with no rows, so it isn't mistaken for missing."""
    for iteration in iterations:
        if not exists(spark, f"{path}/iteration={iteration}"):
            create_file(spark, f"{path}/iteration={iteration}/part-00000.txt")


def write_invalid_lines(
    parsed: DataFrame, path: str, folders: list[str] | None = None
) -> None:
    """Quarantine malformed lines unchanged, partitioned by the columns named in ``folders``."""
    _write_lines(parsed.filter(~F.col("valid")), F.col("line"), path, folders)


def _read_iteration_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = read_lines(spark, path)
    iteration = F.col("iteration") if "iteration" in lines.columns else F.lit(None)
    return lines.select(iteration.cast("int").alias("iteration"), "line")


def _write_lines(
    df: DataFrame, line: Column, path: str, folders: list[str] | None = None
) -> None:
    folders = folders or []
    df.select(*folders, line.alias("line")).write.partitionBy(*folders).text(path)
