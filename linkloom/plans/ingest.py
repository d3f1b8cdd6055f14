"""Jobs that ingest raw dumps, page texts and rank files, and report data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions import wikitext
from linkloom.functions.columns import evaluate_once
from linkloom.functions.lines import join_link_fields
from linkloom.functions.titles import to_page_name
from linkloom.operators.lineage import checkpoint
from linkloom.operators.links import canonicalize_links, extract_links
from linkloom.operators.pages import describe_segments, drop_malformed, profile_files
from linkloom.operators.rank import attach_ranks
from linkloom.plans import inputs
from linkloom.sources import rank_files
from linkloom.sources.archives import restore_dump_files
from linkloom.sources.dumps import PAGE_END, PAGE_START, scan_records, scan_segments
from linkloom.sources.tables import load_table
from linkloom.sources.versions import publish, publish_table

LAYOUT_TABLES = {"initial": "adjacency_lines", "rewritten": "state_lines"}


def scan_dump_records(
    spark: SparkSession,
    data_dir: str,
    start_tag: str = PAGE_START,
    end_tag: str = PAGE_END,
) -> DataFrame:
    """Split the dump files into records delimited by two tags, including malformed records."""
    dump_dir = restore_dump_files(load_table(spark, data_dir, "dump_blocks"), start_tag)
    return scan_records(spark, dump_dir, start_tag, end_tag)


def load_dump_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the name and text of every valid page in the dump."""
    pages, _ = drop_malformed(inputs.load_parsed_dump(spark, data_dir))
    return publish_table(pages, output)


def quarantine_dump_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the malformed dump records with their rejection reason, for manual repair."""
    _, rejects = drop_malformed(inputs.load_parsed_dump(spark, data_dir))
    return publish_table(rejects, output)


def profile_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each dump file is complete and how much of it is usable."""
    dump_dir = inputs.get_dump_folder(spark, data_dir)
    return profile_files(scan_segments(spark, dump_dir, reduce=describe_segments))


def extract_link_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link in the page texts, unfiltered, as raw text and as a canonical page name."""
    pages = load_table(spark, data_dir, "wiki_pages").select("page_id", "title", "text")
    return canonicalize_links(extract_links(pages))


def audit_link_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count for each page the links that become edges, and those dropped for each reason."""
    src = F.col("src")
    statuses = F.transform("targets", lambda dst: wikitext.classify_link(src, dst))
    counts = {
        f"n_{status}": F.size("verdicts") - F.size(F.array_remove("verdicts", status))
        for status in wikitext.LINK_STATUSES
    }
    counts["n_targets"] = F.size(wikitext.filter_valid_targets(src, "targets"))
    return (
        load_table(spark, data_dir, "wiki_pages")
        .withColumn("src", to_page_name("title"))
        .withColumn("targets", evaluate_once(wikitext.extract_link_targets("text")))
        .withColumn("verdicts", statuses)
        .select(
            "page_id",
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )
    )


def import_adjacency_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse both adjacency layouts into a typed ``table``, writing ``invalid`` lines separately."""
    initial, rewritten = (
        rank_files.read_adjacency(
            spark, inputs.get_text_folder(spark, data_dir, table)
        ).withColumn("layout", F.lit(layout))
        for layout, table in LAYOUT_TABLES.items()
    )
    parsed = initial.unionByName(rewritten)
    with publish(spark, output) as output_dir:
        valid_rows = parsed.filter("valid").select("layout", "title", "rank", "links")
        valid_rows.write.parquet(f"{output_dir}/table")
        rank_files.write_invalid_lines(parsed, f"{output_dir}/invalid", ["layout"])
    return parsed.select(
        "layout",
        "title",
        "valid",
        "rank",
        F.array_size("links").cast("bigint").alias("n_links"),
        join_link_fields("links").alias("links"),
    )


def import_rank_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse snapshot files into a ``history`` table partitioned by iteration.

    Lines that fail to parse are written to ``invalid``.
    """
    parsed = rank_files.read_ranks(
        spark, inputs.get_text_folder(spark, data_dir, "rank_lines")
    )
    with publish(spark, output) as output_dir:
        history = parsed.filter("valid").select("iteration", "title", "rank")
        history.write.partitionBy("iteration").parquet(f"{output_dir}/history")
        rank_files.write_invalid_lines(parsed, f"{output_dir}/invalid", ["iteration"])
    return parsed


def attach_saved_ranks(
    spark: SparkSession, data_dir: str, output: str | None = None, iteration: int = 1
) -> DataFrame:
    """Rebuild a lost ``state`` file from the adjacency file and one snapshot.

    Lines whose title has no rank can't be included in the state, and are written to ``unranked``.
    """
    lines = inputs.load_valid_adjacency(spark, data_dir, "adjacency_lines").drop(
        "line", "valid"
    )
    ranks = inputs.load_saved_ranks(spark, data_dir).filter(
        F.col("iteration") == iteration
    )
    state = checkpoint(attach_ranks(lines, ranks))
    has_rank = F.col("rank").isNotNull()
    with publish(spark, output) as output_dir:
        rank_files.write_adjacency(state.filter(has_rank), f"{output_dir}/state")
        state.filter(~has_rank).select("line_id", "title").write.parquet(
            f"{output_dir}/unranked"
        )
    return state.select(
        "line_id", "title", "rank", join_link_fields("links").alias("links")
    )
