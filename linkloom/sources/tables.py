"""Schemas and loader for the wiki input tables, stored as ``<name>.parquet`` in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "dump_blocks": "block_id bigint, file_name string, xml_text string",
    "wiki_pages": (
        "page_id bigint, title string, ns int, redirect_to string, rev_id bigint,"
        " edited_at timestamp, text string"
    ),
    "page_edits": (
        "rev_id bigint, page_id bigint, title string, ns int, redirect_to string,"
        " edit_kind string, edited_at timestamp, received_at timestamp, editor string, text string"
    ),
    "page_links": "src string, dst string, anchor string, seen_at timestamp",
    "adjacency_lines": "line_id bigint, line string",
    "state_lines": "line_id bigint, line string",
    "rank_lines": "line_id bigint, iteration int, line string",
    "page_reviews": (
        "page_id bigint, title string, topic string, is_spam boolean, reviewed_at timestamp"
    ),
    "topic_portals": "topic string, title string",
}


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load an input table with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
