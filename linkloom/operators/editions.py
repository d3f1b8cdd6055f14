"""Select dump records for an offline edition: the top-ranked pages and their redirects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.columns import evaluate_once
from linkloom.functions.titles import to_page_name
from linkloom.operators.lineage import staged
from linkloom.operators.links import with_links
from linkloom.operators.pages import parse_pages
from linkloom.operators.report import filter_significant
from linkloom.operators.sieve import BloomFilter
from linkloom.operators.skew import broadcast_if_small, skew_join


def parse_for_edition(records: DataFrame) -> DataFrame:
    """Run ``parse_pages``, replacing the text with ``links``, ``digest`` and redirect ``target``."""
    parsed = with_links(parse_pages(records.withColumn("record", F.col("xml")))).drop(
        "text"
    )
    # XPath is slow and fails on malformed XML, so run it only on valid records that may redirect.
    may_redirect = F.col("reason").isNull() & F.col("record").contains("<redirect")
    target = F.xpath_string("record", F.lit("/page/redirect[1]/@title"))
    target = F.when(may_redirect, to_page_name(target)).otherwise("")
    return parsed.withColumns({"target": target, "digest": _digest("record")}).drop(
        "record"
    )


def select_edition_records(
    records: DataFrame, pages: DataFrame, ranks: DataFrame, n: int
) -> DataFrame:
    """Return distinct records of significant pages (``ranked``) and their redirects (``alias``).

    Selection runs on the materialized ``pages``, which contain no text. ``records`` is then
    rescanned and matched by digest, so only the selected records are shuffled and materialized.
    """
    titles = staged(pages.select("title", "target").distinct())
    titles = staged(skew_join(titles, ranks, "title", ["target"], "left"))
    significant = filter_significant(titles, n)
    remaining = titles.join(significant, ["title", "target"], "left_anti")
    redirect_targets = significant.selectExpr("title AS target").distinct()
    aliases = skew_join(
        staged(remaining), redirect_targets, "target", ["title"], "left_semi"
    )
    selected = significant.withColumn("reason", F.lit("ranked")).unionByName(
        aliases.withColumn("reason", F.lit("alias"))
    )
    join_key = F.concat_ws("\t", "title", "target").alias("name")
    selected = broadcast_if_small(selected.select(join_key, "title", "reason", "rank"))
    selected = skew_join(pages.select(join_key, "digest"), selected, "name", ["digest"])
    selected = staged(selected.drop("name").distinct())
    hashed_records = records.select(
        evaluate_once(_digest("xml")).alias("digest"), "xml"
    )
    candidates = (
        BloomFilter.of(selected, "digest")
        .passing(hashed_records, "digest")
        .dropDuplicates(["digest"])
    )
    return staged(selected.join(candidates, "digest").drop("digest"))


def _digest(xml_col: str) -> Column:
    return F.unhex(F.sha2(xml_col, 256))
