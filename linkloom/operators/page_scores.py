"""Reports that join ranks and links back to their pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.columns import round_to_significant_digits
from linkloom.functions.titles import distinct_words, to_page_name
from linkloom.operators.lineage import checkpoint, save_with_metrics
from linkloom.operators.ordering import top_k, with_positions
from linkloom.operators.redirects import is_redirect, pages_by_name
from linkloom.operators.skew import skew_join


def ranks_by_page(pages: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, name (``title``) and ``rank``, which is null if unranked."""
    page_names = pages.select("page_id", to_page_name("title").alias("title"))
    return skew_join(page_names, ranks, "title", ["page_id"], "left").select(
        "page_id", "title", "rank"
    )


def rank_per_kind(pages: DataFrame, ranks: DataFrame) -> DataFrame:
    """Aggregate vertex count and rank by page kind: article, redirect, other or missing."""
    ranks_with_kind = ranks.join(pages_by_name(pages), "title", "left").fillna(
        "missing", ["kind"]
    )
    totals = ranks_with_kind.groupBy("kind").agg(
        F.count("*").alias("n_vertices"), F.sum("rank").alias("rank_sum")
    )
    totals, metrics = save_with_metrics(totals, rank=F.sum("rank_sum"))
    return totals.withColumn(
        "rank_share", F.try_divide("rank_sum", F.lit(metrics["rank"]))
    )


def top_pages_per_category(members: DataFrame, ranks: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` pages by rank in each category. ``members`` must be materialized."""
    scored = skew_join(members, ranks, "title", ["category"], "left").fillna(
        0.0, ["rank"]
    )
    order_by = [round_to_significant_digits("rank").desc(), "title"]
    member_counts = members.groupBy("category").agg(F.count("*").alias("n_members"))
    top_pages = top_k(scored, ["category"], order_by, k).join(member_counts, "category")
    return top_pages.select("category", "place", "title", "rank", "n_members")


def top_pages_per_word(pages: DataFrame, ranks: DataFrame, k: int) -> DataFrame:
    """For each word, return the top ``k`` pages by rank that contain it."""
    scores = ranks_by_page(pages, ranks).fillna(0.0, ["rank"]).drop("title")
    scored = pages.select("page_id", "text").join(
        scores.withColumn("rounded", round_to_significant_digits("rank")), "page_id"
    )
    tokenized = checkpoint(
        scored.withColumn("words", distinct_words("text")).drop("text")
    )
    postings = tokenized.withColumn("word", F.explode("words")).drop("words")
    page_counts = postings.groupBy("word").agg(F.count("*").alias("n_pages"))
    top_pages = top_k(postings, ["word"], [F.desc("rounded"), "page_id"], k).join(
        page_counts, "word"
    )
    return top_pages.select("word", "place", "page_id", "rank", "n_pages")


def find_missing_targets(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return link targets with no matching page, ranked by their number of distinct sources."""
    targets = (
        links.distinct()
        .groupBy(F.col("dst").alias("title"))
        .agg(F.count("*").alias("n_sources"), F.min("src").alias("first_source"))
    )
    page_names = pages.select(to_page_name("title").alias("title")).distinct()
    missing = targets.join(page_names, "title", "left_anti")
    return with_positions(missing, [F.desc("n_sources"), "title"]).drop("group_size")


def find_unconnected_articles(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return articles with no incoming (``is_orphan``) or no outgoing (``is_dead_end``) links."""
    endpoints = links.select(
        F.posexplode(F.array("src", "dst")).alias("is_target", "title")
    )
    flags = endpoints.groupBy("title").agg(
        (F.max("is_target") == 0).alias("is_orphan"),
        (F.min("is_target") == 1).alias("is_dead_end"),
    )
    articles = pages.filter((F.col("ns") == 0) & ~is_redirect())
    article_names = articles.select("page_id", to_page_name("title").alias("title"))
    return (
        skew_join(article_names, flags, "title", ["page_id"], "left")
        .fillna(True)
        .filter(F.col("is_orphan") | F.col("is_dead_end"))
        .select("page_id", "title", "is_orphan", "is_dead_end")
    )
