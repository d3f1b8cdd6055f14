"""Exact top-k co-citation: for each page, the pages most often linked together with it.

A source with d links generates d * d page pairs, which is infeasible for the longest adjacency
lists. Sources are therefore handled in three ways, which together give the exact result:

* Short lists are split into fixed-size tiles, which emit each page's partners as arrays. The arrays
  are only exploded into pairs in the task that counts them.
* Long lists are never expanded into pairs, regardless of how many there are. Each page tracks the
  set of the longest few that contain it, and shared long lists are counted by set intersection.
* If a page is on more long lists than it can track, overlaps on the untracked lists are counted by
  the ``overlaps`` module. Pages on exactly the same long lists have the same *signature* (the
  ``twin`` column) and are collapsed into one member.

The remaining case is partners that share only long lists with a page. For a given overlap, a
partner with fewer sources has a higher similarity. So among pages with the same tracked set, only
the first few, the *group leaders*, can be in any page's top k, and the rest are pruned. A page is
compared with another group's leader only once, on their first two common lists, and only if the
similarity upper bound from their remaining lists and source counts reaches the page's current k-th
best similarity.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.columns import evaluate_once
from linkloom.operators.graph import Graph
from linkloom.operators.indexes import number_titles
from linkloom.operators.lineage import checkpoint, staged
from linkloom.operators.ordering import top_k
from linkloom.operators.overlaps import shared_lists
from linkloom.operators.skew import HotKeys, skew_join
from linkloom.session import get_shuffle_partitions

MIN_SHARED = 2
TILE_LINKS = 256
MAX_TRACKED_LISTS = 16
# Small enough for a task to aggregate without spilling.
PAIRS_PER_TASK = 2_000_000


def top_cocited(
    graph: Graph,
    k: int,
    tile_links: int = TILE_LINKS,
    max_tracked: int = MAX_TRACKED_LISTS,
) -> DataFrame:
    """Return the ``k`` most similar ``other`` pages per ``title`` that share at least two sources.

    ``similarity`` is the Jaccard index: the number of ``shared`` sources divided by the number that
    link to either page. ``tile_links`` and ``max_tracked`` affect performance only.
    """
    sources = graph.save(
        graph.out_degrees().withColumn("source", F.monotonically_increasing_id())
    )
    is_long = F.col("out_degree") > tile_links
    citations = graph.attach(sources.drop("out_degree")).select(
        "source", "out_degree", F.explode("links").alias("title")
    )
    pages = _build_candidate_pages(citations, is_long, max_tracked)
    short_citations = skew_join(
        citations.filter(~is_long), pages.select("title", "id"), "title", ["source"]
    )
    listed = pages.filter(F.size("lists") >= MIN_SHARED).select(
        "id", "sources", "lists"
    )
    leaders = checkpoint(top_k(listed, ["lists"], ["sources", "id"], k + 1))
    pairs = _pair_with_group_leaders(listed, leaders)
    overlaps = None
    if not pages.filter("n_long > size(lists)").isEmpty():
        overlaps = _signature_overlaps(citations.filter(is_long), pages, tile_links)
        pairs = pairs.unionByName(_pair_by_signature(pages, overlaps, k))
    long_list_pairs = staged(pairs).select(
        "a", F.array("b").alias("partners"), "counted"
    )
    counts = _pair_counts(
        _tile_pairs(short_citations, tile_links).unionByName(long_list_pairs)
    )
    is_candidate = (F.col("counted") >= MIN_SHARED) | (
        _is_listed("a") & _is_listed("b")
    )
    candidates = checkpoint(counts.filter(is_candidate))
    hot_keys = HotKeys.find(
        candidates.select(F.explode(F.array("a", "b")).alias("id")), "id"
    )
    initial_top_k = checkpoint(
        _top_k_partners(
            _symmetrize_pairs(_with_similarity(candidates, pages, overlaps, hot_keys)),
            k,
        )
    )
    thresholds = initial_top_k.filter(F.col("place") == k).selectExpr(
        "a AS id", "similarity AS bar"
    )
    cross_group_top_k = _top_k_partners(
        _symmetrize_pairs(pairs_across_sets(listed, leaders, thresholds, k)), k
    )
    # Pairs that also share short lists already have complete, higher scores from the first pass.
    merged = initial_top_k.unionByName(cross_group_top_k).groupBy("a", "b")
    final_top_k = checkpoint(
        _top_k_partners(
            merged.agg(*(F.max(x).alias(x) for x in ("shared", "similarity"))), k
        )
    )
    titles = pages.select("id", "title")
    with_titles = final_top_k.join(titles.toDF("a", "title"), "a")
    with_titles = skew_join(with_titles, titles.toDF("b", "other"), "b", ["a"])
    return with_titles.select("title", "place", "other", "shared", "similarity")


def _build_candidate_pages(
    citations: DataFrame, is_long: Column, max_tracked: int
) -> DataFrame:
    """Return pages that can have partners, with their ``sources`` count and tracked ``lists``.

    ``n_long`` is the number of long lists containing the page, and ``twin`` is their 128-bit
    signature. ``id`` preserves title order, and its lowest bit is set if the page is on a long list.
    """
    digests = [
        F.bit_xor(F.when(is_long, F.xxhash64(F.lit(seed), "source"))) for seed in (1, 2)
    ]
    page_stats = citations.groupBy("title").agg(
        F.count("*").alias("sources"),
        F.count_if(is_long).alias("n_long"),
        F.struct(digests[0].alias("high"), digests[1].alias("low")).alias("twin"),
    )
    order = [F.desc("out_degree"), F.desc("source")]
    longest = top_k(citations.filter(is_long), ["title"], order, max_tracked).groupBy(
        "title"
    )
    lists = F.sort_array(F.collect_list(F.struct("out_degree", "source")))[
        "source"
    ].alias("lists")
    pages = page_stats.filter(F.col("sources") >= MIN_SHARED).join(
        longest.agg(lists), "title", "left"
    )
    pages = number_titles(
        checkpoint(pages.withColumn("lists", F.coalesce("lists", F.array())))
    )
    return pages.withColumn("id", 2 * F.col("id") + F.least("n_long", F.lit(1)))


def _signature_overlaps(
    citations: DataFrame, pages: DataFrame, block_rows: int
) -> DataFrame:
    """Count all shared long lists (``in_all``) for signature pairs that overlap on untracked lists."""
    signatures = pages.filter("n_long > 0").groupBy("twin")
    signatures = staged(
        signatures.agg(F.min("title").alias("title"), F.first("lists").alias("lists"))
    )
    entries = skew_join(citations, signatures, "title", ["source"]).selectExpr(
        "source AS list",
        "twin AS member",
        "NOT array_contains(lists, source) AS counts",
    )
    pairs = staged(shared_lists(staged(entries), block_rows))
    hot_keys = HotKeys.find(pairs, "a")
    for side, other_side in (("a", "b"), ("b", "a")):
        pairs = hot_keys.join(
            pairs,
            signatures.select("twin", "lists").toDF(side, f"of_{side}"),
            side,
            [other_side],
        )
    total_overlap = "n + size(array_intersect(of_a, of_b)) AS in_all"
    return staged(pairs.selectExpr("a AS twin_a", "b AS twin_b", total_overlap))


def _pair_by_signature(pages: DataFrame, overlaps: DataFrame, k: int) -> DataFrame:
    """Pair each page with the ``k + 1`` pages that have the fewest sources at each overlap size."""
    pages = pages.filter(F.col("n_long") >= MIN_SHARED)
    order = ["sources", "id"]
    leaders = top_k(
        pages.selectExpr("twin AS twin_b", *order), ["twin_b"], order, k + 1
    )
    candidates = skew_join(
        overlaps.filter(F.col("in_all") >= MIN_SHARED), leaders, "twin_b", ["twin_a"]
    )
    top_candidates = top_k(candidates, ["twin_a", "in_all"], order, k + 1).selectExpr(
        "twin_a twin", "id other"
    )
    pairs = skew_join(
        pages.select("twin", "id"), top_candidates, "twin", ["id"]
    ).filter("id != other")
    return pairs.selectExpr(
        "least(id, other) AS a", "greatest(id, other) AS b", "0 AS counted"
    )


def _is_listed(page_id: str) -> Column:
    return F.getbit(page_id, F.lit(0)) == 1


def _tile_pairs(citations: DataFrame, tile_links: int) -> DataFrame:
    """Hash-partition each list into blocks. A tile holds the pairs within a block or between two.

    Each output row contains a page ``a`` and its ``partners`` in one tile, all with higher ids.
    """
    n_blocks = F.col("blocks")

    def get_block(page_id: Column | str) -> Column:
        return F.pmod(F.hash(page_id), n_blocks)

    block_pair = [get_block("id"), F.col("partner")]
    tiles = (
        citations.withColumn(
            "blocks", F.ceil(F.col("out_degree") / tile_links).cast("int")
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns({"row": F.least(*block_pair), "column": F.greatest(*block_pair)})
        # Fix the partition count, since Spark would size tasks by tile size rather than pair count.
        .repartition(
            get_shuffle_partitions(citations.sparkSession), "source", "row", "column"
        )
        .groupBy("source", "row", "column", "blocks")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    higher_ids = F.slice("ids", F.col("index") + 2, F.size("ids"))
    cross_block_ids = F.filter(higher_ids, lambda b: get_block(b) != get_block("a"))
    partners = F.when(F.col("row") == F.col("column"), higher_ids).otherwise(
        cross_block_ids
    )
    return (
        checkpoint(tiles)
        .select("*", F.posexplode("ids").alias("index", "a"))
        .filter(F.col("index") + 1 < F.size("ids"))
        .select("a", partners.alias("partners"), F.lit(1).alias("counted"))
    )


def _pair_counts(rows: DataFrame) -> DataFrame:
    """Explode ``partners`` into ``b`` and sum ``counted`` for each (``a``, ``b``) pair."""

    def aggregate_pairs(df: DataFrame) -> DataFrame:
        pairs = df.select("a", F.explode("partners").alias("b"), "counted")
        return pairs.groupBy("a", "b").agg(F.sum("counted").alias("counted"))

    hot_keys = HotKeys.find(rows, "a", F.size("partners"), limit=PAIRS_PER_TASK)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(hot_keys.n_rows / PAIRS_PER_TASK))
    if not hot_keys:
        return aggregate_pairs(rows.repartition(n_partitions, "a"))
    # Hot keys have too many partners for one task, so explode their pairs before the shuffle.
    non_skewed = hot_keys.without(rows, "a").repartition(n_partitions, "a")
    return aggregate_pairs(non_skewed).unionByName(
        aggregate_pairs(hot_keys.only(rows, "a"))
    )


def _pair_with_group_leaders(listed: DataFrame, leaders: DataFrame) -> DataFrame:
    """Pair each page with the leaders of its group that sort before it."""
    leader_keys = leaders.selectExpr("lists", "struct(sources, id) AS leader")
    pairs = skew_join(listed, leader_keys, "lists", ["id"]).filter(
        "leader < struct(sources, id)"
    )
    return pairs.selectExpr(
        "least(id, leader.id) a", "greatest(id, leader.id) b", "0 AS counted"
    )


def pairs_across_sets(
    listed: DataFrame, leaders: DataFrame, thresholds: DataFrame, k: int
) -> DataFrame:
    """Pair pages with other groups' leaders, once each, if they could reach the threshold ``bar``.

    ``shared`` and ``similarity`` are based on tracked lists only. Pages that share just one list,
    as most pages on a list do, are never joined.
    """

    def explode_join_keys(pages: DataFrame) -> DataFrame:
        return (
            pages.join(thresholds, "id", "left")
            .selectExpr("*", "posexplode(lists) AS (index, second)")
            .selectExpr("*", "explode(slice(lists, 1, index)) AS first")
            .selectExpr(
                "struct(first, second) AS two_lists",
                "id",
                "sources",
                "coalesce(bar, 0) AS bar",
                "array_remove(slice(lists, 1, index), first) AS earlier",
                "concat(array(first), slice(lists, index + 1, size(lists))) AS rest",
            )
        )

    # Leaders with the same `rest` have the same overlap with any page matched on this join key.
    targets = staged(
        top_k(explode_join_keys(leaders), ["rest"], ["sources", "id"], k + 1)
    )
    join_keys = ["two_lists", "id"]
    probes = explode_join_keys(listed).filter("size(rest) / sources >= bar")
    probes = probes.join(targets.select(*join_keys, "place"), join_keys, "left")
    probes = staged(
        probes.selectExpr("two_lists", "struct(*, place IS NOT NULL AS leads) AS p")
    )
    targets = targets.selectExpr("two_lists", "struct(*) AS l")
    max_shared = "least(size(p.rest), size(l.rest))"
    max_similarity = f"{max_shared} / (p.sources + l.sources - {max_shared})"
    pairs = (
        skew_join(probes, targets, "two_lists", ["p.id"])
        .filter(f"{max_similarity} >= p.bar")
        .filter(f"NOT (p.leads AND p.id > l.id AND {max_similarity} >= l.bar)")
        .filter("NOT arrays_overlap(p.earlier, l.earlier)")
        .filter("p.rest != l.rest OR p.earlier != l.earlier")
        .withColumn(
            "shared", evaluate_once(F.expr("size(array_intersect(p.rest, l.rest))"))
        )
        .filter(F.col("shared") >= MIN_SHARED)
    )
    similarity = "shared / (p.sources + l.sources - shared) AS similarity"
    return pairs.selectExpr("p.id AS a", "l.id AS b", "shared", similarity)


def _with_similarity(
    pairs: DataFrame, pages: DataFrame, overlaps: DataFrame | None, hot_keys: HotKeys
) -> DataFrame:
    for side, other_side in (("a", "b"), ("b", "a")):
        page_cols = (
            F.col(name).alias(f"{name}_{side}") for name in ("sources", "lists", "twin")
        )
        pairs = hot_keys.join(
            pairs, pages.select(F.col("id").alias(side), *page_cols), side, [other_side]
        )
    lists_a = F.col("lists_a")
    lists_b = F.col("lists_b")
    # The first two branches are fast paths that skip the expensive intersection for most rows.
    long_overlap = (
        F.when(lists_a == lists_b, F.size(lists_a))
        .when(F.least(F.size(lists_a), F.size(lists_b)) == 0, 0)
        .otherwise(F.size(F.array_intersect(lists_a, lists_b)))
    )
    if overlaps is not None:
        signature_pair = F.struct("twin_a", "twin_b").alias("twins")
        base_cols = ["a", "b", "counted", "sources_a", "sources_b"]
        pairs = staged(
            pairs.select(*base_cols, signature_pair, long_overlap.alias("in_sets"))
        )
        pairs = skew_join(
            pairs,
            overlaps.select(signature_pair, "in_all"),
            "twins",
            ["a", "b"],
            "left",
        )
        long_overlap = F.coalesce("in_all", "in_sets")
    return (
        pairs.withColumn("shared", evaluate_once(F.col("counted") + long_overlap))
        .filter(F.col("shared") >= MIN_SHARED)
        .selectExpr(
            "a",
            "b",
            "shared",
            "shared / (sources_a + sources_b - shared) AS similarity",
        )
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)", "shared", "similarity")


def _top_k_partners(partners: DataFrame, k: int) -> DataFrame:
    return top_k(partners, ["a"], [F.desc("similarity"), "b"], k)
