"""Exact edit-distance matching of titles to their closest names, without a cross join.

A name of n characters has 2n + 1 edit positions, or *slots*: even slots are insertions, and odd
slots are substitutions or deletions. The slots are split into segments. A title within d edits
equals the name outside some d segments, its *gaps*, each of which differs in length by at most one
character. Titles and names are joined on a *bucket* key, a hash of the chosen gaps and the text
outside them.

Wikis have large groups of names that differ in only a few positions, which produce oversized
buckets. Instead of pairing the rows of such a bucket, its gaps are recursively split into finer
segments until it is small or its gaps are single slots, where every pair is a match. Titles matched
at distance 1 are excluded from the search at distance 2. So apart from the result pairs, at most
``PAIRS_PER_ROW`` candidate pairs are generated per row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.lineage import save_with_metrics, staged
from linkloom.operators.skew import HotKeys, get_rows_per_salt
from linkloom.session import get_shuffle_partitions

MAX_DISTANCE = 2
FAN_OUT = 4
PAIRS_PER_ROW = 2


def find_closest_names(titles: DataFrame, names: DataFrame) -> DataFrame:
    """Join each ``title`` to every ``suggestion`` at its minimum edit ``distance``, 1 or 2.

    ``titles`` must be materialized, and ``names`` holds the distinct suggestions. An edit inserts,
    deletes or replaces one code point.
    """
    names = staged(names)
    unmatched = titles.select("title")
    matches = []
    for distance in range(1, MAX_DISTANCE + 1):
        pairs = reduce(DataFrame.union, candidate_pairs(unmatched, names, distance))
        pairs = pairs.withColumn(
            "distance", F.levenshtein("title", "suggestion", distance)
        )
        matches.append(staged(pairs.filter(F.col("distance") == distance).distinct()))
        unmatched = unmatched.join(matches[-1], "title", "left_anti")
    return titles.join(reduce(DataFrame.union, matches), "title")


def candidate_pairs(
    titles: DataFrame, names: DataFrame, distance: int
) -> Iterator[DataFrame]:
    """Yield candidate ``title``, ``suggestion`` pairs for each refinement level.

    Together, the candidates include every pair at the given edit distance.
    """
    spark, gaps = titles.sparkSession, range(distance)
    df = titles.selectExpr("title AS text", "false AS is_name")
    df = df.union(names.selectExpr("suggestion", "true")).withColumn(
        "size", F.length("text")
    )
    for gap in gaps:
        length_deltas = F.expr("explode(IF(is_name, array(0), array(-1, 0, 1)))")
        df = df.withColumn(f"growth{gap}", length_deltas)
        df = df.withColumns(
            {"size": F.expr(f"size - growth{gap}"), f"gap{gap}": F.expr("0L")}
        )

    for level in count(1):
        # Repartition explicitly: each row explodes into many, so input bytes can't size the tasks.
        df = _refine_buckets(
            df.repartition(get_shuffle_partitions(spark), "text"), gaps, FAN_OUT**level
        )
        buckets, metrics = save_with_metrics(
            _find_candidate_buckets(df, FAN_OUT**level),
            staged,
            n_crowded=F.count_if("is_crowded"),
            largest=F.max("n_rows"),
        )
        row_hot_keys, title_hot_keys = (
            HotKeys.find(buckets, "bucket", F.col(count_col), metrics["largest"])
            for count_col in ("n_rows", "n_titles")
        )
        joined = staged(
            row_hot_keys.join(
                df, buckets.select("bucket", "is_crowded"), "bucket", ["text"]
            )
        )
        title_rows = joined.filter("NOT is_crowded AND NOT is_name").selectExpr(
            "bucket", "text AS title"
        )
        name_rows = joined.filter("NOT is_crowded AND is_name").selectExpr(
            "bucket", "text AS suggestion"
        )
        yield title_hot_keys.join(title_rows, name_rows, "bucket", ["title"]).drop(
            "bucket"
        )
        if not metrics["n_crowded"]:
            return
        df = joined.filter("is_crowded").drop("is_crowded", "bucket")


def _refine_buckets(df: DataFrame, gaps: range, n_segments: int) -> DataFrame:
    """Emit a row and ``bucket`` key for each way to narrow every gap to one of ``n_segments``."""
    for gap in gaps:
        subsegments = (
            f"explode(sequence(gap{gap} * {FAN_OUT}, (gap{gap} + 1) * {FAN_OUT} - 1))"
        )
        low, high = (
            f"int((gap{gap} + {offset}) * (2 * size + 1) DIV {n_segments})"
            for offset in (0, 1)
        )
        slot_matches_edit = f"is_name OR ({low} % 2 = 0) = (growth{gap} = 1)"
        df = (
            df.withColumn(f"gap{gap}", F.expr(subsegments))
            .filter(
                f"gap{gap} >= gap{max(gap - 1, 0)} AND {high} - {low} > IF({slot_matches_edit}, 0, 1)"
            )
            .selectExpr("*", f"{low} >> 1 AS start{gap}", f"{high} >> 1 AS end{gap}")
        )
    unedited_parts = ["left(text, start0)", f"right(text, size - end{gaps[-1]})"]
    for gap, next_gap in pairwise(gaps):
        shift = " + ".join(f"growth{prev_gap}" for prev_gap in range(next_gap))
        unedited_parts.append(
            f"substr(text, end{gap} + {shift} + 1, start{next_gap} - end{gap})"
        )
    bucket = F.xxhash64(
        "size", *(f"gap{gap}" for gap in gaps), *map(F.expr, unedited_parts)
    )
    gap_cols = [f"{prefix}{gap}" for prefix in ("gap", "growth") for gap in gaps]
    return df.select("text", "is_name", "size", *gap_cols, bucket.alias("bucket"))


def _find_candidate_buckets(df: DataFrame, n_segments: int) -> DataFrame:
    """Return the buckets with both titles and names, flagging those to split as ``is_crowded``."""
    is_oversized = (
        f"n_titles * (n_rows - n_titles) > {PAIRS_PER_ROW} * n_rows"
        f" OR n_rows > {get_rows_per_salt(df.sparkSession)}"
    )
    return (
        df.groupBy("bucket")
        .agg(
            *map(
                F.expr,
                ["count(*) n_rows", "count_if(NOT is_name) n_titles", "max(size) size"],
            )
        )
        .filter("n_titles BETWEEN 1 AND n_rows - 1")
        .withColumn(
            "is_crowded", F.expr(f"({is_oversized}) AND 2 * size + 1 > {n_segments}")
        )
    )
