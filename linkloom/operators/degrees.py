"""Vertex degrees, degree distributions and graph summary statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def linked_pairs(links: DataFrame) -> DataFrame:
    """Return one row per linked pair ``low`` < ``high``, with link counts in each direction.

    ``up`` counts the links from ``low`` to ``high``, and ``down`` counts the reverse.
    """
    endpoints = [
        F.least("src", "dst").alias("low"),
        F.greatest("src", "dst").alias("high"),
    ]
    is_low_to_high = F.col("src") < F.col("dst")
    return links.groupBy(*endpoints).agg(
        F.count_if(is_low_to_high).alias("up"),
        F.count_if(~is_low_to_high).alias("down"),
    )


def vertex_degrees(links: DataFrame) -> DataFrame:
    """Return ``out_degree``, ``in_degree``, ``mutual`` and ``mentions`` for each ``title``.

    ``mutual`` counts neighbours linked in both directions. Duplicate links count once, except in
    ``mentions``, which counts every incoming link. Both directions of a pair are aggregated
    together, so finding reciprocal links needs no join.
    """

    def endpoint_struct(title_col: str, out_col: str, in_col: str) -> Column:
        return F.struct(
            F.col(title_col).alias("title"),
            F.col(out_col).alias("sent"),
            F.col(in_col).alias("got"),
        )

    endpoints = F.array(
        endpoint_struct("low", "up", "down"), endpoint_struct("high", "down", "up")
    )
    has_outgoing = F.col("sent") > 0
    has_incoming = F.col("got") > 0
    return (
        linked_pairs(links)
        .select(F.inline(endpoints))
        .groupBy("title")
        .agg(
            F.count_if(has_outgoing).alias("out_degree"),
            F.count_if(has_incoming).alias("in_degree"),
            F.count_if(has_outgoing & has_incoming).alias("mutual"),
            F.sum("got").alias("mentions"),
        )
    )


def graph_summary(degrees: DataFrame) -> DataFrame:
    """Aggregate the output of ``vertex_degrees`` into one row of totals, maxima and reciprocity."""

    def zero_if_null(metric: Column) -> Column:
        return F.coalesce(metric, F.lit(0))

    return degrees.agg(
        zero_if_null(F.sum("mentions")).alias("n_kept"),
        zero_if_null(F.sum("out_degree")).alias("n_edges"),
        F.count("*").alias("n_vertices"),
        F.count_if(F.col("out_degree") > 0).alias("n_sources"),
        F.count_if(F.col("out_degree") == 0).alias("n_dangling"),
        F.count_if(F.col("in_degree") == 0).alias("n_unlinked"),
        zero_if_null(F.max("out_degree")).alias("max_out"),
        zero_if_null(F.max("in_degree")).alias("max_in"),
        F.try_divide(F.sum("mutual"), F.sum("out_degree")).alias("reciprocity"),
    )


def degree_histogram(degrees: DataFrame) -> DataFrame:
    """Count vertices per ``direction`` and ``degree``, and add the share with at least that degree.

    The window processes one row per distinct degree, which is at most about sqrt(2E) for E edges.
    """
    renamed = degrees.select(
        F.col("in_degree").alias("in"), F.col("out_degree").alias("out")
    )
    direction_window = Window.partitionBy("direction")
    tail_count = F.sum("n_vertices").over(direction_window.orderBy(F.desc("degree")))
    return (
        renamed.unpivot([], ["in", "out"], "direction", "degree")
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("n_vertices"))
        .withColumn(
            "tail_share", tail_count / F.sum("n_vertices").over(direction_window)
        )
    )
