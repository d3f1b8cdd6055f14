"""Helpers for groups of any size: aggregates, skewed joins, tiling and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.components import label_weak_components
from linkloom.operators.graph import Graph
from linkloom.operators.lineage import staged
from linkloom.operators.links import symmetrize_links
from linkloom.operators.skew import HotKeys, get_rows_per_salt
from linkloom.session import get_shuffle_partitions

TILE_COLUMNS = ["first_block", "second_block"]
MIN_ROWS_PER_SALT = 32


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, having: str = "true", **aggregates: Column
) -> DataFrame:
    """Add each group's ``n_rows`` and ``aggregates`` to its rows, filtering groups by ``having``.

    A window function would send each group to a single task. Instead, the aggregates are computed
    first and joined back, with large groups salted by ``salt_by``. ``df`` is read twice.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = staged(
        df.groupBy(key).agg(F.count("*").alias("n_rows"), *agg_exprs).filter(having)
    )
    return join_skewed_groups(df, groups, key, salt_by)


def join_skewed_groups(
    df: DataFrame, groups: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Join ``df`` to the materialized ``groups`` (one row per ``key``), salting hot keys.

    Hot keys are identified by ``n_rows`` and split so that no salt bucket exceeds the average
    number of rows per task.
    """
    spark = df.sparkSession
    rows_per_task = (
        groups.agg(F.sum("n_rows")).first()[0] or 0
    ) // get_shuffle_partitions(spark)
    limit = min(max(rows_per_task, MIN_ROWS_PER_SALT), get_rows_per_salt(spark))
    hot_keys = HotKeys.find(groups, key, F.col("n_rows"), limit=limit)
    return hot_keys.join(df, groups, key, [salt_by])


def assign_tiles(df: DataFrame, is_inner: Column, row_hash: Column) -> DataFrame:
    """Assign each row of a group to a ``block`` by ``row_hash`` and replicate it to that block's tiles.

    Inner rows fill ``n_inner`` blocks and need not be compared with each other. The remaining rows
    fill ``n_outer`` blocks and are compared with all rows. The work is therefore only linear in the
    number of inner rows.
    """
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    block = F.when(is_inner, n_outer + F.pmod(row_hash, n_inner)).otherwise(
        F.pmod(row_hash, n_outer)
    )
    n_partners = F.when(is_inner, n_outer).otherwise(n_outer + n_inner)
    return (
        df.withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumn("first_block", F.least("block", "partner"))
        .withColumn("second_block", F.greatest("block", "partner"))
        .drop("partner")
    )


def connected_components(links: DataFrame, id_column: str) -> DataFrame:
    """Label each vertex of the materialized links with its minimum reachable id, ``component_id``."""
    graph = Graph.from_links(symmetrize_links(links), 2 * links.count())
    labels = label_weak_components(
        graph, graph.sources().withColumn("number", F.col("title"))
    )
    return labels.toDF(id_column, "component_id")
