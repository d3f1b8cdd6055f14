"""Row numbering, ranking and top-k selection within groups of any size.

``row_number`` over a window sorts each group in a single task. These operators range-partition the
rows into slices that are numbered in parallel, and pass only one row per slice through a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.lineage import checkpoint
from linkloom.operators.skew import broadcast_if_small


def top_k(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number as ``place``.

    Spark keeps only ``k`` rows per group in every task before the shuffle, so a large group never
    ends up in a single partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def with_positions(
    df: DataFrame, order_by: Sequence[Column | str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the ``group_size``.

    ``order_by`` must uniquely identify the rows of a group.
    """
    return number_slices(
        _range_partition(df, order_by, group_by), ["slice"], group_by
    ).drop("slice")


def with_tie_ranges(
    df: DataFrame, value_col: str, tie_break_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Like ``with_positions`` by ``value_col`` descending, but also add the range of each tie.

    ``first_place`` and ``last_place`` are the minimum and maximum position with the same value.
    """
    partitioned = _range_partition(df, [F.desc(value_col), tie_break_col], group_by)
    numbered = number_slices(partitioned, ["slice"], group_by)
    keys = [*group_by, value_col, "slice"]
    tie_window = Window.partitionBy(*group_by, value_col)
    tie_ranges = (
        numbered.groupBy(*keys)
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
        .select(
            *keys,
            F.min("first").over(tie_window).alias("first_place"),
            F.max("last").over(tie_window).alias("last_place"),
        )
    )
    return numbered.join(tie_ranges, keys).drop("slice")


def number_slices(
    df: DataFrame, slice_cols: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position`` and ``group_size`` to rows that are already sorted.

    ``slice_cols`` must identify and order the slices: runs of consecutive rows in one partition.
    """
    saved = checkpoint(df.withColumn("row_id", F.monotonically_increasing_id()))
    keys = [*group_by, *slice_cols]
    running_window = Window.partitionBy(*group_by).orderBy(*slice_cols)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        saved.groupBy(*keys)
        .agg(F.count("*").alias("size"), F.max("row_id").alias("last_id"))
        .select(
            *keys,
            (F.sum("size").over(running_window) - F.col("last_id")).alias("offset"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    return saved.join(broadcast_if_small(offsets), keys).select(
        *df.columns, (F.col("row_id") + F.col("offset")).alias("position"), "group_size"
    )


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], group_by: Sequence[str]
) -> DataFrame:
    keys = [*group_by, *order_by]
    partitioned = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return partitioned.withColumn("slice", F.spark_partition_id())
