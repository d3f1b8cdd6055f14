"""Co-occurrence counts for pairs of members that share very many lists.

A self-join on the list would emit such a pair once per list. Instead, similar lists (by MinHash)
are grouped into *bundles* of 64, and a member's lists in a bundle are encoded as a bitmask. A pair
is then joined once per bundle, and its count is the popcount of the masks' intersection. A bundle
whose lists have little overlap is split back into individual lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.lineage import staged
from linkloom.operators.ordering import with_positions
from linkloom.operators.skew import HotKeys, skew_join
from linkloom.session import get_shuffle_partitions


def shared_lists(entries: DataFrame, rows_per_block: int) -> DataFrame:
    """Count the lists (``n``) that contain both members ``a`` and ``b``, including self-pairs.

    ``entries`` must be materialized and have a ``list``, a ``member`` and a ``counts`` flag. A list
    contributes to a pair only if at least one of the two members is flagged in it. Each task joins
    about ``rows_per_block`` members to the flagged members.
    """
    lists = entries.groupBy("list").agg(
        F.min(F.xxhash64("member")).alias("likeness"),
        F.expr("count_if(counts) * count(*) AS cost"),
    )
    lists = with_positions(lists.filter("cost > 0"), ["likeness", "list"]).selectExpr(
        "list",
        "cost",
        "position DIV 64 AS bundle",
        "shiftleft(1L, int(position % 64)) AS bit",
    )
    bundled = skew_join(entries, lists, "list", ["member"]).groupBy("bundle", "member")
    masks = staged(
        bundled.agg(F.expr("bit_or(bit) mask"), F.expr("bit_or(bit * int(counts)) own"))
    )
    bundled_costs = masks.groupBy("bundle").agg(
        F.expr("count_if(own != 0) * count(*) AS together")
    )
    costs = (
        lists.groupBy("bundle")
        .agg(F.sum("cost").alias("apart"))
        .join(bundled_costs, "bundle")
    )
    single_bit_masks = F.array(
        *(F.expr(f"shiftleft(1L, {bit_index})") for bit_index in range(64))
    )
    part_masks = F.when(F.expr("together <= apart"), F.expr("array(-1L)")).otherwise(
        single_bit_masks
    )
    units = staged(
        skew_join(masks, costs, "bundle", ["member"])
        .withColumn("part", F.explode(part_masks))
        .filter("mask & part != 0")
        .selectExpr(
            "struct(bundle, part) unit", "member", "mask & part mask", "own & part own"
        )
    )

    hot_keys = HotKeys.find(units, "unit", limit=rows_per_block)
    all_members = hot_keys.split(
        units.toDF("unit", "b", "mask_b", "own_b"), "unit", ["b"]
    )
    # Set the partition count explicitly, since Spark would size tasks by members, not by pairs.
    all_members = all_members.repartition(
        get_shuffle_partitions(entries.sparkSession), *hot_keys.keys("unit")
    )
    flagged_members = hot_keys.replicate(
        units.filter("own != 0").withColumnRenamed("member", "a"), "unit"
    )
    joined = all_members.join(flagged_members, hot_keys.keys("unit")).filter(
        "own_b = 0 OR a <= b"
    )
    partial_counts = joined.selectExpr(
        "least(a, b) a",
        "greatest(a, b) b",
        "bit_count(mask & mask_b & (own | own_b)) AS n",
    )
    pairs = partial_counts.filter("n > 0").groupBy("a", "b").agg(F.sum("n").alias("n"))
    return pairs.selectExpr(
        "inline(array_distinct(array((a, b), (b AS a, a AS b))))", "n"
    )
