"""Select the best root-to-leaf paths in reply trees, using self-joins for pointer jumping.

Each message is joined to its ancestor 1, 2, 4, ... levels up while scores are summed along the
path, so a depth of d takes log2(d) joins. The leaves are then ranked, and the same ancestor tables
expand the selected paths into their messages. These steps shuffle only ids and scores. The texts
are shuffled once, by conversation, and can then be formatted without another shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.execution import with_settings
from linkloom.operators.lineage import staged
from linkloom.operators.ordering import top_k
from linkloom.operators.skew import HotKeys, skew_join
from linkloom.sources.storage import releasing_scratch, new_scratch_path

MESSAGE_KEY = ["conv_id", "message_id"]
_MAX_TURN = 2**63 - 1
# Each join result is materialized, so its shuffle files can be deleted without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_conversation_paths(turns: DataFrame) -> DataFrame:
    """Like ``select_best_paths``, where each ``turn`` of a ``conv_id`` replies to the previous one.

    All rows with a non-null ``conv_id`` are kept. Ties on ``turn`` are broken by ``role`` and then
    ``text``. Null turns and roles sort last, and null text is treated as empty. Other columns are
    ignored, and empty input produces no paths.
    """
    rows = turns.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        f"coalesce(turn, {_MAX_TURN}) AS message_id",
        "turn IS NULL AS is_unnumbered",
        "role",
        "coalesce(text, '') AS text",
    )
    previous_id = F.lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    nodes = rows.select(*MESSAGE_KEY).distinct()
    nodes = nodes.withColumns({"parent_id": previous_id, "score": F.lit(0.0)})
    sort_keys = ["turn", "is_unnumbered", F.asc_nulls_last("role"), "text"]
    turn = (
        F.row_number().over(Window.partitionBy("conv_id", "branch").orderBy(*sort_keys))
        - 1
    )
    path_rows = _join_path_steps(rows, _materialise_path_steps(nodes, 1))
    return _select_path_columns(path_rows.withColumn("turn", turn.cast("bigint")))


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on the top ``branches`` paths of each ``conv_id``.

    Each message has a ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Paths are
    ranked by mean score, then by length (longest first), then by leaf id. The result has
    ``conv_id``, a 1-based ``branch``, ``path_score``, a 0-based ``turn`` and the message columns.

    A null or NaN score is treated as 0. A message whose parent is null or missing is a root. Rows
    with a null ``conv_id`` or ``message_id`` are dropped, as are messages on or below a cycle,
    which have no root. Rows with the same ids are deduplicated by keeping the greatest (score,
    parent, role, text). Other columns are ignored, and empty input produces no paths.
    """
    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    value_columns = ["score", "parent_id", "role", "text"]
    rows = (
        messages.dropna(subset=MESSAGE_KEY)
        .withColumn("score", score)
        .select(*MESSAGE_KEY, *value_columns)
    )
    nodes = rows.groupBy(*MESSAGE_KEY).agg(
        F.max(F.struct("score", "parent_id")).alias("node")
    )
    steps = _materialise_path_steps(nodes.select(*MESSAGE_KEY, "node.*"), branches)
    # A tree can be far larger than its best paths, so prune hot conversations before repartitioning.
    if hot_keys := HotKeys.find(rows, "conv_id"):
        pruned_hot_rows = hot_keys.only(rows, "conv_id").join(
            steps, MESSAGE_KEY, "left_semi"
        )
        rows = hot_keys.without(rows, "conv_id").unionByName(pruned_hot_rows)
    dedup_order = [F.struct(*value_columns).desc()]
    return _select_path_columns(
        top_k(
            _join_path_steps(rows, steps), ["conv_id", "branch", "turn"], dedup_order, 1
        )
    )


def _select_path_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "conv_id", "branch", "path_score", "turn", "message_id", "role", "text"
    )


def _join_path_steps(rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Join rows to path steps on the message key, while partitioning by ``conv_id`` only."""
    steps = steps.select(
        *MESSAGE_KEY, F.struct("branch", "path_score", "turn").alias("step")
    )
    combined = rows.unionByName(steps, allowMissingColumns=True).repartition("conv_id")
    with_steps = combined.withColumn(
        "steps", F.collect_list("step").over(Window.partitionBy(*MESSAGE_KEY))
    )
    return with_steps.filter("step IS NULL").select(*rows.columns, F.inline("steps"))


def _materialise_path_steps(nodes: DataFrame, branches: int) -> DataFrame:
    """Materialize the result of ``_compute_path_steps`` and release its intermediate tables."""
    spark = nodes.sparkSession
    scratch_path = new_scratch_path(spark)
    with releasing_scratch(spark):
        steps = _compute_path_steps(
            with_settings(nodes, _SHUFFLE_CLEANUP_CONF), branches
        )
        steps.write.parquet(scratch_path)
    return spark.read.schema(steps.schema).parquet(scratch_path)


def _compute_path_steps(nodes: DataFrame, branches: int) -> DataFrame:
    """Compute ``branch``, ``path_score`` and ``turn`` for the distinct messages on the best paths."""
    edge_columns = _node_key("message_id").alias("node"), _node_key("parent_id").alias(
        "up"
    )
    edges = staged(nodes.select(*edge_columns, "score"))
    parent_keys = edges.select("up").distinct()
    parents = parent_keys.join(edges.selectExpr("node AS up"), "up", "left_semi")
    parents = staged(parents.withColumn("exists", F.lit(True)))
    flagged_edges = skew_join(
        edges.select("node", "up", "score"), parents, "up", ["node"], "left"
    )
    resolved, ancestors = _resolve_ancestors(
        flagged_edges.selectExpr(
            "node", "IF(exists, up, NULL) AS up", "1L AS depth", "score AS total"
        )
    )

    leaves = resolved.join(parents.selectExpr("up AS node"), "node", "left_anti")
    leaves = leaves.selectExpr(
        "node.conv_id", "node", "total / depth AS path_score", "depth"
    )
    best_leaves = top_k(
        leaves, ["conv_id"], [F.desc("path_score"), F.desc("depth"), "node"], branches
    )
    steps = best_leaves.selectExpr(
        "place AS branch", "path_score", "node", "depth - 1 AS turn"
    )
    # At most ``branches`` paths pass through a message, so none of these joins has a hot key.
    for level, level_ancestors in reversed(list(enumerate(ancestors))):
        node_and_ancestor = f"array(struct(node, turn), struct(up AS node, turn - {1 << level} AS turn))"
        joined = steps.join(level_ancestors, "node", "left")
        steps = joined.selectExpr(
            "branch", "path_score", f"inline({node_and_ancestor})"
        ).filter("turn >= 0")
    return steps.select("node.*", "branch", "path_score", "turn")


def _node_key(id_column: str) -> Column:
    return F.struct("conv_id", F.col(id_column).alias("message_id"))


def _resolve_ancestors(state: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``depth`` and ``total`` of each ``node`` with a root, and the ancestor tables.

    Table k maps a node to its ancestor 2^k levels ``up``. Each ``state`` row covers ``depth``
    messages from its node upwards; ``up`` is the next ancestor, or null once the root is reached.
    """
    resolved, ancestors = [], []
    while True:
        state = staged(state)
        n_rows, n_unresolved = state.agg(F.count("*"), F.count("up")).first()
        resolved.append(state.filter("up IS NULL"))
        # In a tree, every join resolves at least one message. If none resolves, the remaining
        # messages are on or below a cycle.
        if n_unresolved in (0, n_rows):
            return reduce(DataFrame.union, resolved), ancestors
        unresolved = state.filter("up IS NOT NULL")
        ancestors.append(unresolved.select("node", "up"))
        ancestor_lookup = reduce(DataFrame.union, resolved, unresolved).toDF(
            "up", "further", "more", "added"
        )
        state = skew_join(
            unresolved, ancestor_lookup, "up", ["node"], max_rows=n_unresolved
        ).selectExpr(
            "node", "further AS up", "depth + more AS depth", "total + added AS total"
        )
