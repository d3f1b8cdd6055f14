"""A link graph pre-partitioned for iterative algorithms.

The links are shuffled once, into adjacency rows that are partitioned by source and checkpointed.
An iteration joins the vertex state to those rows, sends messages along the links and aggregates
them by receiver. The result is co-partitioned for the next join, so an iteration costs a single
shuffle of partially aggregated values and the links are never reshuffled.

Partial aggregation handles skew from targets with a high in-degree. A source with a high
out-degree (a hub) is salted into chunks across tasks, and its state is replicated to each chunk.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.execution import (
    SMALL_SPLIT_SETTINGS,
    rebind_to_session,
    with_settings,
)
from linkloom.operators.lineage import Save, checkpoint, save_with_metrics, staged
from linkloom.operators.links import adjacency_to_edges
from linkloom.operators.skew import (
    SALT_COLUMN,
    HotKeys,
    broadcast_if_small,
    get_rows_per_salt,
)
from linkloom.session import get_shuffle_partitions

Step = Callable[[DataFrame], DataFrame]

STEPS_PER_CHECKPOINT = 4
MIN_LINKS_PER_TASK = 100_000
# A task emits one row per distinct target, so fewer, larger tasks shuffle less data.
LINKS_PER_TASK = 5_000_000
MAX_LINKS_PER_TASK = 50_000_000
# Up to this size a task's state fits in a hash table. Above it, use sort-merge, which can spill.
MAX_HASHED_LINKS_PER_TASK = 2_000_000

_LAYOUT_SETTINGS = {
    # Checkpointing an adaptive plan loses its output partitioning.
    "spark.sql.adaptive.enabled": "false",
    # Size estimates of checkpoints are too unreliable to justify a broadcast join.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Lets all iterations reuse one generated, JIT-warmed class.
    "spark.sql.codegen.useIdInClassName": "false",
    # With one key per vertex, the small first-level hash map would just overflow.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Shuffle files are unused once a pass is saved, but would remain until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **SMALL_SPLIT_SETTINGS,
}


def own_value(value: Column | str) -> Column:
    """Aggregate ``Graph.send`` rows to the receiver's own value."""
    return F.max(F.when(F.col("is_own"), _to_column(value)))


def received_value(value: Column | str) -> Column:
    """Return the value of a ``Graph.send`` row if it was received over a link, else null."""
    return F.when(~F.col("is_own"), _to_column(value))


@dataclass(frozen=True)
class Graph:
    """Checkpointed adjacency rows (``title``, ``links``, ``out_degree``) and their partitioning.

    ``n_sources`` is the number of adjacency lists that the graph was built from.
    """

    adjacency: DataFrame
    hubs: HotKeys
    partitions: int
    n_sources: int

    @classmethod
    def from_links(cls, links: DataFrame, max_rows: int | None = None) -> Graph:
        """Build a graph from the distinct ``src``, ``dst`` pairs of ``links``.

        ``links`` is scanned twice, unless ``max_rows`` shows that it is too small to have hubs.
        """
        hubs = HotKeys.find(links, "src", max_rows=max_rows)
        salted = hubs.split(
            links.select(F.col("src").alias("title"), "dst"), "title", ["dst"]
        )
        chunks = salted.groupBy(*hubs.keys("title")).agg(
            F.collect_set("dst").alias("links")
        )
        return cls._from_pieces(chunks.withColumn("out_degree", F.size("links")), hubs)

    @classmethod
    def extended(
        cls, existing_links: DataFrame, new_links: DataFrame
    ) -> tuple[Graph, DataFrame]:
        """Return the graph of both link tables, and its edges that are not in ``existing_links``.

        A single shuffle partitions the graph, deduplicates the links and identifies the new edges.
        """
        links = existing_links.selectExpr(
            "src AS title", "dst", "true AS is_known"
        ).union(new_links.selectExpr("src", "dst", "false"))
        hubs = HotKeys.find(links, "title")
        keys = hubs.keys("title")
        chunks = (
            hubs.split(links, "title", ["dst"])
            .groupBy(*keys)
            .agg(
                F.expr("collect_set(IF(is_known, dst, NULL)) AS known"),
                F.expr("collect_set(IF(is_known, NULL, dst)) AS arrived"),
            )
        )
        merge_expr = "concat(known, array_except(arrived, known)) AS links"
        chunks = chunks.selectExpr(*keys, merge_expr, "size(known) AS n_known")
        graph = cls._from_pieces(chunks.withColumn("out_degree", F.size("links")), hubs)
        added = graph.adjacency.selectExpr(
            "title", "slice(links, n_known + 1, size(links)) links"
        )
        return replace(
            graph, adjacency=graph.adjacency.drop("n_known")
        ), adjacency_to_edges(added)

    @classmethod
    def from_weighted_edges(cls, edges: DataFrame) -> Graph:
        """Build a graph from distinct ``src``, ``dst`` rows, with shares weighted by ``weight``."""
        hubs = HotKeys.find(edges, "src")
        salted = hubs.split(edges.withColumnRenamed("src", "title"), "title", ["dst"])
        chunks = salted.groupBy(*hubs.keys("title")).agg(
            F.collect_list(F.struct("dst", "weight")).alias("edges"),
            F.sum("weight").alias("out_degree"),
        )
        columns = {"links": F.col("edges.dst"), "weights": F.col("edges.weight")}
        return cls._from_pieces(chunks.withColumns(columns).drop("edges"), hubs)

    @classmethod
    def from_adjacency(cls, adjacency: DataFrame) -> Graph:
        """Build a graph from rows with a unique ``line_id``, a ``title`` and ``links``.

        Nothing is deduplicated: every row distributes its title's full value, and a duplicate link
        gets one share per occurrence.
        """
        spark = adjacency.sparkSession
        hubs = HotKeys.find(adjacency, "title", F.size("links"))
        df = adjacency.select(
            "line_id", "title", "links", F.size("links").alias("out_degree")
        )
        df = df.filter(F.col("out_degree") > 0).withColumn("start", F.lit(1))
        if hubs:
            chunk_size = F.lit(get_rows_per_salt(spark))
            starts = F.explode(F.sequence(F.lit(1), "out_degree", chunk_size))
            chunks = df.withColumn("start", starts)
            chunks = chunks.withColumn(
                "links", F.slice("links", F.col("start"), chunk_size)
            )
            df = hubs.split(chunks, "title", ["line_id", "start"])
        flagged = df.withColumn("is_first", F.col("start") == 1).drop(
            "line_id", "start"
        )
        return cls._saved(flagged.repartition(*hubs.keys("title")), hubs)

    @classmethod
    def _from_pieces(cls, chunks: DataFrame, hubs: HotKeys) -> Graph:
        """Replace each chunk's partial ``out_degree`` with its source's total, and checkpoint."""
        if not hubs:
            return cls._saved(chunks.withColumn("is_first", F.lit(True)), hubs)
        hub_totals = (
            hubs.only(chunks, "title")
            .groupBy("title")
            .agg(F.sum("out_degree").alias("whole"), F.min(SALT_COLUMN).alias("first"))
        )
        with_totals = chunks.join(
            broadcast_if_small(hub_totals), "title", "left"
        ).withColumns(
            {
                "out_degree": F.coalesce("whole", "out_degree"),
                "is_first": F.col(SALT_COLUMN) == F.coalesce("first", F.lit(0)),
            }
        )
        return cls._saved(with_totals.drop("whole", "first"), hubs)

    @classmethod
    def _saved(cls, df: DataFrame, hubs: HotKeys) -> Graph:
        """Checkpoint adjacency rows in which ``is_first`` flags one chunk of each list."""
        graph = cls(df, hubs, _choose_num_partitions(df.sparkSession, hubs.n_rows), 0)
        if graph._join_strategy == "merge":
            df = df.sortWithinPartitions(*hubs.keys("title"))
        saved, metrics = graph.measure(df, n_sources=F.count_if("is_first"))
        return replace(
            graph, adjacency=saved.drop("is_first"), n_sources=metrics["n_sources"]
        )

    @property
    def _join_strategy(self) -> str:
        fits_in_memory = self.hubs.n_rows <= self.partitions * MAX_HASHED_LINKS_PER_TASK
        return "shuffle_hash" if fits_in_memory else "merge"

    def sources(self) -> DataFrame:
        """Return the ``title`` of every vertex with outgoing links."""
        return self.adjacency.select("title").distinct()

    def out_degrees(self) -> DataFrame:
        """Return the ``title`` and ``out_degree`` of every vertex with outgoing links."""
        degree = F.max("out_degree").cast("bigint")
        return self.adjacency.groupBy("title").agg(degree.alias("out_degree"))

    def vertices(self) -> DataFrame:
        """Return the distinct ``title`` of every source and target."""
        endpoints = F.explode(F.concat(F.array("title"), "links"))
        return self.adjacency.select(endpoints.alias("title")).distinct()

    def edges(self) -> DataFrame:
        """Return the ``src`` and ``dst`` of every link."""
        return adjacency_to_edges(self.adjacency)

    def whole_lists(self) -> DataFrame:
        """Return the same adjacency lists as ``build_adjacency``, reshuffling only the hubs."""
        df = self.adjacency.select("title", "links", "out_degree")
        if self.hubs:
            is_complete = F.size("links") == F.col("out_degree")
            grouped_chunks = df.filter(~is_complete).groupBy("title", "out_degree")
            hub_lists = grouped_chunks.agg(
                F.flatten(F.collect_list("links")).alias("links")
            )
            df = df.filter(is_complete).unionByName(hub_lists)
        return df.select("title", F.sort_array("links").alias("links"))

    def with_sources(self, titles: DataFrame) -> Graph:
        """Keep only links from the distinct ``titles``, for cheaper passes.

        ``n_sources`` is unchanged.
        """
        return replace(self, adjacency=self.save(self.attach(titles)))

    def widened(self) -> Graph:
        """Repartition into many small partitions, for passes that hold a large row per link."""
        n_partitions = _choose_num_partitions(
            self.adjacency.sparkSession, self.hubs.n_rows, MIN_LINKS_PER_TASK
        )
        if n_partitions <= self.partitions:
            return self
        graph = replace(self, partitions=n_partitions)
        repartitioned = self.adjacency.repartition(*self.hubs.keys("title"))
        return replace(graph, adjacency=graph.save(repartitioned))

    def attach(self, state: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``state``, which has few rows per vertex, to the adjacency rows on ``title``."""
        replicated = self.beside(self.hubs.replicate(state, "title"))
        return replicated.join(self.adjacency, self.hubs.keys("title"), how)

    def beside(self, state: DataFrame) -> DataFrame:
        """Hint ``state`` as the build side of a hash join if it fits, else a sort-merge join."""
        return state.hint(self._join_strategy)

    def send(
        self, state: DataFrame, *, active: str = "true", keep_all: bool = True
    ) -> DataFrame:
        """Send the state of each ``active`` vertex to its targets, ready to group by ``title``.

        In the result, ``title`` is the receiver, ``sender`` the source vertex, and ``share`` the
        ``link_weight`` divided by the sender's out-degree. Every vertex also sends a message to
        itself, with ``is_own`` true and weight 0, so a step scans its state only once. With
        ``keep_all=False`` only sources do, once per chunk, which is cheaper if the other vertices
        do not need their previous state.
        """
        # Use SQL strings because this runs in every iteration, and they cost a single JVM call.
        targets = f"IF(links IS NOT NULL AND {active}, concat(array(title), links), array(title))"
        messages = self.attach(state, "left" if keep_all else "inner")
        messages = messages.selectExpr(
            "*", f"posexplode({targets}) AS (slot, receiver)"
        )
        if self.hubs and keep_all:
            messages = messages.filter(f"slot > 0 OR {SALT_COLUMN} = 0")
        weight = (
            "get(weights, slot - 1)" if "weights" in self.adjacency.columns else "1D"
        )
        return messages.selectExpr(
            "receiver AS title",
            "title AS sender",
            "slot = 0 AS is_own",
            f"IF(slot = 0, 0, {weight}) AS link_weight",
            f"IF(slot = 0, 0D, {weight} / out_degree) AS share",
            *(f"`{name}`" for name in state.columns if name != "title"),
        )

    def step(
        self, *aggregates: Column, active: str = "true", keep_all: bool = True
    ) -> Step:
        """Build a step that sends messages and reduces them to the next state by ``aggregates``."""

        def apply_step(state: DataFrame) -> DataFrame:
            messages = self.send(state, active=active, keep_all=keep_all)
            return messages.groupBy("title").agg(*aggregates)

        return apply_step

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Plan ``df`` so that every shuffle is co-partitioned with the adjacency rows."""
        shuffle_settings = {"spark.sql.shuffle.partitions": str(self.partitions)}
        return with_settings(df, {**_LAYOUT_SETTINGS, **shuffle_settings})

    def save(self, state: DataFrame) -> DataFrame:
        """Checkpoint the vertex state so that it joins to the graph without a shuffle."""
        return rebind_to_session(checkpoint(self.laid_out(state)), state.sparkSession)

    def stage(self, df: DataFrame) -> DataFrame:
        """Like ``save``, but via ``staged``: smaller and releasable, but loses the partitioning."""
        return rebind_to_session(staged(self.laid_out(df)), df.sparkSession)

    def measure(
        self, state: DataFrame, save: Save = checkpoint, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``save``, but also compute aggregate metrics over the state in the same pass."""
        saved, values = save_with_metrics(self.laid_out(state), save, **metrics)
        return rebind_to_session(saved, state.sparkSession), values

    def advance(self, state: DataFrame, step: Step, n_steps: int) -> DataFrame:
        """Apply ``step`` ``n_steps`` times with periodic checkpoints. The result is not saved."""
        for iteration in range(n_steps):
            if iteration and iteration % STEPS_PER_CHECKPOINT == 0:
                state = self.save(state)
            state = step(state)
        return state

    def repeat(self, state: DataFrame, step: Step, n_steps: int) -> DataFrame:
        """Apply ``step`` ``n_steps`` times and checkpoint the result."""
        return self.save(self.advance(state, step, n_steps))

    def settle(
        self, state: DataFrame, step: Step, max_steps: float = math.inf
    ) -> tuple[DataFrame, bool]:
        """Apply ``step`` until convergence, when the ``changed`` column is false in every row.

        Returns the checkpointed state, and whether it converged within ``max_steps``.
        """
        n_steps = 0
        while True:
            state = self.advance(state, step, STEPS_PER_CHECKPOINT)
            state, metrics = self.measure(state, changed=F.count_if("changed"))
            n_steps += STEPS_PER_CHECKPOINT
            if not metrics["changed"] or n_steps >= max_steps:
                return state, not metrics["changed"]


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _choose_num_partitions(
    spark: SparkSession, n_links: int, links_per_task: int = LINKS_PER_TASK
) -> int:
    """Choose the fewest partitions per core that can hold the links.

    Only a very large graph exceeds the configured number of shuffle partitions.
    """
    cores = spark.sparkContext.defaultParallelism
    preferred = min(
        get_shuffle_partitions(spark),
        cores * math.ceil(n_links / (cores * links_per_task)),
    )
    max_useful = math.ceil(n_links / MIN_LINKS_PER_TASK)
    return max(min(preferred, max_useful), math.ceil(n_links / MAX_LINKS_PER_TASK), 2)
