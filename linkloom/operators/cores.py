"""Exact k-core decomposition by local refinement (Montresor, De Pellegrini and Miorandi, 2013).

Each vertex's estimate starts at its degree and is repeatedly lowered to the largest k for which k
neighbours have an estimate of at least k. The estimates converge to the core numbers.

Each vertex stores a histogram of its neighbours' estimates (a count ``n`` per ``level``), which is
about sqrt(E) rows even for the highest-degree vertex. As a result, only vertices whose estimate has
just dropped from ``before`` to ``core`` need to send messages. Once a step has no vertex dropping
below a given level, no later step will, so the vertices at that level are final and can be pruned.
The long tail of steps then runs on the few that remain active.

A decrease normally propagates along a chain one link per step. However, a vertex with no surplus of
supporting neighbours must drop as soon as any of them does, so a connected component of such
vertices is lowered all at once.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.compact import dictionary_of, with_ids, with_titles
from linkloom.operators.components import subgraph_by_label, label_weak_components
from linkloom.operators.graph import Graph, Step
from linkloom.operators.lineage import staged
from linkloom.operators.skew import skew_join

STEPS_PER_PRUNING = 8
PRUNINGS_PER_SHORTCUT = 3


def core_numbers(graph: Graph) -> DataFrame:
    """Return ``neighbours`` and ``core`` for each ``title`` in a ``symmetrize_links`` graph."""
    dictionary = dictionary_of(graph.sources())
    return with_titles(
        _compute_converged_cores(with_ids(graph, dictionary)), dictionary
    )


def _compute_converged_cores(graph: Graph) -> DataFrame:
    degrees = graph.out_degrees()
    state = degrees.selectExpr(
        "title",
        "0L AS level",
        "1L AS n",
        "out_degree AS core",
        "CAST(NULL AS BIGINT) AS before",
        "true AS changed",
    )
    finalized = []
    for pruning_round in count(1):
        state, converged = _refine_cores(graph, state)
        if converged:
            break
        if pruning_round % PRUNINGS_PER_SHORTCUT == 0:
            state = _cascade_level_drops(graph, state)
        active_levels = _active_levels_sql(state)
        is_active = f"(core IN {active_levels} OR core < before)"
        finalized.append(state.filter(f"NOT {is_active}"))
        state = state.filter(
            f"{is_active} AND (level >= core OR level + 1 IN {active_levels})"
        )
        graph = graph.with_sources(staged(state.filter("is_first").select("title")))
    cores = reduce(DataFrame.unionByName, finalized, state).filter("is_first")
    return degrees.join(cores, "title").select(
        "title", F.col("out_degree").alias("neighbours"), F.col("core").cast("int")
    )


def _refine_cores(graph: Graph, state: DataFrame) -> tuple[DataFrame, bool]:
    """Run up to ``STEPS_PER_PRUNING`` steps; return the staged state and whether it converged."""
    refine = _make_refinement_step(graph)
    for _ in range(STEPS_PER_PRUNING):
        state, metrics = graph.measure(
            refine(state), staged, changed=F.count_if("changed")
        )
        if not metrics["changed"]:
            return state, True
    return state, False


def _make_refinement_step(graph: Graph) -> Step:
    """Build the step that updates the core estimates. ``is_first`` marks one row per vertex."""
    core, before = F.col("core"), F.col("before")
    # Cap levels at the vertex's own estimate, since all higher levels are equivalent for it.
    histogram_cols = [F.least("level", core).alias("level"), "n", core.alias("before")]
    deltas = F.inline(
        F.array(
            _level_count_struct(core, F.lit(1)), _level_count_struct(before, F.lit(-1))
        )
    )

    level_window = Window.partitionBy("title").orderBy(F.desc("level"))
    cumulative_window = level_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    vertex_window = level_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    supported_level = F.least("level", F.sum("n").over(cumulative_window)).alias(
        "supported"
    )
    estimate_cols = [
        F.max("supported").over(vertex_window).alias("core"),
        F.max(before).over(vertex_window).alias("before"),
        (F.row_number().over(level_window) == 1).alias("is_first"),
    ]

    def refine(state: DataFrame) -> DataFrame:
        messages = (
            graph.send(
                state.filter("changed").select("title", core, before), keep_all=False
            )
            .filter("NOT is_own")
            .select("title", deltas)
            .filter("level IS NOT NULL")
            .groupBy("title", "level")
            .agg(F.sum("n").alias("n"))
        )
        return (
            state.select("title", *histogram_cols)
            .unionByName(messages, allowMissingColumns=True)
            .filter("n != 0")
            .repartition("title")
            .groupBy("title", "level")
            .agg(F.sum("n").alias("n"), F.max(before).alias("before"))
            .select("*", supported_level)
            .select("title", "level", "n", *estimate_cols)
            # Messages can still reach a pruned vertex, which no longer has an estimate in the state.
            .filter("before IS NOT NULL")
            .selectExpr("*", "is_first AND core < before AS changed")
        )

    return refine


def _cascade_level_drops(graph: Graph, state: DataFrame) -> DataFrame:
    """Lower each component of same-level vertices without surplus support if any member dropped."""
    vertices = state.groupBy("title").agg(
        F.max("before").alias("label"),
        F.expr("sum(IF(level >= before, n, 0)) AS support"),
        F.bool_or("changed").alias("dropped"),
    )
    critical = staged(vertices.filter("support <= label AND label > 1"))
    components = label_weak_components(subgraph_by_label(graph, critical))
    affected_labels = (
        components.join(critical.filter("dropped"), "title", "left_semi")
        .select("label")
        .distinct()
    )
    decrements = skew_join(components, affected_labels, "label", ["title"]).selectExpr(
        "title", "1 AS fall"
    )
    core = F.least("core", F.col("before") - F.col("fall"))
    state = (
        state.join(staged(decrements), "title", "left")
        .withColumn("core", core)
        .drop("fall")
    )
    return graph.save(state.withColumn("changed", F.expr("is_first AND core < before")))


def _active_levels_sql(state: DataFrame) -> str:
    """Return the levels any vertex just dropped below, as a SQL list of at most sqrt(2E) values."""
    crossed_levels = state.filter("changed").selectExpr(
        "explode(sequence(core + 1, before)) AS level"
    )
    return f"({', '.join(map(str, crossed_levels.agg(F.collect_set('level')).first()[0]))})"


def _level_count_struct(level: Column, n: Column) -> Column:
    return F.struct(level.alias("level"), n.cast("bigint").alias("n"))
