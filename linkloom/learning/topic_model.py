"""Topic classification by propagating editor-assigned labels over the link graph.

Each iteration blends a page's seed labels with the mean of its neighbours' weights (Zhou et al.,
2004). A page is assigned the topic whose weight most exceeds the weight expected from its prior,
so that frequent topics don't dominate rare ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import Graph, own_value, received_value
from linkloom.operators.lineage import save_with_metrics
from linkloom.operators.topics import iter_topic_batches

PROPAGATION_STEPS = 3
SELF_WEIGHT = 0.2
# Smoothing: confidence tends to the topic's prior when a page's label weight is below this value.
PRIOR_WEIGHT = 0.005


def predict_topics(graph: Graph, labels: DataFrame) -> DataFrame:
    """Predict ``topic`` and ``confidence`` for each ``title`` of an undirected graph.

    Both are null if no page in the graph is labelled.
    """
    labels = (
        labels.filter(F.col("topic").isNotNull()).select("title", "topic").distinct()
    )
    labels, metrics = save_with_metrics(
        labels.join(graph.sources(), "title", "left_semi"), n=F.count("*")
    )
    batch_results = [
        _best_topic_in_batch(graph, labels, counts, metrics["n"])
        for counts in iter_topic_batches(labels)
    ]
    if not batch_results:
        null_cols = {
            "topic": F.lit(None).cast("string"),
            "confidence": F.lit(None).cast("double"),
        }
        return graph.sources().withColumns(null_cols)
    best = (
        reduce(DataFrame.unionByName, batch_results)
        .groupBy("title")
        .agg(F.max("best").alias("best"))
    )
    return best.select("title", "best.topic", "best.confidence")


def evaluate_topic_accuracy(
    predicted: DataFrame, labels: DataFrame
) -> dict[str, float | None]:
    """Return the number of held-out ``labels`` that match a vertex, and the accuracy on them."""
    ground_truth = (
        labels.groupBy("title", F.col("topic").alias("truth")).count().dropna()
    )
    n_correct = F.sum(
        F.when(F.col("topic") == F.col("truth"), F.col("count")).otherwise(0)
    )
    metrics = ground_truth.join(predicted, "title").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_tested"),
        F.try_divide(n_correct, F.sum("count")).alias("accuracy"),
    )
    return metrics.first().asDict()


def _best_topic_in_batch(
    graph: Graph, labels: DataFrame, counts: dict[str, int], n_labels: int
) -> DataFrame:
    """Return each title's top-scoring topic within one batch of topics, as a ``best`` struct."""
    topic_by_col = {f"lane_{index}": topic for index, topic in enumerate(counts)}
    seed_labels = labels.groupBy("title").agg(
        F.count("*").alias("any"),
        *(
            F.count_if(F.col("topic") == topic).alias(name)
            for name, topic in topic_by_col.items()
        ),
    )
    propagated = _propagate_labels(
        graph, graph.sources().join(seed_labels, "title", "left").fillna(0)
    )
    candidates = []
    for name, topic in topic_by_col.items():
        weight = F.col(name)
        prior = counts[topic] / n_labels
        confidence = (weight + PRIOR_WEIGHT * prior) / (F.col("any") + PRIOR_WEIGHT)
        candidates.append(
            F.struct(
                F.round(weight - prior * F.col("any"), 12).alias("excess"),
                F.lit(prior).alias("prior"),
                F.lit(topic).alias("topic"),
                F.least(confidence, F.lit(1.0)).alias("confidence"),
            )
        )
    return propagated.select("title", F.array_max(F.array(*candidates)).alias("best"))


def _propagate_labels(graph: Graph, seed_labels: DataFrame) -> DataFrame:
    weight_cols = seed_labels.columns[1:]
    agg_exprs = []
    for name in weight_cols:
        seed_weight = own_value(f"{name}_given")
        new_weight = SELF_WEIGHT * seed_weight + (1 - SELF_WEIGHT) * F.avg(
            received_value(name)
        )
        agg_exprs += [new_weight.alias(name), seed_weight.alias(f"{name}_given")]
    initial_state = seed_labels.withColumns(
        {f"{name}_given": F.col(name) for name in weight_cols}
    )
    return graph.repeat(
        initial_state, graph.step(*agg_exprs, keep_all=False), PROPAGATION_STEPS
    )
