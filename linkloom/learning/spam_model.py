"""Link farm detection using logistic regression on link and neighbourhood features.

Link farm pages reciprocate each other's links, rarely connect to high in-degree pages and cluster
together. A page's own label is never one of its features, which avoids label leakage and keeps
training consistent with scoring.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.columns import total
from linkloom.operators.degrees import vertex_degrees
from linkloom.operators.graph import Graph, own_value, received_value
from linkloom.operators.lineage import save_with_metrics
from linkloom.operators.links import symmetrize_links

REGULARISATION = 0.005
TOLERANCE = 0.01


def predict_spam_scores(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict a ``spam_score`` in [0, 1] per ``title``; always 0.5 if either class is missing."""
    counts = _count_labels(labels)
    features = _build_features(links, counts)
    feature_cols = features.columns[1:]
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        features
    )
    examples, class_counts = _build_training_examples(
        assembled.select("title", "features"), counts
    )
    if not (class_counts["n_spam"] and class_counts["n_sound"]):
        return features.select("title", F.lit(0.5).alias("spam_score"))
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=REGULARISATION, tol=TOLERANCE
    ).fit(examples)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    score = 1 / (1 + F.exp(-(total(terms) + model.intercept)))
    return features.select("title", score.alias("spam_score"))


def evaluate_spam_scores(
    scores: DataFrame, labels: DataFrame
) -> dict[str, float | None]:
    """Return held-out label counts per class and the ROC AUC (None if either class is missing)."""
    examples, class_counts = _build_training_examples(scores, _count_labels(labels))
    if not (class_counts["n_spam"] and class_counts["n_sound"]):
        return {**class_counts, "area_under_roc": None}
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="spam_score", weightCol="weight", numBins=0
    )
    return {**class_counts, "area_under_roc": evaluator.evaluate(examples)}


def _count_labels(labels: DataFrame) -> DataFrame:
    return labels.groupBy("title").agg(
        F.count_if(~F.col("is_spam")).alias("sound"),
        F.count_if("is_spam").alias("spam"),
    )


def _build_training_examples(
    pages: DataFrame, counts: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Return one weighted row per page and observed ``label`` (1 for spam), plus class counts."""
    examples = pages.join(counts, "title").select(
        *pages.columns, F.posexplode(F.array("sound", "spam")).alias("label", "weight")
    )
    label, weight = F.col("label"), F.col("weight")
    return save_with_metrics(
        examples.filter(weight > 0),
        n_spam=F.sum(label * weight),
        n_sound=F.sum((1 - label) * weight),
    )


def _build_features(links: DataFrame, counts: DataFrame) -> DataFrame:
    graph = Graph.from_links(symmetrize_links(links))
    n_neighbours = F.col("out_degree") + F.col("in_degree") - F.col("mutual")
    pages = (
        vertex_degrees(links)
        .join(counts, "title", "left")
        .fillna(0)
        .select(
            "title",
            "spam",
            "sound",
            F.log1p("out_degree").alias("links_out"),
            F.log1p("in_degree").alias("links_in"),
            (F.col("mutual") / n_neighbours).alias("returned"),
        )
    )
    n_spam = F.sum(received_value("spam"))
    n_non_spam = F.sum(received_value("sound"))
    features = (
        graph.send(pages, keep_all=False)
        .groupBy("title")
        .agg(
            *(
                own_value(name).alias(name)
                for name in ("links_out", "links_in", "returned")
            ),
            F.avg(received_value("links_in")).alias("neighbours_links_in"),
            F.avg(received_value("returned")).alias("neighbours_returned"),
            (n_spam / (n_spam + n_non_spam + 1)).alias("neighbours_spam"),
            (n_non_spam / (n_spam + n_non_spam + 1)).alias("neighbours_sound"),
        )
    )
    return graph.save(features)
