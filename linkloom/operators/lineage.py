"""Materialize intermediate results to shared storage to limit recomputation on executor loss."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from linkloom.sources.storage import new_scratch_path, shared_folder

Save = Callable[[DataFrame], DataFrame]

# Maximum number of consecutive self-joins between calls to ``staged``.
SELF_JOINS_PER_STAGING = 6


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, truncating their lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def save_with_metrics(
    rows: DataFrame, save: Save = checkpoint, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Save ``rows`` and compute numeric aggregate metrics over them in the same pass.

    A metric over empty input is 0. Metrics are collected by the write tasks, and Spark counts
    each of those once even if it is retried.
    """
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    saved = save(rows.observe(observation, *metric_cols))
    observed = observation.get
    return saved, {name: observed.get(name) or 0 for name in metrics}


def staged(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but via Parquet, which gives the planner accurate size statistics.

    A checkpoint inherits the size estimate of its plan, and a self-join squares that estimate.
    Iterative self-joins use this instead, or the estimate itself would grow too large to handle.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
