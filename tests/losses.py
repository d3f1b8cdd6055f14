"""Fault injection that simulates executor loss by dropping completed shuffle output."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, every_seconds: float = 0.005
) -> Iterator[None]:
    """Repeatedly unregister all shuffle output, forcing Spark to recompute it.

    Output is dropped between jobs, after a shuffle has been written and before it is read.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    status_tracker = spark.sparkContext.statusTracker()
    stop_requested, fault_injected = Event(), Event()

    def inject_faults() -> None:
        was_busy = False
        while not stop_requested.wait(every_seconds):
            is_busy = bool(status_tracker.getActiveJobsIds())
            if was_busy and not is_busy:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                fault_injected.set()
            was_busy = is_busy

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield
        finally:
            stop_requested.set()
    future.result()
    assert fault_injected.is_set(), "No job ran long enough to lose anything"
