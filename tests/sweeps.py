"""Run job checks concurrently, since single-threaded query planning dominates on tiny tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

MAX_WORKERS = 4


def submit_checks(
    request: pytest.FixtureRequest, spark: SparkSession, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` for each selected test in the module and yield the futures by test name.

    Intended for module-scoped fixtures. Each call gets its own SparkSession and that test's
    parameters.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_WORKERS)
    yield {
        item.name: pool.submit(check, spark.newSession(), **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)
