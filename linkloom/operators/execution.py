"""Helpers for overriding Spark settings for part of a job and running actions concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# A few megabytes of compressed links take seconds to process, so split them across several tasks.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "512k"}

# Reuse one isolated session per thread, since a new session would recompile all generated code.
_thread_local = threading.local()


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to the session from ``get_isolated_session``, with ``settings`` applied."""
    return rebind_to_session(df, get_isolated_session(df.sparkSession, settings))


def get_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Return a thread-local session with the configuration of ``spark`` overridden by ``settings``.

    Concurrent work is unaffected. The next call on this thread reconfigures the same session, so
    use the result before then.
    """
    if getattr(_thread_local, "context", None) is not spark.sparkContext:
        _thread_local.context, _thread_local.session = (
            spark.sparkContext,
            spark.newSession(),
        )
        _thread_local.settings = _thread_local.session.conf.getAll
    merged_settings = {**spark.conf.getAll, **settings}
    _update_settings(_thread_local.session, _thread_local.settings, merged_settings)
    _thread_local.settings = merged_settings
    return _thread_local.session


def read_with_settings(
    spark: SparkSession,
    read_fn: Callable[[SparkSession], DataFrame],
    settings: Mapping[str, str],
) -> DataFrame:
    """Call ``read_fn`` so that ``settings`` control its file partitioning whenever it is executed.

    A file source uses the configuration of the session that created it, so it gets a dedicated
    session that nothing else can modify.
    """
    session = spark.newSession()
    _update_settings(session, session.conf.getAll, {**spark.conf.getAll, **settings})
    return rebind_to_session(read_fn(session), spark)


def _update_settings(
    session: SparkSession, old: Mapping[str, str], new: Mapping[str, str]
) -> None:
    # Use SQLConf directly: a session can hold application-level settings that ``conf.set`` rejects.
    sql_conf = session._jsparkSession.sessionState().conf()
    for key in old.keys() - new.keys():
        sql_conf.unsetConf(key)
    for key, value in new.items() - old.items():
        sql_conf.setConfString(key, value)


def rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return a DataFrame with the same logical plan in another session of the same application."""
    dataset_cls = session._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_cls.ofRows(session._jsparkSession, df._jdf.logicalPlan()), session
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently, so that each can use the cores that the others leave idle.

    Return their results, or raise the first error once all have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
