"""Registry of jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from linkloom.plans import (
    archived_runs,
    estimates,
    history,
    ingest,
    models,
    ranking,
    steps,
    structure,
    updates,
    wiki,
)
from linkloom.streaming import replays

_MODULES = (
    archived_runs,
    ingest,
    ranking,
    wiki,
    structure,
    history,
    updates,
    replays,
    estimates,
    models,
    steps,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that run on wiki tables, keyed by name."""
    return discover_jobs(*_MODULES)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``job(spark, data_dir, ...)`` functions defined in ``modules``, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
