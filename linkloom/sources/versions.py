"""Atomic publishing of job output through versioned folders.

An output folder holds numbered versions. A job writes to the next version and then adds a commit
marker, and readers use the highest committed version. A rerun therefore replaces earlier output
atomically, and a failed job has no visible effect. No renames or deletes are needed, since object
stores can't do them atomically. Only one job may write to a folder at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from linkloom.sources import storage

COMMIT_MARKER = "_COMMITTED"
# Label prefix for delta versions, which extend earlier versions instead of replacing them. If a
# number directly follows the prefix, the delta supersedes the versions from that number onward.
DELTA_LABEL = "change"
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)(?:-(.+))?")


class Version(NamedTuple):
    """A numbered version of an output, which may or may not be committed."""

    number: int
    label: str
    path: str

    @property
    def is_change(self) -> bool:
        return self.label.startswith(DELTA_LABEL)

    @property
    def covers_from(self) -> int:
        """The number of the oldest version whose data this version includes."""
        if not self.is_change:
            return 0
        return int(
            self.label.removeprefix(DELTA_LABEL).partition("-")[0] or self.number
        )


def iter_committed_versions(spark: SparkSession, output: str) -> Iterator[Version]:
    """Yield the committed versions of an output, newest first."""
    for version in _list_versions(spark, output):
        if storage.exists(spark, f"{version.path}/{COMMIT_MARKER}"):
            yield version


def list_active_versions(spark: SparkSession, output: str) -> list[Version]:
    """Return the latest full snapshot and the deltas needed on top of it, newest first."""
    active: list[Version] = []
    for version in iter_committed_versions(spark, output):
        if not active or version.number < active[-1].covers_from:
            active.append(version)
        if not version.is_change:
            break
    return active


def list_superseded_paths(spark: SparkSession, output: str) -> list[str]:
    """Return the version folders that no new reader will open and that can be deleted."""
    active = list_active_versions(spark, output)
    older = (
        version
        for version in _list_versions(spark, output)
        if active and version < active[0]
    )
    return [version.path for version in older if version not in active]


def is_published(spark: SparkSession, output: str) -> bool:
    """Return whether ``output`` has a committed version."""
    return any(iter_committed_versions(spark, output))


def get_published_path(spark: SparkSession, output: str) -> str:
    """Return the path of the latest committed version of ``output``."""
    for version in iter_committed_versions(spark, output):
        return version.path
    raise FileNotFoundError(f"Nothing has been published in {output}")


@contextmanager
def new_version(
    spark: SparkSession, output: str | None, label: str = ""
) -> Iterator[Version]:
    """Yield an empty version to write to, and commit it if the block exits without an error."""
    output = output or storage.new_scratch_path(spark)
    number = 1 + max(
        (version.number for version in _list_versions(spark, output)), default=0
    )
    name = f"v{number:06d}-{label}" if label else f"v{number:06d}"
    version = Version(number, label, f"{output}/{name}")
    yield version
    storage.create_file(spark, f"{version.path}/{COMMIT_MARKER}")


@contextmanager
def publish(spark: SparkSession, output: str | None) -> Iterator[str]:
    """Yield a folder whose contents atomically replace ``output`` when the block succeeds."""
    with new_version(spark, output) as version:
        yield version.path


def publish_table(df: DataFrame, output: str | None) -> DataFrame:
    """Replace the Parquet table in ``output`` with ``df``, and return the stored table."""
    spark = df.sparkSession
    with publish(spark, output) as folder:
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _list_versions(spark: SparkSession, output: str) -> list[Version]:
    matches = map(
        _VERSION_NAME_PATTERN.fullmatch, storage.list_child_names(spark, output)
    )
    versions = [
        Version(int(m[1]), m[2] or "", f"{output}/{m[0]}") for m in matches if m
    ]
    return sorted(versions, reverse=True)
