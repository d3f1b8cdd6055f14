"""A merge-on-read table supporting upserts and deletes at a cost proportional to the change."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom.sources.storage import list_child_names, get_directory_size
from linkloom.sources.versions import (
    DELTA_LABEL,
    Version,
    iter_committed_versions,
    list_active_versions,
    new_version,
)

_BASE = "base"


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table with a unique key, stored as a base snapshot plus delta commits.

    ``combine`` reduces rows matching ``schema`` to one per key, and must be safe to reapply to its
    own output. Its input also has a ``version`` column that increases with each commit. Reads apply
    it only to keys that have deltas. Each commit is atomic.

    When there are more than ``max_changes`` active commits, the newest are compacted into one. An
    older commit is included only if it is no larger than the newer ones combined, so a row is
    rewritten about once each time the table doubles, and small batches never rewrite a large base.

    ``part`` is an optional integer SQL expression used to partition the data files.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    max_changes: int = 16
    part: str | None = None

    @classmethod
    def of_distinct(
        cls, spark: SparkSession, table_dir: str, schema: str, part: str | None = None
    ) -> KeyedTable:
        """Create a table of distinct rows, using all columns as a composite key."""
        keys = StructType.fromDDL(schema).names
        return cls(
            spark, table_dir, schema, keys, lambda df: df[keys].distinct(), part=part
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must be unique by key."""
        self._commit(df, _BASE, None)

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Commit ``changes`` as a delta, unless ``batch_id`` has already been merged."""
        if batch_id is not None and self.holds(batch_id):
            return
        self._commit(changes, DELTA_LABEL, batch_id)
        active_versions = list_active_versions(self.spark, self.folder)
        if len(active_versions) > self.max_changes:
            self._fold(active_versions, batch_id)

    def holds(self, batch_id: int) -> bool:
        """Return whether this micro-batch, or a later one, has been merged."""
        for version in iter_committed_versions(self.spark, self.folder):
            _, _, merged_batch_id = version.label.partition("-")
            if merged_batch_id:
                return int(merged_batch_id) >= batch_id
        return False

    def read(self) -> DataFrame:
        """Return the current row for each key, or an empty DataFrame if nothing is committed."""
        active_versions = list_active_versions(self.spark, self.folder)
        base_versions = [
            version for version in active_versions if not version.is_change
        ]
        if base_versions == active_versions:
            return self._rows(active_versions).drop("version")
        deltas = self._rows(
            [version for version in active_versions if version.is_change]
        )
        columns = deltas.drop("version").columns
        if not base_versions:
            return self.combine(deltas).select(*columns)
        base = self._rows(base_versions)
        keys = list(self.keys)
        changed_keys = deltas.select(*keys)
        merged = self.combine(
            base.join(changed_keys, keys, "left_semi").unionByName(deltas)
        )
        unchanged = base.join(changed_keys, keys, "left_anti")
        return unchanged.select(*columns).unionByName(merged.select(*columns))

    def stored_rows(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return the unmerged base and delta rows, optionally limited to ``partitions``."""
        return self._rows(list_active_versions(self.spark, self.folder), partitions)

    def _rows(
        self, versions: list[Version], partitions: Collection[int] | None = None
    ) -> DataFrame:
        paths = [version.path for version in versions]
        if partitions is not None:
            partition_dirs = {f"part={partition}" for partition in partitions}
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in partition_dirs.intersection(
                    list_child_names(self.spark, path)
                )
            ]
        reader = self.spark.read.schema(f"{self.schema}, version bigint")
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _fold(self, active_versions: list[Version], batch_id: int | None) -> None:
        sizes = [
            get_directory_size(self.spark, version.path) for version in active_versions
        ]
        num_to_compact = next(
            (i for i in range(2, len(active_versions)) if sizes[i] > sum(sizes[:i])),
            len(active_versions),
        )
        commit_type = (
            _BASE
            if num_to_compact == len(active_versions)
            else f"{DELTA_LABEL}{active_versions[num_to_compact].number + 1}"
        )
        self._commit(
            self.combine(self._rows(active_versions[:num_to_compact])),
            commit_type,
            batch_id,
        )

    def _commit(self, df: DataFrame, commit_type: str, batch_id: int | None) -> None:
        label = commit_type if batch_id is None else f"{commit_type}-{batch_id}"
        with new_version(self.spark, self.folder, label) as version:
            version_col = F.lit(version.number).cast("bigint").alias("version")
            df = df.select(*StructType.fromDDL(self.schema).names, version_col)
            if self.part:
                df = df.withColumn("part", F.expr(self.part)).hint("rebalance", "part")
            df.write.parquet(version.path, partitionBy="part" if self.part else None)
