"""File stream sources and exactly-once processing of their micro-batches.

These jobs must count arbitrarily late rows, so a watermark could never evict their state. State is
therefore kept in stored tables instead of on the executors. Spark's checkpoint records the files
in each batch, and tables skip batches they have already committed, so a restart neither loses nor
double-counts rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from linkloom.operators.lineage import checkpoint
from linkloom.sources.keyed_table import KeyedTable
from linkloom.sources.storage import releasing_scratch, require_disjoint_paths


@dataclass(frozen=True)
class Feed:
    """A streaming source backed by a landing folder.

    By default, a job processes the available files, ``files_per_batch`` at a time, and returns.
    With an ``interval`` such as ``"1 minute"``, it keeps running and polls at that interval.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def rows(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return a stream of the rows in incoming Parquet files."""
        return self._reader(spark).schema(schema).parquet(self.folder)

    def paths(self, spark: SparkSession) -> DataFrame:
        """Return a stream with the ``path`` of each incoming file, without opening the files."""
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return (
            self._reader(spark).load(self.folder, "binaryFile", schema).select("path")
        )

    def consume(
        self,
        stream: DataFrame,
        output: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``process_batch`` with the rows and ID of each batch that is new to ``output``."""
        require_disjoint_paths(stream.sparkSession, self.folder, output)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

        def process_and_clean_up(batch_df: DataFrame, batch: int) -> None:
            with releasing_scratch(stream.sparkSession):
                process_batch(batch_df, batch)

        query = (
            stream.writeStream.foreachBatch(process_and_clean_up)
            .option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )


def count_once(
    events: DataFrame,
    batch: int,
    seen: KeyedTable,
    counts: KeyedTable,
    tally: Callable[[DataFrame], DataFrame],
) -> None:
    """Deduplicate ``events`` against ``seen``, aggregate with ``tally`` and merge into ``counts``.

    ``seen`` is partitioned by day, and only the batch's days are read. ``counts`` is committed
    first, so a batch replayed after a failure between the two commits finds the same new events.
    """
    if seen.holds(batch):
        return
    distinct_events = checkpoint(events.distinct())
    # Safe to collect: there is at most one value per calendar day.
    days = distinct_events.agg(F.collect_set(F.expr(seen.part))).first()[0]
    if not days:
        return
    unseen = checkpoint(
        distinct_events.join(seen.stored_rows(days), list(seen.keys), "left_anti")
    )
    counts.merge(tally(unseen), batch)
    seen.merge(unseen, batch)
