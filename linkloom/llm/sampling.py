"""Small, deterministic samples for training the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.columns import unit_hash
from linkloom.llm.tasks import sanitize_text
from linkloom.operators.lineage import save_with_metrics, staged


def sample_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` distinct rows, choosing those with the smallest hashes.

    The sample is independent of partitioning and duplicates. A prefilter reduces the input to about
    twice ``max_rows``, because a limit alone would take that many rows from every partition. If too
    few rows remain after deduplication, the filter is retried with a larger fraction.
    """
    row_hash = unit_hash(F.struct(*df.columns), 0)
    fraction = 2 * max_rows / max(df.count(), 1)
    while True:
        candidates, metrics = save_with_metrics(
            df.filter(row_hash <= fraction).distinct(), staged, n=F.count("*")
        )
        if metrics["n"] >= max_rows or fraction >= 1:
            return candidates.orderBy(row_hash).limit(max_rows)
        fraction *= 2 * max_rows / (metrics["n"] + 1)


def sample_excerpts(
    documents: DataFrame, max_excerpts: int, length: int = 400
) -> DataFrame:
    """Sample up to ``max_excerpts`` ``text`` excerpts of ``length`` characters at hashed offsets."""
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    start = (
        F.pmod(F.hash("doc_id"), F.greatest(F.length("text") - length, F.lit(1))) + 1
    )
    excerpts = texts.withColumn("text", F.substring("text", start, length))
    return sample_rows(excerpts, max_excerpts).select("text")
