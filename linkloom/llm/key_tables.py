"""Count and look up 64-bit keys extracted from texts, such as words or byte n-grams.

A key table grows with the corpus, so it can't be broadcast. A few keys account for most
occurrences, so a plain join would be skewed. Instead, a bounded number of the most frequent keys is
sent to every task for a map-side lookup, and only the remaining occurrences are joined. In that
join, only keys missing from the table can be hot, and those are salted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import segment_sums
from linkloom.llm.tasks import (
    WIDE_BATCH_BYTES,
    map_batches,
    map_text_batches,
    slice_by_bytes,
    sanitize_text,
)
from linkloom.operators.lineage import staged
from linkloom.operators.skew import skew_join

# Maps a batch of texts to their concatenated keys and the bounds of each text.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MAX_FREQUENT_KEYS = 500_000


def count_keys(documents: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return each distinct ``key`` in the ``text`` column with its occurrence count, ``n``."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        text_chunks = (batch["text"][chunk] for chunk in slice_by_bytes(batch["text"]))
        chunk_counts = [
            np.unique(extract_keys(texts)[0], return_counts=True)
            for texts in text_chunks
        ]
        keys, counts = map(np.concatenate, zip(*chunk_counts))
        # Each chunk's keys are already sorted, so a stable sort only has to merge them.
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        return {
            "key": keys[starts],
            "n": segment_sums(counts, np.append(starts, len(keys))),
        }

    batch_counts = map_text_batches(
        documents.select("text"), count_batch, "key bigint, n bigint", WIDE_BATCH_BYTES
    )
    return batch_counts.groupBy("key").agg(F.sum("n").alias("n"))


def sum_over_keys(
    documents: DataFrame,
    extract_keys: KeyExtractor,
    table: DataFrame,
    defaults: Mapping[str, float],
    max_frequent: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Per ``doc_id``, return ``n_keys`` and the sum over its keys of each column in ``defaults``.

    ``table`` must be materialized, with a unique ``key``, its frequency ``n`` and those columns.
    Missing keys take the default values. Rows with the same id, including null, are summed together.
    """
    value_cols = list(defaults)
    frequent = (
        _select_frequent_keys(table, max_frequent)
        .select("key", "n", *value_cols)
        .toArrow()
    )
    # Put the most frequent keys first so they get the best hash slots and their values stay cached.
    frequent = frequent.sort_by([("n", "descending")]).drop_columns("n")

    def sum_frequent_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        index = pd.Index(frequent["key"].to_numpy())
        # Rare keys get position -1, which selects the trailing zero.
        values = {
            name: np.append(frequent[name].to_numpy(), 0.0) for name in value_cols
        }
        for batch in (
            full_batch[chunk]
            for full_batch in batches
            for chunk in slice_by_bytes(full_batch["text"])
        ):
            keys, bounds = extract_keys(batch["text"])
            positions = index.get_indexer(keys)
            rare_indices = np.flatnonzero(positions < 0)
            yield {
                "doc_id": batch["doc_id"],
                "n_keys": np.diff(bounds),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare_indices, bounds), keys[rare_indices]
                ),
                **{
                    name: segment_sums(column[positions], bounds)
                    for name, column in values.items()
                },
            }

    texts = documents.select("doc_id", sanitize_text().alias("text"))
    sum_columns = ", ".join(f"{name} double" for name in value_cols)
    schema = f"doc_id bigint, n_keys bigint, rare array<bigint>, {sum_columns}"
    partial_sums = staged(map_batches(texts, sum_frequent_keys, schema))
    rare_keys = partial_sums.select("doc_id", F.explode("rare").alias("key"))
    rare_keys = skew_join(rare_keys, table, "key", ["doc_id"], "left")
    rare_values = [
        F.coalesce(name, F.lit(default)) for name, default in defaults.items()
    ]
    combined = partial_sums.select("doc_id", "n_keys", *value_cols).union(
        rare_keys.select("doc_id", F.lit(0), *rare_values)
    )
    return combined.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in ["n_keys", *value_cols])
    )


def _select_frequent_keys(table: DataFrame, max_keys: int) -> DataFrame:
    """Select keys by the lowest power-of-two frequency threshold that admits at most ``max_keys``."""
    bit_length = F.length(F.bin("n"))
    cutoff = n_keys = 0
    for n_bits, count in sorted(
        table.groupBy(bit_length).count().collect(), reverse=True
    ):
        n_keys += count
        if n_keys > max_keys:
            cutoff = n_bits
            break
    return table.where(bit_length > cutoff)
