"""Word unigram model with add-one smoothing, used as the baseline for evaluating other models."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.key_tables import MAX_FREQUENT_KEYS, count_keys, sum_over_keys
from linkloom.llm.words import hash_words
from linkloom.operators.lineage import staged

END_KEY = 0


@dataclass(frozen=True)
class UnigramModel:
    """Materialized counts ``n`` per 64-bit token ``key``, with total and distinct token counts."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    def score(
        self, documents: DataFrame, max_frequent: int = MAX_FREQUENT_KEYS
    ) -> DataFrame:
        """Return ``n_tokens``, in-vocabulary ``n_known`` and the log10 ``score`` per ``doc_id``.

        Null or blank text contains only the end token. Rows with the same id, including a null id,
        are scored as one document. Other columns are ignored.
        """
        weights = self.counts.withColumns(
            {"known": F.lit(1.0), "weight": F.log10(F.col("n") + 1)}
        )
        totals = sum_over_keys(
            documents, _token_keys, weights, {"known": 0.0, "weight": 0.0}, max_frequent
        )
        # Add one to the vocabulary size to reserve probability mass for unknown tokens.
        log_total = math.log10(self.n_tokens + self.n_distinct + 1)
        return totals.select(
            "doc_id",
            F.col("n_keys").alias("n_tokens"),
            F.col("known").cast("bigint").alias("n_known"),
            (F.col("weight") - F.col("n_keys") * log_total).alias("score"),
        )


def train_unigrams(documents: DataFrame) -> UnigramModel:
    """Count the tokens in each full ``text``: its ASCII-lowercased words plus one end token."""
    counts = staged(count_keys(documents, _token_keys))
    n_tokens, n_distinct = counts.agg(F.sum("n"), F.count("*")).first()
    return UnigramModel(counts, n_tokens or 0, n_distinct)


def _token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = hash_words(texts)
    return np.insert(hashes.view(np.int64), bounds[1:], END_KEY), bounds + np.arange(
        len(bounds)
    )
