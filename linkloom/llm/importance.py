"""Sample the documents most similar to a target dataset, using importance resampling.

This follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
Word n-grams are hashed into a fixed number of buckets and counted in the corpus and in the target.
A bucket's *gain* is the log ratio of its target and corpus frequencies, and a document's *weight*
is the sum of the gains of its n-grams. Adding Gumbel noise and taking the top scores samples
documents without replacement, in proportion to the exponential of their weights.

Logarithms are stored as integer thousandths, so sums and ties are exact. The corpus is read twice
and never shuffled, and only the sampled scores are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import lengths_to_bounds, concat_ranges, segment_sums
from linkloom.llm.cutoffs import rank_top_n
from linkloom.llm.tasks import WIDE_BATCH_BYTES, map_text_batches
from linkloom.llm.words import split_words
from linkloom.operators.lineage import save_with_metrics, staged
from linkloom.operators.sieve import BloomFilter

UNITS_PER_NAT = 1000
# A word is a sequence of ASCII alphanumeric or non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class Features:
    """Hashed n-grams of up to ``max_words`` words, with A-Z lowercased and joined by single spaces.

    A feature's bucket is the CRC-32 of its UTF-8 bytes, modulo ``n_buckets``.
    """

    max_words: int = 1
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or self.n_buckets < 1:
            raise ValueError("Features need at least one word and one bucket")

    def buckets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bucket of each n-gram and the per-text bounds, for n = 1 to ``max_words``."""
        words, bounds = split_words(texts, _SEPARATORS)
        yield self._hashed(words), bounds
        for n in range(2, self.max_words + 1):
            ngram_counts = np.maximum(np.diff(bounds) - n + 1, 0)
            starts = concat_ranges(bounds[:-1], ngram_counts)
            ngrams = pc.binary_join_element_wise(
                *(words.take(starts + i) for i in range(n)), b" "
            )
            yield self._hashed(ngrams), lengths_to_bounds(ngram_counts)

    def count(self, documents: DataFrame) -> np.ndarray:
        """Count the features in each bucket over the full ``text`` of every document."""

        def count_batch(batch: pa.RecordBatch) -> dict:
            buckets = np.concatenate(
                [bucket_ids for bucket_ids, _ in self.buckets(batch["text"])]
            )
            counts = np.bincount(buckets)
            return {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}

        texts = documents.select("text")
        batch_counts = map_text_batches(
            texts, count_batch, "bucket int, n bigint", WIDE_BATCH_BYTES
        )
        buckets, totals = batch_counts.groupBy("bucket").sum("n").toArrow().columns
        counts = np.zeros(self.n_buckets, np.int64)
        counts[buckets.to_numpy()] = totals.to_numpy()
        return counts

    def _hashed(self, features: pa.Array) -> np.ndarray:
        encoded = features.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        checksums = np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct))
        return (checksums % self.n_buckets)[encoded.indices.to_numpy()]


@dataclass(frozen=True)
class ImportanceModel:
    """A fitted model, holding the log importance ratio (``gains``) of each ``features`` bucket."""

    features: Features
    gains: np.ndarray

    def weigh(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the ``n_words``, ``n_features`` and ``weight`` of ``text``.

        A null text has no words and a weight of 0. Other columns are ignored.
        """

        def compute_batch_weights(batch: pa.RecordBatch) -> dict:
            hashed_ngrams = list(self.features.buckets(batch["text"]))
            ngram_counts = [np.diff(bounds) for _, bounds in hashed_ngrams]
            return {
                "doc_id": batch["doc_id"],
                "n_words": ngram_counts[0],
                "n_features": sum(ngram_counts),
                "weight": sum(
                    segment_sums(self.gains[buckets], bounds)
                    for buckets, bounds in hashed_ngrams
                ),
            }

        schema = "doc_id bigint, n_words bigint, n_features bigint, weight bigint"
        return map_text_batches(
            documents.select("doc_id", "text"),
            compute_batch_weights,
            schema,
            WIDE_BATCH_BYTES,
        )


def fit_importance(
    documents: DataFrame, target: DataFrame, features: Features = Features()
) -> ImportanceModel:
    """Fit a model by comparing feature counts over the full ``text`` of the corpus and ``target``.

    Duplicate rows are all counted. Bucket counts use add-one smoothing, so an empty table has a
    uniform distribution.
    """
    corpus_counts, target_counts = (
        features.count(df) + 1 for df in (documents, target)
    )
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    gains = [math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]
    return ImportanceModel(features, np.array(gains, np.int64))


def sample_by_weight(
    weights: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Add a ``score`` and a 1-based ``rank`` (null if not sampled) to the output of ``weigh``.

    Samples ``percent`` of the rows with at least ``min_words``, rounded down. Ties go to the
    smaller id. The noise depends only on ``seed`` and the id, so sampling is deterministic. A null
    id is hashed as an empty string and loses every tie. Duplicate rows are ranked separately, and
    the cutoff may fall between them. Empty input yields no rows.
    """
    is_eligible = F.col("n_words") >= min_words
    scored = weights.withColumn("score", F.col("weight") + _gumbel_noise(seed))
    scored, metrics = save_with_metrics(scored, staged, n=F.count_if(is_eligible))
    return rank_top_n(scored, percent * metrics["n"] // 100, is_eligible)


def filter_sampled(documents: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` was sampled, with all columns. The id match is null-safe."""
    sampled_ids = staged(ranked.filter("rank IS NOT NULL").select("doc_id"))
    rows = documents.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("id")
    )
    candidates = BloomFilter.of(sampled_ids, "doc_id").passing(rows, "id")
    return candidates.join(sampled_ids, F.expr("id <=> doc_id"), "left_semi").select(
        "row.*"
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / 2.0**32
    return F.floor(-UNITS_PER_NAT * F.log(-F.log(uniform)))
