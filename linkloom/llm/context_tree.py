"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions. Each decision has a tree over the preceding bytes,
where the node for a d-byte context counts the zeros and ones seen after it. A node's weighted
probability is the mean of its Krichevsky-Trofimov estimate and the product of its children's
weighted probabilities, which mixes over all choices of context length. A bit's probability is the
ratio of the root's weighted probability with and without it. Counts are frozen after training, so a
text's score doesn't depend on other texts.

An n-gram is a byte and its context, packed into one integer with the oldest byte most significant.
N-grams are sharded by two bytes of context, and skewed contexts are split further by the third. The
two-byte context nodes form a table that is distributed to the shards. Only the two levels above it,
at most 257 * 255 nodes, are collected to the driver, so the model can grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.key_tables import MAX_FREQUENT_KEYS, count_keys, sum_over_keys
from linkloom.llm.tasks import map_groups
from linkloom.llm.words import concat_text_bytes
from linkloom.operators.lineage import staged

# This byte never occurs in UTF-8. It terminates every text and pads the first byte's context.
BOUNDARY_BYTE = b"\xff"
SHARD_DEPTH = 2
GRAMS_PER_SHARD = 10_000
_NODE_COLUMNS = ("key", "zeros", "ones", "log_below")


@dataclass(frozen=True)
class TreeLevel:
    """The context tree nodes at one depth, sorted by ``keys``.

    A key packs the context, a leading 1 bit and the current byte's preceding bits. ``log_below`` is
    the log of the product of the children's weighted probabilities.
    """

    depth: int
    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_below: np.ndarray | None = None

    @classmethod
    def summed(cls, depth: int, keys: np.ndarray, *columns: np.ndarray) -> TreeLevel:
        """Build a level by summing the rows that share their last ``depth`` bytes of context."""
        keys, inverse = np.unique(_truncate_context(keys, depth), return_inverse=True)
        return cls(depth, keys, *(np.bincount(inverse, column) for column in columns))

    @cached_property
    def above(self) -> TreeLevel:
        """The parent level, whose contexts are one byte shorter."""
        log_weighted = self._log_estimates
        if self.log_below is not None:
            log_weighted = np.logaddexp(log_weighted, self.log_below) - math.log(2)
        return TreeLevel.summed(
            self.depth - 1, self.keys, self.zeros, self.ones, log_weighted
        )

    def predict(
        self, keys: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        """Return each bit's probability at this depth, given its probability one level deeper."""
        if not len(self.keys):
            return child_probs
        keys = _truncate_context(keys, self.depth)
        node_idx = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        zeros = self.zeros[node_idx]
        ones = self.ones[node_idx]
        probs = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        if self.log_below is not None:
            mix_weight = np.exp(-np.logaddexp(0, self.log_below - self._log_estimates))[
                node_idx
            ]
            probs = mix_weight * probs + (1 - mix_weight) * child_probs
        return np.where(self.keys[node_idx] == keys, probs, child_probs)

    @cached_property
    def _log_estimates(self) -> np.ndarray:
        log_numerator = _log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5)
        return (
            log_numerator - _log_gamma(self.zeros + self.ones + 1) - math.log(math.pi)
        )


@dataclass(frozen=True)
class ContextTreeModel:
    """Materialised counts ``n`` per n-gram ``key``, plus the two- and one-byte context nodes."""

    depth: int
    fold_case: bool
    grams: DataFrame
    middle: DataFrame
    top: TreeLevel

    def score(
        self,
        documents: DataFrame,
        max_frequent: int = MAX_FREQUENT_KEYS,
        was_learned: Column | None = None,
    ) -> DataFrame:
        """Return ``score`` (log10 probability of ``text``) and ``bits_per_byte`` per ``doc_id``.

        The end of a text counts as one extra byte, so null and empty texts are scored too. Rows
        with the same id, including null, are scored as one document. Other columns are ignored.

        ``was_learned`` optionally flags training rows so that their n-grams aren't recounted. It
        doesn't affect scores, except that a flagged text with an uncounted n-gram scores NaN.
        """
        extract_ngrams = partial(_extract_ngrams, self.depth, self.fold_case)
        train_ngrams = self.grams.withColumn("wanted", F.lit(0))
        new_docs = documents
        if was_learned is not None:
            train_ngrams = train_ngrams.withColumn("wanted", F.col("n"))
            new_docs = documents.filter(~was_learned.eqNullSafe(True))
        ngrams = train_ngrams.union(
            count_keys(new_docs, extract_ngrams).selectExpr(
                "key", "0L AS n", "n AS wanted"
            )
        )
        ngrams = staged(ngrams.groupBy("key").sum("n", "wanted").toDF(*ngrams.columns))
        predict = partial(_compute_code_lengths, self.depth, self.top)
        code_lengths = staged(
            _apply_per_shard(
                ngrams, predict, "key bigint, n bigint, bits double", self.middle
            )
        )
        totals = sum_over_keys(
            documents, extract_ngrams, code_lengths, {"bits": math.nan}, max_frequent
        )
        return totals.select(
            "doc_id",
            (-math.log10(2) * F.col("bits")).alias("score"),
            F.expr("bits / n_keys AS bits_per_byte"),
        )


def train_context_tree(
    documents: DataFrame, depth: int = 4, fold_case: bool = False
) -> ContextTreeModel:
    """Train a model on the full ``text`` of every row, with contexts of up to ``depth`` bytes.

    ``fold_case`` lowercases A-Z in both training and scoring. Null texts are treated as empty, and
    duplicate rows are counted each time. With no training rows, every byte costs 8 bits.
    """
    if not SHARD_DEPTH <= depth <= 6:
        raise ValueError(f"The depth must be from {SHARD_DEPTH} to 6 bytes")
    ngrams = staged(count_keys(documents, partial(_extract_ngrams, depth, fold_case)))
    middle = staged(_aggregate_nodes(ngrams, partial(_compute_middle_nodes, depth)))
    top = (
        _aggregate_nodes(middle, partial(_compute_top_nodes, depth))
        .toArrow()
        .sort_by("key")
    )
    top_level = TreeLevel(
        SHARD_DEPTH - 1, *(column.to_numpy() for column in top.columns)
    )
    return ContextTreeModel(depth, fold_case, ngrams, middle, top_level)


def _extract_ngrams(
    depth: int, fold_case: bool, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.ascii_lower(texts) if fold_case else texts
    data, bounds = concat_text_bytes(
        texts, before=BOUNDARY_BYTE * 7, after=BOUNDARY_BYTE
    )
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=(1,)).astype(np.int64)
    is_ngram = np.ones(len(windows), bool)
    is_ngram[bounds[1:-1, None] - np.arange(1, 8)] = False
    return _truncate_context(windows[is_ngram], depth), bounds - 7 * np.arange(
        len(bounds)
    )


def _truncate_context(keys: np.ndarray, depth: int) -> np.ndarray:
    return keys & (1 << 8 * (depth + 1)) - 1


def _apply_per_shard(
    ngrams: DataFrame, transform: Callable, schema: str, middle: DataFrame | None = None
) -> DataFrame:
    """Apply ``transform`` to each shard, including its contexts' ``middle`` nodes if given."""
    context = (
        F.shiftright("key", 8).bitwiseAND((1 << 8 * SHARD_DEPTH) - 1).alias("context")
    )
    next_byte = F.shiftright("key", 8 * (SHARD_DEPTH + 1)).bitwiseAND(0xFF)
    n_salts = F.least(F.ceil(F.count("*") / GRAMS_PER_SHARD), F.lit(256)).alias(
        "n_pieces"
    )
    # Safe to broadcast: there are at most 65,536 two-byte contexts.
    contexts = F.broadcast(staged(ngrams.groupBy(context).agg(n_salts)))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.select("*", context).join(contexts, "context").withColumn("piece", salt)
        )

    salted = with_salt(ngrams, next_byte % F.col("n_pieces"))
    if middle is not None:
        replicated = with_salt(middle, F.expr("explode(sequence(0, n_pieces - 1))"))
        salted = salted.unionByName(replicated, allowMissingColumns=True)
    shard = F.pmod(
        F.hash("context", "piece"), F.lit(ngrams.count() // GRAMS_PER_SHARD + 1)
    )
    sharded = salted.withColumn("shard", shard).drop("context", "n_pieces", "piece")
    return map_groups(sharded, ["shard"], transform, schema)


def _aggregate_nodes(
    df: DataFrame, build_levels: Callable[[pa.RecordBatch], list[TreeLevel]]
) -> DataFrame:
    """Compute partial node statistics per shard and sum them by key."""

    def compute_partials(shard: pa.RecordBatch) -> dict:
        columns = [
            (level.keys, level.zeros, level.ones, level.log_below)
            for level in build_levels(shard)
        ]
        return dict(zip(_NODE_COLUMNS, map(np.concatenate, zip(*columns))))

    partials = _apply_per_shard(
        df, compute_partials, "key bigint, zeros double, ones double, log_below double"
    )
    return partials.groupBy("key").sum(*_NODE_COLUMNS[1:]).toDF(*_NODE_COLUMNS)


def _build_bit_level(
    depth: int, shard: pa.RecordBatch, bit_index: int
) -> tuple[np.ndarray, np.ndarray, TreeLevel]:
    """Return each n-gram's node key and bit, and the leaf level, for one of the 8 bit positions."""
    ngrams = shard["key"].to_numpy()
    counts = shard["n"].to_numpy()
    keys = ngrams & ~0xFF | (0x100 | ngrams & 0xFF) >> (8 - bit_index)
    bits = ngrams >> (7 - bit_index) & 1
    seen = np.flatnonzero(counts)
    ones = counts[seen] * bits[seen]
    return keys, bits, TreeLevel.summed(depth, keys[seen], counts[seen] - ones, ones)


def _compute_middle_nodes(depth: int, shard: pa.RecordBatch) -> list[TreeLevel]:
    levels = [_build_bit_level(depth, shard, bit_index)[-1] for bit_index in range(8)]
    if depth == SHARD_DEPTH:
        return [replace(level, log_below=np.zeros(len(level.keys))) for level in levels]
    for _ in range(depth - SHARD_DEPTH):
        levels = [level.above for level in levels]
    return levels


def _compute_top_nodes(depth: int, middle: pa.RecordBatch) -> list[TreeLevel]:
    return [_build_middle_level(depth, middle).above]


def _build_middle_level(depth: int, nodes: pa.RecordBatch) -> TreeLevel:
    *counts, log_below = (
        column.to_numpy() for column in nodes.select(_NODE_COLUMNS).sort_by("key")
    )
    return TreeLevel(SHARD_DEPTH, *counts, log_below if depth > SHARD_DEPTH else None)


def _compute_code_lengths(depth: int, top: TreeLevel, shard: pa.RecordBatch) -> dict:
    middle = _build_middle_level(depth, shard.filter(shard["n"].is_null()))
    shard = shard.filter(shard["n"].is_valid())
    query_idx = np.flatnonzero(shard["wanted"].to_numpy())
    code_lengths = np.zeros(len(query_idx))
    for bit_index in range(8):
        keys, bits, level = _build_bit_level(depth, shard, bit_index)
        keys = keys[query_idx]
        bits = bits[query_idx]
        probs = np.full(len(query_idx), 0.5)
        while level.depth > SHARD_DEPTH:
            probs = level.predict(keys, bits, probs)
            level = level.above
        for level in (middle, top, top.above):
            probs = level.predict(keys, bits, probs)
        code_lengths -= np.log2(probs)
    return {
        "key": shard["key"].take(query_idx),
        "n": shard["wanted"].take(query_idx),
        "bits": code_lengths,
    }


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma by Stirling's series, shifting the argument for about 12-digit accuracy."""
    shifted = values + 16
    series = (1 / 12 - (1 / 360 - 1 / (1260 * shifted**2)) / shifted**2) / shifted
    correction = np.log(np.prod(values + np.arange(16)[:, None], axis=0))
    return (
        (shifted - 0.5) * np.log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - correction
    )
