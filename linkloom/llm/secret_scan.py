"""Credential detection using known patterns and a statistical model of random strings.

Two character-level Markov models are trained on labelled samples, one on random strings and one on
ordinary identifiers. A segment of key characters is flagged if its log-likelihood ratio is high.
Unlike an entropy threshold, this doesn't flag long words, paths or ``camelCaseNames``. Every token
(a run of key characters, of any length) is searched for its highest-scoring segments, so a key
embedded in a path is still detected.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import segment_sums
from linkloom.llm.spans import (
    SPANS_TYPE,
    Rule,
    Span,
    merged,
    filter_uncovered_spans,
    redact,
    find_rule_spans,
)
from linkloom.llm.tasks import map_text_batches, apply_text_udf
from linkloom.llm.words import concat_text_bytes, translate_bytes

# Match assignments to credential-like names, AWS access key IDs and long hexadecimal strings.
_SECRET_NAME_PATTERN = "(password|passwd|secret|token|api_?key)"
RULES = (
    Rule(
        "assign",
        rf"""(?ai){_SECRET_NAME_PATTERN}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        f"(?i){_SECRET_NAME_PATTERN}",
        lambda match: len(match[2]) >= 6,
        value_group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA", lambda match: len(match[0]) >= 20),
    Rule("hex", "[0-9a-f]{24,}", "[0-9a-f]{24}"),
)
RULE_KINDS = [rule.kind for rule in RULES]
RANDOM_KIND = "random"
MIN_LOG_RATIO = 22.0

KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
_FIRST_PUNCTUATION_INDEX = KEY_CHARACTERS.index("+")
_BOUNDARY_SYMBOL = len(KEY_CHARACTERS)
_N_SYMBOLS = _BOUNDARY_SYMBOL + 1
_BYTE_TO_SYMBOL = bytes(
    KEY_CHARACTERS.find(chr(byte)) % _N_SYMBOLS for byte in range(256)
)
# Pseudocount that weights the estimate from the next lower-order n-gram model.
_SMOOTHING = 30.0
# Probability floors in ordinary text for each lowercase letter, uppercase letter or digit, and
# punctuation mark. Without them, an unseen foreign word or a lone plus would be flagged as a key.
_MIN_PROBABILITIES = np.repeat([0.002, 0.000_005, 0.02, 0], [26, 36, 4, 1])
# Extend a key over a token prefix or suffix of up to this length, such as an issuer prefix.
_AFFIX_LENGTH = 8


@dataclass(frozen=True)
class SecretModel:
    """Per-trigram log-likelihood ratios (random over ordinary) and the detection threshold."""

    log_ratios: np.ndarray
    min_log_ratio: float

    def spans(self, text: Column | str) -> Column:
        """Return the spans of all secrets in the text, sorted by start and then by ``RULES`` order.

        All rule matches are included, and detected keys they don't fully cover are added as
        ``random``. Null or empty text has no spans. Rows are scanned independently: duplicates get
        identical spans, other columns are ignored, and empty input produces no rows.
        """
        return apply_text_udf(self.find, SPANS_TYPE, text)

    def redacted(self, text: Column | str) -> Column:
        """Replace each secret value with a placeholder, keeping its name. Nulls are preserved."""
        redact_batch = partial(redact, partial(self.find, values_only=True))
        return F.when(F.isnotnull(text), apply_text_udf(redact_batch, "string", text))

    def find(self, texts: pa.Array, values_only: bool = False) -> list[list[Span]]:
        """Compute ``spans`` for a batch. With ``values_only``, assignments span only the value."""
        return [
            sorted(
                rule_spans + filter_uncovered_spans(key_spans, rule_spans),
                key=lambda span: span.start,
            )
            for rule_spans, key_spans in zip(
                find_rule_spans(texts, RULES, values_only), self._random_keys(texts)
            )
        ]

    def score(self, strings: pa.Array) -> np.ndarray:
        """Return each string's log-likelihood ratio (natural log, random over ordinary)."""
        trigrams, offsets = _extract_trigrams(strings)
        return segment_sums(self.log_ratios[trigrams], offsets)

    def _random_keys(self, texts: pa.Array) -> list[list[Span]]:
        data, offsets = concat_text_bytes(texts, before=b" ", after=b" ")
        symbols = translate_bytes(data, _BYTE_TO_SYMBOL)
        ratios = self.log_ratios[_encode_trigrams(symbols)]
        boundaries = np.flatnonzero(symbols == _BOUNDARY_SYMBOL)
        # Prefilter by the maximum subarray sum ending at each character, so few tokens need a scan.
        ratios[boundaries] = -10 * self.min_log_ratio
        prefix_sums = np.cumsum(ratios)
        is_candidate = (
            prefix_sums - np.minimum.accumulate(prefix_sums)
            >= 0.999 * self.min_log_ratio
        )
        token_indices = np.unique(
            np.searchsorted(
                boundaries, np.flatnonzero(is_candidate & (symbols != _BOUNDARY_SYMBOL))
            )
        )

        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        continuation_offsets = np.flatnonzero(data >> 6 == 2)
        for start, end in zip(
            boundaries[token_indices - 1] + 1, boundaries[token_indices]
        ):
            row = np.searchsorted(offsets, start) - 1
            delimiters = (
                np.flatnonzero(symbols[start - 1 : end + 1] >= _FIRST_PUNCTUATION_INDEX)
                - 1
            )
            for segment in find_best_segments(
                ratios[start:end].tolist(), self.min_log_ratio
            ):
                byte_offsets = np.append(
                    offsets[row] + 1, start + _expand_segment(*segment, delimiters)
                )
                text_start, span_start, span_end = (
                    byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
                ).tolist()
                spans_by_row[row].append(
                    Span(span_start - text_start, span_end - text_start, RANDOM_KIND)
                )
        return list(map(merged, spans_by_row))


def find_best_segments(
    ratios: list[float], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield the start and end of the segments whose sums exceed ``threshold`` by the most.

    A segment ends at its peak sum, once the running sum drops to zero or by the threshold.
    """
    start = end = 0
    running_sum = peak_sum = 0.0
    for position, ratio in enumerate([*ratios, -np.inf], 1):
        running_sum += ratio
        if running_sum > peak_sum:
            peak_sum, end = running_sum, position
        elif running_sum <= max(peak_sum - threshold, 0):
            if peak_sum >= threshold:
                yield start, end
            start, running_sum, peak_sum = position, 0.0, 0.0


def _expand_segment(start: int, end: int, delimiters: np.ndarray) -> np.ndarray:
    """Expand a segment to the nearest ``delimiters``, the first and last of which bound its token.

    The last two characters may score as random only because they follow the key, so they don't
    extend the segment into the next word.
    """
    trimmed_end = max(end - 3, start + 1)
    start = delimiters[np.searchsorted(delimiters, start, "right") - 1] + 1
    end = delimiters[np.searchsorted(delimiters, trimmed_end)]
    return np.where(
        [start <= _AFFIX_LENGTH, delimiters[-1] - end <= _AFFIX_LENGTH],
        [0, delimiters[-1]],
        [start, end],
    )


def train_secret_model(
    samples: DataFrame, min_log_ratio: float = MIN_LOG_RATIO
) -> SecretModel:
    """Train both Markov models on ``samples`` with columns ``text`` and ``is_random``.

    A lower ``min_log_ratio`` detects more short keys but produces more false positives. Samples with
    a null text or label are ignored, as are other columns, and duplicates are counted each time. If
    either label is absent, as with empty input, the model detects only rule matches.
    """
    if min_log_ratio <= 0:
        raise ValueError("The least log-likelihood ratio must be positive")

    def count_trigrams(batch: pa.RecordBatch) -> dict:
        trigrams, offsets = _extract_trigrams(batch["text"])
        labels = np.repeat(
            batch["is_random"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        flat_indices, counts = np.unique(
            labels * _N_SYMBOLS**3 + trigrams, return_counts=True
        )
        return {"cell": flat_indices, "n": counts}

    batch_counts = map_text_batches(
        samples.select("text", "is_random").dropna(),
        count_trigrams,
        "cell int, n bigint",
    )
    totals = batch_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((2, _N_SYMBOLS, _N_SYMBOLS, _N_SYMBOLS))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    if not all(label_counts.any() for label_counts in counts):
        return SecretModel(np.zeros(_N_SYMBOLS**3), min_log_ratio)
    ordinary_probs, random_probs = map(_transition_probabilities, counts)
    ordinary_probs = (
        1 - _MIN_PROBABILITIES.sum()
    ) * ordinary_probs + _MIN_PROBABILITIES
    return SecretModel(np.log(random_probs / ordinary_probs).ravel(), min_log_ratio)


def _extract_trigrams(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded trigram for each key character, and the offsets of each string."""
    data, offsets = concat_text_bytes(strings, before=b" ")
    symbols = translate_bytes(data, _BYTE_TO_SYMBOL)
    key_positions = np.flatnonzero(symbols != _BOUNDARY_SYMBOL)
    return _encode_trigrams(symbols)[key_positions], np.searchsorted(
        key_positions, offsets
    )


def _encode_trigrams(symbols: np.ndarray) -> np.ndarray:
    """Encode each symbol and the previous two as one integer, padding at token boundaries."""
    prev1 = np.roll(symbols, 1)
    prev2 = np.where(prev1 == _BOUNDARY_SYMBOL, prev1, np.roll(symbols, 2)).astype(
        np.int32
    )
    return (prev2 * _N_SYMBOLS + prev1) * _N_SYMBOLS + symbols


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    probs = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
    for ngram_counts in (counts.sum((0, 1)), counts.sum(0), counts):
        probs = (ngram_counts + _SMOOTHING * probs) / (
            ngram_counts.sum(-1, keepdims=True) + _SMOOTHING
        )
    return probs
