"""A compression-based text quality classifier.

One zstandard dictionary is trained on good text and one on bad text. A text's *gap* is its
compressed size with the bad dictionary minus its compressed size with the good one, per byte of
text. A logistic regression, fitted on labelled texts held out from the dictionaries, converts the
gap to a probability. It also corrects for very short or highly compressible texts, whose gap is
near zero regardless of quality.

Texts are compressed in short chunks. Otherwise a long text's own history would soon outweigh the
dictionary, and only its beginning would affect the score.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.sampling import sample_rows
from linkloom.llm.tasks import apply_text_udf, sanitize_text
from linkloom.operators.lineage import staged
from linkloom.operators.ordering import top_k

CHUNK_BYTES = 512
COMPRESSION_LEVEL = 3
# Smoothing added to the text length when normalizing sizes, so one byte can't dominate a short text.
EXTRA_BYTES = 100
FEATURES_TYPE = "struct<gap: double, compressed: double, shortness: double>"


@dataclass(frozen=True)
class QualityModel:
    """The two compression dictionaries and the calibration: one weight per feature, then a bias.

    Null text is scored as empty text, which has a gap of 0.
    """

    bad: bytes
    good: bytes
    calibration: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)

    def evidence(self, text: Column | str) -> Column:
        """Compute the features of the full text: ``gap``, ``compressed`` and ``shortness``.

        ``compressed`` is the normalized compressed size with the good dictionary.
        """
        return apply_text_udf(self._evidence, FEATURES_TYPE, text)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good."""
        return apply_text_udf(self._scores, "double", text)

    def _evidence(self, texts: pa.Array) -> list[tuple[float, ...]]:
        compressors = (_build_compressor(self.bad), _build_compressor(self.good))
        features = []
        for text in texts.cast(pa.binary()).to_pylist():
            chunks = _split_into_chunks(text)
            bad_size, good_size = (
                sum(map(len, map(compressor.compress, chunks)))
                for compressor in compressors
            )
            sizes = bad_size - good_size, good_size, EXTRA_BYTES
            features.append(tuple(size / (len(text) + EXTRA_BYTES) for size in sizes))
        return features

    def _scores(self, texts: pa.Array) -> np.ndarray:
        *weights, bias = self.calibration
        return _sigmoid(np.multiply(self._evidence(texts), weights).sum(1) + bias)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_lines: int = 30_000,
    dictionary_bytes: tuple[int, int] = (1 << 14, 1 << 16),
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Each class uses at most ``max_examples`` documents, and at most ``max_lines`` of their lines
    train its dictionary; both are sampled by hash. ``dictionary_bytes`` is (bad, good), and the
    good dictionary is larger because good text is more varied. Other labels, null ids, duplicates
    and other columns are ignored. If either class has no examples, as with empty input, every text
    is scored with the smoothed prior of the good class.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL").select("doc_id", "quality")
    bad_labels, good_labels = (
        sample_rows(valid_labels.filter(F.col("quality") == y), max_examples)
        for y in (0, 1)
    )
    labelled_texts = documents.select("doc_id", "text").join(
        F.broadcast(bad_labels.union(good_labels)), "doc_id"
    )
    examples = staged(
        labelled_texts.select("quality", sanitize_text().alias("text")).distinct()
    )

    is_calibration = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    samples = _sample_lines(examples.filter(~is_calibration), max_lines)
    model = QualityModel(*map(_train_dictionary, samples, dictionary_bytes))
    calibration_set = examples.filter(is_calibration).select(
        model.evidence("text").alias("evidence"), "quality"
    )
    calibration_set = np.array(
        sorted(calibration_set.select("evidence.*", F.lit(1), "quality").collect())
    ).reshape(-1, 5)
    return replace(
        model,
        calibration=tuple(
            _fit_logistic(calibration_set[:, :-1], calibration_set[:, -1])
        ),
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return rows whose ``text`` scores at least ``min_score``, unchanged and with duplicates."""
    return documents.filter(model.score("text") >= min_score)


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    ]


def _sample_lines(examples: DataFrame, max_lines: int) -> list[bytes]:
    """Sample bad and good training text from lines, or chunks of long lines, unique to one example.

    This excludes boilerplate, which would bias every text containing it towards one dictionary.
    """
    lines = F.explode(
        F.array_distinct(F.regexp_extract_all("text", F.lit(".{1,256}"), 0))
    )
    line_counts = (
        examples.select("quality", lines.alias("line"))
        .groupBy("line")
        .agg(F.min("quality").alias("quality"), F.count("*").alias("n"))
    )
    sample = top_k(
        line_counts.filter("n = 1"), ["quality"], [F.xxhash64("line")], max_lines
    )
    rows = sample.toArrow().sort_by("place").to_pylist()
    return [
        "\n".join(row["line"] for row in rows if row["quality"] == y).encode()
        for y in (0, 1)
    ]


def _train_dictionary(text: bytes, size: int) -> bytes:
    """Train a dictionary, falling back to the raw text if there is too little to train on."""
    try:
        return zstandard.train_dictionary(
            size, _split_into_chunks(text), k=50, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return text[:size]


@lru_cache(maxsize=4)
def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # Omit the dictionary id and content size so that both compressors write the same frame header.
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights by Platt scaling, whose soft targets keep them finite.

    The last feature must be the constant 1, for the intercept.
    """
    n_good, n_bad = labels.sum(), (1 - labels).sum()
    weights = np.zeros(features.shape[1])
    weights[-1] = np.log((n_good + 1) / (n_bad + 1))
    if not n_good or not n_bad:
        return weights
    targets = np.where(labels == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (np.logaddexp(0, logits) - targets * logits).sum()

    for _ in range(40):
        probabilities = _sigmoid(features @ weights)
        hessian = features.T * (probabilities * (1 - probabilities)) @ features
        step = np.linalg.pinv(hessian) @ (features.T @ (probabilities - targets))
        weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=loss
        )
    return weights
