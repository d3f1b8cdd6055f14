"""Detect personal data (PII) with regex rules for fixed formats and a trained tagger for the rest.

The tagger is a conditional random field over word shapes and a few cue words. It is trained on a
small table of labelled texts, and each task decodes its own batches of documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.crf import ChainCrf
from linkloom.llm.spans import (
    SPANS_TYPE,
    Rule,
    Span,
    filter_uncovered_spans,
    redact,
    find_rule_spans,
)
from linkloom.llm.tasks import apply_text_udf, sanitize_text
from linkloom.llm.word_shapes import FEATURE_BITS, Tokens

# BIO encoding: 0 is outside any span; for kind k, 2k + 1 begins a span and 2k + 2 continues it.
OUTSIDE_LABEL = 0
MAX_EXAMPLE_CHARS = 1000
# Minimum count and share of a word's occurrences in or just before a span to make it a cue word.
MIN_CUE_COUNT = 5
MIN_CUE_SHARE = 0.4


def _extract_digits(match: regex.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def _is_ip_address(match: regex.Match) -> bool:
    return all(float(octet) <= 255 for octet in match[0].split("."))


def _is_card_number(match: regex.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: regex.Match) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# Fixed-format rules. (*SKIP) changes no matches; it keeps search linear on long non-matching runs.
RULES = (
    Rule("email", r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "@"),
    Rule(
        "ip",
        r"[0-9]+(*SKIP)(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"\.[0-9]+\.[0-9]",
        _is_ip_address,
    ),
    Rule(
        "card", r"[0-9](?:[\x20-]?[0-9])+", r"[0-9]([\x20-]?[0-9]){12}", _is_card_number
    ),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _is_phone_number),
)
RULE_KINDS = [rule.kind for rule in RULES]


@dataclass(frozen=True)
class PersonalDataModel:
    """A CRF tagger with the span ``kinds`` that its labels encode and its cue word hashes."""

    crf: ChainCrf
    kinds: list[str]
    cues: np.ndarray

    def spans(self, text: Column | str) -> Column:
        """Return the personal data spans in the full text, ordered by kind and then by start.

        All ``RULES`` matches come first, followed by the tagger's spans that they do not already
        cover. Null or empty text has no spans. Rows are processed independently: duplicates get
        identical spans, other columns are ignored, and empty input produces no rows.
        """
        return apply_text_udf(self.find, SPANS_TYPE, text)

    def redacted(self, text: Column | str) -> Column:
        """Replace each span in the text with a redaction marker. Nulls are preserved."""
        return F.when(
            F.isnotnull(text),
            apply_text_udf(partial(redact, self.find), "string", text),
        )

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Find the spans in a batch of texts, as described in ``spans``."""
        return [
            rule_spans
            + sorted(
                filter_uncovered_spans(tagged_spans, rule_spans),
                key=lambda span: span.kind,
            )
            for rule_spans, tagged_spans in zip(
                find_rule_spans(texts, RULES), self.tag(texts)
            )
        ]

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans from the tagger's most likely label sequence for each text."""
        tokens = Tokens.of(texts)
        labels = self.crf.decode(tokens.features(self.cues), tokens.lines)
        kind_ids = (labels - 1) // 2
        is_continuation = np.append(
            (labels % 2 == 0) & (kind_ids == np.roll(kind_ids, 1)), False
        )
        is_continuation[tokens.lines] = False
        first_tokens = np.flatnonzero((labels != OUTSIDE_LABEL) & ~is_continuation[:-1])
        last_tokens = np.flatnonzero((labels != OUTSIDE_LABEL) & ~is_continuation[1:])
        rows, starts = tokens.places(tokens.starts[first_tokens])
        _, ends = tokens.places(tokens.ends[last_tokens])
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for row, start, end, kind_id in zip(
            rows, starts.tolist(), ends.tolist(), kind_ids[first_tokens]
        ):
            spans[row].append(Span(start, end, self.kinds[kind_id]))
        return spans


def train_personal_data_model(
    examples: DataFrame, max_examples: int = 10_000, dropout: float = 0.0
) -> PersonalDataModel:
    """Train the tagger on short labelled examples, each a ``text`` with all of its ``spans``.

    At most ``max_examples`` distinct rows are sampled by hash. A text longer than
    ``MAX_EXAMPLE_CHARS`` characters raises an error. Null text is treated as empty, and null or
    incomplete spans are ignored. If there are no training spans, only the rules produce matches.

    A ``dropout`` such as 0.4 masks some of the features during training. This improves recall on
    unseen formats at the cost of more false positives.
    """
    length_error = F.raise_error(
        f"Cut examples into texts of at most {MAX_EXAMPLE_CHARS} characters"
    )
    text = F.when(F.length("text") > MAX_EXAMPLE_CHARS, length_error).otherwise(
        sanitize_text()
    )
    distinct_examples = examples.select(text.alias("text"), "spans").distinct()
    table = (
        distinct_examples.orderBy(F.xxhash64("text", "spans"))
        .limit(max_examples)
        .toArrow()
    )
    spans = [
        [Span(**span) for span in row_spans or [] if span and None not in span.values()]
        for row_spans in table["spans"].to_pylist()
    ]
    kinds = sorted({span.kind for row_spans in spans for span in row_spans})
    tokens = Tokens.of(table["text"].combine_chunks())
    labels = _label_tokens(tokens, spans, kinds)
    cues = _find_cue_words(tokens, labels)
    shape = (1 << FEATURE_BITS, 2 * len(kinds) + 1)
    crf = ChainCrf.fit(
        tokens.features(cues), labels, tokens.lines, shape, dropout=dropout
    )
    return PersonalDataModel(crf, kinds, cues)


def _label_tokens(
    tokens: Tokens, spans: list[list[Span]], kinds: list[str]
) -> np.ndarray:
    rows, starts = tokens.places(tokens.starts)
    position_keys = rows << 32 | starts
    labels = np.full(len(position_keys), OUTSIDE_LABEL)
    for row, row_spans in enumerate(spans):
        for span in row_spans:
            start, end = np.searchsorted(
                position_keys, [row << 32 | span.start, row << 32 | span.end]
            )
            labels[start:end] = 2 * kinds.index(span.kind) + 1
            labels[start + 1 : end] += 1
    return labels


def _find_cue_words(tokens: Tokens, labels: np.ndarray) -> np.ndarray:
    """Return hashes of words that often occur in or just before a span, e.g. "Mrs" or "Street"."""
    is_near_span = np.any(
        [np.roll(labels, -lookahead) != OUTSIDE_LABEL for lookahead in range(4)], axis=0
    )
    words, word_indices, counts = np.unique(
        tokens.words(), return_inverse=True, return_counts=True
    )
    near_span_counts = np.bincount(word_indices[is_near_span], minlength=len(words))
    return words[
        (near_span_counts >= MIN_CUE_COUNT)
        & (near_span_counts >= MIN_CUE_SHARE * counts)
    ]
