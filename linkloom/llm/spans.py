"""Utilities for matching, formatting and redacting text spans.

A span has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: bigint, end: bigint, kind: string>>"


class Span(NamedTuple):
    start: int
    end: int
    kind: str


SpanFinder = Callable[[pa.Array], list[list[Span]]]


@dataclass(frozen=True)
class Rule:
    """A rule selecting the leftmost, non-overlapping ``pattern`` matches that pass ``accepts``.

    ``hint`` is a prefilter regex that must match every text containing such a match. It is applied to
    a whole batch at once, so most texts are never converted to Python strings. ``value_group`` is the
    capture group to redact.
    """

    kind: str
    pattern: str
    hint: str
    accepts: Callable[[regex.Match], bool] = bool
    value_group: int = 0


def find_rule_spans(
    texts: pa.Array, rules: Sequence[Rule], values_only: bool = False
) -> list[list[Span]]:
    """Return each text's spans, ordered by rule and then start. Different rules may overlap."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for rule in rules:
        group = rule.value_group if values_only else 0
        for row in np.flatnonzero(pc.match_substring_regex(texts, rule.hint)):
            matches = filter(
                rule.accepts, regex.finditer(rule.pattern, texts[row].as_py())
            )
            spans[row] += [Span(*match.span(group), rule.kind) for match in matches]
    return spans


def merged(spans: Iterable[Span]) -> list[Span]:
    """Sort spans and merge overlapping ones, keeping the kind of the first."""
    result: list[Span] = []
    for span in sorted(spans):
        if result and span.start < result[-1].end:
            result[-1] = result[-1]._replace(end=max(span.end, result[-1].end))
        else:
            result.append(span)
    return result


def filter_uncovered_spans(
    spans: Iterable[Span], known_spans: Iterable[Span]
) -> list[Span]:
    """Return the spans that are not fully covered by ``known_spans``."""
    covered_ranges = merged(known_spans)

    def is_covered(span: Span) -> bool:
        index = bisect_left(covered_ranges, (span.start + 1,))
        return index > 0 and span.end <= covered_ranges[index - 1].end

    return [span for span in spans if not is_covered(span)]


def redact(find: SpanFinder, texts: pa.Array) -> list[str]:
    """Replace each span returned by ``find`` with a placeholder such as ``[EMAIL]``."""
    redacted = []
    for text, spans in zip(texts.to_pylist(), find(texts)):
        parts, prev_end = [], 0
        for start, end, kind in merged(spans):
            parts += [text[prev_end:start], f"[{kind.upper()}]"]
            prev_end = end
        redacted.append("".join(parts) + text[prev_end:])
    return redacted


def filter_spans_by_kind(spans: Column | str, kinds: Sequence[str]) -> Column:
    """Filter a spans column to the given kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format a spans column as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")
