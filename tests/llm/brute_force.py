"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import product

import pyarrow as pa

from linkloom.llm.latent_space import N_TERMS, Passages


def find_connected_components(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {n: n for n in ids}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def iter_bit_contexts(text: str | None, depth: int) -> Iterator[tuple[str, bytes, int]]:
    """Yield (bit prefix, context newest first, bit) for each bit of a text and its terminator."""
    data = b"\xff" * depth + (text or "").encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        for n in range(8):
            yield bits[:n], data[pos - depth : pos][::-1], int(bits[n])


def log_weighted(events: list[tuple[bytes, int]]) -> float:
    """Compute the context tree weighting (CTW) log probability of the bits from its definition."""
    bit_counts = [0, 0]
    log_estimate = 0.0
    children = defaultdict(list)
    for context, bit in events:
        log_estimate += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return log_estimate
    low, high = sorted([log_estimate, sum(map(log_weighted, children.values()))])
    return high + math.log1p(math.exp(low - high)) - math.log(2)


def context_tree_score(
    training_texts: list[str | None], text: str | None, depth: int
) -> float:
    trees = defaultdict(list)
    for training_text in training_texts:
        for prefix, context, bit in iter_bit_contexts(training_text, depth):
            trees[prefix].append((context, bit))
    return sum(
        log_weighted([*trees[prefix], (context, bit)]) - log_weighted(trees[prefix])
        for prefix, context, bit in iter_bit_contexts(text, depth)
    ) / math.log(10)


def find_expected_leaks(
    texts: list[str], items: list[str], idf
) -> list[tuple[int, int, bool]]:
    """Return (text index, item index, is reordered) for each leaked item of eight or more words."""
    words = {
        text: Passages.of(pa.array([text])).words.tolist() for text in texts + items
    }
    pairs = product(enumerate(texts), enumerate(items))
    kinds = (
        (a, b, classify_leak(words[text], words[item], idf))
        for (a, text), (b, item) in pairs
    )
    return [(a, b, kind == "reordered") for a, b, kind in kinds if kind]


def classify_leak(text: list[int], item: list[int], idf) -> str | None:
    """Classify an item's leak under the default rules by checking every shift and skip-gram."""

    def idf_weight(words: Iterable[int]) -> float:
        return sum(float(idf[word % N_TERMS]) for word in words)

    def lcs_score(matches: list[tuple[int, int]], score_fn) -> float:
        best = {}
        for i, j in sorted(matches, key=lambda match: (match[0], -match[1])):
            prefix_scores = (score for end, score in best.items() if end < j)
            best[j] = score_fn([item[i]]) + max(prefix_scores, default=0)
        return max(best.values(), default=0)

    def get_skipgrams(words: list[int]) -> dict[tuple, tuple]:
        candidates = product(range(len(words)), (1, 2, 3), (1, 2, 3))
        triples = [
            (i, i + a, i + a + b) for i, a, b in candidates if i + a + b < len(words)
        ]
        return {triple: tuple(words[i] for i in triple) for triple in triples}

    def get_shared_words(left: list[int], right: list[int]) -> list[int]:
        right_grams = set(get_skipgrams(right).values())
        positions = {
            i
            for triple, gram in get_skipgrams(left).items()
            if gram in right_grams
            for i in triple
        }
        return [left[i] for i in positions]

    n, slack = len(item), max(32, len(item) // 2)
    all_matches = [
        (i, j)
        for i, word in enumerate(item)
        for j, other in enumerate(text)
        if word == other
    ]
    for shift in range(-16 * max((n - 17) // 16, 0), max(len(text) - 16, 1), 16):
        matches = [(i, j) for i, j in all_matches if abs(j - i - shift) <= slack]
        window = text[max(shift - slack, 0) : shift + n + slack]
        has_answer = any(
            window[pos : pos + 4] == item[-4:] for pos in range(len(window))
        )
        question_matches = [(i, j) for i, j in matches if i < n - 4]
        if lcs_score(matches, len) >= 8 and (
            lcs_score(matches, idf_weight) >= 0.6 * idf_weight(item)
            or any(
                i + 13 <= n and item[i : i + 13] == text[j : j + 13] for i, j in matches
            )
            or (
                has_answer
                and lcs_score(question_matches, idf_weight)
                >= 0.4 * idf_weight(item[:-4])
            )
        ):
            return "in order"
    shared = min(
        get_shared_words(item, text), get_shared_words(text, item), key=idf_weight
    )
    return (
        "reordered"
        if len(shared) >= 8 and idf_weight(shared) >= 0.7 * idf_weight(item)
        else None
    )
