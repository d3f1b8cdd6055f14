import re
from collections import Counter, defaultdict
from random import Random

import pytest

from linkloom.llm.common_terms import (
    find_common_prefixes,
    find_common_terms,
    count_terms,
)
from linkloom.llm.divergence import profile_sources
from tests.compare import assert_same_rows, to_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose, table, words

DOCUMENT_SCHEMA = "lang string, source string, text string"


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_report(
    rows: list[tuple], min_documents: int, k: int, smoothing: int = 5
) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        counts[lang or ""][source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))

    def compute_distribution(lang: str, term_counts: Counter) -> dict[bytes, int]:
        smoothed = {
            t: term_counts[t] + smoothing
            for t, n in doc_freqs[lang].items()
            if n >= min_documents
        }
        total = sum(smoothed.values())
        return {term: 1 + 10**9 * n // total for term, n in smoothed.items()}

    report = []
    for lang, sources in counts.items():
        lang_dist = compute_distribution(lang, sum(sources.values(), Counter()))
        source_dists = {
            source: compute_distribution(lang, term_counts)
            for source, term_counts in sources.items()
        }
        for source, p in source_dists.items():
            pairs = [
                (-sum(abs(p[t] - q[t]) for t in p), other)
                for other, q in source_dists.items()
                if other != source
            ]
            overrepresented = (
                t for t in p if sources[source][t] and p[t] > lang_dist[t]
            )
            top_terms = sorted(
                (lang_dist[t] - p[t], t.decode()) for t in overrepresented
            )[:k]
            for section, items in {"pair": sorted(pairs), "term": top_terms}.items():
                report += [
                    (lang, source, section, item, -v, rank)
                    for rank, (v, item) in enumerate(items, 1)
                ]
    return report


def make_skewed_rows() -> list[tuple]:
    """Generate rows with a third in one source and many terms that are prefixes of each other."""
    rng = Random(0)
    vocabulary = (
        words(rng, 150) + ["ab" * n for n in range(1, 20)] + ["é日本語" * 3, "abé"]
    )
    weights = [1 / rank for rank in rng.sample(range(3, 174), 171)]
    word_lists = (
        rng.choices(vocabulary, weights, k=12) + words(rng, 3) for _ in range(300)
    )
    texts = map(" ".join, word_lists)
    return [
        ("ab"[n % 4 // 3], f"s{n % 11 * (n % 3 > 0)}", text)
        for n, text in enumerate(texts)
    ]


def test_each_level_filters_prefixes_by_document_frequency(spark, monkeypatch):
    monkeypatch.setattr("linkloom.operators.sieve.MAX_WORDS", 1)
    rows = make_skewed_rows()
    levels = list(
        find_common_prefixes(count_terms(table(spark, DOCUMENT_SCHEMA, rows)), 5)
    )
    assert len(levels) == 5
    for level, prefixes_df in enumerate(levels):
        prefix_length, min_length = 4 << level, 2 << level if level else 0
        doc_freqs = Counter(
            (lang, prefix)
            for lang, _, text in rows
            for prefix in {
                term[:prefix_length]
                for term in extract_terms(text)
                if len(term) >= min_length
            }
        )
        expected = [(*key, n) for key, n in doc_freqs.items() if n >= 5]
        assert_same_rows(prefixes_df.select("lang", "prefix", "n_documents"), expected)


def test_term_counts_once_per_document_regardless_of_length(spark):
    rows = [("x", "s", "once " * 50), *[("x", "s", "Z" * 3000 + " " + "z" * 3001)] * 2]
    rows += [("x", "t", "z" * 3000), ("y", "s", "z" * 3001)]
    terms_df = find_common_terms(count_terms(table(spark, DOCUMENT_SCHEMA, rows)), 3)
    assert to_tuples(terms_df) == [("x", b"z" * 3000, 3, 3)]


def test_report_and_tiled_distances_match_reference(spark):
    rows = make_skewed_rows()
    profiles = profile_sources(table(spark, DOCUMENT_SCHEMA, rows), 5)
    expected = reference_report(rows, 5, 7)
    assert_same_rows(profiles.report(7), expected)
    pairs = [(*row[:2], *row[3:5]) for row in expected if row[2] == "pair"]
    assert_same_rows(profiles.distances(tile_terms=9, tile_sources=3), pairs)


@pytest.mark.parametrize("smoothing", [5, 10**14], ids=["usual", "beyond_64_bits"])
def test_handles_edge_case_rows_ties_and_sources_without_terms(spark, smoothing):
    rows = [
        (None, source, text)
        for source in (None, "", "é", "😀")
        for text in EDGE_CASE_TEXTS[:-1]
    ]
    rows += [
        ("", "～", "Tie it's"),
        ("", "mute", None),
        ("", "long", generate_prose(0, 100_000)),
    ]
    rows += [
        ("bare", "a", "one"),
        ("bare", "b", "12 34"),
        ("bare", "c", None),
        ("alone", "a", ""),
    ]
    report_df = profile_sources(
        table(spark, DOCUMENT_SCHEMA, rows), 2, smoothing
    ).report()
    assert_same_rows(report_df, reference_report(rows, 2, 50, smoothing))


def test_empty_input(spark):
    assert to_tuples(profile_sources(table(spark, DOCUMENT_SCHEMA, [])).report()) == []
