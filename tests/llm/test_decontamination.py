import unicodedata
from collections import Counter
from functools import cache
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkloom.llm.alignment import WordSlices, align, compute_overlap_weights
from linkloom.llm.arrays import lengths_to_bounds
from linkloom.llm.decontamination import drop_contaminated, find_leaks
from linkloom.llm.latent_index import LatentIndex
from linkloom.llm.latent_space import Passages, fit_latent_space, inverse_frequencies
from linkloom.llm.leak_search import LeakRules, LeakSearcher
from linkloom.llm.queries import benchmark_contamination
from linkloom.llm.tables import load_table
from tests.compare import assert_same_rows, to_tuples
from tests.llm.brute_force import find_expected_leaks
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    generate_prose,
    table,
    words,
)

ITEM_SCHEMA = "item_id bigint, text string, solution string"
FEW_WORDS = st.lists(st.integers(2, 5), max_size=9)


def stretches(word_lists: list[list[int]]) -> WordSlices:
    bounds = lengths_to_bounds([len(word_list) for word_list in word_lists])
    return WordSlices(
        np.array([*sum(word_lists, []), 2], np.uint64), bounds[:-1], bounds[1:]
    )


def reference_alignment(
    item: list[int], text: list[int], low: int, high: int, head: int
) -> list[int]:
    def is_match(i: int, j: int) -> bool:
        return min(i, j) > 0 and item[i - 1] == text[j - 1] and low <= j - i <= high

    @cache
    def best_score(i: int, j: int, power: int) -> int:
        if not i or not j:
            return 0
        diagonal = (
            best_score(i - 1, j - 1, power) + is_match(i, j) * item[i - 1] ** power
        )
        return max(diagonal, best_score(i - 1, j, power), best_score(i, j - 1, power))

    def run_length(i: int, j: int) -> int:
        return 1 + run_length(i - 1, j - 1) if is_match(i, j) else 0

    n, m = len(item), len(text)
    longest_run = max(run_length(i, j) for i in range(n + 1) for j in range(m + 1))
    return [
        best_score(n, m, 0),
        best_score(n, m, 1),
        best_score(head, m, 1),
        longest_run,
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(FEW_WORDS, FEW_WORDS, st.integers(-9, 9), st.integers(0, 9)),
        min_size=1,
    )
)
def test_alignment_matches_recursive_reference(examples):
    cases = [
        (item, text, *band, head)
        for item, text, low, width in examples
        for band in [(-9, 9), (low, low + width)]
        for head in range(len(item) + 1)
    ]
    items, texts, *bands, heads = map(list, zip(*cases))
    pairs = (stretches(items), stretches(texts))
    weights = np.arange(6.0)
    actual = align(*pairs, np.array(bands), np.array(heads), weights)
    assert actual.T.tolist() == [reference_alignment(*case) for case in cases]
    expected_overlaps = [
        sum((Counter(a) & Counter(b)).elements()) for a, b in zip(items, texts)
    ]
    assert compute_overlap_weights(*pairs, weights).tolist() == expected_overlaps


def test_index_finds_neighbors_at_sublinear_cost():
    def normalize(vectors: np.ndarray) -> np.ndarray:
        return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
            np.float32
        )

    rng, costs = np.random.default_rng(0), []
    for n in (2000, 20_000):
        indexed = normalize(rng.normal(size=(n, 192)))
        queries = normalize(
            0.85 * indexed[:500] + 0.5 * normalize(rng.normal(size=(500, 192)))
        )
        index = LatentIndex(indexed)
        actual = set(zip(*np.hstack(list(index.search(queries, 0.45)))))
        expected = set(zip(*np.nonzero(queries @ indexed.T >= 0.45)))
        assert actual <= expected and len(actual) >= 0.9 * len(expected)
        costs.append(
            len(index.centres) + (np.diff(index.bounds) @ index.visits(queries)).mean()
        )
    assert costs[1] < 5 * costs[0] and costs[1] < 1000


def test_latent_space_matches_exact_svd(spark):
    rng = Random(0)
    topics = [words(rng, 12) for _ in range(5)]
    texts = [
        " ".join(rng.choices(topics[n % 5], k=40) + words(rng, 3)) for n in range(60)
    ]
    docs_df = make_documents_df(spark, texts).select("text", F.lit(1.0).alias("weight"))
    passages = Passages.of(pa.array(texts))
    idf, n_passages = inverse_frequencies(docs_df)
    vectors = fit_latent_space(
        docs_df, idf, rank=5, strong=120, power_iterations=2
    ).embed(passages)

    unique_terms = np.unique(passages.terms)
    counts = (passages.terms[:, :, None] == unique_terms).sum(1)
    assert n_passages == len(counts) == 120
    assert idf[unique_terms[:-1]] == pytest.approx(
        np.log(122 / (1 + (counts > 0).sum(0)))[:-1]
    )
    tfidf = counts * idf[unique_terms]
    exact = (
        tfidf
        @ np.linalg.svd(tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)).Vh[:5].T
    )
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    assert vectors @ vectors.T == pytest.approx(exact @ exact.T, abs=0.01)


def test_flags_corpus_documents_containing_benchmark_items(spark, corpus, texts):
    def extract_ngrams(text: str, n: int) -> set[tuple]:
        tokens = Passages.of(pa.array([text])).words.tolist()
        return set(zip(*(tokens[offset:] for offset in range(n))))

    items = [
        text
        for (text,) in to_tuples(load_table(spark, corpus, "benchmark").select("text"))
    ]
    item_ngrams = set().union(*(extract_ngrams(item, 8) for item in items))
    rows = index_by_id(benchmark_contamination(spark, corpus))
    verbatim_ids = {
        n for n, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {n for n, row in rows.items() if row["contaminated"]}
    assert rows.keys() == texts.keys() and verbatim_ids
    assert (
        verbatim_ids
        <= flagged_ids
        <= {n for n, text in texts.items() if extract_ngrams(text, 8) & item_ngrams}
    )


def test_paraphrase_recall_against_exhaustive_search(spark):
    rng = Random(1)
    items = [words(rng, rng.randint(15, 90)) for _ in range(300)]
    paraphrases = [
        [w.upper() + "," if rng.random() < 0.8 else "so to" for w in item]
        for item in items
    ]
    texts = [
        " ".join([generate_prose(n, n % 70), *w, generate_prose(-n, 40)])
        for n, w in enumerate(paraphrases, 10)
    ]
    docs_df = make_documents_df(
        spark, texts + [generate_prose(n, 300) for n in range(1000, 1100)]
    )
    benchmark_df = table(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    actual, exhaustive = (
        {
            leak[:2]
            for leak in to_tuples(
                find_leaks(docs_df, benchmark_df, rules, block_bytes=50_000)
            )
        }
        for rules in (LeakRules(), LeakRules(min_cosine=-1.0, min_overlap=0.15))
    )
    assert actual <= exhaustive <= {(n, n) for n in range(300)}
    assert len(actual) >= 0.97 * len(exhaustive) and len(exhaustive) >= 290


def test_finds_borderline_leaks_in_large_benchmark(spark):
    rng = Random(8)
    items = [words(rng, rng.randint(30, 90)) for _ in range(2000)]

    def perturb(item: list[str], keep_per_ten: int) -> list[str]:
        return [
            word if n * 3 % 10 < keep_per_ten else words(rng, 1)[0]
            for n, word in enumerate(item)
        ]

    # Synthetic data: 13-word runs, paraphrases, and looser paraphrases that keep the final words.
    snippets = [item[9:22] for item in items[:50]]
    snippets += [perturb(item, 8) for item in items[50:100]]
    snippets += [perturb(item[:-4], 6) + item[-4:] for item in items[100:150]]
    texts = [
        " ".join(words(rng, n) + snippet + words(rng, 40))
        for n, snippet in enumerate(snippets)
    ]
    docs_df = make_documents_df(
        spark, texts + [generate_prose(n, 300) for n in range(1000, 1100)]
    )
    leaks_df = find_leaks(
        docs_df, table(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    )
    assert_same_rows(leaks_df.select("doc_id", "item_id"), [(n, n) for n in range(150)])


def test_low_rank_space_matches_exhaustive_search(spark):
    rng = Random(9)
    vocabulary = words(rng, 150)
    items = [rng.choices(vocabulary, k=rng.randint(8, 100)) for _ in range(20)]
    texts = []
    # Synthetic data: copies with word deletions and insertions, on both sides of every threshold.
    for item in items * 6:
        keep_prob = rng.uniform(0.3, 0.8)
        tokens = rng.choices(vocabulary, k=rng.randrange(50))
        for word in item[:-4]:
            tokens += [word] * (rng.random() < keep_prob) + words(rng, rng.randrange(2))
        texts.append(" ".join(tokens + item[-4:] * rng.randrange(2)))
    docs_df = make_documents_df(spark, texts)
    benchmark_df = table(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    actual, exhaustive = (
        {
            leak[:2]
            for leak in to_tuples(find_leaks(docs_df, benchmark_df, rules, rank=2))
        }
        for rules in (
            LeakRules(min_cosine=2.0),
            LeakRules(min_cosine=-2.0, min_overlap=0.0),
        )
    )
    assert actual == exhaustive and 40 <= len(exhaustive) <= 100


def test_leaks_match_brute_force_reference(spark):
    rng = Random(10)
    vocabulary = words(rng, 200)
    items = [rng.choices(vocabulary, k=rng.randint(8, 70)) for _ in range(12)]
    texts = []
    # Synthetic data: copies with word substitutions, about half of them with shuffled clauses.
    for n, item in enumerate(items * 7):
        keep_prob = rng.uniform(0.3, 1)
        perturbed = [
            word if rng.random() < keep_prob else rng.choice(vocabulary)
            for word in item
        ]
        clauses = [
            perturbed[start : start + 7] for start in range(0, len(perturbed), 7)
        ]
        clauses = (
            rng.sample(clauses, len(clauses)) if n % 7 > 3 else [*clauses, item[-4:]]
        )
        texts.append(" ".join(rng.choices(vocabulary, k=n) + sum(clauses, [])))
    docs_df = make_documents_df(spark, texts)
    items = list(map(" ".join, items))
    leaks_df = find_leaks(docs_df, table(spark, ITEM_SCHEMA, enumerate(items)))
    expected = find_expected_leaks(texts, items, inverse_frequencies(docs_df)[0])
    actual = set(to_tuples(leaks_df.select("doc_id", "item_id", "is_reordered")))
    # Only reordered leaks require an index hit, which the brute-force reference does not check.
    reordered = {leak for leak in expected if leak[2]}
    assert set(expected) - reordered <= actual <= set(expected)
    assert 30 < len(expected) < 75 and len(actual & reordered) > len(reordered) / 2


def test_detecting_reordered_clauses_requires_cosine_similarity(spark):
    rng = Random(11)
    items = [words(rng, rng.randint(24, 90)) for _ in range(1000)]
    texts = []
    # Synthetic data: items with their six-word clauses in reverse order.
    for n, item in enumerate(items[:40]):
        clauses = [
            " ".join(item[start : start + 6]) for start in range(0, len(item), 6)
        ]
        texts.append(
            " ".join(
                [
                    generate_prose(100 + n, 2 * n),
                    *reversed(clauses),
                    generate_prose(200 + n, 50),
                ]
            )
        )
    docs_df = make_documents_df(
        spark, texts + [generate_prose(n, 300) for n in range(1000, 1100)]
    )
    benchmark_df = table(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    with_cosine, without_cosine = (
        {leak[:2] for leak in to_tuples(find_leaks(docs_df, benchmark_df, rules))}
        for rules in (LeakRules(), LeakRules(min_cosine=2.0))
    )
    assert (
        with_cosine <= {(n, n) for n in range(40)}
        and len(with_cosine) >= 38
        and not without_cosine
    )


def test_alignment_count_is_bounded_for_long_item(spark):
    item = words(Random(12), 3000)
    shuffled = Random(13).sample(item, len(item))
    paraphrase = [word if n % 4 else "so" for n, word in enumerate(item)]
    batch = pa.record_batch(
        {"doc_id": [0, 1], "text": [" ".join(shuffled), " ".join(paraphrase)]}
    )
    docs_df = make_documents_df(
        spark, [generate_prose(n, 300) for n in range(100, 150)]
    )
    docs_df = docs_df.select("text", F.lit(1.0).alias("weight"))
    space = fit_latent_space(docs_df, inverse_frequencies(docs_df)[0], rank=64)
    item_block = pa.table({"item_id": [7], "text": [" ".join(item)], "answer": [""]})
    searcher = LeakSearcher(space, LeakRules(), item_block)
    with patch("linkloom.llm.leak_search.align", wraps=align) as align_spy:
        assert searcher.leaks_in(batch)["doc_id"] == [1]
    assert sum(len(call.args[0].starts) for call in align_spy.call_args_list) <= 3


def test_latent_space_is_fitted_on_deduplicated_texts_of_large_corpus(
    spark, monkeypatch, hot_keys
):
    def fake_inverse_frequencies(df):
        idf, n_passages = inverse_frequencies(df)
        return idf, n_passages if "item_id" in df.columns else n_passages * 10**4

    def spy_fit_latent_space(df, *args):
        weights.update(to_tuples(df.groupBy("text").sum("weight")))
        return fit_latent_space(df, *args)

    weights = {}
    texts = [generate_prose(n, 100) for n in range(50)]
    item = generate_prose(99, 30)
    monkeypatch.setattr(
        "linkloom.llm.decontamination.inverse_frequencies", fake_inverse_frequencies
    )
    monkeypatch.setattr(
        "linkloom.llm.decontamination.fit_latent_space", spy_fit_latent_space
    )
    duplicated_df = make_documents_df(spark, texts + texts[:3] + texts[:1] * 20)
    find_leaks(duplicated_df, table(spark, ITEM_SCHEMA, [(1, item)]))
    assert weights.pop(f"{item} ") > 1
    assert weights == pytest.approx(dict.fromkeys(texts, 1))


def test_detects_short_item_regardless_of_corpus_size(spark, monkeypatch):
    def fake_inverse_frequencies(df):
        idf, n_passages = inverse_frequencies(df)
        return idf, n_passages if "item_id" in df.columns else n_passages * 10**9

    monkeypatch.setattr(
        "linkloom.llm.decontamination.inverse_frequencies", fake_inverse_frequencies
    )
    texts = [generate_prose(n, 100) for n in range(50)]
    benchmark_df = table(spark, ITEM_SCHEMA, [(1, " ".join(texts[3].split()[10:14]))])
    assert [
        leak[:2]
        for leak in to_tuples(find_leaks(make_documents_df(spark, texts), benchmark_df))
    ] == [(3, 1)]


def test_handles_answers_edge_case_rows_and_long_texts(spark):
    question = words(Random(2), 30)
    other_item = generate_prose(3, 40)
    partial_question = " ".join(
        word if n % 2 else "well" for n, word in enumerate(question)
    )
    items = [
        (1, " ".join(question), "Forty Two"),
        (None, other_item),
        (None, other_item),
        (3, None),
        (4, "Tie"),
    ]
    contaminated = [
        (50, f"{partial_question}: “forty-two”"),
        (None, other_item),
        (None, other_item),
    ]
    contaminated += [(52, f"{generate_prose(4, 99_999)} {other_item}")]
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (53, f"{partial_question} seven"),
        (54, "forty two"),
        (54, "forty two"),
    ]
    docs_df = table(spark, "doc_id bigint, text string", contaminated + clean)
    leaks_df = find_leaks(
        docs_df, table(spark, ITEM_SCHEMA, items), answer_column="solution"
    )
    assert_same_rows(
        leaks_df.select("doc_id", "item_id"), [(50, 1), (None, None), (52, None)]
    )
    clean_df = drop_contaminated(docs_df, leaks_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean)


def test_short_items_require_full_match_and_ignore_chance_matches(spark):
    # The questions and the documents containing them are synthetic.
    items = [
        (1, "Which river runs through Velmora?", "The Quorn"),
        (2, "Zephyrine wrote Oxhollow"),
    ]
    items += [(3, "it is"), (4, "Velmora")]
    snippets = [
        "which river runs through Velmora: the QUORN",
        "Zephyrine wrote Oxhollow.",
    ]
    snippets += [
        "Which river runs through Velmora? The Wye",
        "Oxhollow wrote Zephyrine",
    ]
    snippets += ["it is"] * 50
    texts = [
        f"{generate_prose(n, 60)} {snippet} {generate_prose(-n - 100, 60)}"
        for n, snippet in enumerate(snippets)
    ]
    docs_df = make_documents_df(spark, [*texts, snippets[1]])
    leaks_df = find_leaks(
        docs_df, table(spark, ITEM_SCHEMA, items), answer_column="solution"
    )
    expected = [(0, 1, 7), (1, 2, 3), (54, 2, 3)]
    assert_same_rows(leaks_df.select("doc_id", "item_id", "longest_run"), expected)


def test_tokenization_is_independent_of_unicode_form_and_batching():
    variants = ["x", "ﬁne ＴＥＡ，ｔｈｅ\u0301", "", "東京タワ 3d", "plain thé"]
    normalized = ["x", "fine tea thé", "", "東 京 タ ワ 3D", "plain thé"]
    batched = Passages.of(pa.array(["skipped", *variants])[1:])
    for row, text in enumerate(normalized):
        assert (
            batched.words_of(row).tolist()
            == Passages.of(pa.array([text])).words.tolist()
        )


def test_detects_leaks_in_cjk_and_decomposed_unicode_text(spark):
    rng = Random(5)

    def generate_chinese(n: int) -> str:
        return "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(n))

    question = generate_chinese(40)
    accented = generate_prose(6, 30).replace("e", "é").replace("a", "à")
    paraphrase = "".join(char if n % 5 else "的" for n, char in enumerate(question))
    texts = [
        generate_chinese(90) + question + generate_chinese(70),
        generate_chinese(33) + paraphrase + generate_chinese(200),
    ]
    texts += [f"{generate_prose(7, 50)} {unicodedata.normalize('NFD', accented)}"]
    texts += [generate_chinese(400) for _ in range(50)]
    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        table(spark, ITEM_SCHEMA, [(1, question), (2, accented)]),
    )
    assert_same_rows(leaks_df.select("doc_id", "item_id"), [(0, 1), (1, 1), (2, 2)])


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], []), ([], [(1, generate_prose(0, 20))]), (EDGE_CASE_TEXTS, [])],
)
def test_empty_tables(spark, texts, items):
    assert (
        to_tuples(
            find_leaks(
                make_documents_df(spark, texts),
                table(spark, ITEM_SCHEMA, items),
                rank=8,
            )
        )
        == []
    )
