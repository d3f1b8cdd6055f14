"""All people, addresses and numbers in these tests are synthetic."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import crf as crf_module
from linkloom.llm.crf import ChainCrf
from linkloom.llm.personal_data import RULES, train_personal_data_model
from linkloom.llm.personal_data_samples import PHRASE_TEMPLATES, generate_seed_examples
from linkloom.llm.queries import personal_data_spans
from linkloom.llm.spans import SPANS_TYPE, Span, find_rule_spans
from linkloom.llm.tables import load_table
from linkloom.operators.lineage import staged
from tests.compare import to_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    generate_prose,
    records,
    table,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "1.2",
    "255",
    "256",
    "00",
    " ",
    "-",
    "+4",
    "(",
    "4242",
    "é",
    "٣",
]


def is_valid(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    luhn_digits = "".join(
        str(digit << position % 2) for position, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, candidate.split("."))) < 256
    if kind == "card":
        return len(digits) in range(13, 20) and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or len(digits) in range(9, 16)


def reference_spans(text: str) -> list[Span]:
    return [
        Span(*match.span(), kind)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    train_df = load_table(spark, corpus, "documents").filter("doc_id % 5 > 0")
    return train_personal_data_model(generate_seed_examples(train_df))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "4242 4242 4242 4242", "a@b.c", "1.2.3.4"])
    ).map("".join)
)
def test_rules_match_reference_patterns(text):
    assert find_rule_spans(pa.array([text]), RULES) == [reference_spans(text)]


def test_rules_run_in_linear_time_on_repeated_characters():
    texts = pa.array(
        ["a" * 500_000 + " @", "1" * 500_000 + " .1.1", "0" * 9000 + "1.2.3.4"]
    )
    assert find_rule_spans(texts, RULES) == [[], [], [Span(0, 9007, "ip")]]


def make_random_crf():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=(9, 3)), rng.normal(size=(3, 3)))
    return crf, rng.integers(9, size=(12, 2)), np.array([0, 2, 7, 8, 12])


def score_all_paths(crf: ChainCrf, features: np.ndarray) -> dict[tuple, float]:
    return {
        path: sum(crf.weights[row, label].sum() for row, label in zip(features, path))
        + sum(crf.transitions[transition] for transition in pairwise(path))
        for path in product(range(3), repeat=len(features))
    }


@pytest.mark.parametrize("piece_tokens", [1, 3, 128])
def test_viterbi_matches_brute_force(monkeypatch, piece_tokens):
    monkeypatch.setattr(crf_module, "PIECE_TOKENS", piece_tokens)
    crf, features, bounds = make_random_crf()
    scores = [
        score_all_paths(crf, features[start:end]) for start, end in pairwise(bounds)
    ]
    assert crf.decode(features, bounds).tolist() == [
        y for s in scores for y in max(s, key=s.get)
    ]


def reference_viterbi(crf: ChainCrf, features: np.ndarray) -> list[int]:
    best_scores, labels = [], []
    for scores in crf.emissions(features):
        best_scores.append(
            scores
            + (
                (best_scores[-1][:, None] + crf.transitions).max(0)
                if best_scores
                else 0
            )
        )
    for scores in reversed(best_scores):
        labels.append(
            (scores + (crf.transitions[:, labels[-1]] if labels else 0)).argmax()
        )
    return labels[::-1]


@pytest.mark.parametrize("stickiness", [0, 20, 10_000])
def test_chunked_decoding_matches_reference_when_paths_tie_or_never_merge(
    monkeypatch, stickiness
):
    monkeypatch.setattr(crf_module, "PIECE_TOKENS", 7)
    rng = np.random.default_rng(stickiness)
    weights, transitions = (rng.integers(-3, 4, (n, 4)).astype(float) for n in (9, 4))
    crf = ChainCrf(weights, transitions + stickiness * np.eye(4))
    features = rng.integers(9, size=(900, 2))
    bounds = np.array([0, 0, 1, 9, 500, 515, 900, 900])
    expected = [
        y for a, b in pairwise(bounds) for y in reference_viterbi(crf, features[a:b])
    ]
    assert crf.decode(features, bounds).tolist() == expected


def test_long_line_decodes_in_bounded_steps(model, monkeypatch):
    def recur_spy(states, step, *chains):
        original_recur(states, lambda *args: steps.append(1) or step(*args), *chains)

    steps, original_recur = [], crf_module._recur
    monkeypatch.setattr(crf_module, "_recur", recur_spy)
    assert model.tag(pa.array([generate_prose(0, 200_000).replace("\n", " ")])) == [[]]
    assert len(steps) < 8 * crf_module.PIECE_TOKENS


def test_gradient_matches_finite_differences():
    crf, features, bounds = make_random_crf()
    labels = np.arange(12) % 3

    def log_likelihood() -> float:
        scores = [
            (score_all_paths(crf, features[a:b]), tuple(labels[a:b]))
            for a, b in pairwise(bounds)
        ]
        return sum(
            s[path] - np.logaddexp.reduce(list(s.values())) for s, path in scores
        )

    active_features, feature_grads, transition_grads = crf.gradient(
        features, labels, bounds
    )
    for params, grads in (
        (crf.weights[active_features[1]], feature_grads[1]),
        (crf.transitions[0], transition_grads[0]),
    ):
        baseline = log_likelihood()
        params[1] += 1e-6
        assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(grads[1], abs=1e-4)


def test_held_out_examples_are_tagged(spark, corpus, model):
    held_out_df = generate_seed_examples(
        load_table(spark, corpus, "documents").filter("doc_id % 5 = 0")
    )
    held_out_df = held_out_df.subtract(
        generate_seed_examples(make_documents_df(spark, []))
    )
    rows = records(held_out_df.withColumn("found", model.spans("text")))
    predictions = model.tag(pa.array([row["text"] for row in rows]))
    assert len(rows) > 500
    assert (
        np.mean(
            [
                [Span(**s) for s in row["spans"]] == p
                for row, p in zip(rows, predictions)
            ]
        )
        >= 0.95
    )


def test_dropout_trades_false_positives_for_recall_on_held_out_templates(spark, corpus):
    docs_df = load_table(spark, corpus, "documents")
    span_hits = defaultdict(list)
    false_positives = defaultdict(list)
    for fold in range(3):
        test_templates = {
            kind: templates[fold::3] for kind, templates in PHRASE_TEMPLATES.items()
        }
        train_templates = {
            kind: [t for t in PHRASE_TEMPLATES[kind] if t not in test_templates[kind]]
            for kind in PHRASE_TEMPLATES
        }
        train_df = staged(
            generate_seed_examples(
                docs_df.filter("doc_id % 5 > 0"), phrases=train_templates
            )
        )
        rows = records(
            generate_seed_examples(
                docs_df.filter("doc_id % 5 = 0"), phrases=test_templates
            )
        )
        for dropout in (0.0, 0.4):
            model = train_personal_data_model(train_df, dropout=dropout)
            for row, predicted in zip(
                rows, model.tag(pa.array([row["text"] for row in rows]))
            ):
                span_hits[dropout] += [
                    any(
                        start < span["end"] and span["start"] < end
                        for start, end, _ in predicted
                    )
                    for span in row["spans"]
                ]
                false_positives[dropout] += [] if row["spans"] else [bool(predicted)]
    assert np.mean(span_hits[0.0]) >= 0.25 and np.mean(false_positives[0.0]) <= 0.005
    assert np.mean(span_hits[0.4]) >= 0.5 and np.mean(false_positives[0.4]) <= 0.02


def test_detects_names_after_common_context_words(model):
    texts = [
        "Please contact John Smith today.",
        "It was signed by Ada Quill.",
        "Near Lake Orlo.",
    ]
    assert model.tag(pa.array(texts)) == [
        [Span(15, 25, "name")],
        [Span(17, 26, "name")],
        [],
    ]


def test_redacts_personal_data_not_matched_by_rules(spark, model):
    texts = [
        "😀 Grüße an Dr. Ilva Morrent (ilva@example.org), SSN 987-65-4320.",
        generate_prose(0, 60_000) + " call (212) 555-0147",
        "Released in 2019 as version 3.1 under the Apache License.",
        *EDGE_CASE_TEXTS,
    ]
    short_text, long_text, *other_texts = (
        t
        for (t,) in to_tuples(
            make_documents_df(spark, texts).select(model.redacted("text"))
        )
    )
    assert short_text == "😀 Grüße an Dr. [NAME] ([EMAIL]), SSN [ID_NUMBER]."
    assert long_text == generate_prose(0, 60_000) + " call [TELEPHONE]"
    assert other_texts == texts[2:]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("a b", [None, (0, None, "name")])] * 2]
)
def test_only_rules_apply_without_training_examples(spark, rows):
    model = train_personal_data_model(
        table(spark, f"text string, spans {SPANS_TYPE}", rows)
    )
    assert model.find(pa.array(["Mr Orlo at 10.0.0.1", ""])) == [
        [Span(11, 19, "ip")],
        [],
    ]
    assert to_tuples(make_documents_df(spark, []).select(model.spans("text"))) == []


def test_corpus_report_matches_reference_spans(spark, corpus, texts):
    rows = index_by_id(personal_data_spans(spark, corpus))
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        row, spans = rows[doc_id], reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == serialized.count(kind) for kind in REFERENCE_PATTERNS
        )
        assert row["spans"].startswith(serialized)
    assert (
        np.mean(
            [bool(rows[n]["spans"]) for n, t in texts.items() if not reference_spans(t)]
        )
        < 0.005
    )
