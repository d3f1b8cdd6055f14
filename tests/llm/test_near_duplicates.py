import re
from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm import near_duplicates
from linkloom.llm.minhash import MinHashScheme
from linkloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from linkloom.llm.queries import near_duplicate_documents
from tests.compare import assert_same_rows, to_tuples
from tests.llm.brute_force import find_connected_components
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    table,
    words,
)


def expected_groups(texts: dict[int, str | None]) -> list[tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 4 * n >= 3 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    component_ids = find_connected_components(texts, edges)
    return [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n) for n in texts
    ]


def make_near_duplicates(rng: Random, n: int, n_words: int, n_edits: int) -> list[str]:
    base = words(rng, n_words)
    edits = (rng.sample(range(n_words), rng.randint(0, n_edits)) for _ in range(n))
    return [
        " ".join(w + "x" * (i in positions) for i, w in enumerate(base))
        for positions in edits
    ]


def test_corpus_groups_match_brute_force(spark, corpus, texts):
    assert_same_rows(near_duplicate_documents(spark, corpus), expected_groups(texts))


def test_splitting_candidate_groups_preserves_connectivity(
    spark, hot_keys, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "MANY_BLOCKS", 3)
    rng = Random(0)
    chain = words(rng, 300)
    shared_prefix = generate_prose(1, 60)
    texts = [
        *make_near_duplicates(rng, 120, 80, 4),
        *(" ".join(chain[start : start + 60]) for start in range(0, 240, 8)),
        *(f"{shared_prefix} {generate_prose(100 + n, 5 + n % 25)}" for n in range(60)),
        *[generate_prose(2, 30)] * 80,
        generate_prose(3, 100_000),
        generate_prose(3, 100_000).upper() + " more",
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), block_size=8
    )
    assert_same_rows(groups_df.drop("n_rows"), expected_groups(dict(enumerate(texts))))


def test_jaccard_threshold_is_inclusive_and_exact(spark):
    tokens = [f"w{n}" for n in range(900)]
    spans = [(0, 404), (0, 304), (450, 854), (450, 753)]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, (" ".join(tokens[a:b]) for a, b in spans))
    )
    assert_same_rows(
        groups_df.select("n_shingles", "component_id"),
        [(400, 0), (300, 0), (400, 2), (299, 3)],
    )


@pytest.mark.parametrize(
    ("n_shared", "least", "most"), [(150, 0.96, 1.0), (100, 0.0, 0.02)]
)
def test_pruning_respects_miss_probability(n_shared, least, most):
    scheme = MinHashScheme(miss_probability=0.02)
    sizes = product(range(500), (200, n_shared))
    texts = [" ".join(f"{pair}.{n}" for n in range(size + 4)) for pair, size in sizes]
    signatures = scheme.signatures(*scheme.shingle_sets(pa.array(texts)))
    candidate_counts = [
        len(scheme.survivors(signatures, n, np.array([n + 1])))
        for n in range(0, 1000, 2)
    ]
    assert least <= np.mean(candidate_counts) <= most


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(0, 50)
    rows = [
        (3, text),
        (3, text),
        (5, text + " end"),
        (None, text),
        (None, text),
        (7, None),
        (8, ""),
    ]
    docs_df = table(spark, "doc_id bigint, text string", rows).select(
        "text", "doc_id", "kept", "row"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df, [(t, n, "extra", "extra") for n, t in rows[1:2] + rows[3:]]
    )


def test_empty_input(spark):
    assert to_tuples(drop_near_duplicates(make_documents_df(spark, []))) == []
