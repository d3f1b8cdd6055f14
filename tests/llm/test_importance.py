import hashlib
import math
import re
import zlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from linkloom.llm.cutoffs import find_nth_smallest, rank_top_n
from linkloom.llm.importance import (
    Features,
    sample_by_weight,
    fit_importance,
    filter_sampled,
)
from tests.compare import assert_same_rows, to_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_prose, table

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def words_of(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_samples(
    rows: list[tuple], target: list[str], features: Features
) -> list[tuple]:
    def hash_ngrams(text: str | None) -> list[int]:
        tokens = words_of(text)
        sizes = range(1, features.max_words + 1)
        ngrams = (
            tokens[start : start + n]
            for n in sizes
            for start in range(len(tokens) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % features.n_buckets for ngram in ngrams]

    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    source_total = source_counts.total() + features.n_buckets
    target_total = target_counts.total() + features.n_buckets
    scored = []
    for doc_id, text in rows:
        ratios = [
            (target_counts[b] + 1)
            * source_total
            / ((source_counts[b] + 1) * target_total)
            for b in hash_ngrams(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        hash_key = f"2024:{'' if doc_id is None else doc_id}"
        uniform = (
            int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        scored.append([doc_id, len(words_of(text)), len(ratios), weight, score, None])
    eligible = [row for row in scored if row[1] >= 20]
    eligible.sort(key=lambda row: (-row[4], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: 30 * len(eligible) // 100], 1):
        row[-1] = rank
    return scored


@pytest.mark.parametrize(
    "features", [Features(), Features(3, 97)], ids=["words", "phrases"]
)
def test_sampling_matches_reference_on_edge_case_rows(spark, features):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 50_000),
        *(generate_prose(n % 40, 10 + n % 25) for n in range(120)),
    ]
    rows = [
        *enumerate(texts),
        *[(7, generate_prose(1, 30))] * 3,
        *[(None, generate_prose(2, 30))] * 2,
    ]
    target = [
        None,
        "",
        *EDGE_CASE_TEXTS[7:],
        generate_prose(1, 30),
        generate_prose(2, 30),
        generate_prose(2, 30),
    ]
    docs_df = table(spark, DOCUMENT_SCHEMA, rows)
    model = fit_importance(docs_df, make_documents_df(spark, target), features)
    samples_df = sample_by_weight(model.weigh(docs_df), 30)
    expected = reference_samples(rows, target, features)
    assert_same_rows(samples_df, expected)

    filtered_df = filter_sampled(docs_df, samples_df)
    sampled_ids = {row[0] for row in expected if row[-1]}
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in rows if row[0] in sampled_ids],
    )


@pytest.mark.parametrize("n", [1, 75, 106, 107, 112, 206])
def test_top_n_cutoff_handles_ties_duplicates_and_extreme_values(spark, n):
    ids = Random(0).sample(range(-(10**15), 10**15), 200)
    rows = list(zip(ids, [*range(1, 21), *[0] * 85, *range(-95, 0)]))
    rows += [(-(2**63), 2**62), (5, -(2**62)), *[(10**16, 0)] * 2, *[(None, 0)] * 2]
    rows.sort(key=lambda row: (-row[1], row[0] is None, row[0] or 0))
    scored_df = table(spark, "doc_id bigint, score bigint", [*rows, (1, 99)]).select(
        "doc_id", "score"
    )
    expected = [(*row, rank if rank <= n else None) for rank, row in enumerate(rows, 1)]
    assert_same_rows(
        rank_top_n(scored_df, n, F.col("score") != 99), [*expected, (1, 99, None)]
    )


def test_nth_smallest_raises_when_n_exceeds_row_count(spark):
    with pytest.raises(ValueError, match="4 of 3"):
        find_nth_smallest(spark.range(3), F.col("id"), 4)


def test_documents_are_sampled_in_proportion_to_weight(spark):
    log_weight = round(1000 * math.log(3))
    weighted_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "20 AS n_words", f"id % 2 * {log_weight} AS weight"
    )
    counts = Counter(
        weight
        for _, _, weight, _, rank in to_tuples(sample_by_weight(weighted_df, 3))
        if rank
    )
    assert counts.total() == 3000 and counts[log_weight] / counts[0] == pytest.approx(
        3, rel=0.15
    )


@pytest.mark.parametrize(
    ("texts", "target"), [([], []), ([], ["a"]), ([generate_prose(0, 30)] * 4, [])]
)
def test_empty_tables(spark, texts, target):
    docs_df = make_documents_df(spark, texts)
    samples_df = sample_by_weight(
        fit_importance(docs_df, make_documents_df(spark, target)).weigh(docs_df), 30
    )
    assert_same_rows(
        samples_df, reference_samples(list(enumerate(texts)), target, Features())
    )
