import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkloom.llm.context_tree import train_context_tree
from linkloom.llm.key_tables import count_keys
from linkloom.llm.queries import language_model_scores
from linkloom.llm.queries_sql import UNIGRAM_SCORES_SQL
from linkloom.llm.tables import SCHEMAS
from linkloom.llm.tasks import map_groups
from linkloom.llm.unigrams import train_unigrams
from tests.compare import assert_same_rows, to_tuples
from tests.llm.brute_force import context_tree_score
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    generate_prose,
    table,
)


@pytest.mark.parametrize(("depth", "max_frequent"), [(2, 10_000), (4, 20), (6, 0)])
def test_context_tree_scores_match_reference(spark, monkeypatch, depth, max_frequent):
    monkeypatch.setattr("linkloom.llm.context_tree.GRAMS_PER_SHARD", 40)
    train_texts = [
        "the cat sat on the mat",
        "the cat sat on the mat",
        "that é hat",
        None,
        "ab" * 30,
    ]
    eval_texts = ["the cat ate", "never seen 😀\x00", "abababab", "", None]
    scores_df = train_context_tree(make_documents_df(spark, train_texts), depth).score(
        make_documents_df(spark, eval_texts), max_frequent
    )
    expected = [context_tree_score(train_texts, text, depth) for text in eval_texts]
    assert_same_rows(scores_df.select("doc_id", "score"), enumerate(expected))


def test_skips_recounting_training_texts_without_changing_scores(spark, monkeypatch):
    def spy_count_keys(df, key_fn):
        counted_texts.extend(text for (text,) in to_tuples(df.select("text")))
        return count_keys(df, key_fn)

    train_texts = ["the cat sat on the mat", "that é hat", None]
    counted_texts = []
    rows = [*enumerate(train_texts), (3, "the cat ate"), (None, "no id")]
    model = train_context_tree(make_documents_df(spark, train_texts))
    monkeypatch.setattr("linkloom.llm.context_tree.count_keys", spy_count_keys)
    docs_df = table(
        spark, "doc_id bigint, text string", [*rows, (-1, "wrongly marked")]
    )
    scores = index_by_id(model.score(docs_df, 20, was_learned=F.col("doc_id") < 3))
    assert sorted(counted_texts) == ["no id", "the cat ate"] and math.isnan(
        scores[-1]["score"]
    )
    for doc_id, text in rows:
        assert scores[doc_id]["score"] == pytest.approx(
            context_tree_score(train_texts, text, 4)
        )


@pytest.mark.parametrize("n_repeats", [0, 30_000])
def test_count_keys_handles_full_int64_range_across_slices(spark, n_repeats):
    def parse_keys(texts):
        return np.array(" ".join(texts.to_pylist()).split(), np.int64), None

    texts = [f"{-(2**63)} {2**63 - 1} 0 -1 {n % 4} " * n_repeats for n in range(9)]
    expected = Counter(map(int, " ".join(texts).split()))
    assert_same_rows(
        count_keys(make_documents_df(spark, [*texts, None]), parse_keys),
        expected.items(),
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    model = train_context_tree(make_documents_df(spark, []))
    scores_df = model.score(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, generate_prose(0, 100_000)])
    )
    assert_same_rows(
        scores_df.select("bits_per_byte"), [(8.0,)] * (len(EDGE_CASE_TEXTS) + 1)
    )
    assert to_tuples(model.score(make_documents_df(spark, []))) == []


@pytest.mark.parametrize("max_frequent", [0, 2, 100])
def test_unigram_scores_match_hand_computed_values(spark, max_frequent):
    model = train_unigrams(make_documents_df(spark, ["a A\tb", None, "É"]))
    docs_df = table(
        spark,
        "doc_id bigint, text string",
        [(1, "A é"), (2, " "), (None, "b"), (None, "b")],
    )
    expected = [
        (1, 3, 2, 3 * 1 * 4 / 12**3),
        (2, 1, 1, 4 / 12),
        (None, 4, 4, (2 * 4 / 12**2) ** 2),
    ]
    assert_same_rows(
        model.score(docs_df, max_frequent),
        [(*row, math.log10(p)) for *row, p in expected],
    )


def test_corpus_scores_match_sql_and_held_out_entropy_is_low(spark, corpus):
    scores_df = language_model_scores(spark, corpus)
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'")
        assert_same_rows(
            scores_df.drop("score", "bits_per_byte"),
            pa.table(conn.sql(UNIGRAM_SCORES_SQL)),
        )
    assert (
        np.median(
            [
                row["bits_per_byte"]
                for row in index_by_id(scores_df).values()
                if row["held_out"]
            ]
        )
        < 3
    )


def test_report_keeps_rows_with_null_id(spark, tmp_path):
    docs_df = table(
        spark, SCHEMAS["documents"], [(1, "one two"), (None, "two"), (None, None)]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    report = index_by_id(language_model_scores(spark, str(tmp_path)))
    assert {doc_id: row["n_tokens"] for doc_id, row in report.items()} == {
        1: 3,
        None: 3,
    }
    assert all(row["score"] < 0 for row in report.values())


def test_skewed_context_is_split_without_changing_scores(spark, monkeypatch):
    def spy_map_groups(shards_df, *args):
        max_shard_sizes.append(
            max(n for _, n in to_tuples(shards_df.groupBy("shard").count()))
        )
        return map_groups(shards_df, *args)

    letters = "cdefghijklmnopqrstuv"
    max_shard_sizes = []
    texts = [f"{first}{second}ab" for first in letters for second in letters]
    monkeypatch.setattr("linkloom.llm.context_tree.GRAMS_PER_SHARD", 20)
    monkeypatch.setattr("linkloom.llm.context_tree.map_groups", spy_map_groups)
    model = train_context_tree(make_documents_df(spark, texts))
    [(score,)] = to_tuples(
        model.score(make_documents_df(spark, ["cdab"])).select("score")
    )
    assert score == pytest.approx(context_tree_score(texts, "cdab", 4))
    assert max_shard_sizes[0] < len(texts) / 2
