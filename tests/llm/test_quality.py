import math
from random import Random

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from linkloom.llm.quality import filter_by_quality, train_quality_model
from linkloom.llm.queries import is_in_fold, quality_scores
from linkloom.llm.tables import load_table
from tests.compare import to_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    generate_prose,
    table,
    words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_corrupted_text(seed: int, n_words: int) -> str:
    """Generate deliberately corrupted text to use as a low-quality example."""
    return " ".join(f"{word.upper()}###" for word in words(Random(seed), n_words))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_prose(n, 150) if n % 3 else generate_corrupted_text(n, 150)
        for n in range(240)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(240)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (4, 1), (999, 0)]
    return train_quality_model(
        make_documents_df(spark, texts),
        table(spark, LABEL_SCHEMA, labels + edge_case_labels),
    )


@pytest.fixture(scope="module")
def scores(spark, corpus):
    return index_by_id(quality_scores(spark, corpus))


def test_held_out_accuracy_and_calibration(spark, corpus, texts, scores):
    labels = to_tuples(load_table(spark, corpus, "labels").select("doc_id", "quality"))
    held_out = [(scores[n], label) for n, label in labels if scores[n]["held_out"]]
    assert scores.keys() == texts.keys() and len(held_out) > 100
    assert np.mean([row["predicted"] == label for row, label in held_out]) >= 0.93
    assert np.mean([(row["score"] - label) ** 2 for row, label in held_out]) <= 0.06


def test_held_out_labels_do_not_affect_scores(spark, corpus, scores, tmp_path):
    flipped_quality = F.when(is_in_fold(3, 1), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = load_table(spark, corpus, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    load_table(spark, corpus, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert index_by_id(quality_scores(spark, str(tmp_path))) == scores


def test_scores_match_reference_compression(spark, model):
    def compressed_size(data: bytes, dictionary: bytes) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            3, zstd_dict, write_content_size=False, write_dict_id=False
        )
        return sum(
            len(compressor.compress(data[offset : offset + 512]))
            for offset in range(0, len(data), 512)
        )

    def reference_score(text: str | None) -> float:
        data, (gap_weight, size_weight, length_weight, bias) = (
            text or ""
        ).encode(), model.calibration
        bad_size = compressed_size(data, model.bad)
        good_size = compressed_size(data, model.good)
        logit = (
            gap_weight * (bad_size - good_size)
            + size_weight * good_size
            + length_weight * 100
        ) / (len(data) + 100)
        return 1 / (1 + math.exp(-logit - bias))

    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(500, 400),
        generate_corrupted_text(501, 400),
        generate_prose(502, 60) + generate_corrupted_text(503, 30),
    ]
    scores = [
        score
        for (score,) in to_tuples(
            make_documents_df(spark, texts).select(model.score("text"))
        )
    ]
    assert scores == pytest.approx(list(map(reference_score, texts)))


def test_duplicate_labels_do_not_change_model(spark):
    docs_df = make_documents_df(
        spark,
        [
            generate_prose(n, 150) if n % 3 else generate_corrupted_text(n, 150)
            for n in range(90)
        ],
    )
    unique_labels_df, duplicated_labels_df = (
        spark.range(n).selectExpr("id % 90 AS doc_id", "int(id % 3 > 0) AS quality")
        for n in (90, 180_000)
    )
    assert train_quality_model(
        docs_df, duplicated_labels_df, 40
    ) == train_quality_model(docs_df, unique_labels_df, 40)


def test_long_texts_are_scored_without_truncation(spark, model):
    texts = [
        generate_prose(1, 500) + generate_corrupted_text(2, 200_000),
        generate_corrupted_text(3, 500) + generate_prose(4, 200_000),
    ]
    assert to_tuples(
        filter_by_quality(make_documents_df(spark, texts), model).select("doc_id")
    ) == [(1,)]


def test_edge_case_texts_have_valid_scores(spark, model):
    scores = [
        score
        for (score,) in to_tuples(
            make_documents_df(spark, EDGE_CASE_TEXTS).select(model.score("text"))
        )
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[5] == scores[6]


def test_filter_leaves_passing_rows_unchanged(spark, model):
    docs_df = table(
        spark, "doc_id bigint, text string", [(None, generate_prose(900, 99))] * 2
    )
    assert to_tuples(filter_by_quality(docs_df, model)) == to_tuples(docs_df)


@pytest.mark.parametrize(
    ("texts", "labels"),
    [([], []), (EDGE_CASE_TEXTS, []), (EDGE_CASE_TEXTS, [(0, 1), (4, 1)])],
)
def test_filter_keeps_all_rows_without_negative_examples(spark, texts, labels):
    docs_df = make_documents_df(spark, texts)
    model = train_quality_model(docs_df, table(spark, LABEL_SCHEMA, labels))
    assert filter_by_quality(docs_df, model).count() == len(texts)
