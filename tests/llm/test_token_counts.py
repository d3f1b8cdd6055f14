from pathlib import Path
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from linkloom.llm.queries import COUNTING_TOKENIZER, token_counts, get_tokenizer_path
from linkloom.llm.token_counts import (
    PrefixCounter,
    build_prefix_index,
    count_prefix_tokens,
    truncate_to_budget,
)
from tests.compare import to_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    generate_prose,
)


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def counter(model_path):
    return PrefixCounter(Path(model_path).read_bytes())


def count_tokens_per_prefix(tokenizer, text):
    return [len(tokenizer.encode(text[:n])) for n in range(len(text) + 1)]


@pytest.mark.parametrize("few_words", [0, 3, 1000])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 31_999) | st.text(max_size=3), max_size=12), min_size=1
    )
)
def test_prefix_counts_match_encoding_each_prefix(
    library, counter, few_words, text_parts
):
    texts = [
        "".join(p if type(p) is str else library.id_to_piece(p) for p in parts)
        for parts in text_parts
    ]
    with patch("linkloom.llm.token_counts.FEW_WORDS", few_words):
        actual = [counts.tolist() for counts in counter.prefix_counts(texts)]
    assert actual == [count_tokens_per_prefix(library, text) for text in texts]


def test_persisted_index_supports_prefix_counts_and_truncation(
    spark, library, model_path, tmp_path
):
    indexed_df = make_documents_df(spark, EDGE_CASE_TEXTS).withColumn(
        "index", build_prefix_index("text", model_path)
    )
    indexed_df.write.parquet(f"{tmp_path}/indexed")
    queries_df = spark.read.parquet(f"{tmp_path}/indexed").withColumn(
        "n", F.explode(F.lit([-1, 0, 1, 7, 40]))
    )
    index, n = F.col("index"), F.col("n")
    result_df = queries_df.select(
        "text",
        n,
        "index.n_tokens",
        count_prefix_tokens(index, n),
        truncate_to_budget("text", index, n),
    )
    for text, limit, n_tokens, n_prefix_tokens, truncated in to_tuples(result_df):
        counts, limit = count_tokens_per_prefix(library, text or ""), max(limit, 0)
        assert (n_tokens, n_prefix_tokens) == (counts[-1], counts[: limit + 1][-1])
        max_length = max(
            length for length, count in enumerate(counts) if count <= limit
        )
        assert truncated == (text and text[:max_length])


def test_handles_very_long_texts_and_empty_tables(spark, library, model_path):
    texts = [generate_prose(0, 200_000), "ab" * 300_000, " " * 100_000]
    n_tokens_col = build_prefix_index("text", model_path)["n_tokens"]
    assert to_tuples(make_documents_df(spark, texts).select(n_tokens_col)) == [
        (len(library.encode(t)),) for t in texts
    ]
    assert to_tuples(make_documents_df(spark, []).select(n_tokens_col)) == []


def test_corpus_token_counts_match_sentencepiece(spark, corpus, texts, library):
    rows = index_by_id(token_counts(spark, corpus))
    assert rows.keys() == texts.keys() and any(
        row["over_limit"] for row in rows.values()
    )
    for doc_id, text in texts.items():
        row, n_tokens = rows[doc_id], len(library.encode(text))
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), n_tokens)
        assert (
            row["over_limit"]
            == (n_tokens > 4096)
            == (row["chars_within_limit"] < len(text))
        )
