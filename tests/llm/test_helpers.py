import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.arrays import union_pairs
from linkloom.llm.groups import connected_components, with_group_aggregates
from linkloom.llm.sampling import sample_rows
from linkloom.llm.tasks import (
    map_groups,
    rebatch_by_bytes,
    apply_text_udf,
    slice_by_bytes,
)
from linkloom.llm.words import hash_words
from tests.compare import to_tuples


@settings(deadline=None)
@given(st.lists(st.text("aAbÄä\x00 \t\n\x1f😀", max_size=40), min_size=2))
def test_hashes_are_equal_iff_normalized_words_are_equal(texts):
    hashes, bounds = hash_words(pa.array(texts)[1:])
    expected = [re.findall(rb"[^ \t-\r]+", text.encode().lower()) for text in texts[1:]]
    all_words = [word for word_list in expected for word in word_list]
    assert np.diff(bounds).tolist() == [len(word_list) for word_list in expected]
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_slices_are_bounded_and_cover_all_rows():
    texts = pa.array(["x" * n for n in (5, 500, 0, 30, 30, 30, 30, 0)])
    chunks = [texts[row_slice].to_pylist() for row_slice in slice_by_bytes(texts, 64)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(sum(map(len, chunk[1:])) <= 64 for chunk in chunks)


def test_rebatch_coalesces_small_batches_and_splits_large_ones():
    rows = pa.record_batch({"text": [f"{n:100}" for n in range(300)]})
    batches = list(
        rebatch_by_bytes([*(rows[n : n + 1] for n in range(100)), rows[100:]], 2000)
    )
    assert pa.concat_batches(batches) == rows
    assert all(15 < len(batch) < 30 for batch in batches[:-1])


def test_union_pairs_resolves_long_chains():
    roots = np.arange(200)
    order = np.random.default_rng(0).permutation(100) + 50
    union_pairs(roots, order[:-1], order[1:])
    assert roots.tolist() == [*range(50), *[50] * 100, *range(150, 200)]


def test_map_groups_reassembles_groups_spanning_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(100).selectExpr("id % 2 AS a", "string(id % 3) AS b")
    sizes_df = map_groups(df, ["a", "b"], lambda group: {"n": [len(group)]}, "n int")
    assert sorted(to_tuples(sizes_df)) == [(16,), (16,), (17,), (17,), (17,), (17,)]


def test_sampling_ignores_duplicates(spark):
    duplicated_df = spark.range(200_000).selectExpr("id % 50 AS id")
    assert sorted(to_tuples(sample_rows(duplicated_df, 2048))) == [
        (n,) for n in range(50)
    ]
    assert (
        to_tuples(sample_rows(duplicated_df, 7))
        == to_tuples(sample_rows(spark.range(50), 50))[:7]
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert to_tuples(
        invalid_df.select(apply_text_udf(lambda texts: texts, "string", "text"))
    ) == [("a�b",)]


def test_group_aggregates_are_joined_to_every_row_of_hot_key(spark, hot_keys):
    df = spark.range(60).selectExpr("id", "least(id, 3) AS key")
    counts_df = with_group_aggregates(df, "key", "id", "n_rows > 1")
    assert sorted(to_tuples(counts_df.select("id", "n_rows"))) == [
        (n, 57) for n in range(3, 60)
    ]


def test_connected_components_of_long_chain(spark):
    edges_df = spark.range(80).selectExpr(
        "id * 37 % 81 - 5 AS src", "(id + 1) * 37 % 81 - 5 AS dst"
    )
    assert sorted(to_tuples(connected_components(edges_df, "id"))) == [
        (n, -5) for n in range(-5, 76)
    ]
