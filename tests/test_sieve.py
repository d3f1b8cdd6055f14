"""Tests that the Bloom filter has no false negatives, avoids shuffling rows and has bounded size."""

from pyspark.sql import functions as F

from linkloom.operators.sieve import BloomFilter
from tests.compare import assert_same_rows, to_tuples
from tests.frames import frame, get_physical_plan


def test_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter.of(spark.range(0, 100_000, 10), "id")
    filtered_df = bloom_filter.passing(spark.range(100_000), "id")
    ids = {n for (n,) in to_tuples(filtered_df)}
    assert ids >= set(range(0, 100_000, 10)) and len(ids) < 11_500
    assert "hashpartitioning" not in get_physical_plan(filtered_df)


def test_saturated_filter_caps_size_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr("linkloom.operators.sieve.MAX_WORDS", 8)
    bloom_filter = BloomFilter.of(spark.range(5000), "id")
    assert bloom_filter.words.count() == 8
    assert bloom_filter.passing(spark.range(5000), "id").count() == 5000


def test_composite_null_and_missing_keys(spark):
    df = frame(
        spark, "a string, b int", [("x", 1), ("x", None), (None, None), ("y", 2)]
    )
    key = F.struct("a", "b")
    flagged_df = BloomFilter.of(df.filter("NOT a <=> 'y'"), key).marked(
        df, key, "passes"
    )
    assert_same_rows(flagged_df, [(*row, row[0] != "y") for row in to_tuples(df)])
    assert to_tuples(BloomFilter.of(df.limit(0), key).passing(df, key)) == []
