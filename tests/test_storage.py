"""Tests for versioned outputs, keyed tables and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linkloom.operators import edits
from linkloom.operators.lineage import staged
from linkloom.operators.links import build_adjacency, page_links
from linkloom.plans import updates, updates_sql
from linkloom.sources import storage
from linkloom.sources.keyed_table import KeyedTable
from linkloom.sources.tables import load_table
from linkloom.sources.versions import (
    publish,
    publish_table,
    get_published_path,
    list_superseded_paths,
)
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.frames import frame

COUNTS_SCHEMA = "key string, n bigint"


def make_counts_table(spark, table_dir, **options) -> KeyedTable:
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return KeyedTable(
        spark, str(table_dir), COUNTS_SCHEMA, ["key"], sum_by_key, **options
    )


def make_stub_session(master: str, checkpoint_dir: str | None):
    """Return a stub SparkSession, since tests have no access to a real cluster."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(
        sparkContext=context, conf={storage.CHECKPOINT_DIR_KEY: checkpoint_dir}
    )


def test_cluster_requires_checkpoint_dir():
    assert (
        storage.shared_folder(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(make_stub_session("yarn", None))
    local_session = make_stub_session("local[2]", None)
    assert storage.shared_folder(local_session) == storage.shared_folder(local_session)


def test_readers_see_only_committed_versions(spark, tmp_path):
    output = str(tmp_path)
    (tmp_path / "notes.txt").write_text("not ours")
    with pytest.raises(FileNotFoundError):
        get_published_path(spark, output)
    publish_table(spark.range(1), output)
    with publish(spark, output) as version_dir:
        spark.range(5, 6).write.parquet(version_dir)
        assert to_tuples(spark.read.parquet(get_published_path(spark, output))) == [
            (0,)
        ]
    assert to_tuples(spark.read.parquet(get_published_path(spark, output))) == [(5,)]
    assert (tmp_path / "notes.txt").exists()


def test_merges_are_idempotent_across_compaction(spark, tmp_path):
    table = make_counts_table(spark, tmp_path, max_changes=2)
    assert to_tuples(table.read()) == []
    table.replace(frame(spark, COUNTS_SCHEMA, [("untouched", 7), ("all", 100)]))
    for batch_id in [0, 1, 1, 2, 3, 3, 0, 4]:
        table.merge(
            frame(spark, COUNTS_SCHEMA, [("all", 1), (str(batch_id), 1)]), batch_id
        )
    expected = [
        ("untouched", 7),
        ("all", 105),
        *((str(batch_id), 1) for batch_id in range(5)),
    ]
    assert_same_rows(make_counts_table(spark, tmp_path).read(), expected)
    assert table.stored_rows().select("version").distinct().count() <= 2
    active_paths = "".join(table.stored_rows().inputFiles())
    unused_dirs = [
        str(version_dir)
        for version_dir in tmp_path.iterdir()
        if f"{version_dir.name}/" not in active_paths
    ]
    assert sorted(list_superseded_paths(spark, str(tmp_path))) == sorted(unused_dirs)


def test_small_batches_do_not_rewrite_large_base(spark, tmp_path):
    table = make_counts_table(spark, tmp_path)
    table.replace(spark.range(20_000).selectExpr("md5(string(id)) AS key", "1L AS n"))
    for batch_id in range(40):
        table.merge(frame(spark, COUNTS_SCHEMA, [(str(batch_id % 3), 1)]), batch_id)
    assert to_tuples(table.read().agg(F.count("*"), F.sum("n"))) == [(20_003, 20_040)]
    assert [base_dir.name for base_dir in tmp_path.glob("*base*")] == ["v000001-base"]
    assert table.stored_rows().select("version").distinct().count() <= table.max_changes


def test_deletes_only_scratch_dirs_created_inside_context(spark):
    outer_df = staged(spark.range(3))
    with storage.releasing_scratch(spark):
        scratch_file, *_ = staged(outer_df).inputFiles()
        assert storage.exists(spark, scratch_file)
    assert not storage.exists(spark, scratch_file)
    assert outer_df.count() == 3


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = make_counts_table(spark, tmp_path)
    table.merge(frame(spark, COUNTS_SCHEMA, [("a", 1)]), 0)
    failing_df = spark.range(9).selectExpr(
        "'a' AS key", "IF(id = 8, raise_error('stop'), id) AS n"
    )
    with pytest.raises(PySparkException, match="stop"):
        table.merge(failing_df, 1)
    assert to_tuples(table.read()) == [("a", 1)]
    table.merge(frame(spark, COUNTS_SCHEMA, [("a", 2)]), 1)
    assert to_tuples(table.read()) == [("a", 3)]


def test_edit_merge_is_independent_of_batching(spark, odd_wiki, tmp_path):
    table = updates.page_table(spark, str(tmp_path))
    table.replace(edits.pages_to_revisions(load_table(spark, odd_wiki, "wiki_pages")))
    revisions_df = edits.edits_to_revisions(load_table(spark, odd_wiki, "page_edits"))
    for condition in ("is_deleted", "rev_id > 1040", "rev_id < 1050"):
        table.merge(revisions_df.filter(condition))
    assert_matches_sql(
        edits.filter_live_pages(table.read()), updates_sql.LATEST_PAGES, odd_wiki
    )
    remerged_df = updates.merge_page_edits(spark, odd_wiki, str(tmp_path))
    assert_matches_sql(remerged_df, updates_sql.LATEST_PAGES, odd_wiki)


def test_adjacency_upsert_matches_full_rebuild(spark, wiki, tmp_path):
    rebuilt_rows = to_tuples(
        build_adjacency(page_links(updates.merge_page_edits(spark, wiki)))
    )
    for has_changes in (True, False):
        assert (
            bool(updates.upsert_adjacency(spark, wiki, str(tmp_path)).count())
            == has_changes
        )
        stored_df = updates.adjacency_table(spark, str(tmp_path)).read()
        assert_same_rows(stored_df.filter("links IS NOT NULL"), rebuilt_rows)


def test_rerank_stores_only_new_ranks(spark, odd_wiki, tmp_path):
    comparison_df = updates.rerank_after_edits(spark, odd_wiki, str(tmp_path))
    assert comparison_df.filter("rank_after IS NULL").count()
    stored_df = spark.read.parquet(get_published_path(spark, str(tmp_path)))
    assert_same_rows(stored_df, comparison_df.select("title", "rank_after").dropna())
