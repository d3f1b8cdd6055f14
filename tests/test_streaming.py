"""Tests for streaming failure recovery, restarts and late-arriving data."""

import random
import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linkloom.sources.keyed_table import KeyedTable
from linkloom.sources.tables import SCHEMAS
from linkloom.sources.versions import get_published_path
from linkloom.streaming import edit_feed, link_log, replays, replays_sql
from linkloom.streaming.dump_files import follow_dump_edges
from linkloom.streaming.feeds import Feed
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows, run_sql, to_tuples
from tests.frames import make_arrow_table, frame, get_physical_plan
from tests.odd_wiki import BASE_TIMESTAMP


@pytest.fixture
def feed(tmp_path) -> Feed:
    (tmp_path / "feed").mkdir()
    return Feed(str(tmp_path / "feed"), files_per_batch=1)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def write_feed_file(feed: Feed, table_name: str, rows: list[tuple]) -> None:
    file_index = len(list(Path(feed.folder).iterdir()))
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], rows),
        f"{feed.folder}/{file_index}.parquet",
    )


def interrupt_after_table_commit(monkeypatch, run_stream) -> None:
    """Run a stream and fail it after a table commits batch 1, before Spark checkpoints that batch."""
    original_merge = KeyedTable.merge

    def merge_then_fail(table, changes, batch):
        original_merge(table, changes, batch)
        if batch == 1:
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "merge", merge_then_fail)
        run_stream()


def follow_trending(spark, feed, output):
    return link_log.detect_trending_titles(
        link_log.follow_daily_sources(spark, feed, output)
    )


def make_edit_row(
    rev_id: int, page_id: int, edit_type: str, minute: int, text: str | None
) -> tuple:
    edited_at = BASE_TIMESTAMP + timedelta(minutes=minute)
    return (
        rev_id,
        page_id,
        f"Page {page_id}",
        0,
        None,
        edit_type,
        edited_at,
        edited_at,
        None,
        text,
    )


@pytest.mark.parametrize(
    ("follow", "statement"),
    [
        (link_log.follow_edge_history, replays_sql.EDGE_HISTORY),
        (follow_trending, replays_sql.TRENDING_TARGETS),
        (link_log.follow_ranks, replays_sql.FINAL_RANKS),
    ],
    ids=["history", "trending", "ranks"],
)
def test_links_are_processed_exactly_once_across_restart(
    spark, odd_wiki, feed, output, monkeypatch, follow, statement
):
    links = to_tuples(run_sql("FROM page_links", odd_wiki))
    random.Random(10).shuffle(links)
    write_feed_file(feed, "page_links", links[:100])
    write_feed_file(feed, "page_links", links[100:200])
    interrupt_after_table_commit(monkeypatch, lambda: follow(spark, feed, output))
    write_feed_file(feed, "page_links", links[200:])
    assert_matches_sql(follow(spark, feed, output), statement, odd_wiki)


def test_late_links_can_invalidate_trend(spark, feed, output):
    def make_links(count: int, day: int) -> list[tuple]:
        return [
            (f"S{n}", "News", None, BASE_TIMESTAMP + timedelta(days=day))
            for n in range(count)
        ]

    write_feed_file(feed, "page_links", make_links(5, day=1))
    assert [row[1:] for row in to_tuples(follow_trending(spark, feed, output))] == [
        ("News", 5, 0)
    ]
    write_feed_file(feed, "page_links", make_links(2, day=0) + make_links(5, day=1))
    assert to_tuples(follow_trending(spark, feed, output)) == []


def test_ranks_are_published_per_micro_batch(spark, feed, output, monkeypatch):
    write_feed_file(feed, "page_links", [("A", "B")])
    link_log.follow_ranks(spark, feed, output)
    write_feed_file(feed, "page_links", [("B", "C")])
    interrupt_after_table_commit(
        monkeypatch, lambda: link_log.follow_ranks(spark, feed, output)
    )
    assert spark.read.parquet(get_published_path(spark, f"{output}/ranks")).count() == 2
    assert link_log.follow_ranks(spark, feed, output).count() == 3


def test_stale_edit_does_not_restore_deleted_page(spark, feed, output, monkeypatch):
    def run_stream():
        pages_df = edit_feed.follow_current_links(spark, feed, output)
        return pages_df.select("page_id", "rev_id", "links")

    write_feed_file(
        feed,
        "page_edits",
        [
            make_edit_row(5, 1, "delete", 9, None),
            make_edit_row(6, 2, "edit", 9, "[[New]]"),
        ],
    )
    write_feed_file(
        feed,
        "page_edits",
        [
            make_edit_row(7, 1, "edit", 1, "[[X]]"),
            make_edit_row(4, 2, "edit", 9, "[[Old]]"),
        ],
    )
    interrupt_after_table_commit(monkeypatch, run_stream)
    assert_same_rows(run_stream(), [(2, 6, ["New"])])
    write_feed_file(feed, "page_edits", [make_edit_row(8, 1, "create", 10, None)])
    assert_same_rows(run_stream(), [(1, 8, []), (2, 6, ["New"])])


def test_redelivered_edits_are_deduplicated(spark, feed, output, monkeypatch):
    watched_df = frame(spark, "title string, rank double", [("Page_1", 0.5)])

    def run_stream():
        return edit_feed.follow_watched_edits(spark, feed, output, watched_df)

    first_batch = [
        make_edit_row(1, 1, "edit", 0, ""),
        make_edit_row(2, 1, "edit", 59, None),
        make_edit_row(3, 2, "delete", 0, None),
    ]
    write_feed_file(feed, "page_edits", first_batch)
    write_feed_file(
        feed, "page_edits", [*first_batch, make_edit_row(4, 1, "delete", 60, None)]
    )
    interrupt_after_table_commit(monkeypatch, run_stream)
    write_feed_file(
        feed, "page_edits", [*first_batch, make_edit_row(5, 1, "edit", 30, "text")]
    )
    next_hour = BASE_TIMESTAMP + timedelta(hours=1)
    assert_same_rows(
        run_stream(),
        [("Page_1", BASE_TIMESTAMP, 0.5, 3, 1), ("Page_1", next_hour, 0.5, 1, 1)],
    )


def test_each_dump_file_is_ingested_exactly_once(spark, feed, output, monkeypatch):
    # The second record is deliberately malformed.
    content = (
        "<page><title>A</title><revision><text>[[B]] [[B]]</text></revision></page>"
    )
    content += "<page>&</page>"
    for name in ("one.xml", "two [2] %20.xml"):
        Path(feed.folder, name).write_text(content)
    interrupt_after_table_commit(
        monkeypatch, lambda: follow_dump_edges(spark, feed, output)
    )
    Path(feed.folder, "three.xml").write_text(content)
    assert to_tuples(follow_dump_edges(spark, feed, output)) == [("A", "B", 6, 3)]
    quarantine_dirs = [
        get_published_path(spark, str(batch_dir))
        for batch_dir in Path(output, "quarantine").iterdir()
    ]
    assert (
        to_tuples(spark.read.parquet(*quarantine_dirs).select("reason"))
        == [("malformed",)] * 3
    )


def test_retried_batch_keeps_its_files_when_batch_size_shrinks(
    spark, feed, output, monkeypatch
):
    for n in range(6):
        content = (
            f"<page><title>P{n}</title><revision><text>[[B]]</text></revision></page>"
        )
        Path(feed.folder, f"{n}.xml").write_text(content)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(KeyedTable, "merge")
        follow_dump_edges(spark, Feed(feed.folder, 6), output)
    edges_df = follow_dump_edges(spark, Feed(feed.folder, 2), output)
    assert_same_rows(edges_df, [(f"P{n}", "B", 1, 1) for n in range(6)])


def test_late_row_reads_only_its_day_partition(spark, feed, output, monkeypatch):
    def make_links(*days: int) -> list[tuple]:
        return [("A", "B", None, BASE_TIMESTAMP + timedelta(days=day)) for day in days]

    def spy_stored_rows(table, parts):
        df = original_stored_rows(table, parts)
        files_read.extend(df.inputFiles())
        return df

    files_read = []
    original_stored_rows = KeyedTable.stored_rows
    monkeypatch.setattr(KeyedTable, "stored_rows", spy_stored_rows)
    write_feed_file(feed, "page_links", make_links(*range(20)))
    link_log.follow_daily_sources(spark, feed, output)
    write_feed_file(feed, "page_links", make_links(2, 20))
    counts_df = link_log.follow_daily_sources(spark, feed, output)
    assert to_tuples(counts_df.select("n_sources")) == [(1,)] * 21
    assert len(files_read) == 1


def test_existing_edges_are_not_rewritten_or_reranked(spark, feed, output):
    for _ in range(2):
        write_feed_file(feed, "page_links", [("A", "B"), ("B", "C")])
        assert link_log.follow_ranks(spark, feed, output).count() == 3
    assert [len(list(Path(output, name).iterdir())) for name in ("edges", "ranks")] == [
        1,
        1,
    ]


def test_graph_build_detects_new_edges_without_extra_shuffle(
    spark, feed, output, hot_keys, monkeypatch
):
    def spy_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    dataframe_class, plans = type(spark.range(1)), []
    original_checkpoint = dataframe_class.checkpoint
    monkeypatch.setattr(dataframe_class, "checkpoint", spy_checkpoint)
    links = [("P0", "P1"), *(("Hub", f"P{n}") for n in range(20)), ("P0", "Hub")]
    write_feed_file(feed, "page_links", links[:15] * 2)
    write_feed_file(feed, "page_links", links[8:] * 2)
    ranks_df = link_log.follow_ranks(spark, feed, output)

    assert_same_rows(ranks_df, brute_force.compute_rank_history(links, 8)[-1].items())
    edge_table = KeyedTable.of_distinct(
        spark, f"{output}/edges", "src string, dst string"
    )
    versioned_edges = [(*link, 1 if n < 15 else 2) for n, link in enumerate(links)]
    assert_same_rows(edge_table.stored_rows(), versioned_edges)
    assert not re.search(r"hashpartitioning\(src#\w+, dst#", "".join(plans))
    assert sum("AS n_sources" in plan for plan in plans) == 2


def test_replay_rejects_existing_output(spark, tiny_wiki, output):
    replays.stream_edge_history(spark, tiny_wiki, output)
    with pytest.raises(FileExistsError):
        replays.stream_edge_history(spark, tiny_wiki, output)
