"""Tests for the shuffle volume and temporary disk usage of the expensive graph jobs."""

import re
import time
from pathlib import Path
from random import Random

import numpy as np
import pytest

from linkloom.learning.embedding import compute_page_embeddings
from linkloom.operators import cocitation
from linkloom.operators.graph import Graph
from linkloom.plans import inputs, ranking, structure, structure_sql
from linkloom.streaming import replays, replays_sql
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.frames import get_physical_plan
from tests.odd_wiki import BASE_TIMESTAMP, write_tables

TITLES = [f"Page {n}" for n in range(20)]
LINKS = [
    (src, dst)
    for src in TITLES[:12]
    for dst in Random(src).sample(TITLES, 8)
    if src != dst
]


@pytest.fixture
def tables(tmp_path) -> str:
    return write_tables(
        tmp_path, page_links=[(*link, None, BASE_TIMESTAMP) for link in LINKS]
    )


@pytest.fixture
def passes(monkeypatch) -> list[tuple]:
    """Record the graph and state passed to each `Graph.send` call."""
    calls, original_send = [], Graph.send

    def spy_send(graph, state, **options):
        calls.append((graph, state))
        return original_send(graph, state, **options)

    monkeypatch.setattr(Graph, "send", spy_send)
    return calls


@pytest.fixture
def scratch(tmp_path, monkeypatch) -> Path:
    """Return an isolated directory for this test's scratch tables."""
    monkeypatch.setattr(
        "linkloom.sources.storage.shared_folder", lambda _: str(tmp_path)
    )
    return tmp_path / "linkloom"


def get_scratch_columns(spark, scratch_dir: Path) -> set[str]:
    return {
        name
        for table in scratch_dir.iterdir()
        for name in spark.read.parquet(str(table)).columns
    }


def test_save_and_stage_clean_up_shuffle_files(spark, tables):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    graph = inputs.load_logged_graph(spark, tables)
    initial_files = list_shuffle_files()
    materialized_dfs = [graph.save(graph.vertices()), graph.stage(graph.vertices())]
    deadline = time.monotonic() + 2
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - initial_files
    assert_same_rows(*materialized_dfs)


@pytest.fixture
def cores(spark, monkeypatch) -> int:
    """Simulate a session with fewer cores than shuffle partitions and return the core count."""
    monkeypatch.setattr("linkloom.operators.graph.MIN_LINKS_PER_TASK", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    return 2


def test_core_numbers_send_one_numeric_row_per_vertex(spark, tables, passes):
    result_df = structure.page_core_numbers(spark, tables).drop("neighbours")
    assert_same_rows(result_df, brute_force.compute_core_numbers(set(LINKS)).items())
    assert {dtype for _, state in passes for _, dtype in state.dtypes} == {"bigint"}
    assert max(state.count() for _, state in passes) <= len(TITLES)


def test_first_embedding_step_sends_no_vectors(spark, tables, hot_keys, passes):
    graph = inputs.load_undirected_graph(spark, tables)
    adjacency = brute_force.build_adjacency(LINKS, True)
    initial, updated = (
        dict(to_tuples(compute_page_embeddings(graph, 4, steps))) for steps in (0, 1)
    )
    assert not passes and updated.keys() == adjacency.keys()
    for title, neighbours in adjacency.items():
        vector_sum = np.sum([initial[page] for page in [title, *neighbours]], axis=0)
        assert updated[title] == pytest.approx(vector_sum / np.linalg.norm(vector_sum))


def test_ranks_converge_without_shuffling_titles(spark, tables, hot_keys, passes):
    result_df = ranking.rank_until_converged(spark, tables, 0.01)
    expected = brute_force.compute_rank_history(LINKS, len(passes))[-1]
    assert_same_rows(result_df, [(*entry, len(passes)) for entry in expected.items()])
    assert "string" not in {dtype for _, state in passes for _, dtype in state.dtypes}


@pytest.mark.parametrize(
    ("pairs_per_task", "has_crowded_pages"), [(1000, False), (20, True)]
)
def test_cocitation_shuffles_by_pair_only_for_skewed_pages(
    spark, tables, monkeypatch, pairs_per_task, has_crowded_pages
):
    def spy_pair_counts(df):
        counts_df = original_pair_counts(df)
        plans.append(get_physical_plan(counts_df))
        return counts_df

    plans = []
    original_pair_counts = cocitation._pair_counts
    monkeypatch.setattr(cocitation, "_pair_counts", spy_pair_counts)
    monkeypatch.setattr(cocitation, "PAIRS_PER_TASK", pairs_per_task)
    assert_matches_sql(
        structure.cocited_pages(spark, tables), structure_sql.TOP_COCITED, tables
    )
    assert (
        bool(re.search(r"hashpartitioning\(a#\w+, b#", plans[0])) == has_crowded_pages
    )


def test_streaming_rank_refresh_uses_one_partition_per_core(
    spark, tables, cores, passes
):
    assert_matches_sql(
        replays.stream_rank_refresh(spark, tables), replays_sql.FINAL_RANKS, tables
    )
    assert {graph.partitions for graph, _ in passes} == {cores}


def test_strong_components_prune_source_and_sink_vertices(spark, tables, passes):
    result_df = structure.strong_components(spark, tables)
    assert_matches_sql(result_df, structure_sql.STRONG_COMPONENTS, tables)
    visited = {
        title[2:]
        for _, state in passes[:2]
        for (title,) in to_tuples(state.select("title"))
    }
    assert visited == {src for src, _ in LINKS} & {dst for _, dst in LINKS}
