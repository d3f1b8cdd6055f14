"""Tests for the PageRank iteration on graphs with known ranks and on random graphs."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.operators import rank
from linkloom.operators.convergence import ranks_until_settled
from linkloom.operators.graph import Graph
from linkloom.operators.links import build_adjacency
from linkloom.operators.rank_variants import ranks_over_time
from linkloom.operators.report import filter_significant, sort_ranks
from tests import brute_force
from tests.compare import assert_same_rows, to_tuples
from tests.frames import frame, make_links_df, get_physical_plan

STAR_EDGES = [(f"L{leaf}", "Hub") for leaf in range(1, 20)] + [("Hub", "L1")]
VERTEX_STRATEGY = st.sampled_from("ABCDEFGH")
LINKS_STRATEGY = st.lists(
    st.tuples(VERTEX_STRATEGY, VERTEX_STRATEGY).filter(lambda link: link[0] != link[1]),
    min_size=1,
)


def build_graph(spark, edges) -> Graph:
    return Graph.from_links(make_links_df(spark, edges))


def test_cycle_ranks_stay_uniform_and_ties_sort_by_title(spark):
    history_df = rank.rank_history(
        build_graph(spark, [("B", "C"), ("C", "A"), ("A", "B")])
    )
    uniform_rank = pytest.approx(1 / 3)
    assert to_tuples(sort_ranks(history_df)) == [
        (k, name, uniform_rank) for k in range(1, 9) for name in "ABC"
    ]


def test_star_graph_reports_before_convergence(spark):
    history_df = rank.rank_history(build_graph(spark, STAR_EDGES)).filter(
        "iteration IN (1, 8)"
    )
    assert to_tuples(sort_ranks(filter_significant(history_df, 20))) == [
        (1, "Hub", pytest.approx(0.815, abs=1e-11)),
        (8, "L1", pytest.approx(0.514165000895, abs=1e-11)),
        (8, "Hub", pytest.approx(0.350834999105, abs=1e-11)),
    ]


def test_threshold_is_inclusive_and_zero_page_count_returns_no_rows(spark):
    ranks_df = frame(
        spark, "title string, rank double", [("in", 0.25), ("out", 0.2499999)]
    )
    assert to_tuples(filter_significant(ranks_df, 20)) == [("in", 0.25)]
    assert to_tuples(filter_significant(ranks_df, 0)) == []


def test_each_snapshot_is_ranked_independently(spark, hot_keys, monkeypatch):
    monkeypatch.setattr("linkloom.operators.rank_variants.MOMENTS_PER_PASS", 3)
    dated_links = [("Hub", f"L{n}", n % 3 - 1) for n in range(9)] + [
        ("L1", "Hub", 0),
        ("L0", "New", 5),
    ]
    snapshot_times, expected = [-1, 0, 1, 5], []
    for as_of in snapshot_times:
        ranks = brute_force.compute_rank_history(
            [link[:2] for link in dated_links if link[2] <= as_of], 3
        )[-1]
        expected += [(as_of, *entry) for entry in ranks.items()]
    edges_df = frame(spark, "src string, dst string, since int", dated_links)
    assert_same_rows(ranks_over_time(edges_df, [-7, *snapshot_times], 3), expected)


def test_empty_graph_has_no_ranks(spark):
    graph = build_graph(spark, [])
    assert graph.n_sources == 0
    assert to_tuples(rank.damped_ranks(graph)) == []


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    links=LINKS_STRATEGY,
    damping=st.sampled_from([0.0, 0.5, 0.85, 1.0]),
    partitions=st.integers(1, 5),
)
def test_random_graphs_match_brute_force(spark, links, damping, partitions):
    graph = Graph.from_links(
        make_links_df(spark, links + links[::-2]).repartition(partitions)
    )
    ranks = dict(to_tuples(rank.damped_ranks(graph, 3, damping)))
    _, previous_ranks, expected_ranks = brute_force.compute_rank_history(
        links, 3, damping
    )
    assert ranks == pytest.approx(expected_ranks)

    sources = {src for src, _ in links}
    base_rank = (1 - damping) / len(sources)
    assert min(ranks.values()) >= base_rank
    propagated_rank = damping * sum(previous_ranks[src] for src in sources)
    assert sum(ranks.values()) == pytest.approx(
        base_rank * len(ranks) + propagated_rank
    )


def test_individual_steps_compose_into_full_iteration(spark):
    adjacency_df = build_adjacency(make_links_df(spark, STAR_EDGES))
    state_df = rank.init_ranks(adjacency_df, 20)
    for expected in brute_force.compute_rank_history(STAR_EDGES, 2):
        contributions_df = rank.retain_sources(
            rank.scatter_rank(state_df), adjacency_df
        )
        ranks_df = rank.sum_contributions(contributions_df, 20)
        assert_same_rows(ranks_df, expected.items())
        state_df = rank.attach_ranks(adjacency_df, ranks_df)


def test_iteration_has_one_shuffle_and_no_broadcast(spark):
    graph = build_graph(spark, STAR_EDGES)
    plan = get_physical_plan(
        graph.laid_out(rank.make_rank_step(graph, 20)(rank.damped_ranks(graph, 1)))
    )
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan
    assert "Broadcast" not in plan


def test_large_graph_uses_sort_merge_join_and_sorts_only_ranks(spark, monkeypatch):
    monkeypatch.setattr("linkloom.operators.graph.MAX_HASHED_LINKS_PER_TASK", 1)
    graph = build_graph(spark, STAR_EDGES)
    ranks_df = rank.make_rank_step(graph, 20)(rank.damped_ranks(graph, 7))
    plan = get_physical_plan(graph.laid_out(ranks_df))
    assert (
        plan.count("SortMergeJoin"),
        plan.count("Sort ["),
        plan.count("Exchange"),
    ) == (1, 1, 1)
    assert_same_rows(ranks_df, brute_force.compute_rank_history(STAR_EDGES)[-1].items())


def test_hub_links_are_not_shuffled(spark, hot_keys):
    graph = build_graph(spark, [link[::-1] for link in STAR_EDGES])
    plan = get_physical_plan(
        graph.laid_out(rank.make_rank_step(graph, 2)(rank.damped_ranks(graph, 1)))
    )
    assert graph.hubs
    assert plan.count("Exchange hashpartitioning") == 2


def test_session_config_is_not_modified(spark, monkeypatch):
    original_conf = spark.conf.getAll
    monkeypatch.setattr(spark.conf, "set", None)
    assert rank.damped_ranks(build_graph(spark, STAR_EDGES), 1).sparkSession is spark
    assert spark.conf.getAll == original_conf


def test_rejects_invalid_parameters(spark):
    graph = build_graph(spark, STAR_EDGES)
    with pytest.raises(ValueError, match="iteration"):
        rank.damped_ranks(graph, iterations=0)
    with pytest.raises(ValueError, match="Damping"):
        rank.damped_ranks(graph, damping=1.5)
    with pytest.raises(ValueError, match="settle"):
        ranks_until_settled(graph, 1e-4, damping=1.0)
