"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkloom.operators import skew
from linkloom.operators.graph import Graph
from linkloom.operators.links import build_adjacency
from linkloom.operators.ordering import top_k, with_tie_ranges, with_positions
from linkloom.operators.rank import damped_ranks
from tests import brute_force
from tests.compare import assert_same_rows, to_tuples
from tests.frames import frame, make_links_df, get_physical_plan

SKEWED_EDGES = [
    *(("List", f"P{number}") for number in range(300)),
    *((f"P{number}", "Famous") for number in range(300)),
    *[("Repeater", "List")] * 200,
]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, hot_keys, how):
    keys = ["hot"] * 50 + ["absent"] * 20 + [None] * 20 + list("abcdef")
    skewed_df = frame(spark, "id int, key string", enumerate(keys))
    lookup_df = frame(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4)],
    )
    assert_same_rows(
        skew.skew_join(skewed_df, lookup_df, "key", ["id"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_keys_below_skew_threshold_are_not_salted(spark):
    links_df = make_links_df(spark, SKEWED_EDGES)
    detected_keys = skew.HotKeys.find(links_df, "src")
    assert not detected_keys
    assert detected_keys.n_rows == len(SKEWED_EDGES)
    assert detected_keys.split(links_df, "src", ["dst"]) is links_df


def test_hub_adjacency_is_chunked_across_all_partitions(spark, hot_keys):
    links_df = make_links_df(spark, SKEWED_EDGES)
    graph = Graph.from_links(links_df)
    chunks_df = graph.adjacency.filter("title = 'List'").select(
        F.size("links"), F.spark_partition_id()
    )
    sizes, partition_ids = zip(*to_tuples(chunks_df))
    assert sum(sizes) == 300
    assert max(sizes) < 20
    assert len(set(partition_ids)) == graph.partitions
    assert graph.n_sources == 302
    assert_same_rows(graph.whole_lists(), build_adjacency(links_df))
    assert_same_rows(
        damped_ranks(graph), brute_force.compute_rank_history(SKEWED_EDGES)[-1].items()
    )


def test_ranks_are_correct_when_hot_keys_exceed_limit(spark, hot_keys, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    ranks_df = damped_ranks(Graph.from_links(make_links_df(spark, SKEWED_EDGES)), 2)
    assert_same_rows(
        ranks_df, brute_force.compute_rank_history(SKEWED_EDGES, 2)[-1].items()
    )


def test_salt_buckets_grow_when_hot_keys_exceed_limit(spark, hot_keys, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 4)
    detected_keys = skew.HotKeys.find(
        spark.range(200).selectExpr("least(id DIV 10, 9) AS key"), "key"
    )
    assert detected_keys.n_rows == 200
    assert to_tuples(detected_keys.pieces.select("n_pieces")) == [(3,)]


def test_broadcasts_only_below_size_threshold(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    for length, is_broadcast in [(10, True), (1000, False)]:
        lookup_df = skew.broadcast_if_small(
            frame(spark, "id bigint, text string", [(1, "x" * length)])
        )
        assert (
            "Broadcast" in get_physical_plan(spark.range(9).join(lookup_df, "id"))
        ) == is_broadcast


@pytest.fixture
def scores(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(6)
    rows = [
        (rng.choice("aaaabc"), n, rng.choice([1.0, 1.0, rng.random()]))
        for n in range(2000)
    ]
    return frame(spark, "team string, id int, value double", rows)


@pytest.mark.parametrize("group", [[], ["team"]])
def test_positions_and_tie_ranges_match_window_functions(scores, group):
    group_window = Window.partitionBy(*group)
    value_window = group_window.orderBy(F.desc("value"))
    expected_df = scores.withColumns(
        {
            "position": F.row_number().over(
                group_window.orderBy(F.desc("value"), "id")
            ),
            "group_size": F.count("*").over(group_window),
            "first_place": F.rank().over(value_window),
            "last_place": F.count("*").over(value_window),
        }
    )
    tie_ranges_df = with_tie_ranges(scores, "value", "id", group)
    positions_df = with_positions(scores, [F.desc("value"), "id"], group)
    for actual_df in (tie_ranges_df, positions_df):
        assert_same_rows(actual_df, expected_df.select(*actual_df.columns))


def test_top_k_limits_groups_before_shuffle(scores):
    plan = get_physical_plan(top_k(scores, ["team"], ["id"], 3))
    assert "Partial" in plan[plan.index("Exchange") :]
