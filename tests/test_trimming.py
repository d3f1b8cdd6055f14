"""Tests for tree pruning, checked against a brute-force search for edges on cycles."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from linkloom.operators import categories, trimming
from linkloom.operators.graph import Graph
from linkloom.operators.lineage import staged
from tests.compare import assert_same_rows, to_tuples
from tests.frames import frame, make_links_df


def make_chain_edges(prefix: str, length: int) -> list[tuple]:
    return list(pairwise(f"{prefix} {n}" for n in range(length)))


def find_cycle_edges(links: set[tuple]) -> set[tuple]:
    children = defaultdict(set)
    for src, dst in links:
        children[src].add(dst)

    def find_reachable(node: str) -> set[str]:
        visited, frontier = set(), {node}
        while frontier:
            visited |= frontier
            frontier = {
                child for parent in frontier for child in children[parent]
            } - visited
        return visited

    return {(src, dst) for src, dst in links if src in find_reachable(dst)}


def test_pruning_preserves_all_cycle_edges(spark, hot_keys):
    rng = Random(0)
    links = {(f"n {rng.randrange(120)}", f"n {rng.randrange(120)}") for _ in range(170)}
    links |= {
        *make_chain_edges("ring", 8),
        ("ring 7", "ring 0"),
        ("loop", "loop"),
        ("loop", "out 0"),
    }
    tree_links = {
        *make_chain_edges("out", 6),
        *make_chain_edges("in", 6),
        ("in 5", "n 0"),
    }
    tree_links |= {
        link
        for n in range(20)
        for link in (("out 5", f"leaf {n}"), (f"root {n}", "n 1"))
    }
    remaining_df, n_links = trimming.prune_trees(
        make_links_df(spark, sorted(links | tree_links))
    )
    remaining_links = to_tuples(remaining_df)
    assert (
        find_cycle_edges(links | tree_links) <= set(remaining_links) <= links
        and len(remaining_links) == n_links
    )


def test_pruning_empty_graph(spark):
    remaining_df, n_links = trimming.prune_trees(make_links_df(spark, []))
    assert (to_tuples(remaining_df), n_links) == ([], 0)


def test_deep_category_tree_skips_cycle_detection(spark, monkeypatch):
    def spy_staged(df):
        staged_dfs.append(staged(df))
        return staged_dfs[-1]

    depth, staged_dfs = 2000, []
    monkeypatch.setattr(trimming, "staged", spy_staged)
    monkeypatch.setattr(Graph, "settle", lambda *_: pytest.fail("Labels were spread"))
    rows = [(src, f"Category:{dst}") for src, dst in make_chain_edges("C", depth)]
    rows += [
        (f"C {i}", title)
        for i in range(depth)
        for title in (f"Category:Empty {i}", "Shared")
    ]
    members_df = frame(spark, "category string, title string", rows)
    ranks_df = frame(spark, "title string, rank double", [("Shared", 0.5)])
    expected = [(f"C {i}", 2 * (depth - i) - 1, 1, 0.5) for i in range(depth)]
    assert_same_rows(categories.compute_subtree_totals(members_df, ranks_df), expected)
    assert len(staged_dfs) <= depth.bit_length() + 2
