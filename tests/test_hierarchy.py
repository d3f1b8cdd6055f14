"""Tests for descendant totals in DAGs, checked against a breadth-first search from every node."""

import math
from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from linkloom.operators.hierarchy import ReachabilityIndex
from tests.compare import assert_same_rows, to_tuples
from tests.frames import frame, make_links_df

CONTENTS_SCHEMA = "nodes array<string>, n bigint, weight double"


def build_hierarchy(
    spark, links: list[tuple], isolated_nodes=()
) -> tuple[ReachabilityIndex, list[str]]:
    nodes = sorted({*isolated_nodes, *(node for link in links for node in link)})
    return (
        ReachabilityIndex.of(
            frame(spark, "node string", zip(nodes)), make_links_df(spark, links)
        ),
        nodes,
    )


def reference_totals(
    roots: list[str], links: list[tuple], contents: list[tuple]
) -> list[tuple]:
    children, totals = defaultdict(set), []
    for src, dst in links:
        children[src].add(dst)
    for root in roots:
        visited, frontier = set(), {root}
        while frontier:
            visited |= frontier
            frontier = {
                child for node in frontier for child in children[node]
            } - visited
        reachable = [row for row in contents if not visited.isdisjoint(row[0])]
        totals.append(
            (
                root,
                sum(row[1] for row in reachable),
                math.fsum(row[2] or 0 for row in reachable),
            )
        )
    return totals


def make_chain_edges(prefix: str, length: int) -> list[tuple]:
    return list(pairwise(f"{prefix} {n}" for n in range(length)))


@pytest.mark.parametrize("span", [3, 40])
def test_contents_reachable_by_multiple_paths_are_counted_once(spark, hot_keys, span):
    rng = Random(span)
    links = [(f"n {n}", f"n {n + rng.randint(1, span)}") for n in [*range(90)] * 2]
    links += (
        make_chain_edges("left", 40)
        + make_chain_edges("right", 40)
        + [("left 39", "n 0")]
    )
    links += [(f"left {n}", f"right {n + rng.randrange(5)}") for n in range(0, 35, 3)]
    links += [(f"right {n}", f"left {n + 6}") for n in range(0, 30, 7)]
    hierarchy, nodes = build_hierarchy(spark, links, ["alone", "empty"])
    content_nodes = [node for node in nodes if node != "empty"]
    contents = [
        (
            sorted(rng.sample(content_nodes, rng.randint(1, 4))),
            n,
            rng.choice([None, 0.5, 1 / 3]),
        )
        for n in range(300)
    ]
    contents += contents[:20]
    totals_df = hierarchy.totals(frame(spark, CONTENTS_SCHEMA, contents))
    assert_same_rows(totals_df, reference_totals(nodes, links, contents))


def test_deep_graphs_need_few_index_entries_per_node(spark):
    n = 5000
    links = (
        make_chain_edges("chain", n)
        + make_chain_edges("comb", n)
        + make_chain_edges("listed", n)
    )
    links += [(f"comb {i}", f"comb tooth {i}") for i in range(n)]
    links += [("listed all", f"listed {i}") for i in range(n)]
    links += make_chain_edges("ladder left", n) + make_chain_edges("ladder right", n)
    links += [(f"ladder left {i}", f"ladder right {i}") for i in range(n)]
    links += [(f"binary {i // 2}", f"binary {i}") for i in range(2, n)]
    hierarchy, nodes = build_hierarchy(spark, links)
    entry_counts_df = hierarchy.entrances.groupBy("place").count()
    by_shape = entry_counts_df.selectExpr(
        "split(place.path, ' ')[0] AS shape", "count"
    ).groupBy("shape")
    max_entries = dict(to_tuples(by_shape.max("count")))
    assert max_entries.pop("binary") <= math.log2(n) + 1
    assert max_entries == {"chain": 1, "comb": 2, "listed": 1, "ladder": 2}

    contents = [([node], 1, 0.25) for node in nodes]
    contents += [
        ([f"ladder left {i}", f"ladder right {i // 2}"], 1, 1.0) for i in range(n)
    ]
    totals = {
        row[0]: row
        for row in to_tuples(hierarchy.totals(frame(spark, CONTENTS_SCHEMA, contents)))
    }
    sample_nodes = [*nodes[::400], "listed all", "binary 1"]
    assert totals.keys() == set(nodes)
    assert_same_rows(
        [totals[node] for node in sample_nodes],
        reference_totals(sample_nodes, links, contents),
    )


@pytest.mark.parametrize("loose", [[], ["a", "b"]])
def test_totals_are_zero_without_links_or_contents(spark, loose):
    hierarchy, _ = build_hierarchy(spark, [], loose)
    totals_df = hierarchy.totals(frame(spark, CONTENTS_SCHEMA, []))
    assert_same_rows(totals_df, [(node, 0, 0.0) for node in loose])
