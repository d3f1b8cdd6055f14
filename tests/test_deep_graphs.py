from collections import defaultdict
from itertools import count, pairwise
from random import Random

import pytest

from linkloom.operators.graph import Graph
from linkloom.operators.topics import click_depths
from tests.compare import assert_same_rows
from tests.frames import frame, make_links_df

PORTAL_SCHEMA = "topic string, title string"


def reference_bfs(edges: list[tuple], portals: list[tuple]) -> list[tuple]:
    adjacency, rows = defaultdict(list), []
    for src, dst in edges:
        adjacency[src].append(dst)
    for topic in {topic for topic, _ in portals}:
        visited, frontier = set(), {
            title: None for portal_topic, title in portals if portal_topic == topic
        }
        for depth in count():
            rows += [
                (topic, title, depth, parent) for title, parent in frontier.items()
            ]
            visited |= frontier.keys()
            sources = sorted(frontier, reverse=True)
            frontier = {
                dst: src
                for src in sources
                for dst in adjacency[src]
                if dst not in visited
            }
            if not frontier:
                break
    return rows


def make_chain_edges(prefix: str, length: int) -> list[tuple]:
    return list(pairwise(f"{prefix}{n}" for n in range(length)))


def test_long_chains_converge_in_few_iterations(spark, monkeypatch):
    series_edges = make_chain_edges("series", 1500)
    edges = (
        make_chain_edges("line", 1500)
        + series_edges
        + [(dst, src) for src, dst in series_edges]
    )
    edges += [
        ("home", "line0"),
        ("line1499", "series700"),
        *((src, "home") for src, _ in series_edges),
    ]
    call_counter = count()
    original_attach = Graph.attach

    def attach_spy(*args):
        next(call_counter)
        return original_attach(*args)

    monkeypatch.setattr(Graph, "attach", attach_spy)
    graph = Graph.from_links(make_links_df(spark, edges))
    portals = [("all", "home")]
    depths_df = click_depths(graph, frame(spark, PORTAL_SCHEMA, portals), near_clicks=3)
    assert_same_rows(depths_df, reference_bfs(edges, portals))
    assert next(call_counter) < 40


@pytest.mark.parametrize("near_clicks", [0, 2])
def test_shortcuts_preserve_distances_and_tie_breaking(spark, hot_keys, near_clicks):
    rng = Random(near_clicks)
    edges = [(f"p{rng.randrange(60)}", f"p{rng.randrange(60)}") for _ in range(70)]
    edges += (
        make_chain_edges("p", 60)[::2]
        + make_chain_edges("ring", 11)
        + [("ring10", "ring0"), ("p1", "ring4")]
    )
    edges += [
        edge for n in range(15) for edge in (("p1", f"fan{n}"), (f"fan{n}", "tail0"))
    ]
    edges = sorted(
        {
            (a, b)
            for a, b in edges
            + make_chain_edges("tail", 20)
            + make_chain_edges("isle", 2)
            if a != b
        }
    )
    portals = [
        ("one", "p0"),
        ("two", "p0"),
        ("two", "tail9"),
        ("two", "p30"),
        ("short", "isle0"),
    ]
    graph = Graph.from_links(make_links_df(spark, edges))
    depths_df = click_depths(graph, frame(spark, PORTAL_SCHEMA, portals), near_clicks)
    assert_same_rows(depths_df, reference_bfs(edges, portals))
