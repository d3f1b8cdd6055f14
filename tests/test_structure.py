"""Tests for graph algorithms on worst-case topologies."""

import random

import pytest

from linkloom.operators import cocitation
from linkloom.operators.cocitation import pairs_across_sets, top_cocited
from linkloom.operators.cores import STEPS_PER_PRUNING
from linkloom.operators.graph import Graph
from linkloom.operators.skew import ROWS_PER_SALT_SETTING
from linkloom.plans import inputs, structure, structure_sql, wiki_sql
from linkloom.plans.wiki import resolve_redirects
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows
from tests.frames import get_physical_plan
from tests.odd_wiki import write_tables


def path(vertices) -> list[tuple[str, str]]:
    return list(zip(vertices, vertices[1:]))


def make_cycle_edges(vertices) -> list[tuple[str, str]]:
    return path([*vertices, vertices[0]])


def shuffled_names(prefix: str, count: int) -> list[str]:
    return random.Random(count).sample(
        [f"{prefix}{number}" for number in range(count)], count
    )


@pytest.fixture
def passes(monkeypatch) -> list:
    """Return a list that records one entry per graph pass (``Graph.send`` call)."""
    calls, original_send = [], Graph.send

    def spy_send(*args, **kwargs):
        calls.append(None)
        return original_send(*args, **kwargs)

    monkeypatch.setattr(Graph, "send", spy_send)
    return calls


def assert_core_numbers(spark, tables_dir: str) -> None:
    edges = brute_force.load_link_log_edges(tables_dir)
    adjacency = brute_force.build_adjacency(edges, both_ways=True)
    expected = [
        (v, len(adjacency[v]), core)
        for v, core in brute_force.compute_core_numbers(edges).items()
    ]
    assert_same_rows(structure.page_core_numbers(spark, tables_dir), expected)


def test_core_numbers(spark, wiki):
    assert_core_numbers(spark, wiki)


def test_core_numbers_with_slow_convergence(spark, small_wiki, configure, passes):
    configure(ROWS_PER_SALT_SETTING, 500)
    assert_core_numbers(spark, small_wiki)
    assert len(passes) > STEPS_PER_PRUNING


def test_core_numbers_of_long_chain_converge_in_few_passes(spark, tmp_path, passes):
    chain = shuffled_names("P", 3000)
    cycle = shuffled_names("R", 40)
    links = [*path(chain), *make_cycle_edges(cycle), (chain[0], cycle[0])]
    assert_core_numbers(spark, write_tables(tmp_path, page_links=links))
    assert len(passes) < 100


def test_bfs_level_shuffles_only_frontier(spark, tmp_path, monkeypatch):
    def spy_measure(graph, rows, *save, **metrics):
        plans.extend(get_physical_plan(graph.laid_out(rows)) for _ in save)
        return original_measure(graph, rows, *save, **metrics)

    plans, original_measure = [], Graph.measure
    monkeypatch.setattr(Graph, "measure", spy_measure)
    links = [
        *make_cycle_edges(shuffled_names("P", 40)),
        *(("P0", f"Leaf {n}") for n in range(9)),
    ]
    tables_dir = write_tables(
        tmp_path, page_links=links, topic_portals=[("a", "P0"), ("b", "P1")]
    )
    assert_matches_sql(
        structure.portal_click_depth(spark, tables_dir),
        structure_sql.CLICK_DEPTHS,
        tables_dir,
    )
    # One shuffle joins the frontier to its edges. Two more join the edge targets and the
    # frontier itself to the pending vertices.
    assert max(plan.count("Exchange") for plan in plans[1:]) == 3


def test_long_chain_is_one_weak_component_found_in_few_passes(spark, tmp_path, passes):
    names = shuffled_names("P", 3000)
    components_df = structure.weak_components(
        spark, write_tables(tmp_path, page_links=path(names))
    )
    assert_same_rows(components_df, [(name, "P0", 3000) for name in names])
    assert len(passes) < 100


def test_long_cycle_is_one_sink_component_found_in_few_passes(spark, tmp_path, passes):
    names = shuffled_names("P", 1000)
    tables_dir = write_tables(
        tmp_path, page_links=[*make_cycle_edges(names), ("Entry", "P7")]
    )
    expected = [
        ("Entry", "Entry", 1, False),
        *((name, "P0", 1000, True) for name in names),
    ]
    assert_same_rows(structure.strong_components(spark, tables_dir), expected)
    assert len(passes) < 100


def test_many_strong_components_in_sparse_graph(spark, tmp_path, hot_keys):
    rng = random.Random(8)
    names = shuffled_names("P", 60)
    index_pairs = [
        (i, i + rng.choice([-2, -1, 1, 2, 3])) for i in rng.choices(range(2, 57), k=110)
    ]
    tables_dir = write_tables(
        tmp_path, page_links=[(names[a], names[b]) for a, b in index_pairs]
    )
    components_df = structure.strong_components(spark, tables_dir)
    assert_matches_sql(components_df, structure_sql.STRONG_COMPONENTS, tables_dir)


@pytest.mark.parametrize(
    "links",
    [
        pytest.param([*path("DCBA"), ("D", "E"), ("X", "Y")], id="no cycle"),
        pytest.param(
            [
                *make_cycle_edges("XYZ"),
                *make_cycle_edges("ZYX"),
                *make_cycle_edges("ABC"),
                ("X", "A"),
            ],
            id="equal cores",
        ),
        pytest.param(
            [*make_cycle_edges("ABCD"), *path("PHQ"), *path("RHA")],
            id="best linked is outside",
        ),
    ],
)
def test_bow_tie_selects_correct_core(spark, tmp_path, links):
    tables_dir = write_tables(tmp_path, page_links=links)
    assert_matches_sql(
        structure.bow_tie_regions(spark, tables_dir), structure_sql.BOW_TIE, tables_dir
    )


@pytest.mark.parametrize(
    ("tile_links", "long_lists"), [(1, 100), (3, 2), (30, 100), (20, 0)]
)
def test_cocitation_is_exact_for_any_long_list_threshold(
    spark, tmp_path, tile_links, long_lists
):
    rng = random.Random(9)
    pages = shuffled_names("P", 150)
    sizes = [150, 140, 100, 60, *(rng.randrange(1, 9) for _ in range(60))]
    links = [
        (f"S{i}", dst)
        for i, size in enumerate(sizes)
        for dst in rng.sample(pages, size)
    ]
    tables_dir = write_tables(tmp_path, page_links=links)
    cocited_df = top_cocited(
        inputs.load_logged_graph(spark, tables_dir), 10, tile_links, long_lists
    )
    assert_matches_sql(cocited_df, structure_sql.TOP_COCITED, tables_dir)


def test_pages_in_many_long_lists_are_paired_once(spark, tmp_path, monkeypatch):
    def spy_pairs_across_sets(*args):
        captured_dfs.append(pairs_across_sets(*args).checkpoint())
        return captured_dfs[0]

    rng = random.Random(3)
    pages = shuffled_names("P", 600)
    captured_dfs = []
    monkeypatch.setattr(
        "linkloom.operators.cocitation.pairs_across_sets", spy_pairs_across_sets
    )
    links = [(f"S{i}", dst) for i in range(20) for dst in rng.sample(pages, 300)]
    tables_dir = write_tables(tmp_path, page_links=links)
    assert_matches_sql(
        structure.cocited_pages(spark, tables_dir),
        structure_sql.TOP_COCITED,
        tables_dir,
    )
    pairs_df = captured_dfs[0].selectExpr("least(a, b)", "greatest(a, b)")
    assert pairs_df.count() == pairs_df.distinct().count() > 0


def test_thousands_of_long_lists_avoid_pair_explosion(spark, tmp_path, monkeypatch):
    def track_pair_count(name: str) -> None:
        def spy(*args):
            pairs_df = original_func(*args).checkpoint()
            pair_counts[name] = pairs_df.count()
            return pairs_df

        original_func = getattr(cocitation, name)
        monkeypatch.setattr(cocitation, name, spy)

    rng, pair_counts = random.Random(4), {}
    for name in ("_tile_pairs", "shared_lists", "pairs_across_sets"):
        track_pair_count(name)
    # 1,000 pages link to the targets of a shared navigation box; 1,000 have independent link lists.
    navbox = shuffled_names("B", 40)
    pages = shuffled_names("P", 20_000)
    adjacency_lists = [
        rng.sample(navbox, 39) if i % 2 else rng.sample(pages, 39) for i in range(2000)
    ]
    links = [
        (f"S{i}", dst)
        for i, targets in enumerate(adjacency_lists)
        for dst in [*targets, navbox[i % 3]]
    ]
    tables_dir = write_tables(tmp_path, page_links=links)
    cocited_df = top_cocited(
        inputs.load_logged_graph(spark, tables_dir), 10, tile_links=20
    )
    assert_matches_sql(cocited_df, structure_sql.TOP_COCITED, tables_dir)
    assert pair_counts["_tile_pairs"] == 0 and sum(pair_counts.values()) < len(links)


def test_long_redirect_chains_and_cycles(spark, tmp_path):
    chain = shuffled_names("C", 70)
    cycle = shuffled_names("L", 33)
    redirects = [
        *path([*chain, "End"]),
        ("End", None),
        *make_cycle_edges(cycle),
        *path(["A", "B", "L3"]),
    ]
    pages = [
        (page_id, title, 0, target) for page_id, (title, target) in enumerate(redirects)
    ]
    tables_dir = write_tables(tmp_path, wiki_pages=pages)
    assert_matches_sql(
        resolve_redirects(spark, tables_dir), wiki_sql.RESOLVED_REDIRECTS, tables_dir
    )
