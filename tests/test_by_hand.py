"""Tests with hand-computed expected values, for jobs that are otherwise only compared with SQL."""

import math
from datetime import date, timedelta

from linkloom.plans import history, ranking, structure
from tests.compare import assert_same_rows
from tests.odd_wiki import BASE_TIMESTAMP, write_tables


def write_snapshot_tables(output_dir, snapshots: dict[int, dict[str, float]]) -> str:
    lines = [
        (k, f"{title}\t{rank}")
        for k in snapshots
        for title, rank in snapshots[k].items()
    ]
    return write_tables(
        output_dir, rank_lines=[(n, *line) for n, line in enumerate(lines)]
    )


def test_hub_and_authority_scores_match_fibonacci_ratios(spark, tmp_path):
    data_dir = write_tables(tmp_path, page_links=[("A", "X"), ("A", "Y"), ("B", "Y")])
    # Unnormalized scores for (X, Y) and (A, B) are (1, 2) and (3, 2), then (3, 5) and (8, 5), etc.
    hubs = [("A", 2584 / 4181, 0.0), ("B", 1597 / 4181, 0.0)]
    authorities = [("X", 0.0, 987 / 2584), ("Y", 0.0, 1597 / 2584)]
    assert_same_rows(ranking.hubs_and_authorities(spark, data_dir), hubs + authorities)


def test_rank_trend_uses_per_quarter_page_count(spark, tmp_path):
    august = BASE_TIMESTAMP + timedelta(days=220)
    links = [
        ("B", "C", None, august),
        ("A", "B", None, august),
        ("A", "B", None, BASE_TIMESTAMP),
    ]
    expected_q1 = [(date(2024, 1, 1), *row) for row in [("A", 0.15), ("B", 0.2775)]]
    expected_q3 = [
        (date(2024, 7, 1), *row)
        for row in [("A", 0.075), ("B", 0.13875), ("C", 0.1929375)]
    ]
    result_df = ranking.quarterly_rank_trend(
        spark, write_tables(tmp_path, page_links=links)
    )
    assert_same_rows(result_df, expected_q1 + expected_q3)


def test_snapshot_comparison_with_tied_ranks(spark, tmp_path):
    snapshots = {
        1: {"A": 3.0, "B": 2.0, "C": 1.0, "D": 9.0},
        8: {"A": 5.0, "B": 1.0, "C": 1.0},
    }
    # With ties averaged, the rank positions are (1, 2, 3) and (1, 2.5, 2.5).
    result_df = history.compare_rank_snapshots(
        spark, write_snapshot_tables(tmp_path, snapshots)
    )
    assert_same_rows(result_df, [(1, 8, 3, 3.0, 1.5 / math.sqrt(2 * 1.5), 3)])


def test_rank_concentration_for_four_pages(spark, tmp_path):
    data_dir = write_snapshot_tables(
        tmp_path, {4: {"A": 1.0, "B": 1.0, "C": 2.0, "D": 4.0}}
    )
    # The six pairwise differences are 0, 1, 3, 1, 3 and 2.
    assert_same_rows(
        history.rank_concentration(spark, data_dir), [(4, 4, 8.0, 0.5, 20 / 64)]
    )


def test_triangle_counts_for_square_with_diagonal_and_leaf_node(spark, tmp_path):
    links = [tuple(link) for link in "AB BA BC CD DA AC AE".split()]
    expected = [
        ("A", 4, 2, 1 / 3),
        ("B", 2, 1, 1.0),
        ("C", 3, 2, 2 / 3),
        ("D", 2, 1, 1.0),
    ]
    result_df = structure.page_triangles(
        spark, write_tables(tmp_path, page_links=links)
    )
    assert_same_rows(result_df, [*expected, ("E", 1, 0, 0.0)])
