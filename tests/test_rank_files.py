"""Tests for reading and writing the text file formats of a ranking run."""

import math
import random
import re
from pathlib import Path

import pytest

from linkloom.operators.report import sort_ranks
from linkloom.sources import rank_files
from tests.compare import assert_same_rows, read_output_lines, to_tuples
from tests.frames import frame

STATE_SCHEMA = "title string, rank double, links array<string>"


@pytest.mark.parametrize(
    ("layout", "rank", "lines"),
    [
        ("initial", 1.0, ["A    1.0    \tB    C    ", "B    1.0    \tA    "]),
        ("rewritten", 1.2e-4, ["A    1.2E-4    B    C", "B    1.2E-4    A"]),
    ],
)
def test_writes_and_reads_adjacency_layouts(spark, tmp_path, layout, rank, lines):
    path = str(tmp_path / "adjacency")
    state_df = frame(
        spark, STATE_SCHEMA, [("B", 1.2e-4, ["A"]), ("A", 1.2e-4, ["B", "C"])]
    )
    rank_files.write_adjacency(state_df, path, layout)
    assert read_output_lines(path) == lines
    parsed_df = rank_files.read_adjacency(spark, path).select("title", "rank", "links")
    assert_same_rows(parsed_df, [("A", rank, ["B", "C"]), ("B", rank, ["A"])])


def test_rejects_unknown_layout(spark, tmp_path):
    with pytest.raises(ValueError, match="layout"):
        rank_files.write_adjacency(
            frame(spark, STATE_SCHEMA, []), str(tmp_path / "out"), "other"
        )


def test_random_adjacency_lines_match_brute_force(spark):
    rng = random.Random(3)
    tokens = ["    "] * 6 + [
        " ",
        "\t",
        "\x00",
        " ",
        " ",
        "a",
        "1",
        "1",
        "2.5",
        "e",
        "-",
    ]
    lines = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(5000)]
    trim_chars = "".join(map(chr, range(0x21)))
    expected = []
    for line in lines:
        fields = list(
            filter(None, (field.strip(trim_chars) for field in line.split("    ")))
        )
        is_number = len(fields) > 2 and re.fullmatch(r"\d+(\.\d+)?(e-?\d+)?", fields[1])
        if is_number and math.isfinite(float(fields[1])):
            expected.append((line, fields[0], True, float(fields[1]), fields[2:]))
        elif fields:
            expected.append((line, fields[0], False, None, None))
    assert_same_rows(
        rank_files.parse_adjacency(frame(spark, "line string", zip(lines))), expected
    )


def test_page_count_round_trips(spark, tmp_path):
    path = str(tmp_path / "count")
    rank_files.write_page_count(frame(spark, "n bigint", [(2**40,)]), path)
    assert read_output_lines(path) == [f"N=\t{2**40}"]
    assert to_tuples(rank_files.read_page_count(spark, path)) == [
        (2**40, f"N=\t{2**40}")
    ]


def test_ranks_round_trip_exactly_without_quoting(spark, tmp_path):
    rng = random.Random(4)
    titles = ['"Odd"_name', "null", "a\\b", "NaN", "𐐀", *map(str, range(2000))]
    rows = [(title, rng.random() * 10.0 ** rng.randrange(-300, 9)) for title in titles]
    path = str(tmp_path / "ranks")
    rank_files.write_ranks(frame(spark, "title string, rank double", rows), path)
    for reader in (rank_files.read_ranks, rank_files.read_written_ranks):
        assert sorted(to_tuples(reader(spark, path).select("title", "rank"))) == sorted(
            rows
        )


def test_sort_order_is_preserved_across_part_files(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(5)
    rows = [
        (k, f"T{number}", rng.randrange(9) / 8) for number in range(500) for k in (1, 8)
    ]
    ranks_df = frame(spark, "iteration int, title string, rank double", rows)
    rank_files.write_ranks(sort_ranks(ranks_df), str(tmp_path / "out"))
    for iteration in (1, 8):
        partition_dir = Path(tmp_path, "out", f"iteration={iteration}")
        expected = sorted((-rank, title) for k, title, rank in rows if k == iteration)
        assert read_output_lines(partition_dir) == [
            f"{title}\t{-rank}" for rank, title in expected
        ]
        assert len(list(partition_dir.glob("part-*"))) > 1


def test_sort_order_is_preserved_for_single_iteration(spark, tmp_path):
    ranks_df = spark.range(999).selectExpr(
        "1 AS iteration", "string(id) AS title", "sin(id) AS rank"
    )
    rank_files.write_ranks(sort_ranks(ranks_df), str(tmp_path / "out"))
    written_ranks = [
        float(line.split("\t")[1])
        for line in read_output_lines(tmp_path / "out" / "iteration=1")
    ]
    assert len(written_ranks) == 999
    assert written_ranks == sorted(written_ranks, reverse=True)
