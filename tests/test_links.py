"""Tests for extracting links from wiki markup and converting them to edges."""

import random

from pyspark.sql import functions as F

from linkloom.operators import links
from tests import brute_force
from tests.compare import assert_same_rows, to_tuples
from tests.frames import frame, make_links_df

PAGE_SCHEMA = "page_id int, title string, text string"

EXPECTED_TARGETS_BY_TEXT = {
    "[[A]] [[B c]]": ["A", "B_c"],
    "[[A|x|y]]": ["A"],
    "[[A|x: #1]]": ["A"],
    "[[A#s]] [[#s]]": [],
    "[[Category:X]] [[fr:Y]] [[Saga: Part two]]": [],
    "[[File:a.jpg|see [[B]] and [[C|c]]]]": ["B", "C"],
    "[[A|see [[B]]]]": ["B"],
    "[[Self page]] [[Self_page]] [[self page]]": ["self_page"],
    "[[ A ]]": ["_A_"],
    "[[A]] [[A|x]] [[a]]": ["A", "A", "a"],
    "[[A\nB]] [[C]]": ["C"],
    "#REDIRECT [[A b]]": ["A_b"],
    "<nowiki>[[A]]</nowiki> <!-- [[B]] -->": ["A", "B"],
    "[[A[[]]": ["A"],
    "[[x[[[A]]": ["[A"],
    "[[[[]]": [],
    "[[]] [[|x]] [[a\tb]]": [],
    "[[Café (1917–23)]]": ["Café_(1917–23)"],
    None: [],
}


def make_pages_df(spark, texts):
    return frame(
        spark,
        PAGE_SCHEMA,
        [(page_id, "Self page", text) for page_id, text in enumerate(texts)],
    )


def test_link_extraction_rules(spark):
    links_df = links.canonicalize_links(
        links.extract_links(make_pages_df(spark, EXPECTED_TARGETS_BY_TEXT))
    )
    valid_df = (
        links.filter_links(links_df)
        .orderBy("page_id", "link_no")
        .select("page_id", "dst")
    )
    cases = enumerate(EXPECTED_TARGETS_BY_TEXT.values())
    assert to_tuples(valid_df) == [
        (page_id, dst) for page_id, targets in cases for dst in targets
    ]


def test_links_array_column_follows_extraction_rules(spark):
    result_df = links.with_links(
        make_pages_df(spark, EXPECTED_TARGETS_BY_TEXT)
    ).orderBy("page_id")
    assert to_tuples(result_df.select("links")) == [
        (sorted(set(t)),) for t in EXPECTED_TARGETS_BY_TEXT.values()
    ]


def test_random_markup_matches_brute_force(spark):
    rng = random.Random(1)
    tokens = [
        "[",
        "]",
        "[[",
        "]]",
        "[[",
        "]]",
        "|",
        " ",
        "a",
        "𐐀",
        "\n",
        "\r",
        "\x85",
        " ",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(3000)]
    links_df = links.canonicalize_links(
        links.extract_links(make_pages_df(spark, texts))
    )
    expected = [
        (page_id, link_no, "Self_page", raw, brute_force.target(raw))
        for page_id, text in enumerate(texts)
        for link_no, raw in enumerate(brute_force.extract_raw_links(text), start=1)
    ]
    assert_same_rows(links_df, expected)


def test_long_texts_are_fully_scanned_in_linear_time(spark):
    long_name = "x" * 1_000_000
    texts = ["[[" * 1_000_000 + "\n[[Last]]", f"[[{long_name}]]"]
    links_df = links.page_links(make_pages_df(spark, texts))
    assert_same_rows(links_df, [("Self_page", "Last"), ("Self_page", long_name)])


def test_adjacency_merges_duplicate_titles_and_drops_pages_without_links(spark):
    pages_df = frame(
        spark,
        PAGE_SCHEMA,
        [(1, "A b", "[[Y]] [[X]]"), (2, "A_b", "[[X]] [[Z]]"), (3, "C", "")],
    )
    adjacency_df = links.build_adjacency(links.page_links(pages_df))
    assert to_tuples(adjacency_df) == [("A_b", ["X", "Y", "Z"])]
    assert to_tuples(links.count_pages(adjacency_df)) == [(1,)]


def test_targets_are_sorted_by_code_point(spark):
    adjacency_df = links.build_adjacency(
        make_links_df(spark, [("A", dst) for dst in "𐐀Ａaé"])
    )
    assert to_tuples(adjacency_df.select(F.array_join("links", ""))) == [("aéＡ𐐀",)]
