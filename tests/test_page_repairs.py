"""Tests for bypassing redirects and finding unlinked mentions. The edge-case markup is synthetic."""

import re
import unicodedata

from linkloom.operators.mentions import unlinked_mentions
from linkloom.operators.redirects import follow_redirects
from linkloom.operators.relinking import build_redirect_rewrites
from linkloom.plans.wiki import bypass_redirect_links, find_unlinked_mentions
from linkloom.sources.tables import load_table
from linkloom.sources.versions import get_published_path
from tests import brute_force
from tests.compare import assert_same_rows, to_tuples
from tests.frames import frame
from tests.odd_wiki import BASE_TIMESTAMP, write_tables

PAGE_SCHEMA = "page_id bigint, title string, ns int, text string"
REDIRECTS = {
    "Old name": "Older",
    "Older": "New name",
    "Self": "Editor",
    "Loop": "Loop",
    "Lost": "Nowhere",
    "Piped": "A|B",
    "Shelved": "Category:Shelf",
}
EXPECTED_REWRITES = {
    "[[Old name]] and [[Old_name|x|y]]": "[[New_name|Old name]] and [[New_name|x|y]]",
    "[[ open\r\n[[]] [[Older|]]] $1\\": "[[ open\r\n[[]] [[New_name|]]] $1\\",
    "[[File:a|𐐀 [[Older]]]][[Older[[]]": "[[File:a|𐐀 [[New_name|Older]]]][[New_name|Older[[]]",
    "[[Self]] [[Loop]] [[Lost]] [[Piped]] [[Shelved]] [[older]] [[Older#Top]] [[Older\n]]": None,
    "[[Older]] " * 5000: "[[New_name|Older]] " * 5000,
    "": None,
    None: None,
}


def test_link_rewrite_is_idempotent_and_preserves_other_content(spark, tmp_path):
    rows = [(title, target, "[[Older]]") for title, target in REDIRECTS.items()]
    rows += [(title, None, "") for title in ("New name", "A|B", "Category:Shelf")]
    rows += [("Editor", "", text) for text in EXPECTED_REWRITES]
    pages = [
        (n, title, 0, target, n, BASE_TIMESTAMP, text)
        for n, (title, target, text) in enumerate(rows)
    ]
    tables = write_tables(tmp_path, wiki_pages=pages)
    output_path = str(tmp_path / "repaired")
    expected_texts = [EXPECTED_REWRITES.get(page[-1]) or page[-1] for page in pages]
    expected = [
        (n, text, (text or "").count("New_name"))
        for n, text in enumerate(expected_texts)
    ]
    assert_same_rows(bypass_redirect_links(spark, tables, output_path), expected)

    written_df = spark.read.parquet(get_published_path(spark, output_path)).drop(
        "n_rewritten"
    )
    assert_same_rows(
        written_df.drop("text"), load_table(spark, tables, "wiki_pages").drop("text")
    )
    assert (
        to_tuples(build_redirect_rewrites(written_df, follow_redirects(written_df)))
        == []
    )


def reference_mentions(pages: list[tuple]) -> list[tuple]:
    def has_word_char(text: str) -> bool:
        return any(unicodedata.category(char)[0] in "LMN" for char in text)

    def normalize(text: str) -> str:
        return text.lower().replace("_", " ")

    def count_matches(name: str, text: str) -> int:
        offsets = (
            match.start() for match in re.finditer(f"(?={re.escape(name)})", text)
        )
        return sum(
            not has_word_char(text[i - 1 : i] + text[i + len(name) :][:1])
            for i in offsets
        )

    phrases_by_name = {
        title.replace(" ", "_"): normalize(title)
        for _, title, ns, _ in pages
        if ns == 0
    }
    mentions = []
    for page_id, title, _, text in pages:
        segments = re.split(r"\[\[[^\n\r\x85\u2028\u2029]*?]]", text or "")
        segments = list(map(normalize, segments))
        link_targets = set(
            map(brute_force.target, brute_force.extract_raw_links(text or ""))
        )
        for name, phrase in phrases_by_name.items():
            n = sum(
                count_matches(phrase, segment)
                for segment in segments
                if phrase in segment
            )
            if (
                n
                and has_word_char(name)
                and name not in link_targets
                and phrase != normalize(title)
            ):
                mentions.append((page_id, name, n))
    return mentions


def test_mentions_match_reference_on_sample_wikis(spark, wiki):
    pages = to_tuples(
        load_table(spark, wiki, "wiki_pages").select("page_id", "title", "ns", "text")
    )
    assert_same_rows(find_unlinked_mentions(spark, wiki), reference_mentions(pages))


def test_mentions_handle_unusual_titles_and_word_boundaries(spark, monkeypatch):
    monkeypatch.setattr("linkloom.operators.mentions.SECTION_WORDS", 3)
    titles = [
        "New York",
        "new_york",
        "York",
        "C++",
        ".NET",
        "a a",
        "a " * 20 + "b",
        "!!",
        "ΟΔΟΣ",
    ]
    titles += ["İz", "𐐀", "e", " pad", "x  y"]
    texts = [
        "NEW_YORK, New  York, new [[x]]york, Yorkshire, new[[Y]] york [[ new york\n]]",
        "[[New York]] [[york]] new york c++ c+++ c++x asp.net (.net) !! x  y x y",
        "a " * 25 + "b",
        "οδος οδοσ ΟΔΟΣ[[x]]Α İZ iz 𐐨 𐐨𐐨 😀e😀 é e2 a pad  pad talk",
        None,
    ]
    pages = [(n, title, 0, "york c++") for n, title in enumerate(titles)]
    pages += [(100 + n, "Talk", 1, text) for n, text in enumerate(texts)]
    expected = reference_mentions(pages)
    assert {(100, "New_York", 2), (101, "new_york", 1), (102, "a_a", 24)} <= set(
        expected
    )
    assert_same_rows(unlinked_mentions(frame(spark, PAGE_SCHEMA, pages)), expected)
