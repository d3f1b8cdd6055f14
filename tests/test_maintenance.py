"""Tests for category trees, fuzzy matching of broken links and offline editions."""

import random
import string
from pathlib import Path
from xml.etree import ElementTree

from linkloom.operators import categories, spelling
from linkloom.operators.editions import select_edition_records, parse_for_edition
from linkloom.operators.lineage import staged
from linkloom.operators.pages import drop_malformed
from linkloom.plans import archived_runs, wiki_sql
from linkloom.plans.wiki import category_tree_totals, match_broken_links
from linkloom.sources.dumps import scan_records, write_dump
from linkloom.sources.versions import get_published_path
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.frames import frame
from tests.odd_wiki import BASE_TIMESTAMP, write_tables

MEMBERS = "category string, title string"
RANKS = "title string, rank double"


def write_page_tables(output_dir: Path, links: dict[str, list[str]]) -> str:
    texts = {
        title: " ".join(f"[[{dst}]]" for dst in targets)
        for title, targets in links.items()
    }
    pages = [
        (n, title, 0, None, n, BASE_TIMESTAMP, texts[title])
        for n, title in enumerate(texts)
    ]
    return write_tables(output_dir, wiki_pages=pages)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def find_closest_matches(
    titles: set[str], candidates: list[str]
) -> list[tuple[str, str, int]]:
    matches = []
    for title in titles:
        distances = {name: edit_distance(title, name) for name in candidates}
        min_distance = min(*distances.values(), 2)
        matches += [
            (title, name, min_distance)
            for name in candidates
            if distances[name] == min_distance
        ]
    return matches


def test_category_totals_handle_cycles_transitive_edges_and_deep_nesting(
    spark, tmp_path, hot_keys
):
    links = {
        f"Category:C {n + 1}": [f"Category:C {n}", f"Category:C_{n // 9}"]
        for n in range(40)
    }
    links["Category:C 30"] += ["Category:C 35", "Category:C 30"]
    links |= {
        f"P{n}": [f"Category:C {n % 37}", f"Category:C {n % 5}", "P1"]
        for n in range(60)
    }
    tables = write_page_tables(
        tmp_path, {**links, "Category:": ["Category:C 2", "Category:"]}
    )
    assert_matches_sql(
        category_tree_totals(spark, tables), wiki_sql.CATEGORY_TREE_TOTALS, tables
    )


def test_category_totals_match_hand_computed_values(spark):
    # Art and Music contain each other and Jazz, Science contains Jazz too, and Blues is empty.
    members = {
        "Art": ["Category:Music", "Canvas"],
        "Music": ["Category:Art", "Category:Jazz", "Piano"],
        "Science": ["Category:Jazz", "Category:Science", "Sound"],
        "Jazz": ["Category:Blues", "Piano", "Unranked"],
    }
    rows = [
        (category, title) for category, titles in members.items() for title in titles
    ]
    ranks_df = frame(spark, RANKS, [("Canvas", 1.0), ("Piano", 0.5), ("Sound", 0.25)])
    assert_same_rows(
        categories.compute_subtree_totals(frame(spark, MEMBERS, rows), ranks_df),
        [
            ("Art", 3, 3, 1.5),
            ("Music", 3, 3, 1.5),
            ("Science", 2, 3, 0.75),
            ("Jazz", 1, 2, 0.5),
        ],
    )


def test_category_cycle_stages_few_rows_per_category(spark, monkeypatch):
    def spy_staged(df):
        staged_dfs.append(staged(df))
        return staged_dfs[-1]

    n, staged_dfs = 5000, []
    monkeypatch.setattr(categories, "staged", spy_staged)
    rows = [(f"C{i}", f"Category:C{(i + 1) % n}") for i in range(n)]
    rows += [(f"C{i}", f"P{i}") for i in range(n)]
    members_df = frame(spark, MEMBERS, [*rows, ("Top", "Category:C7")])
    expected = [(f"C{i}", n - 1, n, 0.5) for i in range(n)] + [("Top", n, n, 0.5)]
    assert_same_rows(
        categories.compute_subtree_totals(
            members_df, frame(spark, RANKS, [("P3", 0.5)])
        ),
        expected,
    )
    assert sum(df.count() for df in staged_dfs) < 4 * n


def test_names_with_shared_prefix_match_without_all_pairs_comparison(
    spark, monkeypatch
):
    def spy_candidate_pairs(*args):
        levels = list(original_candidate_pairs(*args))
        pair_counts.extend(pairs_df.count() for pairs_df in levels)
        return levels

    rng = random.Random(5)
    prefix = "List_of_railway_stations_in_"
    pair_counts = []
    original_candidate_pairs = spelling.candidate_pairs
    monkeypatch.setattr(spelling, "candidate_pairs", spy_candidate_pairs)
    suffixes = ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(500)]
    # Synthetic typos: one deletion, two substitutions, two insertions, and three substitutions.
    typos = [
        [s[1:], f"0{s[1:5]}0", f"{s[:3]}00{s[3:]}", f"{s[:3]}000"] for s in suffixes
    ]
    misspelt = {variants[n % 4] for n, variants in enumerate(typos)}
    titles_df = frame(
        spark, "title string", [(prefix + suffix,) for suffix in misspelt]
    )
    names_df = frame(
        spark, "suggestion string", [(prefix + suffix,) for suffix in suffixes]
    )
    expected = [
        (prefix + a, prefix + b, distance)
        for a, b, distance in find_closest_matches(misspelt, suffixes)
    ]
    assert_same_rows(spelling.find_closest_names(titles_df, names_df), expected)
    assert sum(pair_counts) < 20 * len(misspelt)


def test_fuzzy_matching_finds_all_closest_names(spark, tmp_path):
    rng, alphabet = random.Random(11), "abA_é𐐀"

    def add_typos(name: str) -> str:
        """Return the name with up to three random character edits."""
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "", *alphabet])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    names = sorted({"".join(rng.choices(alphabet, k=1 + n % 25)) for n in range(100)})
    misspelt = {add_typos(name) for name in names * 6} - {"", *names}
    expected = [(*match, 1) for match in find_closest_matches(misspelt, names)]
    links = {name.replace("_", " "): [] for name in ["", *names]} | {
        names[0]: list(misspelt) * 2
    }
    assert_same_rows(
        match_broken_links(spark, write_page_tables(tmp_path, links)), expected
    )


def test_edition_contains_top_ranked_pages_and_their_redirects(spark, wiki, tmp_path):
    edges = {link[:2] for link in brute_force.extract_dump_links(wiki)}
    ranks = brute_force.compute_rank_history(edges)[-1]
    threshold = 5 / len({src for src, _ in edges})
    titles = {
        xml: title
        for _, title, _, reason, xml in brute_force.parse_dump_records(wiki)
        if not reason
    }
    top_titles = {
        title for title in titles.values() if ranks.get(title, 0) >= threshold
    }
    expected = []
    for xml, title in titles.items():
        redirect = ElementTree.fromstring(xml).find("redirect")
        target = (
            None if redirect is None else redirect.get("title", "").replace(" ", "_")
        )
        if title in top_titles or target in top_titles:
            expected.append(
                (
                    title,
                    "ranked" if title in top_titles else "alias",
                    ranks.get(title),
                    xml,
                )
            )
    assert_same_rows(
        archived_runs.export_top_pages_dump(spark, wiki, str(tmp_path)), expected
    )
    written_df = scan_records(spark, f"{get_published_path(spark, str(tmp_path))}/dump")
    assert_same_rows(written_df.select("xml"), [row[3:] for row in expected])


def test_edition_does_not_store_text_of_unselected_pages(spark):
    def make_record(title: str, text: str) -> str:
        return f"<page><title>{title}</title><revision><text>{text}</text></revision></page>"

    records = [make_record("Hub", "chosen [[P0]]")] * 3 + [
        make_record(f"P{n}", "left [[Hub]]") for n in range(9)
    ]
    records_df = frame(
        spark, "file_name string, xml string", [("a", xml) for xml in records]
    )
    pages_df, _ = drop_malformed(parse_for_edition(records_df))
    ranks_df = frame(spark, "title string, rank double", [("Hub", 0.6), ("P0", 0.4)])
    assert "left" not in str(to_tuples(pages_df.drop("digest")))
    assert to_tuples(select_edition_records(records_df, pages_df, ranks_df, 10)) == [
        ("Hub", "ranked", 0.6, records[0])
    ]


def test_written_dump_files_are_well_formed(spark, tmp_path):
    records = [(f"<page>\r\n<title>{n} &amp; é</title></page>",) for n in range(50)]
    write_dump(
        frame(spark, "xml string", records), str(tmp_path / "dump"), file_bytes=500
    )
    roots = [ElementTree.parse(file).getroot() for file in tmp_path.glob("dump/part-*")]
    assert len(roots) > 3 and {root.tag for root in roots} == {"wikidump"}
    assert_same_rows(scan_records(spark, str(tmp_path / "dump")).select("xml"), records)
