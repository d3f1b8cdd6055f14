"""Tests for splitting XML files into records and parsing pages. The malformed XML is synthetic."""

import bz2
import gzip
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from linkloom.operators.execution import SMALL_SPLIT_SETTINGS, with_settings
from linkloom.operators.pages import (
    describe_segments,
    drop_malformed,
    parse_pages,
    profile_files,
)
from linkloom.plans import archived_runs, ingest, inputs, steps
from linkloom.sources.dumps import scan_records, scan_segments
from linkloom.streaming.replays import stream_dump_edges
from tests import brute_force
from tests.compare import assert_same_rows, to_tuples
from tests.frames import frame, get_physical_plan


def page(number: int) -> str:
    return f"<page><title>é {number}</title><revision><text>{'x' * 200}</text></revision></page>"


def test_large_file_is_split_and_each_record_is_read_once(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 131_072)
    records = [page(number) for number in range(8000)]
    (tmp_path / "big.xml").write_text(
        "rest of a record</page>" + "\n".join(records), "utf-8"
    )
    (tmp_path / "a b+%.xml").write_text("rest of a record</page>" + page(-1), "utf-8")
    records_df = scan_records(spark, str(tmp_path))
    assert records_df.rdd.getNumPartitions() > 16
    assert_same_rows(
        records_df, [("a b+%.xml", page(-1)), *(("big.xml", xml) for xml in records)]
    )


@pytest.mark.parametrize("max_tasks", [None, 1, 2])
def test_leading_fragments_are_dropped_regardless_of_partitioning(
    spark, tmp_path, configure, max_tasks
):
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    if max_tasks:
        configure("spark.sql.files.maxPartitionNum", max_tasks)
    expected = []
    for name, n in {"a": 300, "b": 300, "c": 170, "d": 2}.items():
        content = (
            page(-1).removeprefix("<page>")
            + "".join(map(page, range(n)))
            + "</wikidump>"
        )
        (tmp_path / name).write_text(content, "utf-8")
        expected.append((name, len(content.encode()), n, n, n, n, True))
    assert scan_records(spark, str(tmp_path)).count() == 772
    segments_df = scan_segments(spark, str(tmp_path), reduce=describe_segments)
    assert "Exchange hashpartitioning" not in get_physical_plan(segments_df)
    assert_same_rows(profile_files(segments_df), expected)


def test_records_matching_a_leading_fragment_are_kept(spark, tmp_path):
    fragment = page(1).removeprefix("<page>")
    (tmp_path / "a").write_text(fragment + page(1) + page(2) + page(1), "utf-8")
    (tmp_path / "b").write_text(page(1), "utf-8")
    (tmp_path / "c.gz").write_bytes(gzip.compress(fragment.encode()))
    (tmp_path / "d").touch()
    expected = [("a", page(1)), ("a", page(2)), ("a", page(1)), ("b", page(1))]
    assert_same_rows(scan_records(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "lead", ["<wikidump>", "rest of a record</page>"], ids=["whole", "cut"]
)
def test_scan_eagerly_reads_only_file_prefixes_and_writes_nothing(
    spark, tmp_path, lead
):
    def get_io_bytes() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() + stats.getBytesWritten() for stats in fs_stats)

    input_bytes = sum(
        (tmp_path / name).write_bytes((lead + page(0) * 20_000).encode())
        for name in "abc"
    )
    baseline = get_io_bytes()
    records_df = scan_records(spark, str(tmp_path))
    assert get_io_bytes() - baseline < 0.05 * input_bytes
    assert records_df.count() == 60_000
    assert input_bytes <= get_io_bytes() - baseline < 1.2 * input_bytes
    assert "Exchange" not in get_physical_plan(records_df)


def test_leading_fragments_are_dropped_regardless_of_downstream_plan(
    spark, tmp_path, configure
):
    dump, expected = "".join(page(number % 3) for number in range(300)), []
    for offset in range(0, len(dump), 2000):
        (tmp_path / str(offset)).write_text(
            chunk := dump[offset : offset + 2000], "utf-8"
        )
        expected += [
            (str(offset), xml) for xml in re.findall("<page>.*?</page>", chunk)
        ]
    records_df = scan_records(spark, str(tmp_path))
    configure("spark.sql.files.maxPartitionNum", 1)
    configure("spark.sql.files.openCostInBytes", 0)
    assert records_df.sparkSession is spark
    assert_same_rows(with_settings(records_df, SMALL_SPLIT_SETTINGS), expected)
    assert_same_rows(records_df.union(records_df).coalesce(1), expected * 2)
    expected_matches = [row for row in expected if row[1] == page(1)]
    assert_same_rows(records_df.filter(records_df["xml"] == page(1)), expected_matches)
    lookup_df = frame(spark, "xml string", [(page(1),)])
    assert_same_rows(
        lookup_df.join(records_df, "xml").select("file_name", "xml"), expected_matches
    )


@pytest.mark.parametrize(
    ("suffix", "compress"), [("gz", gzip.compress), ("bz2", bz2.compress)]
)
def test_reads_compressed_files(spark, tmp_path, suffix, compress):
    (tmp_path / f"a.xml.{suffix}").write_bytes(compress((page(1) + page(2)).encode()))
    assert_same_rows(
        scan_records(spark, str(tmp_path)).select("xml"), [(page(1),), (page(2),)]
    )


def test_custom_tags_are_matched_literally(spark, tmp_path):
    (tmp_path / "a").write_text("»«.*one» x «two» ««.*open «.*three»» «.*cut", "utf-8")
    records_df = scan_records(spark, str(tmp_path), "«.*", "»")
    assert_same_rows(records_df, [("a", "«.*one»"), ("a", "«.*three»")])
    with pytest.raises(ValueError, match="empty"):
        scan_records(spark, str(tmp_path), "", "»")


def test_restored_parts_concatenate_to_original_bytes(spark, wiki, hot_keys):
    dump_dir = Path(inputs.get_dump_folder(spark, wiki).removeprefix("file:"))
    files = brute_force.load_dump_files(wiki)
    for name, content in files.items():
        parts = sorted(
            dump_dir.glob(f"file=x{name.encode().hex().upper()}/part=*/part-*")
        )
        assert b"".join(part.read_bytes() for part in parts) == content.encode()
    assert len(list(dump_dir.glob("*/part=*"))) > len(files)


def test_random_records_match_reference_xml_parser(spark):
    rng = random.Random(2)
    texts = [
        "a",
        " ",
        "b c",
        "\n",
        "&lt;",
        "&#32;",
        "&#x10400;",
        "<!-- c -->",
        "<?p i?>",
        " ",
    ]
    invalid_tokens = [
        "&",
        "&no;",
        "<",
        "</x>",
        "<x>",
        "]]>",
        "\x01",
        "&#0;",
        "<x a=1/>",
        "<!DOCTYPE x>",
    ]

    def generate_content(tags: list[str]) -> str:
        parts = rng.choices(texts, k=rng.randrange(3))
        for tag in tags:
            child_tags = {"revision": ["text", "text", "Text"], "b": []}.get(tag, ["b"])
            if rng.random() < (0.7 if tag in ("title", "revision", "text") else 0.1):
                parts.append(f"<{tag}>{generate_content(child_tags)}</{tag}>")
        parts += rng.choices(invalid_tokens, k=rng.random() < 0.02)
        parts += ["<![CDATA[ <&> ]]>"] * (rng.random() < 0.1)
        return "".join(rng.sample(parts, len(parts)))

    page_tags = ["title", "title", "revision", "revision", "TITLE", "b"]
    records = [f"<page>{generate_content(page_tags)}</page>" for _ in range(1500)]
    records_df = frame(
        spark, "file_name string, xml string", [(xml, xml) for xml in records]
    )
    pages_df, rejected_df = drop_malformed(parse_pages(records_df))
    expected = [(xml, *brute_force.parse(xml)) for xml in records]
    assert_same_rows(
        rejected_df, [(xml, reason, xml) for xml, _, _, reason in expected if reason]
    )
    assert_same_rows(pages_df, [row[:3] for row in expected if not row[3]])


def test_every_record_is_loaded_or_quarantined(spark, wiki):
    records = brute_force.parse_dump_records(wiki)
    assert_same_rows(
        ingest.load_dump_pages(spark, wiki), [r[:3] for r in records if not r[3]]
    )
    assert_same_rows(
        ingest.quarantine_dump_records(spark, wiki),
        [(name, reason, xml) for name, _, _, reason, xml in records if reason],
    )
    assert_same_rows(
        steps.parsed_records(spark, wiki), [record[:4] for record in records]
    )
    outcomes = Counter((record[0], record[3] or "kept") for record in records)
    assert_same_rows(
        steps.record_outcomes(spark, wiki), [(*key, n) for key, n in outcomes.items()]
    )


def test_file_profiles_match_brute_force(spark, wiki):
    expected = []
    for name, content in brute_force.load_dump_files(wiki).items():
        records = brute_force.extract_records(content)
        titles = [
            title for title, _, reason in map(brute_force.parse, records) if not reason
        ]
        counts = content.count("<page>"), len(records), len(titles), len(set(titles))
        is_complete = content.rstrip(brute_force.XML_WHITESPACE).endswith("</wikidump>")
        expected.append((name, len(content.encode()), *counts, is_complete))
    assert_same_rows(ingest.profile_dump_files(spark, wiki), expected)


def test_raw_dump_links_match_brute_force(spark, wiki):
    expected = [
        (name, link_no, title, raw)
        for name, title, text, reason, _ in brute_force.parse_dump_records(wiki)
        if not reason
        for link_no, raw in enumerate(brute_force.extract_raw_links(text), start=1)
    ]
    assert_same_rows(steps.raw_dump_links(spark, wiki), expected)
    raw_link_counts = Counter(row[3] for row in expected).items()
    assert_same_rows(
        steps.dump_link_spellings(spark, wiki),
        [(raw, n, brute_force.target(raw)) for raw, n in raw_link_counts],
    )


def test_dump_adjacency_matches_brute_force(spark, wiki):
    adjacency = brute_force.build_adjacency(
        [link[:2] for link in brute_force.extract_dump_links(wiki)]
    )
    expected = [
        (title, len(targets), f"{title}    1.0    \t{'    '.join(sorted(targets))}    ")
        for title, targets in adjacency.items()
        if targets
    ]
    assert_same_rows(archived_runs.dump_to_adjacency(spark, wiki), expected)


def test_dump_rank_reports_match_brute_force(spark, wiki):
    edges = {link[:2] for link in brute_force.extract_dump_links(wiki)}
    history = brute_force.compute_rank_history(edges)
    threshold = 5 / len({src for src, _ in edges})
    expected = [
        (iteration, position, title, rank)
        for iteration in (1, 8)
        for position, (title, rank) in enumerate(
            sorted(
                history[iteration - 1].items(), key=lambda item: (-item[1], item[0])
            ),
            start=1,
        )
        if rank >= threshold
    ]
    actual = to_tuples(archived_runs.rank_dump(spark, wiki))
    assert actual
    assert_same_rows(actual, expected)


def test_streamed_dump_edges_match_brute_force(spark, wiki):
    links = brute_force.extract_dump_links(wiki)
    occurrences, file_counts = (
        Counter(link[:2] for link in rows) for rows in (links, set(links))
    )
    expected = [(*edge, n, file_counts[edge]) for edge, n in occurrences.items()]
    assert_same_rows(stream_dump_edges(spark, wiki), expected)
