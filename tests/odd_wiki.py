"""A small synthetic wiki dataset that covers edge cases in the input tables."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from linkloom.sources.tables import SCHEMAS
from tests.frames import make_arrow_table

BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=timezone.utc)
LARGE_ID = 2**62

EDGE_CASE_TITLES = [
    "Hub",
    "hub",
    " Hub ",
    "null",
    "NaN",
    "1.0",
    '"Q" \\ 5%',
    "Café",
    "Ａ",
    "𐐀x",
    "A & B",
]
TITLES = [*EDGE_CASE_TITLES, *(f"Page {number}" for number in range(30))]
EDGE_CASE_MARKUP = [
    "[[]]",
    "[[|x]]",
    "[[[[]]",
    "[[Page 1[[]]",
    "[[x[[[Page 2]]]",
    "[[Page\n3]]",
    "[[Page\u20284]]",
    "[[Tab\there]]",
    "[[Page 5#Top]]",
    "[[Page 6|a: #1|b]]",
    "[[File:a.png|see [[Page 7]] too]]",
    "[[Category:]]",
    "[[Category:Big one|key]]",
    "[[Category:Small]] [[category:Small]]",
    "[[ unclosed\r\n",
    "[[Nobody wrote this]]",
    "Éé ÉÉ word Word x1y",
]
EDGE_CASE_RECORDS = [
    "<page><title>Bare</title><revision><text>a & b [[Hub]]</text></revision></page>",
    "<page><title>Entity</title><revision><text>&nbsp;</text></revision></page>",
    "<page><title>Crossed</title><revision><text>x</revision></text></page>",
    "<page><title>Late</title><revision><text>[[Hub]]</text></revision><a><b></a></b></page>",
    "<page><revision><text>[[Hub]]</text></revision></page>",
    "<page><title> </title><revision><text>[[Hub]]</text></revision></page>",
    "<page><title>A&#9;B</title><revision><text>[[Hub]]</text></revision></page>",
    "<page><Title>Case</Title><revision><text>[[Hub]]</text></revision></page>",
    "<page><title>Case</title><revision><TEXT>[[No]]</TEXT><text>[[Yes]]</text></revision></page>",
    "<page><title>No revision</title></page>",
    "<page><title>No text</title><revision/><revision><text>[[No]]</text></revision></page>",
    "<page><title>Empty</title><revision><text/></revision></page>",
    "<page><title>First</title><title>Second</title><revision><text>[[Hub]]</text></revision>"
    "<revision><text>[[No]]</text></revision></page>",
    "<page><title>Data</title><revision><text>&#91;[Hub]] <![CDATA[[[a<&amp;]] ]]> &amp;amp;"
    "</text></revision></page>",
    "<page><title>Two<!-- a --> <!-- b -->words</title><revision><text>[[Page<b>[[No]]</b> <i/>9]]"
    "</text></revision></page>",
    "<page><title>\n Wide\u2003</title><revision><text>\r\n a\r\nb </text></revision></page>",
    "<page></page>",
    '<page id="7"><title>Attribute</title><revision><text>[[No]]</text></revision></page>',
    "<page><title>Unclosed</title><revision><text>[[No]]",
    "<<page><title>After</title><revision><text>[[Hub]]</text></revision></page></page>",
    "a stray line",
]
EDGE_CASE_RANKS = [
    "null",
    "NaN",
    "Infinity",
    "1,0",
    "-0.5",
    "1e999",
    ".5",
    "1.",
    "1d",
    "٣",
    "",
]


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all input tables as Parquet, empty unless rows are given, and return the directory."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_wiki(output_dir: Path, seed: int = 7) -> str:
    """Write the edge-case wiki tables and return the directory."""
    rng = random.Random(seed)
    pages = _generate_pages(rng)
    return write_tables(
        output_dir,
        dump_blocks=_generate_dump_blocks(rng),
        wiki_pages=pages,
        page_edits=_generate_edits(rng, pages),
        page_links=_generate_links(rng),
        adjacency_lines=_generate_adjacency_lines(
            rng, "{}    {}    \t{}    ", ["1.0"] * 5 + ["2"]
        ),
        state_lines=_generate_adjacency_lines(
            rng, "{}    {}    {}", ["0.0125", "1.25E-4", "3e-2", "0"]
        ),
        rank_lines=_generate_rank_lines(rng),
        page_reviews=_generate_verdicts(rng),
        topic_portals=[
            *(
                (f"topic {number % 18}", _random_normalized_title(rng))
                for number in range(24)
            ),
            *[
                ("It's.odd", "Hub"),
                ("It's.odd", "Hub"),
                ("none", None),
                ("none", "Nowhere"),
            ],
        ],
    )


def _random_title(rng: random.Random) -> str:
    return "Hub" if rng.random() < 0.3 else rng.choice(TITLES)


def _random_normalized_title(rng: random.Random) -> str:
    return _random_title(rng).replace(" ", "_")


def _random_text(rng: random.Random) -> str:
    links = [f"[[{_random_title(rng)}]]" for _ in range(rng.choice([0, 1, 2, 3, 12]))]
    return " ".join(links + rng.sample(EDGE_CASE_MARKUP, 2))


def _generate_dump_blocks(rng: random.Random) -> list[tuple]:
    def escape_xml(text: str) -> str:
        return text.replace("&", "&amp;").replace("<", "&lt;")

    def generate_page() -> str:
        title = escape_xml(rng.choice(TITLES))
        text = escape_xml(_random_text(rng))
        revision = f"<revision>\n<text>{text}</text></revision>"
        return f"  <page>\n<title>{title}</title>\n{revision}\n</page>"

    records = [*EDGE_CASE_RECORDS, *(generate_page() for _ in range(50))]
    rng.shuffle(records)
    files = {
        "big é+%2F/.xml": "\n".join(
            ["<wikidump>", *records, *records[:5], "</wikidump> \r", ""]
        ),
        "headless.xml": "<title>X</title><revision><text>[[No]]</text></revision></page>"
        + generate_page(),
        "cut.xml": "\n".join(
            [generate_page().strip(), generate_page(), "<page>\n<title>Cut"]
        ),
        "": "",
    }
    blocks = []
    for name, content in files.items():
        lines = content.split("\n")
        while lines:
            size = rng.randint(1, 7)
            blocks.append((name, "\n".join(lines[:size])))
            del lines[:size]
    rows = [
        (3 * i - 50 + LARGE_ID * (i > 80), *block) for i, block in enumerate(blocks)
    ]
    return rng.sample(rows, len(rows))


def _generate_pages(rng: random.Random) -> list[tuple]:
    redirect_chain = [(f"Alias {step}", f"Alias {step + 1}") for step in range(6)]
    redirects = [
        *redirect_chain,
        *[
            ("Alias 6", "Hub"),
            ("Page 1", "Alias 2"),
            ("Page 2", "Page 2"),
            ("Page 3", "Page 4"),
        ],
        *[
            ("Page 4", "Page 5"),
            ("Page 5", "Page 4"),
            ("Page 6", "Gone: #1"),
            ("Page 8", ""),
        ],
        *((f"Hub {number}", "Hub") for number in range(12)),
    ]
    entries = [
        *redirects,
        *((title, None) for title in [*TITLES[:-3], "Page_9", "", *["Hub"] * 9]),
    ]
    texts = [None, "", *(_random_text(rng) for _ in entries)]
    return [
        (
            LARGE_ID + 5 * i,
            title,
            rng.choice([0, 0, 0, 14]),
            redirect,
            100 + i,
            BASE_TIMESTAMP,
            text,
        )
        for i, ((title, redirect), text) in enumerate(zip(entries, texts))
    ]


def _generate_edits(rng: random.Random, pages: list[tuple]) -> list[tuple]:
    edits = []
    for rev_id in [*range(1000, 1090), *range(10)]:
        page_id, title = rng.choice(
            [pages[30], rng.choice(pages), (rev_id % 4, "New")]
        )[:2]
        kind = rng.choice(["edit", "edit", "create", "move", "delete", "Delete"])
        title = _random_title(rng) if kind == "move" else title
        edited_at = BASE_TIMESTAMP + timedelta(minutes=25 * rng.randint(-2, 8))
        text = rng.choice(
            [None, "", _random_text(rng), _random_text(rng), _random_text(rng)]
        )
        edits.append(
            (
                rev_id,
                page_id,
                title,
                0,
                None,
                kind,
                edited_at,
                BASE_TIMESTAMP,
                None,
                text,
            )
        )
    tied_page = pages[3]
    edits.append(
        (
            tied_page[4],
            tied_page[0],
            "Tied",
            0,
            None,
            "delete",
            BASE_TIMESTAMP,
            BASE_TIMESTAMP,
            "x",
            None,
        )
    )
    edits += edits[:25]
    return rng.sample(edits, len(edits))


def _generate_links(rng: random.Random) -> list[tuple]:
    edges = [
        (_random_normalized_title(rng), _random_normalized_title(rng))
        for _ in range(220)
    ]
    edges += [("Page_1", "Hub")] * 30 + [("Only_one_target", "Page_2")] * 20
    edges += [(f"Ring_{i}", f"Ring_{(i + 1) % 5}") for i in range(5)] + [
        ("Hub", "Ring_0")
    ]
    edges += [(f"Chain_{i}", f"Chain_{i + 1}") for i in range(5)] + [("Chain_2", "Hub")]
    edges += [
        ("Isle", "isle"),
        ("isle", "Isle"),
        ("Category:X", "_"),
        ("Tab\tsource", "__"),
    ]
    edges += [
        (None, "Hub"),
        ("", "Hub"),
        *(("Hub", dst) for dst in [None, "", "a:b", "#", "a\tb"]),
    ]
    anchors = [
        None,
        "",
        " \t",
        "The  Hub",
        " the\nhub ",
        "É",
        "é",
        "one",
        "two",
        "three",
        "\u2003",
    ]
    hour_offsets = [None, -1, 0, 1, 23, 24, 25, 24 * 91 - 1, 24 * 280, 24 * 281]
    rows = []
    for src, dst in rng.sample(edges, len(edges)):
        hour_offset = rng.choice(hour_offsets)
        seen_at = (
            None
            if hour_offset is None
            else BASE_TIMESTAMP + timedelta(hours=hour_offset)
        )
        rows.append((src, dst, rng.choice(anchors), seen_at))
    return rows


def _generate_adjacency_lines(
    rng: random.Random, line_format: str, ranks: list[str]
) -> list[tuple]:
    def generate_line(rank: str, out_degree: int) -> str:
        return line_format.format(
            _random_normalized_title(rng),
            rank,
            "    ".join(_random_normalized_title(rng) for _ in range(out_degree)),
        )

    lines = [
        generate_line(rng.choice(ranks), rng.choice([1, 2, 3, 20])) for _ in range(50)
    ]
    lines += [generate_line(rank, 2) for rank in EDGE_CASE_RANKS] + lines[:3]
    lines += ["", " \t\x01", "Cut", "Cut    1.0    \t"]
    lines += ["     Pad \t     1  \x02    a  b        c\td "]
    return [(LARGE_ID - i, text) for i, text in enumerate(lines)]


def _generate_rank_lines(rng: random.Random) -> list[tuple]:
    ranks = ["0", "0.001", "1.0E-2", "0.01", "0.01", "0.25", "0.5", repr(5 / 67)]
    lines = [
        (k, f"{_random_normalized_title(rng)}\t{rng.choice(ranks)}")
        for k in (1, 4, 8)
        for _ in range(60)
    ]
    lines += [(8, f"Odd\t{rank}") for rank in EDGE_CASE_RANKS]
    lines += [
        (1, text)
        for text in ["", " \t ", "\t0.5", "No tab 0.5", "a\t1\t", " Pad \t 1 "]
    ]
    lines += [
        (2, "Hub\t0"),
        (2, "Café\t0"),
        (3, "Stray\t1"),
        (-5, " "),
        (8, "Hub\t0.9"),
    ]
    rows = [(LARGE_ID + i, *line) for i, line in enumerate(lines)]
    return rng.sample(rows, len(rows))


def _generate_verdicts(rng: random.Random) -> list[tuple]:
    return [
        (
            page_id,
            rng.choice([_random_normalized_title(rng)] * 9 + ["Nowhere"]),
            rng.choice([None, "rivers", "towns", "It's.odd"]),
            rng.choice([None, True, False, False, False]),
            BASE_TIMESTAMP + timedelta(days=rng.randrange(366)),
        )
        for page_id in range(60)
    ]
