"""Slow, obvious versions of what SQL can't state, to compare the jobs with."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from xml.etree import ElementTree

import numpy as np

from linkloom.plans.inputs_sql import IS_EDGE
from tests.compare import run_sql, tuples

XML_SPACE = " \t\r\n"


def dump_files(data_dir: str) -> dict[str, str]:
    files = defaultdict(list)
    blocks = run_sql(
        "SELECT file_name, xml_text FROM dump_blocks ORDER BY block_id", data_dir
    )
    for name, text in tuples(blocks):
        files[name].append(text + "\n")
    return {name: "".join(texts) for name, texts in files.items()}


def records(content: str) -> list[str]:
    return re.findall(r"<page>(?:(?!<page>).)*?</page>", content, re.DOTALL)


def parse(xml: str) -> tuple[str | None, str | None, str | None]:
    """Title, text and the reason for rejection."""

    def value(element) -> str:
        pieces = [element.text, *(child.tail for child in element)]
        return "".join(filter(None, pieces)).strip(XML_SPACE)

    try:
        page = ElementTree.fromstring(xml)
    except ElementTree.ParseError:
        return None, None, "malformed"
    title = page.find("title")
    revision = page.find("revision")
    if title is None or not re.fullmatch(r"[^\t\r\n]+", value(title)):
        return None, None, "bad_title"
    if revision is None:
        return None, None, "no_revision"
    if revision.find("text") is None:
        return None, None, "no_text"
    return value(title).replace(" ", "_"), value(revision.find("text")), None


def parsed_records(data_dir: str) -> list[tuple]:
    """File name, title, text, reason and XML of every record."""
    files = dump_files(data_dir).items()
    return [
        (name, *parse(xml), xml) for name, content in files for xml in records(content)
    ]


def raw_links(text: str) -> list[str]:
    return re.findall("\\[\\[([^\n\r\x85\u2028\u2029]*?)\\]\\]", text)


def target(raw: str) -> str:
    pieces = [piece for piece in raw.split("[[") if piece] or [""]
    return pieces[-1].partition("|")[0].replace(" ", "_")


def dump_links(data_dir: str) -> list[tuple[str, str, str]]:
    """Source, target and file name of every link in the dump that is an edge."""
    return [
        (title, dst, name)
        for name, title, text, reason, _ in parsed_records(data_dir)
        if not reason
        for dst in map(target, raw_links(text))
        if dst != title and re.fullmatch("[^:#\t]+", dst)
    ]


def logged_edges(data_dir: str, condition: str = "true") -> set[tuple[str, str]]:
    statement = f"SELECT src, dst FROM page_links WHERE {IS_EDGE} AND {condition}"
    return set(tuples(run_sql(statement, data_dir)))


def successors(edges, both_ways: bool = False) -> dict[str, set[str]]:
    """The targets of every vertex, also of those that have none."""
    lists = {vertex: set() for edge in edges for vertex in edge}
    for src, dst in edges:
        lists[src].add(dst)
        if both_ways:
            lists[dst].add(src)
    return lists


def rank_history(
    edges, iterations: int = 8, damping: float = 0.85
) -> list[dict[str, float]]:
    """The ranks after each iteration, from the first."""
    lists = successors(edges)
    n = sum(map(bool, lists.values()))
    history = [{vertex: 1 / n for vertex in lists}]
    for _ in range(iterations):
        ranks = {vertex: (1 - damping) / n for vertex in lists}
        for src, targets in lists.items():
            for dst in targets:
                ranks[dst] += damping * history[-1][src] / len(targets)
        history.append(ranks)
    return history[1:]


def distances(lists: dict[str, set[str]], start: str) -> dict[str, int]:
    """The clicks to each reachable vertex, nearest first."""
    found, queue = {start: 0}, [start]
    for vertex in queue:
        for other in lists[vertex]:
            if other not in found:
                found[other] = found[vertex] + 1
                queue.append(other)
    return found


def core_numbers(edges) -> dict[str, int]:
    lists, cores, level = successors(edges, both_ways=True), {}, 0
    while lists:
        weakest = [vertex for vertex, others in lists.items() if len(others) <= level]
        level += not weakest
        for vertex in weakest:
            cores[vertex] = level
            for other in lists.pop(vertex):
                lists[other].remove(vertex)
    return cores


def betweenness(edges) -> dict[str, float]:
    lists = successors(edges)
    scores = dict.fromkeys(lists, 0.0)
    for start in lists:
        depth = distances(lists, start)
        onward = {v: [w for w in lists[v] if depth[w] == depth[v] + 1] for v in depth}
        paths, through = Counter({start: 1}), {}
        for vertex in depth:
            for other in onward[vertex]:
                paths[other] += paths[vertex]
        for vertex in reversed(depth):
            shares = ((1 + through[other]) / paths[other] for other in onward[vertex])
            through[vertex] = paths[vertex] * sum(shares)
            scores[vertex] += through[vertex] if vertex != start else 0
    return scores


def personalized_scores(
    edges, damping: float = 0.85
) -> tuple[dict[str, int], np.ndarray]:
    """The index of each vertex, and the settled score of every vertex (column) from each (row)."""
    lists = successors(edges)
    index = {vertex: number for number, vertex in enumerate(lists)}
    clicks = np.zeros((len(index), len(index)))
    for src, dst in edges:
        clicks[index[src], index[dst]] = 1 / len(lists[src])
    return index, (1 - damping) * np.linalg.inv(np.eye(len(index)) - damping * clicks)
