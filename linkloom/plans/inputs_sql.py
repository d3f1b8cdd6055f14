"""Common table expressions shared by the ``*_sql`` modules.

Those modules state in plain DuckDB SQL what each job returns, with the input tables as views. The
statements make no attempt to scale: they are definitions that the jobs are tested against.
"""

_IS_TARGET = r"dst <> '' AND src <> dst AND NOT regexp_matches(dst, '[:#\t]')"
IS_EDGE = f"src <> '' AND {_IS_TARGET}"
PAGE_NAME = "replace(title, ' ', '_')"


def round_significant(value: str) -> str:
    """``value`` to nine significant digits."""
    return f"printf('%.8e', {value})::DOUBLE"


def link_spans(pages: str) -> str:
    """The rows of ``pages`` once per link, with ``link_no``, ``src``, ``raw`` and ``dst``."""
    return rf"""(
    SELECT *, {PAGE_NAME} AS src, replace(split_part(coalesce(
        list_filter(string_split(raw, '[['), lambda piece: piece <> '')[-1], ''), '|', 1), ' ', '_')
        AS dst
    FROM (
        SELECT * EXCLUDE (text, spans), unnest(spans) AS raw,
            generate_subscripts(spans, 1)::INT AS link_no
        FROM (
            SELECT *, regexp_extract_all(
                text, '\[\[([^\n\r\x{{85}}\x{{2028}}\x{{2029}}]*?)\]\]', 1) AS spans
            FROM {pages})))"""


def text_edges(pages: str) -> str:
    """The distinct edges in the texts of ``pages``."""
    return f"(SELECT DISTINCT src, dst FROM {link_spans(pages)} WHERE {IS_EDGE})"


def text_targets(pages: str, key: str) -> str:
    """The distinct targets of each row of ``pages``, which ``key`` identifies."""
    return f"(SELECT DISTINCT {key}, dst FROM {link_spans(pages)} WHERE {_IS_TARGET})"


def _trim(field: str) -> str:
    return rf"regexp_replace({field}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _is_rank(field: str) -> str:
    number = r"[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    return f"regexp_full_match({field}, '{number}') AND isfinite(TRY_CAST({field} AS DOUBLE))"


def adjacency_rows(table: str) -> str:
    """The non-blank lines of an adjacency table, parsed."""
    return f"""(
    SELECT line_id, fields[1] AS title,
        coalesce(len(fields) > 2 AND {_is_rank("fields[2]")}, false) AS valid,
        CASE WHEN valid THEN fields[2]::DOUBLE END AS rank,
        CASE WHEN valid THEN fields[3:] END AS links
    FROM (
        SELECT line_id, list_filter(
            list_transform(string_split(line, '    '), lambda field: {_trim("field")}),
            lambda field: field <> '') AS fields
        FROM {table})
    WHERE len(fields) > 0)"""


def saved_lines_ctes(table: str) -> str:
    """``lines``, the valid lines of an adjacency table, and ``size`` with its N."""
    return f"""
parsed_lines AS {adjacency_rows(table)},
lines AS (SELECT * FROM parsed_lines WHERE valid),
size AS (SELECT count(*) AS n FROM parsed_lines)"""


SAVED_RANKS = rf"""
parsed_ranks AS (
    SELECT line_id, iteration, line,
        coalesce(len(fields) = 2 AND fields[1] <> '' AND {_is_rank("fields[2]")}, false) AS valid,
        CASE WHEN valid THEN fields[1] END AS title,
        CASE WHEN valid THEN fields[2]::DOUBLE END AS rank
    FROM (
        SELECT *, list_transform(
            string_split(line, chr(9)), lambda field: {_trim("field")}) AS fields
        FROM rank_lines WHERE regexp_matches(line, '[^\x00-\x20]'))),
saved AS (
    SELECT iteration, title, arg_max(rank, line_id) AS rank
    FROM parsed_ranks WHERE valid GROUP BY ALL)"""

THRESHOLD = "(SELECT 5::DOUBLE / nullif(n, 0) FROM size)"

_VERTICES = """
vertices AS (SELECT src AS title FROM edges UNION SELECT dst FROM edges),
size AS (SELECT count(DISTINCT src) AS n FROM edges)"""

LOGGED_GRAPH = f"""
links AS (SELECT * FROM page_links WHERE {IS_EDGE}),
edges AS (SELECT DISTINCT src, dst FROM links),
both_ways AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),{_VERTICES}"""

PAGE_GRAPH = f"""
edges AS {text_edges("wiki_pages")},{_VERTICES}"""

NAMED_PAGES = f"""
named AS (
    SELECT {PAGE_NAME} AS title, ns, nullif(replace(redirect_to, ' ', '_'), '') AS target
    FROM wiki_pages QUALIFY row_number() OVER (PARTITION BY {PAGE_NAME} ORDER BY page_id) = 1)"""

MERGED_PAGES = """
merged AS (
    SELECT page_id, title, ns, redirect_to, rev_id, edited_at, text
    FROM (
        SELECT * FROM (
            SELECT *, 'stored' AS edit_kind, 0 AS age FROM wiki_pages
            UNION ALL BY NAME SELECT *, 1 AS age FROM page_edits)
        QUALIFY row_number() OVER (
            PARTITION BY page_id ORDER BY edited_at DESC, rev_id DESC, age) = 1)
    WHERE edit_kind <> 'delete')"""

SINGLE_LAYER_EDGES = "SELECT 0 AS layer, src, dst, 1 AS weight FROM edges"
_STANDARD_NODES = """
    SELECT layer, title, uniform AS start, uniform AS restart, 0.85 AS d FROM members"""


def rank_iterations(
    layered_edges: str = SINGLE_LAYER_EDGES,
    nodes: str = _STANDARD_NODES,
    iterations: int = 8,
) -> str:
    """``history`` with the ranks of every iteration, and ``ranks`` with the last, for each layer.

    ``nodes`` gives each vertex its ``start``, its ``restart`` weight and the damping ``d``. It may
    read ``members``: the vertices of each layer, with that layer's 1/N as ``uniform``.
    """
    return f"""
shares AS (
    SELECT layer, src, dst, weight / sum(weight) OVER (PARTITION BY layer, src) AS share
    FROM ({layered_edges})),
members AS (
    SELECT layer, title, uniform
    FROM (SELECT layer, src AS title FROM shares UNION SELECT layer, dst FROM shares)
    JOIN (SELECT layer, 1 / count(DISTINCT src) AS uniform FROM shares GROUP BY ALL) USING (layer)),
nodes AS ({nodes}),
history AS (
    SELECT 0 AS iteration, layer, title, start::DOUBLE AS rank FROM nodes
    UNION ALL
    SELECT iteration + 1, layer, title, (1 - d::DOUBLE) * restart + d * coalesce(inflow, 0)
    FROM history JOIN nodes USING (layer, title)
    LEFT JOIN (
        SELECT s.layer, dst AS title, sum(rank * share) AS inflow
        FROM history h JOIN shares s ON s.layer = h.layer AND s.src = h.title
        GROUP BY s.layer, dst) USING (layer, title)
    WHERE iteration < {iterations}),
ranks AS (SELECT layer, title, rank FROM history WHERE iteration = {iterations})"""


def line_iterations(first: int, last: int, first_value: str) -> str:
    """``history`` of the iterations over ``lines``, each of which first sends ``first_value``."""
    return f"""
sent AS (
    SELECT title AS src, unnest(links) AS dst, rank, 1 / len(links) AS share FROM lines
    UNION ALL SELECT title, title, rank, 0 FROM lines),
history AS (
    SELECT {first} AS iteration, dst AS title, 0.15 / n + 0.85 * sum({first_value} * share) AS rank
    FROM (SELECT *, (SELECT n FROM size) AS n FROM sent) GROUP BY dst, n
    UNION ALL
    SELECT iteration + 1, dst, 0.15 / (SELECT n FROM size) + 0.85 * sum(h.rank * share)
    FROM history h JOIN sent ON src = h.title WHERE iteration < {last} GROUP BY iteration, dst)"""


def tagged_records(tag: str) -> str:
    """``file_name`` and ``xml`` of the dump's records with this tag."""
    return f"""
SELECT file_name, '<{tag}>' || split_part(piece, '</{tag}>', 1) || '</{tag}>' AS xml
FROM (
    SELECT file_name, unnest(string_split(content, '<{tag}>')[2:]) AS piece
    FROM (
        SELECT file_name, string_agg(xml_text || chr(10), '' ORDER BY block_id) AS content
        FROM dump_blocks GROUP BY file_name))
WHERE contains(piece, '</{tag}>')"""
