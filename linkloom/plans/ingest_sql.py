"""DuckDB reference queries for the ``ingest`` jobs, except those that parse XML."""

from linkloom.plans.inputs_sql import (
    SAVED_RANKS,
    adjacency_rows,
    link_spans,
    saved_lines_ctes,
    tagged_records,
)

PAGE_RECORDS = tagged_records("page")

LINK_TABLE = f"SELECT page_id, link_no, src, raw, dst FROM {link_spans('wiki_pages')}"

LINK_FILTER_AUDIT = f"""
WITH judged AS (
    SELECT page_id, dst, CASE
        WHEN dst = '' THEN 'empty' WHEN contains(dst, ':') THEN 'colon'
        WHEN contains(dst, '#') THEN 'section' WHEN contains(dst, chr(9)) THEN 'tab'
        WHEN dst = src THEN 'self' ELSE 'kept' END AS verdict
    FROM {link_spans("wiki_pages")})
SELECT page_id,
    count(*) FILTER (verdict = 'empty') AS n_empty,
    count(*) FILTER (verdict = 'colon') AS n_colon,
    count(*) FILTER (verdict = 'section') AS n_section,
    count(*) FILTER (verdict = 'tab') AS n_tab,
    count(*) FILTER (verdict = 'self') AS n_self,
    count(*) FILTER (verdict = 'kept') AS n_kept,
    count(DISTINCT dst) FILTER (verdict = 'kept') AS n_targets
FROM wiki_pages LEFT JOIN judged USING (page_id) GROUP BY page_id"""

PARSED_ADJACENCY = f"""
SELECT layout, title, valid, rank, len(links) AS n_links, array_to_string(links, '    ') AS links
FROM (
    SELECT 'initial' AS layout, * FROM {adjacency_rows("adjacency_lines")}
    UNION ALL SELECT 'rewritten', * FROM {adjacency_rows("state_lines")})"""

PARSED_RANKS = (
    f"WITH {SAVED_RANKS} SELECT iteration, line, valid, title, rank FROM parsed_ranks"
)

REBUILT_STATE = f"""
WITH {saved_lines_ctes("adjacency_lines")}, {SAVED_RANKS}
SELECT line_id, lines.title, saved.rank, array_to_string(links, '    ') AS links
FROM lines LEFT JOIN saved ON saved.title = lines.title AND iteration = 1"""
