"""DuckDB batch queries that define the expected results of the jobs in ``replays``."""

from linkloom.plans.inputs_sql import (
    LOGGED_GRAPH,
    PAGE_NAME,
    SAVED_RANKS,
    THRESHOLD,
    rank_iterations,
    saved_lines_ctes,
    text_targets,
)

CURRENT_LINKS = f"""
WITH latest AS (
    SELECT * FROM page_edits
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY edited_at DESC, rev_id DESC) = 1)
SELECT page_id, rev_id, {PAGE_NAME} AS title, count(dst) AS out_degree,
    coalesce(string_agg(dst, chr(9) ORDER BY dst), '') AS links
FROM latest LEFT JOIN {text_targets("latest", "page_id")} USING (page_id)
WHERE edit_kind <> 'delete' GROUP BY ALL"""

WATCHED_EDITS = f"""
WITH {saved_lines_ctes("adjacency_lines")}, {SAVED_RANKS}
SELECT title, hour_start, rank, count(*) AS n_edits,
    count(*) FILTER (edit_kind = 'delete' OR text = '') AS n_wipes
FROM (
    SELECT DISTINCT rev_id, {PAGE_NAME} AS title, edit_kind, text,
        to_timestamp(floor(epoch(edited_at) / 3600) * 3600) AS hour_start
    FROM page_edits)
JOIN saved USING (title) WHERE iteration = 8 AND rank >= {THRESHOLD} GROUP BY ALL"""

EDGE_HISTORY = f"""WITH {LOGGED_GRAPH}
SELECT src, dst, count(*) AS occurrences, min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM links GROUP BY ALL"""

TRENDING_TARGETS = f"""WITH {LOGGED_GRAPH},
days AS (
    SELECT make_timestamp(epoch_us(seen_at))::DATE AS day, dst AS title, count(DISTINCT src) AS n
    FROM links WHERE seen_at IS NOT NULL GROUP BY ALL)
SELECT a.day, a.title, a.n AS n_sources, coalesce(b.n, 0) AS n_before
FROM days a LEFT JOIN days b ON b.title = a.title AND b.day = a.day - 1
WHERE n_sources >= 5 AND n_sources >= 3 * n_before"""

FINAL_RANKS = (
    f"WITH RECURSIVE {LOGGED_GRAPH}, {rank_iterations()} SELECT title, rank FROM ranks"
)
