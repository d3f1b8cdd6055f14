"""DuckDB SQL reference queries for the jobs in ``updates``."""

from linkloom.plans.inputs_sql import (
    MERGED_PAGES,
    rank_iterations,
    text_edges,
    text_targets,
)

_WITH_BOTH_GRAPHS = f"""
WITH RECURSIVE {MERGED_PAGES},
old AS (SELECT *, true AS was FROM {text_edges("wiki_pages")}),
new AS (SELECT *, true AS stays FROM {text_edges("merged")})"""

LATEST_PAGES = f"WITH {MERGED_PAGES} SELECT * FROM merged"

LINK_CHANGES = f"""
WITH news AS (
    SELECT DISTINCT e.page_id, e.rev_id, e.edited_at, e.title,
        CASE WHEN edit_kind <> 'delete' THEN e.text END AS text, true AS is_edit
    FROM page_edits e LEFT JOIN wiki_pages p USING (page_id)
    WHERE p.rev_id IS NULL OR (e.edited_at, e.rev_id) > (p.edited_at, p.rev_id)),
revisions AS (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY edited_at, rev_id) AS step
    FROM (
        FROM news UNION ALL SELECT page_id, rev_id, edited_at, title, text, false FROM wiki_pages)),
later AS {text_targets("revisions", "page_id, step")},
earlier AS (SELECT page_id, step + 1 AS step, dst FROM later)
SELECT rev_id, dst, page_id, edited_at, change
FROM (
    SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later))
JOIN revisions USING (page_id, step) WHERE is_edit"""

ADJACENCY_CHANGES = f"""{_WITH_BOTH_GRAPHS}
SELECT src AS title,
    CASE WHEN count(was) = 0 THEN 'insert' WHEN count(stays) = 0 THEN 'delete' ELSE 'update' END
    AS change,
    count(*) - count(was) AS n_added, count(*) - count(stays) AS n_removed,
    string_agg(dst, chr(9) ORDER BY dst) FILTER (stays) AS links
FROM old FULL JOIN new USING (src, dst) GROUP BY src HAVING n_added + n_removed > 0"""

_LAYERED_EDGES = """
    SELECT 'old' AS layer, src, dst, 1 AS weight FROM old
    UNION ALL SELECT 'new', src, dst, 1 FROM new"""
RANKS_BEFORE_AND_AFTER = f"""{_WITH_BOTH_GRAPHS}, {rank_iterations(_LAYERED_EDGES)}
SELECT title, max(rank) FILTER (layer = 'old') AS rank_before,
    max(rank) FILTER (layer = 'new') AS rank_after
FROM ranks GROUP BY title"""
