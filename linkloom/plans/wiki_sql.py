"""DuckDB SQL reference queries for the jobs in ``wiki``."""

from linkloom.plans.inputs_sql import (
    PAGE_NAME,
    NAMED_PAGES,
    PAGE_GRAPH,
    link_spans,
    rank_iterations,
    round_significant,
)

_WITH_GRAPH = f"WITH RECURSIVE {PAGE_GRAPH}, {NAMED_PAGES}"
_WITH_SCORES = f"""{_WITH_GRAPH}, {rank_iterations()},
scores AS (
    SELECT page_id, title, rank
    FROM (SELECT page_id, {PAGE_NAME} AS title FROM wiki_pages) LEFT JOIN ranks USING (title))"""

_REDIRECT_CTES = """
walks AS (
    SELECT title, target, [title] AS visited FROM named WHERE target IS NOT NULL
    UNION ALL
    SELECT w.title, n.target, list_append(visited, n.title)
    FROM walks w JOIN named n ON n.title = w.target
    WHERE n.target IS NOT NULL AND NOT list_contains(visited, n.title)),
redirects AS (
    SELECT w.title,
        CASE WHEN n.title IS NULL THEN 'broken' WHEN n.target IS NULL THEN 'ok' ELSE 'loop' END
        AS status,
        CASE WHEN status <> 'loop' THEN w.target END AS final_title,
        CASE WHEN status <> 'loop' THEN len(visited)::INT END AS hops
    FROM walks w LEFT JOIN named n ON n.title = w.target
    QUALIFY row_number() OVER (PARTITION BY w.title ORDER BY len(visited) DESC) = 1)"""

PAGE_SCORES = f"{_WITH_SCORES} SELECT * FROM scores"

_EXISTING_PAGE_RANK_CTES = rank_iterations(
    "SELECT 0 AS layer, src, dst, 1 AS weight FROM edges WHERE dst IN (SELECT title FROM named)",
    """SELECT 0 AS layer, title, 1 / count(*) OVER () AS start, start AS restart, 0.85 AS d
    FROM named WHERE title <> ''""",
)
EXISTING_PAGE_RANKS = (
    f"{_WITH_GRAPH}, {_EXISTING_PAGE_RANK_CTES} SELECT title, rank FROM ranks"
)

_REDIRECTED_EDGES = """
    SELECT * FROM (
        SELECT DISTINCT 0 AS layer, src, coalesce(final_title, edges.dst) AS dst, 1 AS weight
        FROM edges LEFT JOIN redirects ON title = edges.dst
        WHERE status IS DISTINCT FROM 'loop' AND src NOT IN (SELECT title FROM redirects))
    WHERE src <> dst"""
REDIRECTED_RANKS = f"""{_WITH_GRAPH}, {_REDIRECT_CTES}, {rank_iterations(_REDIRECTED_EDGES)}
SELECT title, rank FROM ranks"""

RANK_BY_PAGE_TYPE = f"""{_WITH_SCORES}
SELECT CASE
        WHEN ns IS NULL THEN 'missing' WHEN target IS NOT NULL THEN 'redirect'
        WHEN ns = 0 THEN 'article' ELSE 'other' END AS kind,
    count(*) AS n_vertices, sum(rank) AS rank_sum, sum(rank) / sum(sum(rank)) OVER () AS rank_share
FROM ranks LEFT JOIN named USING (title) GROUP BY kind"""

_WITH_CATEGORIES = f"""{_WITH_SCORES},
categories AS (
    SELECT DISTINCT dst[10:] AS category, src AS title
    FROM {link_spans("wiki_pages")} WHERE dst LIKE 'Category:_%')"""

CATEGORY_TREE_TOTALS = f"""{_WITH_CATEGORIES},
below AS (
    SELECT category, title FROM categories
    UNION
    SELECT b.category, c.title
    FROM below b JOIN categories c ON b.title = 'Category:' || c.category)
SELECT category,
    count(*) FILTER (title LIKE 'Category:_%' AND title[10:] <> category) AS n_subcategories,
    count(*) FILTER (title NOT LIKE 'Category:_%') AS n_pages,
    coalesce(sum(rank) FILTER (title NOT LIKE 'Category:_%'), 0) AS rank_sum
FROM below LEFT JOIN ranks USING (title) GROUP BY category"""

TOP_PAGES_BY_CATEGORY = f"""{_WITH_CATEGORIES}
SELECT category,
    row_number() OVER (
        PARTITION BY category ORDER BY {round_significant("coalesce(ranks.rank, 0)")} DESC, title)::INT
    AS place,
    title, coalesce(ranks.rank, 0) AS rank, count(*) OVER (PARTITION BY category) AS n_members
FROM categories LEFT JOIN ranks USING (title) QUALIFY place <= 10"""

TOP_PAGES_BY_WORD = rf"""{_WITH_SCORES},
words AS (
    SELECT DISTINCT page_id, lower(unnest(regexp_extract_all(text, '\p{{L}}+'))) AS word
    FROM wiki_pages)
SELECT word,
    row_number() OVER (
        PARTITION BY word ORDER BY {round_significant("coalesce(scores.rank, 0)")} DESC, page_id)::INT
    AS place,
    page_id, coalesce(scores.rank, 0) AS rank, count(*) OVER (PARTITION BY word) AS n_pages
FROM words JOIN scores USING (page_id) QUALIFY place <= 10"""

MISSING_TARGETS = f"""{_WITH_GRAPH}
SELECT dst AS title, count(*) AS n_sources, min(src) AS first_source,
    row_number() OVER (ORDER BY count(*) DESC, dst) AS position
FROM edges WHERE dst NOT IN (SELECT title FROM named) GROUP BY dst"""

UNCONNECTED_ARTICLES = f"""{_WITH_GRAPH}
SELECT * FROM (
    SELECT page_id, {PAGE_NAME} AS title, {PAGE_NAME} NOT IN (SELECT dst FROM edges) AS is_orphan,
        {PAGE_NAME} NOT IN (SELECT src FROM edges) AS is_dead_end
    FROM wiki_pages WHERE ns = 0 AND coalesce(redirect_to, '') = '')
WHERE is_orphan OR is_dead_end"""

RESOLVED_REDIRECTS = (
    f"WITH RECURSIVE {NAMED_PAGES}, {_REDIRECT_CTES} SELECT * FROM redirects"
)

_WIKILINK_PATTERN = r"\[\[([^\n\r\x{85}\x{2028}\x{2029}]*?)\]\]"

REDIRECT_BYPASSED_TEXTS = rf"""WITH RECURSIVE {NAMED_PAGES}, {_REDIRECT_CTES},
links AS (
    SELECT page_id, link_no, raw, replace(raw, '[[', chr(10)) AS nested,
        regexp_extract(nested, '(?s)^(.*\n)?([^\n]+)(\n*)$', ['outer', 'inner', 'after']) AS cut,
        replace(cut['outer'] || final_title || '|' || cut['inner'][instr(cut['inner'], '|') + 1:]
            || cut['after'], chr(10), '[[') AS rewritten
    FROM {link_spans("wiki_pages")} spans LEFT JOIN redirects r
    ON r.title = dst AND status = 'ok' AND coalesce(redirect_to, '') = ''
        AND dst NOT IN ('', src) AND final_title NOT IN ('', src)
        AND NOT regexp_matches(dst || final_title, '[:#\t]')
        AND NOT regexp_matches(final_title, '[\[\]|\n\r\x{{85}}\x{{2028}}\x{{2029}}]')),
pieces AS (
    SELECT page_id, 2 * link_no AS place, '[[' || coalesce(rewritten, raw) || ']]' AS piece,
        rewritten
    FROM links
    UNION ALL
    SELECT page_id, 2 * generate_subscripts(stretches, 1) - 1, unnest(stretches), NULL
    FROM (SELECT page_id, regexp_split_to_array(text, '{_WIKILINK_PATTERN}') AS stretches FROM wiki_pages))
SELECT page_id, string_agg(piece, '' ORDER BY place) AS text, count(rewritten) AS n_rewritten
FROM wiki_pages LEFT JOIN pieces USING (page_id) GROUP BY page_id"""
