"""DuckDB reference queries for the expected output of the ``structure`` jobs."""

from linkloom.plans.inputs_sql import LOGGED_GRAPH

_WITH_GRAPH = f"WITH RECURSIVE {LOGGED_GRAPH}"
_WITH_DEGREES = f"""{_WITH_GRAPH},
degrees AS (
    SELECT title,
        (SELECT count(*) FROM edges WHERE src = title) AS out_degree,
        (SELECT count(*) FROM edges WHERE dst = title) AS in_degree,
        (SELECT count(*) FROM edges a JOIN edges b ON a.src = b.dst AND a.dst = b.src
            WHERE a.src = title) AS mutual,
        (SELECT count(*) FROM links WHERE dst = title) AS mentions
    FROM vertices)"""
_WITH_STRONG_COMPONENTS = f"""{_WITH_GRAPH},
reach AS (
    SELECT title AS origin, title FROM vertices
    UNION SELECT origin, dst FROM reach JOIN edges ON src = title),
strong AS (
    SELECT a.title, min(a.origin) AS component, count(*) AS n_members
    FROM reach a JOIN reach b ON a.origin = b.title AND a.title = b.origin GROUP BY a.title)"""
_WEAK_COMPONENTS_CTES = """
lower_titles AS (
    SELECT src AS origin, src AS title FROM both_ways GROUP BY src HAVING src < min(dst)
    UNION SELECT origin, dst FROM lower_titles JOIN both_ways ON src = title WHERE origin < dst),
weak AS (SELECT title, min(origin) AS component FROM lower_titles GROUP BY title)"""

ADJACENCY_LISTS = f"""{_WITH_GRAPH}
SELECT src AS title, count(*) AS out_degree, string_agg(dst, chr(9) ORDER BY dst) AS links
FROM edges GROUP BY src"""

GRAPH_SUMMARY = f"""{_WITH_DEGREES}
SELECT (SELECT count(*) FROM page_links) AS n_rows, (SELECT count(*) FROM links) AS n_kept,
    (SELECT count(*) FROM edges) AS n_edges, count(*) AS n_vertices,
    count(*) FILTER (out_degree > 0) AS n_sources, count(*) FILTER (out_degree = 0) AS n_dangling,
    count(*) FILTER (in_degree = 0) AS n_unlinked, coalesce(max(out_degree), 0) AS max_out,
    coalesce(max(in_degree), 0) AS max_in, sum(mutual) / sum(out_degree) AS reciprocity
FROM degrees"""

VERTEX_DEGREES = f"{_WITH_DEGREES} SELECT * FROM degrees"

DEGREE_HISTOGRAM = f"""{_WITH_DEGREES}
SELECT direction, degree, count(*) AS n_vertices,
    sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
    / (SELECT count(*) FROM vertices) AS tail_share
FROM (
    SELECT 'in' AS direction, in_degree AS degree FROM degrees
    UNION ALL SELECT 'out', out_degree FROM degrees)
GROUP BY direction, degree"""

BACKLINK_CHUNKS = f"""{_WITH_GRAPH}
SELECT dst AS title, chunk_no, count(*)::INT AS n_sources,
    string_agg(src, chr(9) ORDER BY src) AS sources, in_degree
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY dst ORDER BY src) + 499) // 500)::INT AS chunk_no,
        count(*) OVER (PARTITION BY dst) AS in_degree
    FROM edges)
GROUP BY dst, chunk_no, in_degree"""

TOP_ANCHORS = rf"""{_WITH_GRAPH}
SELECT dst AS title,
    row_number() OVER (PARTITION BY dst ORDER BY count(DISTINCT src) DESC, wording)::INT AS place,
    wording AS anchor, count(DISTINCT src) AS n_sources
FROM (
    SELECT src, dst, lower(trim(regexp_replace(anchor, '[ \t\r\n]+', ' ', 'g'), ' ')) AS wording
    FROM links)
WHERE wording <> '' GROUP BY dst, wording QUALIFY place <= 5"""

NUMBERED_EDGES = f"""{_WITH_GRAPH},
numbers AS (SELECT title, row_number() OVER (ORDER BY title) - 1 AS id FROM vertices)
SELECT a.id AS src_id, b.id AS dst_id, src, dst
FROM edges JOIN numbers a ON a.title = src JOIN numbers b ON b.title = dst"""

TITLE_VARIANTS = f"""{_WITH_DEGREES},
folds AS (
    SELECT title, trim(regexp_replace(lower(title), '_+', '_', 'g'), '_') AS folded, in_degree
    FROM degrees)
SELECT *,
    first_value(title) OVER (PARTITION BY folded ORDER BY in_degree DESC, title) AS main_title,
    (SELECT count(DISTINCT src) FROM edges JOIN folds other ON other.title = dst
        WHERE other.folded = folds.folded) AS group_sources
FROM folds QUALIFY count(*) OVER (PARTITION BY folded) > 1"""

TOP_COCITED = f"""{_WITH_DEGREES},
pairs AS (
    SELECT a.dst AS title, b.dst AS other, count(*) AS shared
    FROM edges a JOIN edges b ON a.src = b.src AND a.dst <> b.dst GROUP BY ALL HAVING shared >= 2),
scored AS (
    SELECT pairs.*, shared / (a.in_degree + b.in_degree - shared) AS similarity
    FROM pairs JOIN degrees a ON a.title = pairs.title JOIN degrees b ON b.title = other)
SELECT title, row_number() OVER (PARTITION BY title ORDER BY similarity DESC, other)::INT AS place,
    other, shared, similarity
FROM scored QUALIFY place <= 10"""

TRIANGLE_COUNTS = f"""{_WITH_GRAPH},
closed AS (
    SELECT a.src, count(*) AS n
    FROM both_ways a JOIN both_ways b ON a.src = b.src AND a.dst < b.dst
    JOIN both_ways c ON c.src = a.dst AND c.dst = b.dst GROUP BY a.src)
SELECT src AS title, count(*) AS neighbours, coalesce(max(n), 0) AS triangles,
    CASE WHEN neighbours > 1 THEN 2 * triangles / (neighbours * (neighbours - 1)) ELSE 0 END
    AS clustering
FROM both_ways LEFT JOIN closed USING (src) GROUP BY src"""

WEAK_COMPONENTS = f"""{_WITH_GRAPH}, {_WEAK_COMPONENTS_CTES}
SELECT *, count(*) OVER (PARTITION BY component) AS n_members FROM weak"""

STRONG_COMPONENTS = f"""{_WITH_STRONG_COMPONENTS}
SELECT *, n_members > 1 AND component NOT IN (
    SELECT a.component FROM edges JOIN strong a ON a.title = src JOIN strong b ON b.title = dst
    WHERE a.component <> b.component) AS is_trap
FROM strong"""

BOW_TIE = f"""{_WITH_STRONG_COMPONENTS}, {_WEAK_COMPONENTS_CTES},
core AS (SELECT component FROM strong ORDER BY n_members DESC, component LIMIT 1)
SELECT title, CASE
    WHEN strong.component IN (FROM core) THEN 'core'
    WHEN title IN (SELECT origin FROM reach WHERE reach.title IN (FROM core)) THEN 'in'
    WHEN title IN (SELECT reach.title FROM reach WHERE origin IN (FROM core)) THEN 'out'
    WHEN weak.component IN (SELECT w.component FROM weak w WHERE w.title IN (FROM core))
        THEN 'attached'
    ELSE 'apart' END AS region
FROM strong JOIN weak USING (title)"""

CLICK_DEPTHS = f"""{_WITH_GRAPH},
depths (topic, title, clicks, via) USING KEY (topic, title) AS (
    SELECT DISTINCT topic, title, 0, NULL::VARCHAR FROM topic_portals JOIN vertices USING (title)
    UNION ALL
    SELECT d.topic, dst, min(d.clicks) + 1, min(src)
    FROM depths d JOIN edges ON src = d.title
    ANTI JOIN recurring.depths seen ON seen.topic = d.topic AND seen.title = dst
    GROUP BY d.topic, dst)
SELECT * FROM depths"""
