"""DuckDB reference queries for the ``history`` jobs."""

from linkloom.plans.inputs_sql import (
    SAVED_RANKS,
    THRESHOLD,
    adjacency_rows,
    saved_lines_ctes,
)

_WITH_LEADERBOARD = f"""
WITH {saved_lines_ctes("adjacency_lines")}, {SAVED_RANKS},
board AS (
    SELECT *, row_number() OVER (PARTITION BY iteration ORDER BY rank DESC, title) AS position,
        rank() OVER (PARTITION BY iteration ORDER BY rank DESC) AS place,
        100 * cume_dist() OVER (PARTITION BY iteration ORDER BY rank) AS percentile
    FROM saved)"""

LEADERBOARD = f"{_WITH_LEADERBOARD} SELECT * FROM board"

MOVERS = f"""{_WITH_LEADERBOARD}
SELECT title, a.rank AS rank_first, b.rank AS rank_last, a.place AS place_first,
    b.place AS place_last, a.place - b.place AS gain, CASE
        WHEN a.rank >= {THRESHOLD} AND b.rank >= {THRESHOLD} THEN 'stayed'
        WHEN b.rank >= {THRESHOLD} THEN 'entered'
        WHEN a.rank >= {THRESHOLD} THEN 'left' ELSE 'outside' END AS status
FROM (FROM board WHERE iteration = 1) a
FULL JOIN (FROM board WHERE iteration = 8) b USING (title)"""

AGREEMENT = f"""{_WITH_LEADERBOARD},
iterations AS (SELECT DISTINCT iteration FROM saved),
common AS (
    SELECT a.iteration AS iteration_a, b.iteration AS iteration_b, abs(a.rank - b.rank) AS gap,
        rank() OVER (pair ORDER BY a.rank) + count(*) OVER (pair ORDER BY a.rank) AS place_a,
        rank() OVER (pair ORDER BY b.rank) + count(*) OVER (pair ORDER BY b.rank) AS place_b,
        a.position <= 100 AND b.position <= 100 AS is_top
    FROM board a JOIN board b ON a.title = b.title AND a.iteration < b.iteration
    WINDOW pair AS (PARTITION BY a.iteration, b.iteration))
SELECT iteration_a, iteration_b, count(gap) AS n_common, coalesce(sum(gap), 0) AS distance,
    CASE WHEN var_pop(place_a) * var_pop(place_b) > 0 THEN corr(place_a, place_b) END AS spearman,
    (count(*) FILTER (is_top))::INT AS top_overlap
FROM (
    SELECT a.iteration AS iteration_a, b.iteration AS iteration_b
    FROM iterations a JOIN iterations b ON a.iteration < b.iteration)
LEFT JOIN common USING (iteration_a, iteration_b) GROUP BY iteration_a, iteration_b"""

CONCENTRATION = f"""{_WITH_LEADERBOARD}
SELECT iteration, count(*) AS n_titles, sum(rank) AS rank_sum,
    sum(rank) FILTER (position <= ceil(titles / 100)) / nullif(rank_sum, 0) AS top_share,
    sum(above - position * rank) / nullif(n_titles * rank_sum, 0) AS gini
FROM (
    SELECT *, count(*) OVER (PARTITION BY iteration) AS titles,
        sum(rank) OVER (PARTITION BY iteration ORDER BY position) AS above
    FROM board)
GROUP BY iteration"""

SNAPSHOT_FINDINGS = f"""{_WITH_LEADERBOARD},
expected AS (SELECT title FROM lines UNION SELECT unnest(links) FROM lines),
entries AS (
    SELECT iteration, title, count(*) AS n_lines, min(rank) AS lowest
    FROM parsed_ranks WHERE valid GROUP BY ALL)
SELECT iteration, title, 'missing' AS finding, 0::BIGINT AS n_lines
FROM (
    SELECT unnest((SELECT list(DISTINCT iteration) FROM rank_lines)) AS iteration, * FROM expected)
ANTI JOIN entries USING (iteration, title)
UNION ALL SELECT iteration, title, 'stray', n_lines FROM entries ANTI JOIN expected USING (title)
UNION ALL SELECT iteration, title, 'repeated', n_lines FROM entries WHERE n_lines > 1
UNION ALL SELECT iteration, title, 'below_floor', n_lines FROM entries
WHERE lowest < (SELECT 0.149999::DOUBLE / nullif(n, 0) FROM size)"""

ADJACENCY_DIFFERENCES = f"""
WITH old AS (
    SELECT DISTINCT title, unnest(links) AS link, true AS was
    FROM {adjacency_rows("adjacency_lines")}),
new AS (
    SELECT DISTINCT title, unnest(links) AS link, true AS stays
    FROM {adjacency_rows("state_lines")})
SELECT title,
    CASE WHEN count(was) = 0 THEN 'new' WHEN count(stays) = 0 THEN 'gone' ELSE 'changed' END
    AS status,
    count(*) - count(was) AS n_added, count(*) - count(stays) AS n_removed,
    count(*) FILTER (was AND stays) AS n_kept
FROM old FULL JOIN new USING (title, link) GROUP BY title HAVING n_added + n_removed > 0"""
