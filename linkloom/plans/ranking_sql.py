"""DuckDB reference queries for the expected output of the ``ranking`` jobs."""

from linkloom.plans.inputs_sql import (
    LOGGED_GRAPH,
    SINGLE_LAYER_EDGES,
    SAVED_RANKS,
    rank_iterations,
    round_significant,
)

_WITH_GRAPH = f"WITH RECURSIVE {LOGGED_GRAPH}"

EDGE_TABLE_RANKS = f"{_WITH_GRAPH}, {rank_iterations()} SELECT title, rank FROM ranks"

_WEIGHTED_EDGES = (
    "SELECT 0 AS layer, src, dst, count(*) AS weight FROM links GROUP BY src, dst"
)
WEIGHTED_RANKS = (
    f"{_WITH_GRAPH}, {rank_iterations(_WEIGHTED_EDGES)} SELECT title, rank FROM ranks"
)

PROBABILITY_RANKS = f"""{_WITH_GRAPH},
shares AS (SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM edges),
history AS (
    SELECT 0 AS iteration, title, 1 / count(*) OVER () AS rank FROM vertices
    UNION ALL
    SELECT iteration + 1, title, 0.15 / count(*) OVER () + 0.85 * (coalesce(inflow, 0)
        + sum(CASE WHEN title IN (SELECT src FROM edges) THEN 0 ELSE rank END) OVER ()
        / count(*) OVER ())
    FROM history LEFT JOIN (
        SELECT dst AS title, sum(rank * share) AS inflow
        FROM history JOIN shares ON src = history.title GROUP BY dst) USING (title)
    WHERE iteration < 8)
SELECT title, rank FROM history WHERE iteration = 8"""

_DAMPING_SWEEP = rank_iterations(
    "SELECT unnest([50, 70, 85, 95]) AS layer, src, dst, 1 AS weight FROM edges",
    "SELECT layer, title, uniform AS start, uniform AS restart, layer / 100 AS d FROM members",
)
RANKS_BY_DAMPING = f"{_WITH_GRAPH}, {_DAMPING_SWEEP} SELECT layer AS damping_pct, title, rank FROM ranks"

_SOURCE_START_NODES = """
    SELECT layer, title, if(title IN (SELECT src FROM edges), uniform, 0) AS start,
        uniform AS restart, 0.85 AS d
    FROM members"""
_RANK_DELTAS = """
moves AS (
    SELECT *, abs(rank - lag(rank) OVER (PARTITION BY title ORDER BY iteration)) AS change,
        title IN (SELECT src FROM edges) AS is_source
    FROM history)"""

# Each iteration multiplies the total rank delta by at most 0.85, so any graph small enough for
# this query converges within 150 iterations.
CONVERGED_RANKS = f"""{_WITH_GRAPH},
{rank_iterations(SINGLE_LAYER_EDGES, _SOURCE_START_NODES, 150)}, {_RANK_DELTAS}
SELECT title, rank, iteration AS rounds FROM history
WHERE iteration = (
    SELECT iteration FROM moves GROUP BY iteration HAVING sum(change) < 0.0001
    ORDER BY iteration LIMIT 1)"""

ITERATION_AUDIT = f"""{_WITH_GRAPH}, {rank_iterations(SINGLE_LAYER_EDGES, _SOURCE_START_NODES)}, {_RANK_DELTAS}
SELECT iteration, sum(rank) AS rank_sum, sum(rank) FILTER (is_source) AS source_sum,
    coalesce(sum(rank) FILTER (NOT is_source), 0) AS dangling_sum,
    CASE WHEN sum(change) < 1e-12 THEN 0 ELSE sum(change) END AS total_change,
    CASE WHEN max(change) < 1e-12 THEN 0 ELSE max(change) END AS max_change,
    count(*) FILTER (rank >= (SELECT 5 / n FROM size)) AS n_significant
FROM moves WHERE iteration > 0 GROUP BY iteration"""

_WARM_START_NODES = """
    SELECT layer, title, coalesce(rank, uniform) AS start, uniform AS restart, 0.85 AS d
    FROM members LEFT JOIN last USING (title)"""
WARM_STARTED_RANKS = f"""{_WITH_GRAPH}, {SAVED_RANKS},
last AS (SELECT title, rank FROM saved WHERE iteration = 8),
{rank_iterations(SINGLE_LAYER_EDGES, _WARM_START_NODES, 3)}
SELECT title, title IN (SELECT title FROM last) AS was_saved, rank FROM ranks"""

_PORTAL_ITERATIONS = rank_iterations(
    """SELECT unnest((SELECT list(DISTINCT layer) FROM portals)) AS layer, src, dst, 1 AS weight
    FROM edges""",
    """SELECT layer, title, coalesce(weight, 0) AS start, start AS restart, 0.85 AS d
    FROM members LEFT JOIN portals USING (layer, title)""",
)
TOPIC_RANKS = f"""{_WITH_GRAPH},
portals AS (
    SELECT topic AS layer, title, 1 / count(*) OVER (PARTITION BY topic) AS weight
    FROM (SELECT DISTINCT topic, title FROM topic_portals JOIN vertices USING (title))),
{_PORTAL_ITERATIONS}
SELECT layer AS topic, title, rank FROM ranks WHERE rank > 0"""

_TRUSTED_ITERATIONS = rank_iterations(
    "SELECT unnest(['all', 'trusted']) AS layer, src, dst, 1 AS weight FROM edges",
    """SELECT layer, members.title,
        CASE WHEN layer = 'all' OR vetted.title IS NOT NULL THEN uniform ELSE 0 END AS start,
        start AS restart, 0.85 AS d
    FROM members LEFT JOIN vetted ON vetted.title = members.title""",
)
TRUSTED_RANKS = f"""{_WITH_GRAPH},
vetted AS (
    SELECT title FROM page_reviews WHERE NOT is_spam
    EXCEPT SELECT title FROM page_reviews WHERE is_spam),
{_TRUSTED_ITERATIONS}
SELECT title, a.rank, t.rank AS trusted_rank, t.rank / a.rank AS trusted_share
FROM ranks a JOIN ranks t USING (title) WHERE a.layer = 'all' AND t.layer = 'trusted'"""

HUB_AND_AUTHORITY_SCORES = f"""{_WITH_GRAPH},
turns AS (
    SELECT 0 AS parity, src AS sender, dst AS receiver FROM edges
    UNION ALL SELECT 1, dst, src FROM edges),
scores AS (
    SELECT 0 AS step, title, 1::DOUBLE AS score FROM vertices
    UNION ALL
    SELECT step + 1, receiver, sum(score) / sum(sum(score)) OVER ()
    FROM scores JOIN turns ON sender = title AND parity = step % 2
    WHERE step < 16 GROUP BY step, receiver)
SELECT title, coalesce(max(score) FILTER (step = 16), 0) AS hub,
    coalesce(max(score) FILTER (step = 15), 0) AS authority
FROM scores GROUP BY title"""

_EDGES_BY_QUARTER = """
    SELECT DISTINCT layer, src, dst, 1 AS weight
    FROM (SELECT DISTINCT quarter AS layer FROM dated) JOIN dated ON quarter <= layer"""
QUARTERLY_RANKS = f"""{_WITH_GRAPH},
dated AS (
    SELECT src, dst, date_trunc('quarter', make_timestamp(epoch_us(seen_at)))::DATE AS quarter
    FROM links),
{rank_iterations(_EDGES_BY_QUARTER)}
SELECT layer AS quarter_start, title, rank FROM ranks"""

TOP_CONTRIBUTIONS = f"""{_WITH_GRAPH}, {rank_iterations()},
best AS (SELECT * FROM ranks ORDER BY {round_significant("rank")} DESC, title LIMIT 100),
given AS (
    SELECT src, dst AS title, 0.85 * rank * share AS contribution
    FROM history JOIN shares ON src = history.title WHERE iteration = 7)
SELECT title,
    row_number() OVER (PARTITION BY title ORDER BY {round_significant("contribution")} DESC, src)::INT
    AS place, rank, src, contribution
FROM best JOIN given USING (title) QUALIFY place <= 5"""
