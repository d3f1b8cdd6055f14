"""DuckDB reference queries for the ``archived_runs`` jobs, except those that parse XML."""

from linkloom.plans.inputs_sql import (
    SAVED_RANKS,
    THRESHOLD,
    line_iterations,
    saved_lines_ctes,
)

PAGE_COUNT = f"""
WITH {saved_lines_ctes("adjacency_lines")}
SELECT n, 'N=' || chr(9) || n AS line FROM size"""

NEXT_ITERATION = f"""
WITH RECURSIVE {saved_lines_ctes("state_lines")}, {line_iterations(4, 4, "rank")}
SELECT title, rank, title IN (SELECT title FROM lines) AS in_state FROM history"""

SAVED_REPORTS = f"""
WITH {saved_lines_ctes("adjacency_lines")}, {SAVED_RANKS}
SELECT iteration, row_number() OVER (PARTITION BY iteration ORDER BY rank DESC, title) AS position,
    title, rank
FROM parsed_ranks WHERE iteration IN (1, 8) AND rank >= {THRESHOLD}"""

ADJACENCY_HISTORY = f"""
WITH RECURSIVE {saved_lines_ctes("adjacency_lines")}, {line_iterations(1, 8, "rank / n")}
SELECT * FROM history"""

HISTORY_WITH_REPORT_POSITIONS = f"""
WITH RECURSIVE {saved_lines_ctes("adjacency_lines")}, {line_iterations(1, 8, "rank / n")}
SELECT *, (SELECT n FROM size) AS n,
    CASE WHEN iteration IN (1, 8) AND rank >= {THRESHOLD}
        THEN row_number() OVER (PARTITION BY iteration ORDER BY rank DESC, title) END AS position
FROM history"""

RESUMED_HISTORY = f"""
WITH RECURSIVE {saved_lines_ctes("state_lines")}, {line_iterations(4, 8, "rank")}
SELECT * FROM history"""
