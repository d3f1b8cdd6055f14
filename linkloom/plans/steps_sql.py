"""DuckDB reference queries for the ``steps`` jobs, except those that require XML parsing."""

from linkloom.plans.inputs_sql import (
    LOGGED_GRAPH,
    PAGE_GRAPH,
    SAVED_RANKS,
    THRESHOLD,
    line_iterations,
    rank_iterations,
    saved_lines_ctes,
    tagged_records,
)

_WITH_STATE = (
    f"WITH RECURSIVE {saved_lines_ctes('state_lines')}, {line_iterations(4, 4, 'rank')}"
)
_WITH_SAVED = f"WITH {saved_lines_ctes('adjacency_lines')}, {SAVED_RANKS}"
_LINKS = "array_to_string(links, '    ') AS links"

REVISION_RECORDS = tagged_records("revision")

FILTERED_LINKS = f"WITH {LOGGED_GRAPH} SELECT * FROM links"

PAGE_ADJACENCY = f"""WITH {PAGE_GRAPH}
SELECT src AS title, string_agg(dst, chr(9) ORDER BY dst) AS links FROM edges GROUP BY src"""

PAGE_ADJACENCY_LINES = f"""WITH {PAGE_GRAPH}
SELECT src || '    1.0    ' || chr(9) || string_agg(dst || '    ', '' ORDER BY dst) AS line
FROM edges GROUP BY src"""

PAGE_SOURCE_COUNT = f"WITH {PAGE_GRAPH} SELECT n, 'N=' || chr(9) || n AS line FROM size"

VALID_STATE = f"{_WITH_STATE} SELECT title, rank, {_LINKS} FROM lines"

INITIAL_STATE = f"""{_WITH_SAVED}
SELECT title, rank / (SELECT n FROM size) AS rank, {_LINKS} FROM lines"""

ALL_CONTRIBUTIONS = (
    f"{_WITH_STATE} SELECT dst AS title, rank * share AS contribution FROM sent"
)

NONZERO_CONTRIBUTIONS = f"{ALL_CONTRIBUTIONS} WHERE share > 0"

SUMMED_CONTRIBUTIONS = f"{_WITH_STATE} SELECT title, rank FROM history"

NEXT_STATE = f"""{_WITH_STATE}
SELECT title, history.rank, {_LINKS} FROM lines JOIN history USING (title)"""

PAGE_GRAPH_RANKS = (
    f"WITH RECURSIVE {PAGE_GRAPH}, {rank_iterations()} SELECT title, rank FROM ranks"
)

LINK_LOG_RANK_HISTORY = f"""WITH RECURSIVE {LOGGED_GRAPH}, {rank_iterations()}
SELECT iteration, title, rank FROM history WHERE iteration > 0"""

VALID_RANKS = (
    f"{_WITH_SAVED} SELECT iteration, title, rank FROM parsed_ranks WHERE valid"
)

CLEAN_SNAPSHOTS = f"{_WITH_SAVED} SELECT * FROM saved"

RANKS_ABOVE_THRESHOLD = f"{CLEAN_SNAPSHOTS} WHERE rank >= {THRESHOLD}"

SORTED_RANKS = f"{CLEAN_SNAPSHOTS} ORDER BY iteration, rank DESC, title"
