"""Tests that each job expressible in SQL matches its reference query."""

import pytest

from linkloom.operators.skew import ROWS_PER_SALT_SETTING
from linkloom.plans import (
    archived_runs,
    archived_runs_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    ranking,
    ranking_sql,
    steps,
    steps_sql,
    structure,
    structure_sql,
    updates,
    updates_sql,
    wiki_sql,
)
from linkloom.plans import wiki as wiki_jobs
from linkloom.streaming import replays, replays_sql
from tests.compare import assert_matches_sql
from tests.sweeps import submit_checks

SQL_BY_QUERY = {
    archived_runs.count_pages: archived_runs_sql.PAGE_COUNT,
    archived_runs.rank_stage_by_stage: archived_runs_sql.HISTORY_WITH_REPORT_POSITIONS,
    archived_runs.rank_iteration: archived_runs_sql.NEXT_ITERATION,
    archived_runs.rank_report: archived_runs_sql.SAVED_REPORTS,
    archived_runs.rank_adjacency_history: archived_runs_sql.ADJACENCY_HISTORY,
    archived_runs.resume_rank_run: archived_runs_sql.RESUMED_HISTORY,
    ingest.scan_dump_records: ingest_sql.PAGE_RECORDS,
    ingest.extract_link_table: ingest_sql.LINK_TABLE,
    ingest.audit_link_filter: ingest_sql.LINK_FILTER_AUDIT,
    ingest.import_adjacency_files: ingest_sql.PARSED_ADJACENCY,
    ingest.import_rank_files: ingest_sql.PARSED_RANKS,
    ingest.attach_saved_ranks: ingest_sql.REBUILT_STATE,
    ranking.rank_edge_table: ranking_sql.EDGE_TABLE_RANKS,
    ranking.rank_weighted_links: ranking_sql.WEIGHTED_RANKS,
    ranking.rank_mass_preserving: ranking_sql.PROBABILITY_RANKS,
    ranking.rank_damping_sweep: ranking_sql.RANKS_BY_DAMPING,
    ranking.rank_until_converged: ranking_sql.CONVERGED_RANKS,
    ranking.audit_rank_iterations: ranking_sql.ITERATION_AUDIT,
    ranking.rank_warm_start: ranking_sql.WARM_STARTED_RANKS,
    ranking.rank_by_topic: ranking_sql.TOPIC_RANKS,
    ranking.rank_from_trusted_pages: ranking_sql.TRUSTED_RANKS,
    ranking.hubs_and_authorities: ranking_sql.HUB_AND_AUTHORITY_SCORES,
    ranking.quarterly_rank_trend: ranking_sql.QUARTERLY_RANKS,
    ranking.explain_top_ranks: ranking_sql.TOP_CONTRIBUTIONS,
    wiki_jobs.rank_page_table: wiki_sql.PAGE_SCORES,
    wiki_jobs.category_tree_totals: wiki_sql.CATEGORY_TREE_TOTALS,
    wiki_jobs.rank_existing_pages: wiki_sql.EXISTING_PAGE_RANKS,
    wiki_jobs.rank_through_redirects: wiki_sql.REDIRECTED_RANKS,
    wiki_jobs.rank_by_page_kind: wiki_sql.RANK_BY_PAGE_TYPE,
    wiki_jobs.category_top_pages: wiki_sql.TOP_PAGES_BY_CATEGORY,
    wiki_jobs.ranked_word_index: wiki_sql.TOP_PAGES_BY_WORD,
    wiki_jobs.wanted_pages: wiki_sql.MISSING_TARGETS,
    wiki_jobs.orphan_and_dead_end_pages: wiki_sql.UNCONNECTED_ARTICLES,
    wiki_jobs.resolve_redirects: wiki_sql.RESOLVED_REDIRECTS,
    wiki_jobs.bypass_redirect_links: wiki_sql.REDIRECT_BYPASSED_TEXTS,
    structure.build_adjacency_table: structure_sql.ADJACENCY_LISTS,
    structure.link_graph_summary: structure_sql.GRAPH_SUMMARY,
    structure.page_degrees: structure_sql.VERTEX_DEGREES,
    structure.degree_distribution: structure_sql.DEGREE_HISTOGRAM,
    structure.backlink_index: structure_sql.BACKLINK_CHUNKS,
    structure.anchor_text_index: structure_sql.TOP_ANCHORS,
    structure.export_numbered_graph: structure_sql.NUMBERED_EDGES,
    structure.split_title_variants: structure_sql.TITLE_VARIANTS,
    structure.cocited_pages: structure_sql.TOP_COCITED,
    structure.page_triangles: structure_sql.TRIANGLE_COUNTS,
    structure.weak_components: structure_sql.WEAK_COMPONENTS,
    structure.strong_components: structure_sql.STRONG_COMPONENTS,
    structure.bow_tie_regions: structure_sql.BOW_TIE,
    structure.portal_click_depth: structure_sql.CLICK_DEPTHS,
    history.rank_leaderboard: history_sql.LEADERBOARD,
    history.rank_movers: history_sql.MOVERS,
    history.compare_rank_snapshots: history_sql.AGREEMENT,
    history.rank_concentration: history_sql.CONCENTRATION,
    history.verify_rank_files: history_sql.SNAPSHOT_FINDINGS,
    history.diff_adjacency_files: history_sql.ADJACENCY_DIFFERENCES,
    updates.merge_page_edits: updates_sql.LATEST_PAGES,
    updates.edit_link_changes: updates_sql.LINK_CHANGES,
    updates.upsert_adjacency: updates_sql.ADJACENCY_CHANGES,
    updates.rerank_after_edits: updates_sql.RANKS_BEFORE_AND_AFTER,
    replays.stream_current_links: replays_sql.CURRENT_LINKS,
    replays.stream_top_page_edits: replays_sql.WATCHED_EDITS,
    replays.stream_edge_history: replays_sql.EDGE_HISTORY,
    replays.stream_trending_targets: replays_sql.TRENDING_TARGETS,
    replays.stream_rank_refresh: replays_sql.FINAL_RANKS,
    steps.revision_records: steps_sql.REVISION_RECORDS,
    steps.usable_state: steps_sql.VALID_STATE,
    steps.usable_ranks: steps_sql.VALID_RANKS,
    steps.written_adjacency: steps_sql.PAGE_ADJACENCY_LINES,
    steps.written_page_count: steps_sql.PAGE_SOURCE_COUNT,
    steps.rewritten_snapshots: steps_sql.CLEAN_SNAPSHOTS,
    steps.kept_links: steps_sql.FILTERED_LINKS,
    steps.significant_ranks: steps_sql.RANKS_ABOVE_THRESHOLD,
    steps.next_state: steps_sql.NEXT_STATE,
    steps.page_adjacency: steps_sql.PAGE_ADJACENCY,
    steps.summed_contributions: steps_sql.SUMMED_CONTRIBUTIONS,
    steps.initial_state: steps_sql.INITIAL_STATE,
    steps.sent_contributions: steps_sql.NONZERO_CONTRIBUTIONS,
    steps.page_graph_ranks: steps_sql.PAGE_GRAPH_RANKS,
    steps.logged_rank_history: steps_sql.LINK_LOG_RANK_HISTORY,
    steps.sorted_ranks: steps_sql.SORTED_RANKS,
    steps.all_contributions: steps_sql.ALL_CONTRIBUTIONS,
}


@pytest.fixture(scope="module")
def checks(request, spark, tiny_wiki, odd_wiki):
    def check(session, job, is_odd):
        tables_dir = odd_wiki if is_odd else tiny_wiki
        if is_odd:
            session.conf.set(ROWS_PER_SALT_SETTING, "6")
        assert_matches_sql(job(session, tables_dir), SQL_BY_QUERY[job], tables_dir)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("linkloom.sources.archives.MIN_BLOCKS_PER_PART", 1)
        yield from submit_checks(request, spark, check)


@pytest.mark.parametrize(
    "is_odd", [False, True], ids=["tiny_wiki", "odd_wiki_with_hot_keys"]
)
@pytest.mark.parametrize("job", SQL_BY_QUERY, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(request, checks, job, is_odd):
    checks[request.node.name].result()
