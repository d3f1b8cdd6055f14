"""Check that jobs with a SQL equivalent return the same results as their reference SQL."""

import pytest

from linkloom.llm import queries, queries_sql
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    queries.exact_duplicate_documents: queries_sql.EXACT_DUPLICATE_GROUPS_SQL,
    queries.source_divergence: queries_sql.SOURCE_DIVERGENCE_SQL,
    queries.importance_sample: queries_sql.IMPORTANCE_SAMPLE_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_QUERY, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, corpus, job):
    assert_matches_sql(job(spark, corpus), SQL_BY_QUERY[job], corpus)
