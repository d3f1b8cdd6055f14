import pytest

from linkloom.llm import queries, queries_sql
from tests.compare import assert_matches_sql
from tests.losses import losing_shuffle_output

SQL_BY_QUERY = {
    queries.exact_duplicate_documents: queries_sql.EXACT_DUPLICATE_GROUPS_SQL,
    queries.source_divergence: queries_sql.SOURCE_DIVERGENCE_SQL,
    queries.importance_sample: queries_sql.IMPORTANCE_SAMPLE_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_QUERY)
def test_job_recovers_from_lost_shuffle_output(spark, corpus, job):
    with losing_shuffle_output(spark):
        assert_matches_sql(job(spark, corpus), SQL_BY_QUERY[job], corpus)
