"""Tests that every job handles empty input tables."""

import pytest

from linkloom.catalog import get_jobs
from tests.compare import to_tuples
from tests.sweeps import submit_checks

EXPECTED_SUMMARIES = {
    "count_pages": [(0, "N=\t0")],
    "written_page_count": [(0, "N=\t0")],
    "link_graph_summary": [(0, 0, 0, 0, 0, 0, 0, 0, 0, None)],
}


@pytest.fixture(scope="module")
def checks(request, spark, empty_wiki):
    def check_job(session, name):
        assert to_tuples(
            get_jobs()[name](session, empty_wiki)
        ) == EXPECTED_SUMMARIES.get(name, [])

    yield from submit_checks(request, spark, check_job)


@pytest.mark.parametrize("name", get_jobs())
def test_job_handles_empty_input(request, checks, name):
    checks[request.node.name].result()
