from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(small_wiki) -> str:
    """Return the sample corpus folder, which is shared with the sample wiki."""
    return small_wiki


@pytest.fixture(scope="session")
def texts(corpus) -> dict[int, str]:
    table = pq.read_table(f"{corpus}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))
