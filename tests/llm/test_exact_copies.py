import hashlib
import re
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from linkloom.llm.exact_copies import (
    compute_digests,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    iter_merge_levels,
)
from linkloom.operators.lineage import staged
from tests.compare import assert_same_rows, to_tuples
from tests.frames import get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    records,
    table,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def reference_groups(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    results = []
    for text, ids in groups.items():
        keep_id = min(ids, key=lambda n: (n is None, n or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        results += [(n, keep_id, len(ids), n == keep_id, digest) for n in ids]
    return results


def make_heavily_duplicated_rows() -> list[tuple]:
    rng = Random(0)
    numbers = [0 if n % 3 == 0 else rng.randrange(400) for n in range(900)]
    texts = ["copy" + rng.choice([" ", "\t", " \r\n"]) + str(n) for n in numbers]
    return list(zip(rng.sample(range(-500, 500), 900), texts))


@pytest.mark.parametrize(
    ("fan_in", "run_length"), [(2, 50), (5, 7), (32, 1), (32, 512)]
)
def test_groups_are_independent_of_merge_tree_shape(
    spark, hot_keys, fan_in, run_length
):
    rows = make_heavily_duplicated_rows()
    groups_df = find_exact_duplicate_groups(
        table(spark, DOCUMENT_SCHEMA, rows), fan_in, run_length
    )
    assert_same_rows(groups_df, reference_groups(rows))


def test_merge_levels_are_sorted_bounded_and_deduplicated(spark):
    digests_df = staged(
        compute_digests(
            table(spark, DOCUMENT_SCHEMA, make_heavily_duplicated_rows()).repartition(3)
        )
    )
    levels = list(iter_merge_levels(digests_df, fan_in=4, run_length=16))
    n_runs = []
    for segments in map(records, levels):
        runs = defaultdict(list)
        for segment in sorted(segments, key=lambda segment: segment["segment"]):
            assert len(segment["entries"]) <= 2 * 16
            runs[segment["run"]] += [entry["digest"] for entry in segment["entries"]]
        assert all(run == sorted(set(run)) for run in runs.values())
        assert (
            sum(entry["n_rows"] for row in segments for entry in row["entries"]) == 900
        )
        n_runs.append(len(runs))
    assert n_runs == [57, 15, 4, 1]
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(levels[-1]))


def test_digest_collisions_do_not_merge_distinct_texts(spark):
    rows = make_heavily_duplicated_rows()
    colliding_df = compute_digests(table(spark, DOCUMENT_SCHEMA, rows)).withColumn(
        "digest", F.col("digest") % 3
    )
    *_, root_df = iter_merge_levels(staged(colliding_df), fan_in=8, run_length=20)
    groups_df = root_df.select(F.inline("entries")).select("keep_id", "n_rows")
    assert_same_rows(groups_df, {row[1:3] for row in reference_groups(rows)})


def test_handles_edge_case_rows_and_long_texts(spark):
    long_text = generate_prose(0, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "tie",
        "Tie ",
        "a\xa0",
        long_text,
        long_text.replace(" ", "\n "),
        long_text + ".",
    ]
    rows = [
        *enumerate(texts),
        (5, "Tie"),
        (5, "other"),
        (None, "a"),
        *[(None, "no id")] * 2,
    ]
    rows += [(-(2**63), "ends"), (2**63 - 1, "ends")]
    docs_df = table(spark, DOCUMENT_SCHEMA, rows)
    expected = reference_groups(rows)
    assert_same_rows(find_exact_duplicate_groups(docs_df, 2, 4), expected)

    deduped_df = drop_exact_duplicates(docs_df)
    deduped_rows = to_tuples(deduped_df.select("doc_id", "text"))
    assert deduped_df.dtypes == docs_df.dtypes and set(deduped_rows) <= set(rows)
    assert_same_rows(
        reference_groups(deduped_rows),
        {(n, n, 1, True, sha) for _, n, *_, sha in expected},
    )


def test_empty_input(spark):
    assert to_tuples(find_exact_duplicate_groups(make_documents_df(spark, []))) == []
    assert to_tuples(drop_exact_duplicates(make_documents_df(spark, []))) == []
