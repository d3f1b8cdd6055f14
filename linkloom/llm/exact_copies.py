"""Exact deduplication using a merge tree over sorted runs of digests, without shuffling text.

Each partition splits its rows into *runs*: arrays of entries sorted by a 64-bit digest of the text.
Each level of the tree merges ``fan_in`` adjacent runs into one; a fan-in of two gives a binomial
tree. Merging makes equal digests adjacent. When the length and SHA-256 confirm that the texts also
match, their entries collapse into one that holds the minimum id and the row count.

Each run is range-partitioned by digest into *segments*, with ``fan_in`` times as many at each
level. Segment size therefore stays constant up to the root, and every level is merged in parallel
by all tasks. A text contributes at most ``fan_in`` entries to a merge, however many duplicates it
has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.columns import evaluate_once
from linkloom.llm.groups import join_skewed_groups
from linkloom.llm.tasks import sanitize_text
from linkloom.operators.lineage import staged
from linkloom.operators.sieve import BloomFilter

# Matches any whitespace sequence that is not already a single space.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
# monotonically_increasing_id stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def normalise_whitespace(text: Column | str = "text") -> Column:
    """Collapse each ASCII whitespace sequence to a single space. Null becomes an empty string."""
    return F.regexp_replace(sanitize_text(text), _WHITESPACE_PATTERN, " ")


def find_exact_duplicate_groups(
    documents: DataFrame, fan_in: int = 32, run_length: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Rows are grouped by their full ``text`` after ``normalise_whitespace``, so null and empty texts
    share a group. ``keep_id`` is the group's minimum id, and rows with that id are marked ``kept``.
    Duplicate rows and ids are all counted and returned. Null ids sort last. Other columns are
    ignored, and empty input yields no rows. ``fan_in`` and ``run_length`` affect performance only.
    """
    digests = staged(compute_digests(documents))
    *_, root = iter_merge_levels(digests, fan_in, run_length)
    groups = staged(
        root.select(F.inline("entries")).select("sha256", "keep_id", "n_rows")
    )
    return join_skewed_groups(digests, groups, "sha256", "row").select(
        "doc_id",
        "keep_id",
        F.col("n_rows").alias("group_size"),
        F.expr("doc_id <=> keep_id AS kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep the row with the minimum id in each group, with all its columns. Ties break arbitrarily.

    Only rows that may have a duplicate are shuffled.
    """
    duplicate_groups = find_exact_duplicate_groups(documents).filter(
        "kept AND group_size > 1"
    )
    bloom_filter = BloomFilter.of(
        staged(duplicate_groups.select("text_sha256")), "text_sha256"
    )
    rows = documents.select(
        F.struct("*").alias("row"), F.sha2(normalise_whitespace(), 256).alias("sha256")
    )
    rows = bloom_filter.marked(rows, "sha256", "may_repeat")
    min_id_row = F.expr("min_by(row, struct(row.doc_id IS NULL, row.doc_id)) AS row")
    deduplicated = rows.filter("may_repeat").groupBy("sha256").agg(min_id_row)
    return (
        rows.filter("NOT may_repeat")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def compute_digests(documents: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its text's ``digest``, ``n_bytes``, ``sha256`` and a ``row`` id.

    Materialize the result, since row ids may change when a partition is recomputed.
    """
    return documents.select("doc_id", normalise_whitespace().alias("text")).select(
        "doc_id",
        F.xxhash64("text").alias("digest"),
        F.octet_length("text").alias("n_bytes"),
        F.unhex(F.sha2("text", 256)).alias("sha256"),
        F.monotonically_increasing_id().alias("row"),
    )


def iter_merge_levels(
    digests: DataFrame, fan_in: int, run_length: int
) -> Iterator[DataFrame]:
    """Yield the ``entries`` per ``run`` and ``segment`` at each level, until one run remains.

    ``digests`` must be the materialized output of ``compute_digests``.
    """
    if fan_in < 2 or run_length < 1:
        raise ValueError(
            "At least two runs of at least one row must be merged at a time"
        )
    partition = F.shiftright("row", _ROW_BITS)
    chunk = F.expr(f"row % {1 << _ROW_BITS} DIV {run_length}")
    n_partitions, n_chunks = (
        (n or 0) + 1 for n in digests.agg(F.max(partition), F.max(chunk)).first()
    )
    entry = F.expr(
        "struct(digest, n_bytes, sha256, doc_id IS NULL AS no_id, doc_id AS keep_id, 1L AS n_rows)"
    )
    runs = _merge_sorted_runs(
        digests.select(chunk * n_partitions + partition, F.lit(0), F.array(entry))
    )
    yield runs

    n_leaves, n_merged = n_partitions * n_chunks, 1
    while n_merged < n_leaves:
        n_merged = min(n_merged * fan_in, n_leaves)
        runs = _merge_sorted_runs(
            _route_to_parent_runs(runs, fan_in, (n_merged - 1).bit_length())
        )
        yield runs


def _route_to_parent_runs(runs: DataFrame, fan_in: int, segment_bits: int) -> DataFrame:
    """Split each run into slices, each keyed by its parent run and target segment."""

    def get_segment(entry: Column) -> Column:
        return F.shiftright(entry["digest"], 64 - segment_bits)

    slices = _split_entries_by_key(runs, get_segment).select(
        "run", F.explode("stretches").alias("piece")
    )
    return slices.select(
        F.expr(f"run DIV {fan_in}"), get_segment(F.col("piece")[0]), "piece"
    )


def _merge_sorted_runs(slices: DataFrame) -> DataFrame:
    """Merge the sorted slices of each run and segment, keeping one entry per distinct text."""

    def get_dedup_key(entry: Column) -> Column:
        return F.struct(entry["digest"], entry["n_bytes"], entry["sha256"])

    def collapse_duplicates(duplicates: Column) -> Column:
        n_rows = F.aggregate(
            duplicates["n_rows"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        return duplicates[0].withField("n_rows", n_rows)

    # Spark's array sort is a merge sort that detects presorted slices and only has to merge them.
    entries = F.sort_array(F.flatten(F.collect_list("piece"))).alias("entries")
    segments = (
        slices.toDF("run", "segment", "piece").groupBy("run", "segment").agg(entries)
    )
    return _split_entries_by_key(segments, get_dedup_key).select(
        "run",
        "segment",
        evaluate_once(F.transform("stretches", collapse_duplicates)).alias("entries"),
    )


def _split_entries_by_key(
    runs: DataFrame, key: Callable[[Column], Column]
) -> DataFrame:
    """Add ``stretches``, which splits ``entries`` into consecutive slices with the same ``key``."""

    def is_boundary(index: Column) -> Column:
        return ~key(F.get("entries", index - 1)).eqNullSafe(
            key(F.get("entries", index))
        )

    def slice_entries(end: Column, index: Column) -> Column:
        start = F.col("edges")[index]
        return F.slice("entries", start + 1, end - start)

    boundaries = F.filter(F.sequence(F.lit(0), F.size("entries")), is_boundary)
    slices = F.transform(F.slice("edges", 2, F.size("edges")), slice_entries)
    return runs.withColumn("edges", evaluate_once(boundaries)).withColumn(
        "stretches", slices
    )
