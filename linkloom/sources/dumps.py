"""Read and write large XML files as records delimited by literal start and end tags."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.execution import get_isolated_session, read_with_settings
from linkloom.operators.lineage import checkpoint
from linkloom.operators.skew import broadcast_if_small

# The tags that delimit a page and a complete dump file.
PAGE_START = "<page>"
PAGE_END = "</page>"
DUMP_START = "<wikidump>"
DUMP_END = "</wikidump>"

# A file may be stored in consecutive parts, as file=x<name in hex>/part=<number>/<any name>.
PART_PATH_PATTERN = r"/file=x(\p{XDigit}*)/part=(\d+)/[^/]*\z"

# Large enough that almost any file is read as a single split.
_WHOLE_FILE_SPLIT_SIZE = "1t"


def scan_records(
    spark: SparkSession,
    path: str | list[str],
    start_tag: str = PAGE_START,
    end_tag: str = PAGE_END,
) -> DataFrame:
    """Return ``file_name`` and ``xml``, tags included, for each record in the files under ``path``.

    A record runs from a start tag to the next end tag with no other start tag in between. Text
    outside records and unclosed records are skipped. Large files are read in parallel, and
    compressed files are decompressed.

    Only the head of each file is read eagerly. The result is a lazy, uncached scan that supports
    predicate and projection pushdown, so persist anything you need from it more than once.

    A file's *leading segment* is the text before its first start tag. It can be mistaken for a
    record if the file begins mid-record. If any file does, each split is read by its own task, so
    the leading segment is that task's first row. This is still a single pass with no shuffle, but
    downstream filters can no longer prune files.
    """
    if not start_tag or not end_tag:
        raise ValueError("The start tag and the end tag must not be empty")
    read_fn = partial(_read_segments, path=path, start_tag=start_tag)
    is_closed = F.col("text").contains(end_tag)
    if _any_leading_segment_matches(
        read_fn(
            get_isolated_session(spark, _single_split_task_conf(_WHOLE_FILE_SPLIT_SIZE))
        ),
        is_closed,
    ):
        split_conf = _single_split_task_conf(
            spark.conf.get("spark.sql.files.maxPartitionBytes")
        )
        segments = _flag_leading_segments(
            read_with_settings(spark, read_fn, split_conf)
        ).filter("NOT is_lead")
    else:
        segments = read_fn(spark)
    return extract_records(segments.filter(is_closed), start_tag, end_tag).select(
        _file_name_column(), "xml"
    )


def extract_records(
    segments: DataFrame, start_tag: str = PAGE_START, end_tag: str = PAGE_END
) -> DataFrame:
    """Replace ``text`` with ``is_closed`` and ``xml``. Unclosed segments get an empty record."""
    is_closed = F.col("text").contains(end_tag)
    content = F.when(is_closed, F.substring_index("text", end_tag, 1)).otherwise("")
    xml = F.concat(F.lit(start_tag), content, F.lit(end_tag))
    return segments.withColumns({"is_closed": is_closed, "xml": xml}).drop("text")


def scan_segments(
    spark: SparkSession,
    path: str | list[str],
    reduce: Callable[[DataFrame], DataFrame],
    start_tag: str = PAGE_START,
) -> DataFrame:
    """Split files into ``text`` segments at start tags, apply ``reduce`` and checkpoint the result.

    ``reduce`` must return one row per input row and pass through any columns it does not use.
    ``place`` is the sort key for the segments of a ``file_name``, including across its parts.
    ``is_lead`` flags the first segment of each physical file, which has no preceding start tag.
    The flag is computed from the checkpointed rows, so it does not depend on how splits are
    assigned to tasks and does not require shuffling the text.
    """
    sort_key = F.struct("path", "start", F.monotonically_increasing_id().alias("row"))
    raw_segments = _read_segments(spark, path, start_tag).select(
        _file_name_column(), sort_key.alias("place"), "text"
    )
    segments = checkpoint(reduce(raw_segments))
    first_splits = segments.filter("place.start = 0").groupBy("place.path")
    leading_row_ids = broadcast_if_small(
        first_splits.agg(F.min("place.row").alias("lead")).select("lead")
    )
    joined = segments.join(leading_row_ids, F.col("place.row") == F.col("lead"), "left")
    return joined.withColumn("is_lead", F.col("lead").isNotNull()).drop("lead")


def write_dump(records: DataFrame, path: str, file_bytes: int = 1 << 28) -> None:
    """Write the ``xml`` of materialized records as complete dumps of about ``file_bytes`` each."""
    num_files = (
        records.agg(F.sum(F.octet_length("xml"))).first()[0] or 0
    ) // file_bytes + 1
    content = records.selectExpr(
        f"pmod(hash(xml), {num_files}) AS file", "1 AS section", "xml"
    )
    root_tags = records.sparkSession.range(num_files).selectExpr(
        "int(id)", f"stack(2, 0, '{DUMP_START}', 2, '{DUMP_END}')"
    )
    dump_rows = (
        content.union(root_tags)
        .repartitionById(num_files, "file")
        .sortWithinPartitions("section")
    )
    dump_rows.select("xml").write.option("maxRecordsPerFile", 0).text(path)


def get_dump_file_paths(physical_files: DataFrame) -> DataFrame:
    """Return one ``path`` per logical dump file: the file itself, or the directory of its parts."""
    part_number = F.regexp_extract("path", PART_PATH_PATTERN, 2).try_cast("int")
    dump_path = F.regexp_replace("path", PART_PATH_PATTERN, "/file=x$1")
    return physical_files.filter(part_number.isNull() | (part_number == 0)).select(
        dump_path.alias("path")
    )


def _read_segments(
    spark: SparkSession, path: str | list[str], start_tag: str
) -> DataFrame:
    """Read the ``text`` between start tags, with its file ``path`` and split ``start`` offset."""
    return spark.read.text(
        path, lineSep=start_tag, recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        "value AS text",
    )


def _single_split_task_conf(split_size: str) -> dict[str, str]:
    """Return a config that forces one split per task by setting the open cost to the split size."""
    return {
        "spark.sql.files.maxPartitionBytes": split_size,
        "spark.sql.files.openCostInBytes": split_size,
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    }


def _flag_leading_segments(segments: DataFrame) -> DataFrame:
    """Add ``is_lead`` to segments, which must be read with ``_single_split_task_conf``."""
    is_first_row = F.monotonically_increasing_id() % (1 << 33) == 0
    return segments.withColumn("is_lead", is_first_row & (F.col("start") == 0))


def _any_leading_segment_matches(segments: DataFrame, condition: Column) -> bool:
    """Return whether any leading segment satisfies ``condition``.

    The limit stops each task after its first row, which is observed before the limit discards it.
    """
    observation = Observation()
    match_flags = _flag_leading_segments(segments).select(
        (F.col("is_lead") & condition).alias("meets")
    )
    match_flags.observe(observation, F.count_if("meets").alias("n")).limit(1).count()
    return bool(observation.get.get("n"))


def _file_name_column() -> Column:
    """Derive the logical file name from ``path``, which may be a whole file or one of its parts."""
    original_name = F.unhex(F.regexp_extract("path", PART_PATH_PATTERN, 1)).cast(
        "string"
    )
    encoded_basename = F.replace(
        F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B")
    )
    is_part = F.col("path").rlike(PART_PATH_PATTERN)
    return (
        F.when(is_part, original_name)
        .otherwise(F.url_decode(encoded_basename))
        .alias("file_name")
    )
