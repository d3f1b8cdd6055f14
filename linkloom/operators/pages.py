"""Parse the XML records of a dump into pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.columns import evaluate_once
from linkloom.functions.titles import to_page_name
from linkloom.sources.dumps import DUMP_END, PAGE_START, extract_records

# Elements are declared as arrays because Spark otherwise keeps the last repeated element, and we
# need the first. _VALUE holds an element's direct text, as fragments if child nodes split it.
_ELEMENTS = "array<struct<_VALUE: array<string>>>"
PAGE_SCHEMA = f"title {_ELEMENTS}, revision array<struct<text: {_ELEMENTS}>>, _corrupt_record string"
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "false",
}
_XML_SPACE = " \t\r\n"

# from_xml matches element names case-insensitively and drops whitespace between child nodes. The
# rare records this could affect are reparsed with this sentinel added to such names and text nodes.
_SENTINEL = "_mark7f3c9e51b8d24a06"
_MISCASED_TAG_PATTERN = r"</?(?!title|revision|text)(?i:title|revision|text)"


def parse_pages(records: DataFrame) -> DataFrame:
    """Parse each ``xml`` record into a normalized ``title`` and its first revision's ``text``.

    Invalid records get a rejection ``reason`` instead of failing the job: ``malformed``,
    ``bad_title``, ``no_revision`` or ``no_text``. Only rejected records keep their ``xml``.
    """
    xml, tree = F.col("xml"), F.col("tree")
    title = F.get(tree["title"], 0)
    revision = F.get(tree["revision"], 0)
    text = F.get(revision["text"], 0)
    is_fragmented = F.greatest(F.size(title["_VALUE"]), F.size(text["_VALUE"])) > 1
    escaped_xml = F.regexp_replace(
        xml, rf"{_MISCASED_TAG_PATTERN}|>(?!\z)", f"$0{_SENTINEL}"
    )
    exact_tree = F.when(
        is_fragmented | xml.rlike(_MISCASED_TAG_PATTERN), _parse_xml(escaped_xml)
    ).otherwise(tree)
    reason = (
        F.when(tree["_corrupt_record"].isNotNull(), "malformed")
        .when(F.col("title").rlike(r"\A\z|[\t\r\n]"), "bad_title")
        .when(revision.isNull(), "no_revision")
        .when(text.isNull(), "no_text")
    )
    return (
        records.withColumn("tree", evaluate_once(_parse_xml(xml)))
        .withColumn("tree", evaluate_once(exact_tree))
        .withColumn("title", to_page_name(_element_text(title)))
        .select(
            *(name for name in records.columns if name != "xml"),
            "title",
            _element_text(text).alias("text"),
            reason.alias("reason"),
            F.when(reason.isNotNull(), xml).alias("xml"),
        )
    )


def drop_malformed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``parse_pages`` into valid pages and rejected records."""
    pages = parsed.filter(F.col("reason").isNull()).drop("reason", "xml")
    rejects = parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "reason", "xml"
    )
    return pages, rejects


def describe_segments(segments: DataFrame) -> DataFrame:
    """Reduce each row of ``scan_segments`` to the metadata that ``profile_files`` needs."""
    ends_dump = F.col("text").rlike(rf"{DUMP_END}[{_XML_SPACE}]*\z")
    with_metadata = segments.withColumns(
        {"bytes": F.octet_length("text"), "closes": ends_dump}
    )
    return parse_pages(extract_records(with_metadata)).drop("text", "xml")


def profile_files(segment_metadata: DataFrame) -> DataFrame:
    """Aggregate segment metadata into each file's size, record counts and completeness flag."""
    is_start = ~F.col("is_lead")
    is_record = is_start & F.col("is_closed")
    is_page = is_record & F.col("reason").isNull()
    per_title = segment_metadata.groupBy(
        "file_name", F.when(is_page, F.col("title")).alias("title")
    ).agg(
        F.sum(F.col("bytes") + is_start.cast("int") * len(PAGE_START)).alias("n_bytes"),
        F.count_if(is_start).alias("n_starts"),
        F.count_if(is_record).alias("n_records"),
        F.count_if(is_page).alias("n_pages"),
        F.max(F.struct("place", "closes")).alias("ending"),
    )
    return per_title.groupBy("file_name").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_bytes", "n_starts", "n_records", "n_pages")
        ),
        F.count("title").alias("n_titles"),
        F.max("ending")["closes"].alias("complete"),
    )


def _parse_xml(xml: Column) -> Column:
    return F.from_xml(xml, PAGE_SCHEMA, _XML_OPTIONS)


def _element_text(element: Column) -> Column:
    """Return an element's direct text, trimmed, or an empty string if it is missing."""
    return F.btrim(
        F.replace(F.concat_ws("", element["_VALUE"]), F.lit(_SENTINEL)),
        F.lit(_XML_SPACE),
    )
