"""Pipeline from raw documents to packed training sequences, built on ``linkloom.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the other tables.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.decontamination import drop_contaminated, find_leaks
from linkloom.llm.near_duplicates import drop_near_duplicates
from linkloom.llm.packing import pack_documents
from linkloom.llm.quality import filter_by_quality, train_quality_model
from linkloom.llm.queries import PACKING_TOKENIZER, get_tokenizer_path
from linkloom.llm.secret_samples import generate_seed_samples
from linkloom.llm.secret_scan import train_secret_model
from linkloom.llm.tables import load_table
from linkloom.sources.storage import releasing_scratch, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Null text is treated as empty.

    The classifier is trained on the stored ``documents`` and ``labels`` tables, so ``docs`` may be
    any shard, labelled or not. Filtering is skipped only if no stored document has a label.
    """
    examples, labels = (
        load_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return filter_by_quality(docs, train_quality_model(examples, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the lowest ``doc_id``.

    Rows with no words or no ID are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of any document that contains an item from the ``benchmark`` table."""
    return drop_contaminated(
        docs, find_leaks(docs, load_table(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` if present.

    No rows are dropped, and null text stays null.
    """
    model = train_secret_model(generate_seed_samples(docs))
    redacted = docs.withColumn("text", model.redacted("text"))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each row's chunks with token IDs."""
    return pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in shared scratch storage."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_path = new_scratch_path(spark)
        with releasing_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs
