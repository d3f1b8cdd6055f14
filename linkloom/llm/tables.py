"""Schemas and loader for the corpus input tables, stored as ``<name>.parquet`` in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, selecting its schema's columns and casting numeric types to match."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").to(
        StructType.fromDDL(SCHEMAS[name])
    )
