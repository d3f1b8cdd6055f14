"""Helpers for building small test DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema, padding short rows with nulls."""
    columns = (column.split() for column in ddl.split(","))
    schema = pa.schema([(name, ARROW_TYPES[type_name]) for name, type_name in columns])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows))


def make_links_df(spark: SparkSession, edges: Iterable[tuple[str, str]]) -> DataFrame:
    return frame(spark, "src string, dst string", edges)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
