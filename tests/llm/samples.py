"""Small synthetic corpora for tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "Tie",
    "Tie",
    "  two  spaces,\ta tab\r\nand a line \n",
    "nul\x00byte \x1f unit\x85next\xa0 line sep 　 wide",
    "ÄÖÜ İ ß ǅ ﬁ 日本語のテキスト 😀 é ▁mark \U0010ffff",
    "<s> </s> <unk> <|endoftext|>  <|endoftext|>x [INST] it's they'll",
    "-" * 300 + " " * 70 + "a" * 200,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score n_rows component_id kept n key row leader block part first ids spans".split()
)


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``rows``, with extra columns to expose name collisions."""
    schema = to_arrow_schema(DataType.fromDDL(ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extras = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in schema.names
    }
    return spark.createDataFrame(arrow_table).coalesce(3).withColumns(extras)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def index_by_id(rows: DataFrame) -> dict[int, dict]:
    """Collect the rows into a dict keyed by the first column, which must be unique."""
    collected = records(rows)
    rows_by_id = {row[rows.columns[0]]: row for row in collected}
    assert len(rows_by_id) == len(collected)
    return rows_by_id


def words(rng: Random, n: int) -> list[str]:
    syllables = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]


def generate_prose(seed: int, n_words: int) -> str:
    return " ".join(words(Random(seed), n_words))
