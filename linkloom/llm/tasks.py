"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import linkloom
from linkloom.sources.storage import create_file, new_scratch_path

# Small enough that intermediate arrays, many times the batch size, stay in the CPU cache.
BATCH_BYTES = 1 << 19
# For steps that process a batch's distinct words and therefore benefit from larger batches.
WIDE_BATCH_BYTES = 1 << 23
# Spark keeps several off-heap copies of each batch it sends to Python.
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 1 << 21

Columns = Mapping[str, Any]

_sessions_with_library: WeakSet = WeakSet()


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def slice_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> list[slice]:
    """Return slices of whole rows, each with at most ``max_bytes`` excluding its first text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    )
    split_points = np.flatnonzero(np.diff(cumulative_bytes // max_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``max_bytes`` of ``text`` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes // 4):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= max_bytes:
                combined = pa.concat_batches(buffer)
                buffer = []
                buffered_bytes = 0
                yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to list or array."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batch for batch in batches if batch.num_rows):
            arrays = [
                pa.array(columns[field.name], field.type) for field in arrow_schema
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # Python workers are reused, and Arrow's pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_text_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``transform`` to batches of rows with a bounded amount of ``text``."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(transform, rebatch_by_bytes(batches, max_bytes))

    return map_batches(
        df.withColumn("text", sanitize_text()), process_partition, schema
    )


def apply_text_udf(
    func: Callable[[pa.Array], Any], result_type: str, text: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF over batches of texts. It must return one value per text."""
    prepare_session(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def run(texts: pa.Array) -> pa.Array:
        slices = slice_by_bytes(texts) if len(texts) else []
        results = [pa.array(func(texts[row_slice]), arrow_type) for row_slice in slices]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(run, result_type)(sanitize_text(text))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each group. The caller must ensure that group sizes are bounded.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    """

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            key_changed = np.any(
                [column[1:] != column[:-1] for column in key_columns], axis=0
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
            ):
                yield [column[start] for column in key_columns], batch[start:end]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, group in groupby(split_by_key(batches), itemgetter(0)):
            yield transform(pa.concat_batches([chunk for _, chunk in group]))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def prepare_session(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(TRANSFER_SETTING, None) is None:
        spark.conf.set(TRANSFER_SETTING, str(TRANSFER_BYTES))
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was loaded from an archive."""
    package_dir = Path(linkloom.__file__).parent
    if spark.sparkContext in _sessions_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path = f"{new_scratch_path(spark)}.zip"
    create_file(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _sessions_with_library.add(spark.sparkContext)
