"""Pack documents into training sequences by concatenating their tokens and splitting the stream.

The first pass tokenizes each partition and stores each document's offset within it. A running sum
over the token totals, one row per partition, gives the partition offsets. The second pass adds the
two offsets and splits at every multiple of the window size. No tokens are shuffled, and only the
last sequence can be partial.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.arrays import lengths_to_bounds, concat_ranges
from linkloom.llm.encoding import cached_encoder, max_token_id
from linkloom.llm.tasks import (
    WIDE_BATCH_BYTES,
    map_batches,
    rebatch_by_bytes,
    slice_by_bytes,
    sanitize_text,
)
from linkloom.llm.words import concat_text_bytes
from linkloom.operators.lineage import staged
from linkloom.operators.skew import broadcast_if_small

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,"
    " offset bigint, ids binary"
)
BOUNDARY_COLUMNS = ["offset", "length", "doc_id", "start"]


def pack_documents(
    documents: DataFrame, tokenizer_path: str, window: int = 1024, end_id: int = 0
) -> DataFrame:
    """Return one boundary record per piece, the part of a document that falls in one sequence.

    Each document is encoded as the token ids of its ``text`` followed by ``end_id``, for a total of
    ``doc_tokens``. A piece covers ``length`` tokens from ``start`` and is placed at ``offset`` in
    ``sequence_id``; ``ids`` holds its tokens as little-endian unsigned 32-bit integers. Null or
    empty text encodes to just ``end_id``. All rows are packed in input partition order, including
    those with a null or duplicate ``doc_id``. Other columns are ignored, and empty input produces
    no pieces.
    """
    if window < 1:
        raise ValueError("The window must hold at least one token")
    definition = Path(tokenizer_path).read_text("utf-8")
    id_type = np.dtype(
        "<u2" if max(max_token_id(definition), end_id) < 1 << 16 else "<u4"
    )
    encoded = map_batches(
        documents.select("doc_id", sanitize_text().alias("text")),
        partial(_encode_partition, definition, end_id, id_type),
        "doc_id bigint, first bigint, doc_tokens bigint, ids binary",
    )
    # Materialize to fix the offsets, so that a retried task cannot reorder the rows.
    encoded = staged(encoded.withColumn("part", F.spark_partition_id()))
    partition_totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    with_offsets = encoded.join(
        broadcast_if_small(
            partition_totals.select("part", partition_offset.alias("before"))
        ),
        "part",
    )
    with_offsets = with_offsets.select(
        "doc_id", F.expr("before + first AS first"), "ids"
    )
    return map_batches(
        with_offsets, partial(_split_into_pieces, window, id_type), PIECES_SCHEMA
    )


def shuffle_deterministically(
    documents: DataFrame, n_parts: int, seed: int = 0
) -> DataFrame:
    """Return the rows in a pseudorandom order determined only by the data, ``n_parts`` and ``seed``.

    This costs a shuffle, but makes the packed sequences independent of the table's storage layout.
    """
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    partitioned = documents.repartitionById(
        n_parts, F.pmod(row_hash, F.lit(n_parts)).cast("int")
    )
    return partitioned.sortWithinPartitions(row_hash, "doc_id", "text")


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``n_tokens``, ``ids`` and ordered ``boundaries``.

    A short sequence is padded to the window size, unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(*BOUNDARY_COLUMNS, "ids"))).alias(
            "pieces"
        ),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    padding = F.lit(pad_id.to_bytes(4, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, (4 * padded_length).cast("int"), padding).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode_partition(
    definition: str, end_id: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    token_offset = 0
    for batch in rebatch_by_bytes(batches, WIDE_BATCH_BYTES):
        ids, bounds = cached_encoder(definition).encode(batch["text"])
        ids = np.insert(ids.astype(id_type), bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
        yield {
            "doc_id": batch["doc_id"],
            "first": token_offset + bounds[:-1],
            "doc_tokens": np.diff(bounds),
            "ids": _as_binary(ids, bounds),
        }
        token_offset += bounds[-1]


def _split_into_pieces(
    window: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in (
        full_batch[row_slice]
        for full_batch in batches
        for row_slice in slice_by_bytes(full_batch["ids"])
    ):
        data, bounds = concat_text_bytes(batch["ids"])
        doc_start = batch["first"].to_numpy()
        doc_tokens = np.diff(bounds) // id_type.itemsize
        n_pieces = (doc_start + doc_tokens - 1) // window - doc_start // window + 1
        sequence_id = concat_ranges(doc_start // window, n_pieces)
        doc_index = np.repeat(np.arange(len(batch)), n_pieces)
        doc_start = doc_start[doc_index]
        doc_tokens = doc_tokens[doc_index]
        piece_start = np.maximum(doc_start, sequence_id * window)
        length = (
            np.minimum(doc_start + doc_tokens, (sequence_id + 1) * window) - piece_start
        )
        yield {
            "doc_id": batch["doc_id"].take(doc_index),
            "start": piece_start - doc_start,
            "length": length,
            "doc_tokens": doc_tokens,
            "sequence_id": sequence_id,
            "offset": piece_start % window,
            "ids": _as_binary(
                data.view(id_type).astype("<u4"), lengths_to_bounds(length)
            ),
        }


def _as_binary(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds * ids.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
