"""Split batches of text into words or word hashes without allocating Python strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    splitmix64,
    concat_ranges,
    segment_sums,
)

WHITESPACE = b" \t\n\x0b\x0c\r"

_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def concat_text_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each wrapped in ``before`` and ``after``; return the bytes and bounds."""
    if before or after:
        texts = pc.binary_join_element_wise(before, texts.cast(pa.binary()), after, b"")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map every byte to ``table[byte]``. Several times faster than NumPy indexing."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each full ``data[start:end]`` slice, read in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunk = chunks[offsets] & _BYTE_MASKS[np.minimum(remaining, 8)]
        return splitmix64(
            splitmix64(chunk) + remaining.astype(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, ends - starts)
    long_idx = np.flatnonzero(ends - starts > 8)
    n_extra = (ends[long_idx] - starts[long_idx] - 1) // 8
    offsets = np.repeat(starts[long_idx], n_extra) + 8 * concat_ranges(1, n_extra)
    hashes[long_idx] += segment_sums(
        hash_chunks(offsets, np.repeat(ends[long_idx], n_extra) - offsets),
        lengths_to_bounds(n_extra),
    )
    return hashes


def hash_words(
    texts: pa.Array, separators: bytes = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Split on ``separators``; return the ASCII-lowercased words' hashes and per-text bounds."""
    data, _, starts, ends, bounds = _word_spans(texts, separators)
    return hash_slices(data, starts, ends), bounds


def split_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII ``separators``; return the ASCII-lowercased words and per-text bounds."""
    data, in_word, starts, ends, bounds = _word_spans(texts, separators)
    offsets = lengths_to_bounds(ends - starts).astype(np.int32)
    word_bytes = data[in_word]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers), bounds


def _word_spans(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, ...]:
    """Return the bytes, an in-word mask, word start and end offsets, and per-text word bounds."""
    data, bounds = concat_text_bytes(pc.ascii_lower(texts), after=separators[:1])
    is_word_byte = bytearray(b"\1" * 256)
    for byte in separators:
        is_word_byte[byte] = 0
    in_word = translate_bytes(data, is_word_byte).view(bool)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2]
    return data, in_word, starts, ends, np.searchsorted(starts, bounds)
