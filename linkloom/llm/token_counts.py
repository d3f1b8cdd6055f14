"""Exact token counts for every prefix of a text, computed by dynamic programming.

Truncating a text can change its last tokens, so the offsets from a single encoding do not give the
token count of a prefix. However, a sequence of BPE pieces is the encoding of its text if and only
if every adjacent pair is the encoding of that pair's text. Among the pieces that end at a given
character, exactly one is therefore compatible with the last piece of the preceding prefix, and

    count[end] = count[end - length of that piece] + 1.

The counts are stored with the text, so truncation and token budget queries do not need the
tokenizer. Supports SentencePiece BPE models with byte fallback and no normalisation.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, partial
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.arrays import GOLDEN_GAMMA, lengths_to_bounds
from linkloom.llm.tasks import prepare_session, apply_text_udf

INDEX_TYPE = "struct<n_tokens: bigint, steps: binary>"
SPACE_MARK = "▁"
# With this many unfinished words or fewer, vectorization costs more than it saves.
FEW_WORDS = 32

_CHAR_BITS = 21
_VALUE_BITS = 20
# Detects unsupported models: any normalisation or other tokenization algorithm changes its counts.
_PROBE_TEXT = (
    " Tokenization  of\tﬁne \n  Ａ unbelievably \U000e0041 overcomplicated 12345 "
)


def build_prefix_index(text: Column | str, model_path: str) -> Column:
    """Return a struct of the total ``n_tokens`` and the per-character count deltas (``steps``).

    No special tokens are added, and their strings are treated as plain text. Null text is treated
    as empty and has no tokens. The model file is read on the driver and shipped with the UDF, so
    executors need no local copy. Rows are processed independently: duplicates get equal counts,
    and empty input produces no rows.
    """
    model = Path(model_path).read_bytes()
    _get_counter(model)
    return apply_text_udf(partial(_index_texts, model), INDEX_TYPE, text)


def count_prefix_tokens(index: Column, n_chars: Column | int) -> Column:
    """Count the tokens in the first ``n_chars`` code points, or in the whole text if shorter."""
    return _query_index(
        index, n_chars, lambda counts, n: counts[min(n, len(counts) - 1)]
    )


def max_chars_within_budget(index: Column, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens."""
    return _query_index(
        index, budget, lambda counts, n: np.flatnonzero(counts <= n)[-1]
    )


def truncate_to_budget(
    text: Column | str, index: Column, budget: Column | int
) -> Column:
    """Return the longest prefix of the indexed text with at most ``budget`` tokens."""
    return F.substring(text, 1, max_chars_within_budget(index, budget).cast("int"))


def _query_index(
    index: Column, limit: Column | int, query_fn: Callable[[np.ndarray, int], int]
) -> Column:
    """Apply ``query_fn`` to the stored counts. Negative limits are clamped to 0; nulls propagate."""
    prepare_session(SparkSession.active())

    def run(compressed_steps: pa.Array, limits: pa.Array) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        results = [
            (
                None
                if steps is None or n is None
                else query_fn(
                    lengths_to_bounds(np.frombuffer(decompress(steps), "<i2")),
                    max(n, 0),
                )
            )
            for steps, n in zip(compressed_steps.to_pylist(), limits.to_pylist())
        ]
        return pa.array(results, pa.int64())

    return F.arrow_udf(run, "bigint")(index["steps"], F.lit(limit))


def _index_texts(model: bytes, texts: pa.Array) -> list[dict]:
    compress = zstandard.ZstdCompressor(1).compress
    return [
        {
            "n_tokens": counts[-1],
            "steps": compress(np.diff(counts).astype("<i2").tobytes()),
        }
        for counts in _get_counter(model).prefix_counts(texts.to_pylist())
    ]


class _ArrayCache:
    """Fixed-size, direct-mapped cache for a vectorized function returning small non-negative ints."""

    def __init__(
        self, compute: Callable[[np.ndarray], np.ndarray | list[int]], slot_bits: int
    ):
        self.compute = compute
        self.shift = np.uint64(64 - slot_bits)
        self.entries = np.full(1 << slot_bits, -1, np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> self.shift).view(np.int64)
        entries = self.entries[slots]
        misses = np.flatnonzero(entries >> _VALUE_BITS != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            entries[misses] = (
                new_keys << _VALUE_BITS | np.asarray(self.compute(new_keys))
            )[inverse]
            self.entries[slots[misses]] = entries[misses]
        return entries & (1 << _VALUE_BITS) - 1


def _memoize(func: Callable[[int, int], int]) -> Callable[..., np.ndarray]:
    """Vectorize and cache ``func``. The second cache level handles collisions in the first."""

    def compute(keys: np.ndarray) -> list[int]:
        return [func(*divmod(key, 1 << _CHAR_BITS)) for key in keys.tolist()]

    cache = _ArrayCache(_ArrayCache(compute, 21), 16)
    return lambda first, second: cache(first << _CHAR_BITS | second)


class PrefixCounter:
    """Computes prefix token counts for one model, vectorized across all words in a batch."""

    def __init__(self, model: bytes):
        self.library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self.pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        self.unknown = processor.unk_id()
        # Text after an out-of-vocabulary sentinel is encoded independently, with no leading space.
        self.fence = "\U0010ffff"
        self.fence_tokens = len(processor.encode(self.fence))
        self.ids = {p: n for n, p in enumerate(self.pieces) if self._encode(p) == [n]}
        self.lengths = np.array([len(p) if p in self.ids else 1 for p in self.pieces])
        self.shorter = np.array([self._longest_ending(p[1:]) for p in self.pieces])

        # As in Aho-Corasick, a state is the longest suffix of the input that is a prefix of a piece.
        self.beginnings = sorted({p[:n] for p in self.ids for n in range(len(p) + 1)})
        self.states = {prefix: n for n, prefix in enumerate(self.beginnings)}
        self.longest = np.array(
            [self._longest_ending(text) for text in self.beginnings]
        )

        piece_bigrams = {
            pair for piece in self.ids for pair in pairwise(map(ord, piece))
        }
        self.can_join = _memoize(lambda first, second: (first, second) in piece_bigrams)
        self.next_state = _memoize(self._next_state)
        self.fits = _memoize(self._fits)

        expected = [
            len(processor.encode(_PROBE_TEXT[:n])) for n in range(len(_PROBE_TEXT) + 1)
        ]
        if self.prefix_counts([_PROBE_TEXT])[0].tolist() != expected:
            raise ValueError(
                "The model must be BPE with byte fallback and no normalisation"
            )

    def prefix_counts(self, texts: list[str]) -> list[np.ndarray]:
        """Return, for each text, the token counts of its first 0, 1, 2, ... code points."""
        escaped = (" " + " ".join(texts)).replace(" ", SPACE_MARK)
        chars = np.frombuffer(escaped.encode("utf-32-le"), np.uint32).astype(np.int64)
        # No token can span a character bigram that occurs in no piece, so start a new word there.
        is_word_start = np.concatenate(
            [[True], self.can_join(chars[:-1], chars[1:]) == 0, [True]]
        )
        bounds = lengths_to_bounds([len(text) + 1 for text in texts])
        is_word_start[bounds] = True
        counts = self._counts_within_words(chars, is_word_start)
        word_bounds = np.flatnonzero(is_word_start)
        counts += np.repeat(
            lengths_to_bounds(counts[word_bounds[1:] - 1])[:-1], np.diff(word_bounds)
        )
        counts -= np.repeat(np.append(0, counts[bounds[1:-1] - 1]), np.diff(bounds))
        # The leading space added by the model produces no token when the prefix is empty.
        counts[bounds[:-1]] = 0
        return np.split(counts, bounds[1:-1])

    def _counts_within_words(
        self, chars: np.ndarray, is_word_start: np.ndarray
    ) -> np.ndarray:
        counts, last_piece = np.zeros((2, len(chars)), np.int64)
        pos = np.flatnonzero(is_word_start[:-1])
        state = np.zeros(len(pos), np.int64)
        while len(pos) > FEW_WORDS:
            state = self.next_state(state, chars[pos])
            piece = self.longest[state]
            start = pos + 1 - self.lengths[piece]
            pending = np.flatnonzero(~is_word_start[start] & (start < pos))
            while len(pending):
                pending = pending[
                    self.fits(last_piece[start[pending] - 1], piece[pending]) == 0
                ]
                piece[pending] = self.shorter[piece[pending]]
                start[pending] = pos[pending] + 1 - self.lengths[piece[pending]]
                pending = pending[start[pending] < pos[pending]]
            last_piece[pos] = piece
            counts[pos] = np.where(is_word_start[start], 1, counts[start - 1] + 1)
            has_next = ~is_word_start[pos + 1]
            pos, state = pos[has_next] + 1, state[has_next]
        for resume_pos, resume_state in zip(pos.tolist(), state.tolist()):
            self._finish_word(
                resume_pos, resume_state, chars, is_word_start, last_piece, counts
            )
        is_byte_fallback = last_piece == self.unknown
        counts[is_byte_fallback] += np.searchsorted(
            [0x7F, 0x7FF, 0xFFFF], chars[is_byte_fallback]
        )
        return counts

    def _finish_word(self, resume_pos: int, state: int, *arrays: np.ndarray) -> None:
        """Run the scalar version of the recurrence from ``resume_pos`` to the end of its word."""
        chars, is_word_start, last_piece, counts = map(memoryview, arrays)
        longest, shorter, lengths = map(
            memoryview, (self.longest, self.shorter, self.lengths)
        )
        is_compatible = lru_cache(1 << 14)(self._fits)
        for pos in count(resume_pos):
            state = self._next_state(state, chars[pos])
            piece = longest[state]
            while (start := pos + 1 - lengths[piece]) < pos:
                if is_word_start[start] or is_compatible(last_piece[start - 1], piece):
                    break
                piece = shorter[piece]
            last_piece[pos], counts[pos] = piece, (
                1 if is_word_start[start] else counts[start - 1] + 1
            )
            if is_word_start[pos + 1]:
                return

    def _encode(self, text: str) -> list[int]:
        return self.library.encode(self.fence + text)[self.fence_tokens :]

    def _fits(self, left_id: int, right_id: int) -> bool:
        return self._encode(self.pieces[left_id] + self.pieces[right_id]) == [
            left_id,
            right_id,
        ]

    def _longest_ending(self, text: str) -> int:
        suffixes = (text[n:] for n in range(len(text)))
        return next(
            (self.ids[suffix] for suffix in suffixes if suffix in self.ids),
            self.unknown,
        )

    def _next_state(self, state: int, char: int) -> int:
        text = self.beginnings[state] + chr(char)
        while text not in self.states:
            text = text[1:]
        return self.states[text]


_get_counter = lru_cache(maxsize=1)(PrefixCounter)
