"""Tokenize batches of text and extract word shape and context features for each token.

A token is a run of letters, a run of digits, or any other single non-whitespace character. All
non-ASCII characters are treated as letters. Each line is a separate sequence.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.llm.arrays import GOLDEN_GAMMA, splitmix64, segment_ids
from linkloom.llm.words import (
    WHITESPACE,
    hash_slices,
    concat_text_bytes,
    translate_bytes,
)

FEATURE_BITS = 16
# Each template lists the relative token offsets whose shapes or words combine into one feature.
SHAPE_TEMPLATES = (
    (0,),
    (-1,),
    (1,),
    (-2,),
    (2,),
    (-1, 0),
    (0, 1),
    (-2, -1, 0),
    (0, 1, 2),
)
WORD_TEMPLATES = ((0,), (-1,), (1,), (-2,), (2,), (-3,), (-2, -1))
_CONTEXT_RADIUS = 3

_SPACE, _LETTER, _DIGIT, _MARK = range(4)
_CHAR_CLASS_TABLE = bytes(
    (
        _SPACE
        if byte in WHITESPACE
        else (
            _DIGIT
            if chr(byte) in string.digits
            else _LETTER if byte > 127 or chr(byte) in string.ascii_letters else _MARK
        )
    )
    for byte in range(256)
)
_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"9" * 10 + b"a" * 128,
)
_LOWERCASE_TABLE = bytes(range(256)).lower()
_MAX_NUMBER_LENGTH = 20


@dataclass(frozen=True)
class Tokens:
    """Token spans ``data[start:end]`` for a batch of texts.

    ``text_bounds`` delimits the texts by byte offset, and ``lines`` the lines by token index.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lines: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenize a batch of texts."""
        data, bounds = concat_text_bytes(texts, after=b"\n")
        classes = translate_bytes(data, _CHAR_CLASS_TABLE)
        boundaries = np.flatnonzero(
            (np.diff(classes, prepend=np.uint8(_SPACE)) != 0) | (classes == _MARK)
        )
        non_space = np.flatnonzero(classes[boundaries] != _SPACE)
        starts = boundaries[non_space]
        ends = boundaries[non_space + 1]
        line_breaks = np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
        return cls(data, bounds, starts, ends, np.unique(np.append(0, line_breaks)))

    def places(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert byte offsets in ``data`` to text indices and code point offsets in those texts."""
        rows = np.searchsorted(self.text_bounds, offsets, "right") - 1
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        char_offsets, text_starts = (
            pos - np.searchsorted(continuations, pos)
            for pos in (offsets, self.text_bounds)
        )
        return rows, char_offsets - text_starts[rows]

    def words(self) -> np.ndarray:
        """Return the hash of each ASCII-lowercased token."""
        return hash_slices(
            translate_bytes(self.data, _LOWERCASE_TABLE), self.starts, self.ends
        )

    def shapes(self) -> np.ndarray:
        """Hash each token's first and last character class, capped length and leading-space flag."""
        first, last, preceding = (
            self.data[pos] for pos in (self.starts, self.ends - 1, self.starts - 1)
        )
        is_number = translate_bytes(first, _CHAR_CLASS_TABLE) == _DIGIT
        length = np.minimum(
            self.ends - self.starts, np.where(is_number, _MAX_NUMBER_LENGTH, 2)
        )
        shape = length << 1 | (translate_bytes(preceding, _CHAR_CLASS_TABLE) == _SPACE)
        shape = (
            shape << 8 | translate_bytes(first, _SHAPE_TABLE)
        ) << 8 | translate_bytes(last, _SHAPE_TABLE)
        return splitmix64(shape.view(np.uint64))

    def features(self, cue_hashes: np.ndarray) -> np.ndarray:
        """Return each token's feature indices. Words not in ``cue_hashes`` share one placeholder."""
        words = self.words()
        words = np.where(pc.is_in(words, pa.array(cue_hashes)), words, np.uint64(1))
        # Pad each line so that features do not cross line boundaries.
        positions = np.arange(len(words)) + _CONTEXT_RADIUS * (
            segment_ids(self.lines) + 1
        )
        columns = []
        for values, templates in (
            (self.shapes(), SHAPE_TEMPLATES),
            (words, WORD_TEMPLATES),
        ):
            padded = np.zeros(
                len(values) + _CONTEXT_RADIUS * len(self.lines), np.uint64
            )
            padded[positions] = values
            context = {
                offset: padded[positions + offset] for offset in set().union(*templates)
            }
            for template in templates:
                key = np.uint64(len(columns) + 1) << np.uint64(32)
                for offset in template:
                    key = (key + context[offset]) * GOLDEN_GAMMA
                columns.append((key >> np.uint64(64 - FEATURE_BITS)).view(np.int64))
        return np.array(columns).T
