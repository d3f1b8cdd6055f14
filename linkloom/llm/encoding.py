"""Encode large batches of texts as token ids, using a ``tokenizers`` definition."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from linkloom.llm.arrays import lengths_to_bounds, concat_ranges, segment_sums
from linkloom.llm.tasks import slice_by_bytes
from linkloom.llm.words import concat_text_bytes

# The pre-tokenization pattern of a byte-level BPE, and the bytes that map to themselves in its
# vocabulary. The remaining bytes map, in order, to the characters starting at U+0100.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Libraries built on different Unicode versions may disagree on which of these are letters.
_VERSION_DEPENDENT_CHARS = r"[\x{800}-\x{10ffff}]"
_WORD_BREAK = "\uffff"
# tokenizers uses a few hundred bytes of memory per token, so limit the input size of each call.
_BYTES_PER_CALL = 1 << 15
_WORDS_PER_COPY = 1 << 16


class Encoder:
    """Batch encoder that matches ``tokenizers``, without adding special tokens, truncating or padding.

    In a byte-level BPE, no token spans a visible character and a following space. Texts are split
    at those boundaries and each distinct word in a batch is encoded once, using the faster
    ``tiktoken`` wherever it is guaranteed to give the same ids. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        # Spark allocates one core per task, but tokenizers would use every core by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        config = json.loads(self.tokenizer.to_str())
        self.by_words = _is_plain_byte_level(config)
        self.by_ranks = self._as_ranks(config) if self.by_words else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        if not self.by_words:
            id_arrays = [self._library_ids([text]) for text in texts.to_pylist()]
            return np.concatenate(id_arrays), lengths_to_bounds(
                [len(ids) for ids in id_arrays]
            )
        words, word_bounds = _split_before_spaces(texts)
        if not len(words):
            return np.zeros(0, np.uint32), word_bounds
        words = words.dictionary_encode()
        token_ids, starts, lengths = self._spell(words.dictionary)
        word_indices = words.indices.to_numpy()
        chunks = np.split(
            word_indices, range(_WORDS_PER_COPY, len(word_indices), _WORDS_PER_COPY)
        )
        ids = np.concatenate(
            [
                token_ids[concat_ranges(starts[chunk], lengths[chunk])]
                for chunk in chunks
            ]
        )
        return ids, lengths_to_bounds(segment_sums(lengths[word_indices], word_bounds))

    def _spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of all words, with each word's start offset and token count."""
        use_fallback = np.asarray(
            pc.match_substring_regex(words, _VERSION_DEPENDENT_CHARS)
        ) | (self.by_ranks is None)
        id_arrays = [
            encode(subset[chunk].to_pylist())
            for encode, mask in (
                (self._rank_ids, ~use_fallback),
                (self._library_ids, use_fallback),
            )
            if len(subset := words.filter(mask))
            for chunk in slice_by_bytes(subset, _BYTES_PER_CALL)
        ]
        ids = np.concatenate(id_arrays)
        order = np.argsort(use_fallback, kind="stable")
        byte_bounds = lengths_to_bounds(pc.binary_length(words).to_numpy()[order])
        bounds = np.searchsorted(lengths_to_bounds(self.n_bytes[ids]), byte_bounds)
        starts, lengths = np.empty((2, len(words)), np.int32)
        starts[order], lengths[order] = bounds[:-1], np.diff(bounds)
        return ids, starts, lengths

    def _library_ids(self, words: list[str]) -> np.ndarray:
        (encoded,) = self.tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoded.ids, np.uint32)

    def _rank_ids(self, words: list[str]) -> np.ndarray:
        ids = self.by_ranks.encode_to_numpy(
            _WORD_BREAK.join(words), allowed_special="all"
        )
        return ids[ids < len(self.n_bytes)]

    def _as_ranks(self, config: dict) -> tiktoken.Encoding | None:
        """Convert the BPE to an equivalent ``tiktoken`` encoding, or return None if not possible.

        ``tiktoken`` always applies the merge that yields the lowest token id. This is equivalent if
        ids increase in merge order and every token is reachable through the merges.
        """
        model = config["model"]
        remapped_bytes = sorted(set(range(256)).difference(VISIBLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in VISIBLE_BYTES}
        char_to_byte |= {chr(0x100 + n): byte for n, byte in enumerate(remapped_bytes)}
        vocab = model["vocab"]
        merged_tokens = ["".join(pair) for pair in model["merges"]]
        if not (
            char_to_byte.keys() <= vocab.keys()
            and len(config["added_tokens"]) <= 1
            and all(
                vocab[earlier] < vocab[later]
                for earlier, later in pairwise(merged_tokens)
            )
            and all(
                len(self.tokenizer.model.tokenize(token)) == 1
                for token in merged_tokens
            )
            and not model["ignore_merges"]
        ):
            return None
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks={
                bytes(map(char_to_byte.get, t)): vocab[t]
                for t in [*char_to_byte, *merged_tokens]
            },
            special_tokens={**added_tokens, _WORD_BREAK: len(self.n_bytes)},
        )


cached_encoder = lru_cache(maxsize=1)(Encoder)


def max_token_id(definition: str) -> int:
    """Return the largest token id that the tokenizer can produce."""
    return max(Tokenizer.from_str(definition).get_vocab().values())


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and all(
            " " < char <= "~" for token in added_tokens for char in token["content"]
        )
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space that follows visible ASCII; return the words and per-text bounds."""
    data, bounds = concat_text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    np.equal(data, ord(" "), out=is_boundary[:-1])
    is_boundary[1:] &= data > ord(" ")
    is_boundary[1:] &= data <= ord("~")
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
    return words, np.searchsorted(offsets, bounds)
