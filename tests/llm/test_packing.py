import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linkloom.llm.encoding import Encoder
from linkloom.llm.packing import (
    assemble_sequences,
    shuffle_deterministically,
    pack_documents,
)
from linkloom.llm.queries import PACKING_TOKENIZER, packed_pieces, get_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    records,
    table,
)

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "\xa0", "'s", "'", "a", "é", "1", ".", "<|endoftext|>"]
)


@cache
def library(name: str = PACKING_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(get_tokenizer_path(name)).read_text("utf-8"))


def encode_token_ids(text: str | None, name: str = PACKING_TOKENIZER) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, bounds = encoder(name).encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == [
        encode_token_ids(t, name) for t in texts
    ]


def test_fast_path_matches_reference_tokenizer_for_every_character():
    text = " ".join(f"a{c}1{c}.{c} {c}{c}x" for c in map(chr, range(0x900)))
    assert encoder(PACKING_TOKENIZER).by_ranks is not None
    assert encoder(PACKING_TOKENIZER).encode(pa.array([text]))[
        0
    ].tolist() == encode_token_ids(text)


def test_sequences_unpack_to_original_documents(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 100_000)]
    pieces_df = pack_documents(
        make_documents_df(spark, texts),
        get_tokenizer_path(PACKING_TOKENIZER),
        48,
        end_id=9,
    )
    sequences = records(assemble_sequences(pieces_df, 48).orderBy("sequence_id"))
    assert [row["sequence_id"] for row in sequences] == list(range(len(sequences)))
    assert {row["n_tokens"] for row in sequences[:-1]} == {48}
    unpacked = defaultdict(list)
    for row in sequences:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        for piece in row["boundaries"]:
            assert piece["start"] == len(unpacked[piece["doc_id"]])
            unpacked[piece["doc_id"]] += ids[
                piece["offset"] : piece["offset"] + piece["length"]
            ]
    assert unpacked == {
        doc_id: [*encode_token_ids(text), 9] for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize(
    ("n_rows", "expected"), [(0, []), (3, [[0, 0, 0, 7, 7, 7]]), (4, [[0] * 4])]
)
def test_duplicate_rows_are_all_packed_and_padded(spark, n_rows, expected):
    docs_df = table(spark, "doc_id bigint, text string", [(None, None)] * n_rows)
    sequences_df = assemble_sequences(
        pack_documents(docs_df, get_tokenizer_path(PACKING_TOKENIZER), 6), 6, 7
    )
    assert [
        np.frombuffer(row["ids"], "<u4").tolist() for row in records(sequences_df)
    ] == expected


def test_corpus_is_packed_without_gaps(spark, corpus, texts):
    ids = {doc_id: [*encode_token_ids(text), 0] for doc_id, text in texts.items()}
    global_offset, doc_offsets = 0, defaultdict(int)
    for piece in records(packed_pieces(spark, corpus).orderBy("sequence_id", "offset")):
        doc_id, start, length = piece["doc_id"], piece["start"], piece["length"]
        assert (piece["sequence_id"], piece["offset"]) == divmod(global_offset, 1024)
        assert (start, piece["doc_tokens"]) == (doc_offsets[doc_id], len(ids[doc_id]))
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4")
        )
        assert piece["offset"] + length <= 1024
        global_offset, doc_offsets[doc_id] = global_offset + length, start + length
    assert doc_offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}


def test_deterministic_shuffle_makes_packing_independent_of_partitioning(spark):
    docs_df = make_documents_df(spark, [generate_prose(n, n) for n in range(60)])
    path = get_tokenizer_path(PACKING_TOKENIZER)
    first_df, second_df = (
        pack_documents(shuffle_deterministically(docs_df.repartition(n), 4), path, 64)
        for n in (1, 7)
    )
    assert sorted(first_df.collect()) == sorted(second_df.collect())
