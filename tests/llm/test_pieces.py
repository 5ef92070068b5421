"""Test SentencePiece encoding against the reference unigram encoder, and check lossless round trips."""

import random
import struct
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from newslake.llm.pieces import (
    SPACE_MARKER,
    UnigramModel,
    decode_documents,
    encode_documents,
)
from newslake.llm.queries import SENTENCEPIECE_FILE
from newslake.llm.ragged import Ragged
from newslake.llm.tables import resolve_tokenizer_path
from newslake.llm.trie import DoubleArrayTrie
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples

BYTE_TOKENS = [f"<0x{byte:02X}>" for byte in range(256)]


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_reference_unigram(pieces, scores):
    """Build a SentencePiece processor for a unigram model with byte fallback and no normalization."""
    proto = b""
    for piece, score in zip(pieces, scores):
        piece_type = (
            1
            if score is not None
            else 2 if piece == "<unk>" else 6 if piece in BYTE_TOKENS else 3
        )
        proto += encode_protobuf_field(
            1,
            encode_protobuf_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score or 0)
            + bytes([0x18, piece_type]),
        )
    unigram_with_fallback = b"\x18\x01\x98\x02\x01"
    keep_whitespace = b"\x20\x00"
    proto += encode_protobuf_field(2, unigram_with_fallback) + encode_protobuf_field(
        3, keep_whitespace
    )
    return sentencepiece.SentencePieceProcessor(model_proto=proto)


def encode_texts(model, texts):
    return [
        row.tolist()
        for row in model.encode(Ragged.of_binary(pa.array(texts, pa.string())))
    ]


@pytest.fixture(scope="module")
def model():
    return UnigramModel.load(resolve_tokenizer_path(SENTENCEPIECE_FILE))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_FILE)
    )


@given(st.sets(st.binary(min_size=1, max_size=4), max_size=30), st.binary(max_size=6))
def test_trie_prefix_search_matches_brute_force(keys, noise):
    values = {key: index for index, key in enumerate(keys)}
    data = noise.join(keys) + noise
    starts = np.arange(len(data))
    trie = DoubleArrayTrie.of(values)
    actual = trie.prefixes(
        np.frombuffer(data, np.uint8), starts, np.minimum(starts + 3, len(data))
    )
    expected = {
        (pos, len(key), values[key])
        for key in keys
        for pos in starts
        if data[pos : pos + 3].startswith(key)
    }
    assert {
        (pos, length, value)
        for length, positions, matches in actual
        for pos, value in zip(positions, matches)
    } == expected


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(
        st.text("▁abé", min_size=1, max_size=4), st.integers(-6, -1), min_size=1
    ),
    st.lists(st.text("abé😀 \n", max_size=14), max_size=5),
)
@pytest.mark.parametrize(
    "min_in_step", [1, 3, 1000], ids=["in_step", "mixed", "one_by_one"]
)
def test_encoding_matches_reference_for_small_vocabularies_with_ties(
    min_in_step, vocabulary, texts
):
    vocabulary = {SPACE_MARKER: -3} | vocabulary
    pieces = ["<unk>", *BYTE_TOKENS, *vocabulary]
    scores = [None] * 257 + [*vocabulary.values()]
    with patch("newslake.llm.pieces._MIN_IN_STEP", min_in_step):
        assert encode_texts(
            UnigramModel.of(pieces, scores), texts
        ) == build_reference_unigram(pieces, scores).encode(texts)


def test_encoding_matches_reference_for_full_vocabulary(model, library, sample_dir):
    # Round scores to multiples of 1/8 so they sum exactly in SentencePiece's float32 arithmetic.
    scores = [round(8 * score) / 8 if score else None for score in model.scores[:-1]]
    pieces = library.id_to_piece(list(range(len(scores))))
    texts_without_spaces = [
        "a" * 100_000,
        "".join(random.Random(2).choices("etaoinsé", k=100_000)),
    ]
    texts = [
        row["text"] for row in read_table_rows(sample_dir, "documents")
    ] + texts_without_spaces
    assert encode_texts(
        UnigramModel.of(pieces, scores), texts
    ) == build_reference_unigram(pieces, scores).encode(texts)
    assert library.decode(encode_texts(model, texts)) == texts


@settings(deadline=None)
@given(st.lists(st.text(), max_size=4))
def test_arbitrary_text_round_trips(model, texts):
    ids = model.encode(Ragged.of_binary(pa.array(texts, pa.string())))
    assert model.decode(ids).to_strings().to_pylist() == texts


def test_edge_case_duplicate_and_long_rows_round_trip(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        "no id",
        generate_prose(random.Random(1), 300_000),
    ]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, 60]
    encoded_df = encode_documents(
        add_conflicting_columns(
            documents(spark, texts, doc_id=doc_ids), "ids", "lossless"
        ),
        model,
    )
    assert collect_sorted_tuples(
        encoded_df.selectExpr("lossless", "n_ids = size(ids)").distinct()
    ) == [(True, True)]
    expected_df = documents(spark, [text or "" for text in texts], doc_id=doc_ids)
    assert collect_sorted_tuples(
        decode_documents(encoded_df, model)
    ) == collect_sorted_tuples(expected_df, "doc_id", "text")


def test_decode_handles_null_control_and_invalid_ids(spark, model, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    df = make_df(
        spark,
        "doc_id long, ids array<int>",
        [(0, None), (1, [1, word_id, None, -5, 10**6, 2]), (2, [lead_byte_id])],
    )
    assert collect_sorted_tuples(decode_documents(df, model)) == [
        (0, ""),
        (1, "the"),
        (2, "\ufffd"),
    ]


def test_rejects_vocabulary_without_byte_pieces():
    with pytest.raises(ValueError, match="every byte"):
        UnigramModel.of(["a"], [-1.0])
