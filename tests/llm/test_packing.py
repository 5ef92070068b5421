"""Test sequence packing against the reference tokenizer and a linear-scan best-fit search."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from newslake.llm.byte_bpe import BatchTokenizer
from newslake.llm.packing import assemble_sequences, best_fit_decreasing, pack_documents
from newslake.llm.queries import BYTE_BPE_FILE
from newslake.llm.ragged import Ragged
from newslake.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples


def load_tokenizer_pair(filename):
    tokenizer_json = Path(resolve_tokenizer_path(filename)).read_text(encoding="utf-8")
    return BatchTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def byte_level():
    return load_tokenizer_pair(BYTE_BPE_FILE)


def assert_same_token_ids(tokenizers, texts):
    batch_tokenizer, reference_tokenizer = tokenizers
    actual = batch_tokenizer.encode(Ragged.of_binary(pa.array(texts, pa.string())))
    expected = reference_tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [row.tolist() for row in actual] == [encoding.ids for encoding in expected]


TEXT_FRAGMENTS = [" ", " ", "  ", "\n", "\t", "\u00a0", "\u2003", "\u3000", "\u0085"]
TEXT_FRAGMENTS += ["'s", "'", "the", "7", "<|endoftext|>", "<"]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(byte_level, texts):
    assert_same_token_ids(byte_level, texts)


def test_token_ids_match_for_fast_path_characters_and_sample_data(
    byte_level, sample_dir
):
    assert_same_token_ids(
        byte_level, [f"x a{c}b 1{c}2 .{c}. {c}{c}'s" for c in map(chr, range(0x600))]
    )
    assert_same_token_ids(
        byte_level,
        EDGE_CASE_TEXTS
        + [row["text"] for row in read_table_rows(sample_dir, "documents")],
    )


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    assert_same_token_ids(load_tokenizer_pair("word_bpe_49k.json"), EDGE_CASE_TEXTS)


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_best_fit_decreasing_selects_tightest_fit(case):
    capacity, lengths = case
    sequence_ids, offsets = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    used_by_sequence = Counter()
    for index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        expected_offset = max(
            (
                used
                for used in used_by_sequence.values()
                if used + lengths[index] <= capacity
            ),
            default=0,
        )
        assert (
            offsets[index] == used_by_sequence[sequence_ids[index]] == expected_offset
        )
        used_by_sequence[sequence_ids[index]] += lengths[index]


def test_packing_preserves_all_tokens_with_minimal_padding(spark, byte_level):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 50_000),
        *(generate_prose(rng, rng.randrange(90)) for _ in range(600)),
    ]
    docs_df = add_conflicting_columns(documents(spark, texts), "pool", "ids", "offset")
    packed_df = pack_documents(
        docs_df,
        resolve_tokenizer_path(BYTE_BPE_FILE),
        capacity=128,
        end_id=7,
        pool_bytes=200_000,
    )
    pieces = sorted(
        collect_dicts(packed_df), key=lambda piece: (piece["doc_id"], piece["start"])
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_dicts(assemble_sequences(packed_df, 128, pad_id=9))
    }

    ids_by_doc, token_counts = defaultdict(list), {}
    for piece in pieces:
        assert (
            piece["start"] == len(ids_by_doc[piece["doc_id"]])
            and piece["start"] % 128 == 0
        )
        ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
        token_counts[piece["doc_id"]] = piece["doc_tokens"]
        assert (
            sequences[piece["sequence_id"]]["ids"][4 * piece["offset"] :][
                : 4 * piece["length"]
            ]
            == piece["ids"]
        )
    expected = [
        [*byte_level[1].encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert ids_by_doc == dict(enumerate(expected)) and token_counts == dict(
        enumerate(map(len, expected))
    )
    for row in sequences.values():
        assert np.frombuffer(row["ids"], "<u4")[sum(row["lengths"]) :].tolist() == [
            9
        ] * (128 - sum(row["lengths"]))
    assert sum(token_counts.values()) > 0.99 * 128 * len(sequences)


def test_packs_duplicate_rows_and_null_ids_regardless_of_partitioning(spark):
    docs_df = documents(
        spark, ["a b", "a b", "c d", "e f", None], doc_id=[1, 1, 1, None, None]
    )
    single_partition_df, multi_partition_df = (
        pack_documents(
            docs_df.repartition(n), resolve_tokenizer_path(BYTE_BPE_FILE), capacity=7
        )
        for n in (1, 5)
    )
    assert collect_sorted_tuples(single_partition_df) == collect_sorted_tuples(
        multi_partition_df
    )
    assert collect_sorted_tuples(single_partition_df, "doc_id", "length") == [
        (None, 1),
        (None, 3),
        (1, 3),
        (1, 3),
        (1, 3),
    ]
