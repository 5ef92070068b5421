"""Test vectorized word splitting and array expressions against pure Python references."""

import operator
from itertools import accumulate

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newslake.llm import columns
from newslake.llm.ragged import Ragged, split_batches_by_size
from newslake.llm.words import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words_of
from tests.support import make_df

TEXT_LISTS_STRATEGY = st.lists(
    st.none() | st.text("ab\x00é😀 \n\t", max_size=40), max_size=8
)


@given(TEXT_LISTS_STRATEGY)
def test_words_match_reference_and_hash_without_collisions(texts):
    words = Words.of(Ragged.of_binary(pa.array(["skipped", *texts], pa.string())[1:]))
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


@given(TEXT_LISTS_STRATEGY, st.integers(1, 50))
def test_split_batches_by_size_preserves_rows(texts, max_bytes):
    batches = list(
        split_batches_by_size(
            [pa.record_batch({"text": pa.array(texts, pa.string())})], max_bytes
        )
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(
        len(Ragged.of_binary(batch["text"][1:]).values) < max_bytes for batch in batches
    )


def test_prefix_scan_computes_cumulative_sums_for_any_length(spark):
    arrays = [
        [(7 * i) % 11 for i in range(size)] for size in (0, 1, 2, 3, 4, 5, 8, 9, 1000)
    ]
    df = make_df(spark, "numbers array<int>", [(numbers,) for numbers in arrays])
    totals = df.select(columns.prefix_scan(F.col("numbers"), operator.add)).collect()
    assert [row[0] for row in totals] == [
        list(accumulate(numbers)) for numbers in arrays
    ]


def test_split_words_splits_only_on_ascii_whitespace(spark):
    actual = (
        documents(spark, EDGE_CASE_TEXTS).select(columns.split_words("text")).collect()
    )
    assert [row[0] for row in actual] == [words_of(text) for text in EDGE_CASE_TEXTS]
