"""Tests for repeated-passage removal, checked against a brute-force index of all word windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from newslake.llm import substrings
from newslake.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    add_conflicting_columns,
    words_of,
)
from tests.support import collect_dicts, collect_sorted_tuples


def brute_force_repeated_passages(ids, texts, window):
    tokenized = [words_of(text) for text in texts]
    first_doc_id = {}
    for doc_id, words in sorted(
        pair for pair in zip(ids, tokenized) if pair[0] is not None
    ):
        for i in range(len(words) - window + 1):
            first_doc_id.setdefault(tuple(words[i : i + window]), doc_id)
    for doc_id, words in zip(ids, tokenized):
        starts = [] if doc_id is None else range(len(words) - window + 1)
        repeated_starts = [
            i for i in starts if first_doc_id[tuple(words[i : i + window])] < doc_id
        ]
        removed = {i + offset for i in repeated_starts for offset in range(window)}
        yield doc_id, len(words), len(removed), tuple(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_brute_force(spark, texts, window, ids=None, **options):
    ids = ids or list(range(len(texts)))
    docs = documents(spark, texts, doc_id=ids).repartition(5)
    rows = collect_dicts(
        remove_repeated_passages(docs, window, with_counts=True, **options)
    )
    actual = Counter(
        (row["doc_id"], row["n_words"], row["n_removed"], tuple(words_of(row["text"])))
        for row in rows
    )
    assert actual == Counter(brute_force_repeated_passages(ids, texts, window))


@pytest.mark.parametrize("window", [1, 2, 5, 13])
def test_handles_small_vocabulary_and_small_buckets(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices(["a ", "b\n", "A  "], [5, 5, 1], k=rng.randrange(80)))
        for _ in range(300)
    ]
    ids = rng.sample(range(-(2**62), 2**62, 2**40), 300 + 2 * len(EDGE_CASE_TEXTS))
    assert_matches_brute_force(
        spark, texts + 2 * EDGE_CASE_TEXTS, window, ids, bucket_bytes=500
    )


def test_handles_very_long_text_and_frequent_passage(spark):
    rng = random.Random(1)
    long_doc = generate_words(rng, 300_000)
    passage = generate_words(rng, 30)
    texts = [
        " ".join(generate_words(rng, 15) + passage + generate_words(rng, 15))
        for _ in range(400)
    ]
    assert_matches_brute_force(
        spark,
        [
            " ".join(long_doc[-20:]),
            " ".join(long_doc),
            " ".join(long_doc[1000:1013]),
            *texts,
        ],
        13,
    )


def test_multi_stage_shuffle_colocates_matching_runs(spark):
    rng = random.Random(4)
    passages = [generate_words(rng, rng.randint(10, 40)) for _ in range(150)]
    texts = [
        " ".join(
            " ".join(words[rng.randrange(5) :]) for words in rng.sample(passages, 3)
        )
        for _ in range(300)
    ]
    assert_matches_brute_force(
        spark, texts + texts[:50] + EDGE_CASE_TEXTS, 13, bucket_bytes=400, max_fan_out=3
    )


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    texts = ["a b c d", "a b c d", "x a b c", "a b c y z", "a b c", "q r s", "q r s"]
    assert_matches_brute_force(spark, texts, 3, [1, 1, 2, 2, None, None, 3])


def test_preserves_whitespace_and_other_columns(spark):
    docs = add_conflicting_columns(
        documents(spark, ["a b c", " x\n\na  b\tc y\n", None]),
        "version",
        "cut",
        "spans",
        "n_words",
    )
    result = remove_repeated_passages(docs, window=3)
    assert result.columns == docs.columns
    assert collect_sorted_tuples(
        result, "doc_id", "text", "n_chars", "cut", "n_words"
    ) == [
        (0, "a b c", 5, "theirs", "theirs"),
        (1, " x\n\ny\n", 6, "theirs", "theirs"),
        (2, None, None, "theirs", "theirs"),
    ]


def make_record_batch(texts):
    ids = np.arange(len(texts))
    return pa.record_batch(
        {"doc_id": ids, "version": ids, "text": [text + " " for text in texts]}
    )


def test_shuffle_payload_is_about_three_times_the_input_size():
    text = " ".join(generate_words(random.Random(2), 20_000))
    runs = substrings._split_into_runs(
        make_record_batch([text]), 13, np.empty(0, np.uint64)
    )
    assert 2.5 < len(runs.words.values) / len(text.encode()) < 3.3


@pytest.mark.parametrize(
    "tasks, addresses",
    [(1, [1]), (2048, [2048]), (2049, [46, 2116]), (10**6, [1000, 10**6])],
)
def test_adds_shuffle_stage_only_above_max_fan_out(tasks, addresses):
    assert substrings._plan_shuffle_stages(tasks, 2048) == addresses


def test_shuffle_blocks_stay_large_regardless_of_bucket_count():
    rng, num_buckets = random.Random(5), 8**10
    texts = [" ".join(generate_words(rng, 500)) for _ in range(100)]
    runs = substrings._split_into_runs(
        make_record_batch(2 * texts), 13, np.empty(0, np.uint64)
    )
    runs = runs._replace(keys=substrings._hash_mod(runs.keys, num_buckets))
    halves = map(runs.take, np.array_split(np.arange(len(runs.keys)), 2))
    first_stage = [
        blocks
        for half in halves
        for blocks in substrings._pack_shuffle_blocks([half], 1, 8, num_buckets)
    ]
    (second_stage,) = substrings._pack_shuffle_blocks(
        substrings._Runs.unpacked(blocks[3:4] for blocks in first_stage),
        8,
        64,
        num_buckets,
    )
    assert [len(blocks) for blocks in first_stage] == [8, 8]
    assert second_stage["address"].to_pylist() == list(range(3, 64, 8))
    lengths = substrings._Runs.stacked(
        substrings._Runs.unpacked([second_stage])
    ).words.lengths
    assert 2 * np.count_nonzero(lengths) == len(lengths)


def test_duplicate_rows_with_same_id_are_shuffled_once():
    row = make_record_batch([" ".join(generate_words(random.Random(6), 200))])
    unique_runs, duplicated_runs = (
        substrings._split_into_runs(row.take([0] * copies), 13, np.empty(0, np.uint64))
        for copies in (1, 500)
    )
    blocks = substrings._pack_shuffle_blocks(
        [duplicated_runs._replace(keys=substrings._hash_mod(duplicated_runs.keys, 64))],
        1,
        8,
        64,
    )
    shuffled_runs = substrings._Runs.stacked(substrings._Runs.unpacked(blocks))
    assert sorted(shuffled_runs.spans.tolist()) == unique_runs.spans.tolist()
    assert shuffled_runs.words.lengths.all()


def test_hot_keys_from_a_common_line_are_spread_across_buckets(spark):
    rng = random.Random(3)
    line = generate_words(rng, 12)
    batch = make_record_batch(
        [
            " ".join(generate_words(rng, 8) + line + generate_words(rng, 8))
            for _ in range(1000)
        ]
    )
    hot_keys = substrings._find_hot_minimisers(
        spark.createDataFrame(pa.table(batch)), 13, 1.0
    )
    max_unsplit, max_split = (
        max(Counter(substrings._split_into_runs(batch, 13, keys).keys).values())
        for keys in (hot_keys[:0], hot_keys)
    )
    assert max_unsplit > 500 and max_split < 64
