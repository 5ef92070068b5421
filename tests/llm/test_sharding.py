"""Test shard balance, rebalancing and slot numbering for hierarchical weighted rendezvous hashing."""

import json
import math
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from newslake.llm.queries import shard_manifest
from newslake.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    uses_python_worker,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_tuples

NUM_KEYS = 60_000


def count_shard_moves(spark, old_layout, new_layout) -> Counter:
    shard_cols = [
        shard_for_key(F.col("id"), layout).alias(name)
        for name, layout in (("old", old_layout), ("new", new_layout))
    ]
    return Counter(collect_sorted_tuples(spark.range(NUM_KEYS).select(*shard_cols)))


def assert_contiguous_slots(sharded_df):
    slots = collect_sorted_tuples(sharded_df, "shard", "slot")
    assert slots == [
        (shard, slot)
        for shard, size in Counter(row[0] for row in slots).items()
        for slot in range(size)
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = [
        Shard("a", "x", 0, 1),
        Shard("a", "x", 1, 3),
        Shard("a", "y", 2, 0),
        Shard("b", "x", 7, 6),
    ]
    fractions = {
        shard: count / NUM_KEYS
        for (shard, _), count in count_shard_moves(spark, layout, layout[::-1]).items()
    }
    assert fractions == pytest.approx({0: 0.1, 1: 0.3, 7: 0.6}, abs=0.01)


def test_adding_shard_in_new_region_moves_only_its_share_of_keys(spark):
    moves = {
        pair: count
        for pair, count in count_shard_moves(
            spark, build_uniform_layout(16), build_uniform_layout(17)
        ).items()
        if len({*pair}) > 1
    }
    assert {new for _, new in moves} == {16}
    assert sum(moves.values()) / NUM_KEYS == pytest.approx(1 / 17, rel=0.06)


def test_increasing_shard_weight_moves_keys_only_into_subtrees_containing_it(spark):
    layout = build_uniform_layout(24)
    reweighted_layout = [
        shard._replace(weight=3) if shard.number == 5 else shard for shard in layout
    ]
    moves = [
        (layout[old], layout[new])
        for old, new in count_shard_moves(spark, layout, reweighted_layout)
        if old != new
    ]
    assert moves
    for old, new in moves:
        divergence_depth = next(
            depth for depth in (1, 2, 3) if old[:depth] != new[:depth]
        )
        assert new[:divergence_depth] == layout[5][:divergence_depth]


def test_slots_are_contiguous_and_deterministic_with_skew_nulls_and_duplicates(
    spark, configure, tmp_path
):
    ids = [None] * 20 + [7] * 400 + list(range(600))
    docs_df = documents(spark, [str(i % 300) for i in range(len(ids))], doc_id=ids)
    docs_df = add_conflicting_columns(
        docs_df, "order", "part", "before", "count", "slot"
    )
    sharded_df = assign_shards(docs_df, build_uniform_layout(5))
    assert_contiguous_slots(sharded_df)
    assert collect_sorted_tuples(
        sharded_df.drop("shard", "slot")
    ) == collect_sorted_tuples(docs_df.drop("slot"))

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot.as_py()
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"]
        ]
        assert slots == list(range(len(slots)))
    baseline = collect_sorted_tuples(sharded_df)
    configure({"spark.sql.shuffle.partitions": "37"})
    assert (
        collect_sorted_tuples(
            assign_shards(docs_df.repartition(11), build_uniform_layout(5))
        )
        == baseline
    )


def test_manifest_handles_edge_case_and_long_texts(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "é" * 2_000_000]
    manifest_df = shard_manifest(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    encoded = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in enumerate(encoded)
    ]
    assert collect_sorted_tuples(
        manifest_df, "doc_id", "size", "text_crc32"
    ) == expected and not uses_python_worker(manifest_df)
    assert_contiguous_slots(manifest_df)


@pytest.mark.parametrize(
    "layout", [[], [Shard("a", "x", 0, 0)], [Shard("a", "x", 0), Shard("b", "x", 0)]]
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), layout)


def compute_expected_shard(key, layout):
    def compute_rendezvous_score(path):
        hash_value = xxhash.xxh64_intdigest(
            json.dumps(path).encode(), xxhash.xxh64_intdigest(str(key).encode(), 42)
        )
        weight = sum(leaf.weight for leaf in layout if leaf[: len(path)] == path)
        return -math.log(((hash_value >> 11) + 1) / 2**53) / weight

    path = ()
    while len(path) < 3:
        path = min(
            {leaf[: len(path) + 1] for leaf in layout if leaf[: len(path)] == path},
            key=compute_rendezvous_score,
        )
    return path[-1]


def test_sample_shards_match_reference_and_move_only_to_new_shard(spark, sample_dir):
    rows = collect_sorted_tuples(
        shard_manifest(spark, sample_dir), "doc_id", "law", "shard", "grown_shard"
    )
    assert rows == [
        (
            key,
            "key",
            compute_expected_shard(key, build_uniform_layout(16)),
            compute_expected_shard(key, build_uniform_layout(17)),
        )
        for key, *_ in rows
    ]
    assert {
        new_shard for *_, old_shard, new_shard in rows if new_shard != old_shard
    } == {16}
