"""Test source mixing against pure Python references for target redistribution and sampling."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle

import pytest

from newslake.llm import queries
from newslake.llm.mixing import apply_mix, plan_mix, systematic_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    read_table_rows,
    add_conflicting_columns,
    words_of,
    write_corpus,
)
from tests.support import make_df, collect_dicts, collect_sorted_tuples

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "13",
}


def compute_expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets, excess = dict.fromkeys(sizes, 0), Fraction(3, 2) * sum(sizes.values())
    while excess:
        uncapped_sources = [
            source for source in sizes if targets[source] < 2 * sizes[source]
        ]
        for source in uncapped_sources:
            targets[source] += Fraction(
                excess * weights[source],
                sum(weights[other] for other in uncapped_sources),
            )
        excess = sum(max(targets[source] - 2 * sizes[source], 0) for source in sizes)
        targets = {
            source: min(target, 2 * sizes[source]) for source, target in targets.items()
        }
    return targets


def assert_valid_mixture(result, input_rows):
    expected_doc_sizes = [
        (row["doc_id"], row["source"], len(words_of(row["text"]))) for row in input_rows
    ]
    assert Counter(
        (row["doc_id"], row["source"], row["size"]) for row in result
    ) == Counter(expected_doc_sizes)
    rows_by_source = defaultdict(list)
    for row in result:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows, rate = rows_by_source[source], Fraction(target, sizes[source] or 1)
        assert all(
            row["source_size"] == sizes[source] and math.isclose(row["target"], target)
            for row in source_rows
        )
        assert all(
            row["taken"]
            in (row["size"] * math.floor(rate), row["size"] * math.ceil(rate))
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )


def test_source_mix_meets_targets_on_sample_data(spark, sample_dir):
    assert_valid_mixture(
        collect_dicts(queries.source_mix(spark, sample_dir)),
        read_table_rows(sample_dir, "documents"),
    )


def test_source_mix_meets_targets_with_edge_case_long_and_duplicate_rows(
    spark, tmp_path, configure
):
    configure(MANY_PARTITIONS_CONF)
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 50_000,
        *("word " * rng.randint(1, 400) for _ in range(900)),
    ]
    sources = rng.choices(["hot"] * 5 + [None, "", "Z", "é", "￮", "😀"], k=len(texts))
    rows = make_document_rows(texts, source=sources)
    rows += [
        rows[20],
        rows[20],
        rows[21] | {"doc_id": None},
        {"doc_id": -1, "source": "wordless", "text": " "},
    ]
    assert_valid_mixture(
        collect_dicts(
            queries.source_mix(spark, write_corpus(tmp_path, documents=rows))
        ),
        rows,
    )


def test_systematic_sample_uses_one_offset_per_stratum_across_partitions(
    spark, configure
):
    configure(MANY_PARTITIONS_CONF)
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), position, rng.randrange(160) / 64)
        for position in range(3000)
    ]
    df = add_conflicting_columns(
        make_df(spark, "kind string, place long, expected double", rows),
        "part",
        "start",
        "end",
    )
    actual = collect_sorted_tuples(
        systematic_sample(df, "kind", ["place"]), "kind", "place", "expected", "copies"
    )
    for stratum in ("hot", "cold", None):
        # Cumulative copies equal floor(offset + cumulative expected), so the errors lie in an interval of length 1.
        cumulative_errors = list(
            accumulate(
                (
                    copies - expected
                    for row_stratum, _, expected, copies in actual
                    if row_stratum == stratum
                ),
                initial=0,
            )
        )
        assert (
            len(cumulative_errors) > 100
            and max(cumulative_errors) < min(cumulative_errors) + 1
        )


def test_systematic_sample_is_unbiased_across_offsets(spark):
    df = spark.range(8000).selectExpr(
        "id div 2 as kind", "id % 2 as place", "if(id % 2 = 0, 0.2, 1.7) as expected"
    )
    means = dict(
        systematic_sample(df, "kind", ["place"])
        .groupBy("place")
        .avg("copies")
        .collect()
    )
    assert means == pytest.approx({0: 0.2, 1: 1.7}, abs=0.03)


def test_plan_mix_depends_on_seed_but_not_partitioning(spark, configure):
    docs_df = documents(spark, ["same size"] * 400, source=["a", "b"] * 200)
    baseline = collect_sorted_tuples(plan_mix(docs_df, {"a": 1, "b": 2}))
    configure(MANY_PARTITIONS_CONF)
    assert (
        collect_sorted_tuples(plan_mix(docs_df.repartition(5), {"a": 1, "b": 2}))
        == baseline
    )
    assert (
        collect_sorted_tuples(plan_mix(docs_df, {"a": 1, "b": 2}, seed=1)) != baseline
    )


def test_plan_mix_excludes_unweighted_sources_and_caps_epochs(spark):
    docs_df = documents(
        spark, ["two words"] * 5, source=["a", None, "unknown", "negative", "nan"]
    )
    plan_df = plan_mix(
        docs_df,
        {"a": 1, None: 5, "negative": -1, "nan": math.nan, "absent": 9},
        volume=10,
        max_epochs=3,
    )
    assert collect_sorted_tuples(plan_df, "doc_id", "target", "copies") == [
        (0, 6, 3),
        (1, 6, 3),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]


def test_apply_mix_replicates_documents_as_planned(spark):
    texts = ["a b", "a b", "c d", "e f", None, "left out"]
    ids = [1, 1, 1, None, 3, 4]
    docs_df = documents(spark, texts, doc_id=ids, source=[None] * 5 + ["other"])
    docs_df = add_conflicting_columns(
        docs_df, "size", "copies", "row", "epoch_key", "text_hash", "a.b"
    )
    mixed_df = apply_mix(docs_df, plan_mix(docs_df, {None: 1}, volume=2))
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    expected = [
        (text, epoch + 1)
        for text, copies in {"a b": 4, "c d": 2, "e f": 2}.items()
        for epoch in range(copies)
    ]
    assert collect_sorted_tuples(mixed_df, "text", "epoch") == expected
