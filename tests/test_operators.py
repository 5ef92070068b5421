"""Tests for the cleaning, key constraint, ID assignment and ranking operators."""

from random import Random

import pytest
from pyspark.sql.types import StructType

from newslake.operators import cleaning, keys, numbering, ranking
from newslake.sources import folders
from newslake.sources.folders import Scratch
from tests.support import make_df, recorded_stages, collect_sorted_tuples


def test_conform_to_schema_selects_by_name_casts_and_fills_missing_columns(spark):
    df = make_df(spark, "extra string, b int, a string", [("x", 7, "12")])
    conformed_df = cleaning.conform_to_schema(
        df, StructType.fromDDL("a bigint, b string, c date")
    )
    assert conformed_df.dtypes == [("a", "bigint"), ("b", "string"), ("c", "date")]
    assert collect_sorted_tuples(conformed_df) == [(12, "7", None)]


def test_filters_blank_incomplete_and_header_rows(spark):
    df = make_df(
        spark,
        "a string, b string",
        [("", None), (None, None), ("", "Metro"), (" ", "None"), ("a", "b")],
    )
    assert collect_sorted_tuples(cleaning.drop_blank_rows(df, "ab")) == [
        ("", "Metro"),
        (" ", "None"),
        ("a", "b"),
    ]
    assert collect_sorted_tuples(cleaning.drop_incomplete_rows(df, "ab")) == [
        (" ", "None"),
        ("a", "b"),
    ]
    assert df.where(~cleaning.is_header_row("ab")).count() == 4


def test_lookup_is_null_safe_and_distinguishes_null_from_empty_string(spark):
    df = make_df(spark, "key string", [(None,), ("",), ("x",)])
    lookup_df = make_df(spark, "key string, found int", [(None, 1), ("", 2)])
    assert collect_sorted_tuples(keys.lookup(df, lookup_df, ["key"], "left")) == [
        (None, 1),
        ("", 2),
        ("x", None),
    ]


def test_primary_key_keeps_first_row_and_rejects_duplicate_and_null_keys(spark):
    df = make_df(
        spark,
        "a int, b string, line int",
        [(1, "x", 3), (2, "x", 2), (1, "x", 1), (None, "x", 4)],
    )
    result = keys.enforce_primary_key(df, ["a", "b"], "line")
    assert collect_sorted_tuples(result.kept) == [(1, "x", 1), (2, "x", 2)]
    assert collect_sorted_tuples(result.rejected, "line", "kept_line") == [
        (3, 1),
        (4, None),
    ]


def test_foreign_key_allows_nulls_and_does_not_duplicate_rows(spark):
    df = make_df(spark, "parent int", [(1,), (1,), (2,), (None,)])
    result = keys.enforce_foreign_key(
        df, "parent", make_df(spark, "id int", [(1,), (1,), (None,)]), "id"
    )
    assert collect_sorted_tuples(result.kept) == [(None,), (1,), (1,)]
    assert collect_sorted_tuples(result.rejected) == [(2,)]


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_ids_are_consecutive_and_ordered_regardless_of_partitioning(
    spark, configure, partitions
):
    configure(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    clustered_keys = [
        block * 10**15 + step**3 for block in (-1, 0, 4) for step in range(300)
    ]
    df = make_df(
        spark,
        "key bigint",
        [(key,) for key in Random(1).sample(clustered_keys, len(clustered_keys))],
    )
    with Scratch(spark) as scratch:
        numbered_df = numbering.assign_sequential_ids(
            df, "id", ["key"], scratch, after=2**40
        )
        assert collect_sorted_tuples(numbered_df, "id", "key") == list(
            enumerate(clustered_keys, start=2**40 + 1)
        )


def test_id_assignment_does_not_rescan_materialized_rows(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = make_df(spark, "key int", [(key,) for key in range(100)])
    with Scratch(spark) as scratch, recorded_stages(spark) as stages:
        assert (
            len(
                numbering.assign_sequential_ids(df, "id", ["key"], scratch).inputFiles()
            )
            > 1
        )
    assert stages and sum(stage.inputRecords() for stage in stages) == 0


@pytest.mark.parametrize("max_footers", [1, 256], ids=["counted", "from footers"])
@pytest.mark.parametrize(
    "values",
    [[], [None, None, *[0] * 9, *range(40)]],
    ids=["empty", "null and repeated"],
)
def test_ids_have_no_gaps_when_range_partition_spans_multiple_files(
    spark, configure, monkeypatch, tmp_path, max_footers, values
):
    configure(
        {
            "spark.sql.files.maxRecordsPerFile": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(folders, "_MAX_FOOTERS", max_footers)
    df = make_df(spark, "key int", [(key,) for key in reversed(values)])
    with Scratch(spark, str(tmp_path / "part-7 100%20+")) as scratch:
        numbered_df = numbering.assign_sequential_ids(df, "id", ["key"], scratch)
        assert collect_sorted_tuples(numbered_df, "id", "key") == list(
            enumerate(values, start=1)
        )


def test_top_n_keeps_all_ties_at_cutoff_rank(spark):
    df = make_df(
        spark,
        "kind string, n bigint",
        [(None, n) for n in (9, 8, 7, 6, 5, 5, 4)] + [("flat", 1)] * 7,
    )
    expected = [
        (None, 5, 5),
        (None, 5, 5),
        (None, 6, 4),
        (None, 7, 3),
        (None, 8, 2),
        (None, 9, 1),
    ]
    assert (
        collect_sorted_tuples(ranking.top_n_with_ties(df, ["kind"], "n", 5))
        == expected + [("flat", 1, 1)] * 7
    )


def test_repeat_rows_handles_counts_spanning_multiple_chunks(spark):
    df = make_df(
        spark,
        "key string, times bigint",
        [("none", 0), ("less", -3), ("one", 1), ("many", 200_001)],
    )
    assert collect_sorted_tuples(
        ranking.repeat_rows(df, "times").groupBy("key").count()
    ) == [("many", 200_001), ("one", 1)]
