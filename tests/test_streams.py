"""Tests for the feed's streaming queries across batch boundaries, failures and restarts."""

import json
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from newslake.jobs.drills import FaultInjectingStore
from newslake.plans.audits import require_integrity
from newslake.schemas import DELIVERY_TABLES
from newslake.sources.database import Database
from newslake.sources.deliveries import read_deliveries
from newslake.sources.deliveries_sql import FEED_CTE
from newslake.sources.feed import replay_in_batches, read_page_stream
from newslake.streaming import (
    alerts,
    alerts_sql,
    editions,
    editions_sql,
    totals,
    totals_sql,
)
from newslake.streaming.batches import replay_feed
from newslake.streaming.daily import start_daily_load
from tests.support import (
    assert_same_rows,
    make_df,
    run_duckdb_sql,
    collect_sorted_tuples,
)


class FailAfterWriteDatabase(Database):
    """Database that raises after each write, before the stream can commit the batch to its checkpoint."""

    def append(self, *args):
        super().append(*args)
        raise InterruptedError

    def replace(self, *args):
        super().replace(*args)
        raise InterruptedError


def write_landing_page(
    spark, landing_dir: str, poll_id: int | None, *documents: dict
) -> None:
    """Append one synthetic feed page to the landing directory."""
    page = {"poll_id": poll_id, "body": json.dumps({"response": {"docs": documents}})}
    make_df(spark, DELIVERY_TABLES["daily_pages"], [page]).write.mode("append").parquet(
        landing_dir
    )


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    return str(tmp_path / "landing"), str(tmp_path / "checkpoint")


@pytest.mark.parametrize(
    ("start", "table", "sql"),
    [
        (totals.start_feed_health, "feed_health", totals_sql.STREAM_FEED_HEALTH),
        (
            totals.start_top_keywords,
            "feed_top_keywords",
            totals_sql.STREAM_TOP_KEYWORDS,
        ),
        (alerts.start_late_articles, "late_articles", alerts_sql.STREAM_LATE_ARTICLES),
    ],
    ids=["totals", "derived", "appended"],
)
def test_batch_retry_is_idempotent(
    spark, results, awkward_dir, folders, start, table, sql
):
    for _ in replay_in_batches(
        read_deliveries(spark, awkward_dir, "daily_pages"), folders[0], waves=4
    ):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            start(
                FailAfterWriteDatabase(spark, results.path), *folders
            ).awaitTermination()
        start(Database(spark, results.path), *folders).awaitTermination()
    assert_same_rows(results.read(table), run_duckdb_sql(awkward_dir, sql))


def test_edition_history_is_correct_after_batch_retries(
    spark, results, awkward_dir, folders
):
    for _ in replay_in_batches(
        read_deliveries(spark, awkward_dir, "daily_pages"), folders[0], waves=2
    ):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            editions.start_editions(
                FailAfterWriteDatabase(spark, results.path), *folders
            ).awaitTermination()
        editions.start_editions(results, *folders).awaitTermination()
    assert_same_rows(
        editions.read_editions(results),
        run_duckdb_sql(awkward_dir, editions_sql.STREAM_ARTICLE_EDITIONS),
    )


def test_edition_spans_batches_and_reverted_values_start_new_edition(
    spark, results, folders
):
    for polls in ({1: [None, None], 100: [None, ""]}, {101: [""]}, {102: ["", None]}):
        for poll_id, abstracts in polls.items():
            write_landing_page(
                spark,
                folders[0],
                poll_id,
                *({"_id": "a", "abstract": abstract} for abstract in abstracts),
            )
        editions.start_editions(results, *folders).awaitTermination()
    history = collect_sorted_tuples(
        editions.read_editions(results), "edition_no", "abstract", "num_deliveries"
    )
    assert history == [(1, None, 3), (2, "", 3), (3, None, 1)]


def test_editions_resume_from_stream_state_without_change_log(spark, tmp_path, folders):
    for poll_id, abstract in enumerate(["first", "second"]):
        write_landing_page(
            spark, folders[0], poll_id, *[{"_id": "a", "abstract": abstract}] * 15_000
        )
        fresh_db = Database(spark, tmp_path / abstract)
        editions.start_editions(fresh_db, *folders).awaitTermination()
    history = collect_sorted_tuples(
        editions.read_editions(fresh_db), "edition_no", "abstract", "num_deliveries"
    )
    assert history == [(1, "first", 15_000), (2, "second", 15_000)]


def test_edition_tracking_converts_only_two_string_columns_to_pandas(spark, tmp_path):
    plan_node = (
        editions.track_edition_changes(read_page_stream(spark, str(tmp_path)))
        ._jdf.queryExecution()
        .analyzed()
    )
    while plan_node.nodeName() != "FlatMapGroupsInPandasWithState":
        plan_node = plan_node.child()
    assert (
        plan_node.child().schema().simpleString() == "struct<_id:string,bundle:string>"
    )


def test_editions_preserve_special_characters_and_count_pages_with_null_id_or_timestamp(
    spark, results, folders
):
    # Synthetic text with characters that require JSON escaping.
    special_text = 'a "quote", \\n \\u00e9 \\\n\r\0\u2028 e\u0301 \U0001f4f0 '
    write_landing_page(
        spark,
        folders[0],
        2**62 + 1,
        {"_id": special_text, "abstract": "null"},
        {"_id": "b"},
    )
    write_landing_page(
        spark,
        folders[0],
        2**62,
        {"_id": None},
        {"_id": ""},
        *[{"_id": special_text, "abstract": special_text}] * 2,
        {"_id": special_text},
    )
    write_landing_page(spark, folders[0], None, {"_id": "b"}, {"_id": "b"})
    editions.start_editions(results, *folders).awaitTermination()
    assert collect_sorted_tuples(
        editions.read_editions(results),
        "_id",
        "edition_no",
        "abstract",
        "num_deliveries",
    ) == [
        (special_text, 1, special_text, 2),
        (special_text, 2, None, 1),
        (special_text, 3, "null", 1),
        ("b", 1, None, 3),
    ]


def test_monthly_counts_are_correct_when_interleaved_with_daily_load(
    spark, store, results, folders
):
    for poll_id, article_ids in enumerate(["a", "ab", "bc"]):
        write_landing_page(
            spark,
            folders[0],
            poll_id,
            *({"_id": article_id} for article_id in article_ids),
        )
        start_daily_load(store, folders[0], f"{folders[1]}/load").awaitTermination()
        totals.start_articles_by_month(
            store, results, folders[0], f"{folders[1]}/count"
        ).awaitTermination()
    assert collect_sorted_tuples(results.read("live_articles_by_month")) == [
        (None, 1, 2, store.read("articles").count())
    ]


def test_new_checkpoint_rebuilds_output_table(spark, results, awkward_dir, folders):
    read_deliveries(spark, awkward_dir, "daily_pages").repartition(5).write.parquet(
        folders[0]
    )
    for checkpoint in ("one", "two"):
        totals.start_section_counts(
            results, folders[0], f"{folders[1]}/{checkpoint}"
        ).awaitTermination()
    expected = run_duckdb_sql(awkward_dir, totals_sql.STREAM_DAILY_SECTION_COUNTS)
    assert_same_rows(results.read("daily_section_counts"), expected)


def test_failed_polls_are_quarantined_unmodified(spark, awkward_dir, tmp_path):
    replay_feed(
        spark, awkward_dir, partial(totals.start_quarantine, spark, str(tmp_path))
    )
    failed_polls_sql = f"WITH {FEED_CTE} SELECT * FROM daily_pages WHERE poll_id IN (SELECT poll_id FROM polls WHERE docs IS NULL)"
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), run_duckdb_sql(awkward_dir, failed_polls_sql)
    )


def test_daily_load_resumes_from_failed_batch(spark, store, folders):
    write_landing_page(
        spark,
        folders[0],
        1,
        {"_id": "a", "abstract": "first"},
        {"_id": "a", "abstract": "same page"},
    )
    start_daily_load(store, *folders).awaitTermination()
    write_landing_page(
        spark,
        folders[0],
        2,
        {"_id": "a", "abstract": "revised"},
        {"_id": "b", "pub_date": "1999-01-01T00:00:00Z"},
    )
    with pytest.raises(StreamingQueryException, match="LoadStopped"):
        start_daily_load(FaultInjectingStore(store, 3), *folders).awaitTermination()
    assert (store.read("articles").count(), store.read("article_facts").count()) == (
        2,
        2,
    )
    assert len(store.batches("article_facts")) == 1

    write_landing_page(
        spark, folders[0], 3, {"_id": "c"}, {"_id": "b", "abstract": "revised"}
    )
    resumed_query = start_daily_load(store, *folders)
    resumed_query.awaitTermination()
    assert [progress["batchId"] for progress in resumed_query.recentProgress] == [1, 2]
    assert collect_sorted_tuples(store.read("articles"), "_id", "abstract") == [
        ("a", "first"),
        ("b", None),
        ("c", None),
    ]
    assert collect_sorted_tuples(store.read("article_facts")) == [
        ("a", 1, 1),
        ("b", 1, 2),
        ("c", 1, 3),
    ]
    require_integrity(store)


def test_max_bytes_per_batch_splits_backlog_in_arrival_order(spark, store, folders):
    write_landing_page(spark, folders[0], 1, {"_id": "a", "abstract": "first"})
    write_landing_page(
        spark, folders[0], 2, {"_id": "a", "abstract": "revised"}, {"_id": "b"}
    )
    start_daily_load(store, *folders, max_bytes_per_batch=1).awaitTermination()
    assert len(store.loads()) == 2
    assert collect_sorted_tuples(store.read("articles"), "_id", "abstract") == [
        ("a", "first"),
        ("b", None),
    ]


def test_large_page_and_keyword_list_are_not_truncated(spark, results, folders):
    size = 60_000
    tagged_document = {"_id": "0", "keywords": [{"value": str(n)} for n in range(size)]}
    write_landing_page(
        spark, folders[0], 1, tagged_document, *({"_id": str(n)} for n in range(size))
    )
    totals.start_feed_health(
        results, folders[0], f"{folders[1]}/health"
    ).awaitTermination()
    totals.start_top_keywords(
        results, folders[0], f"{folders[1]}/keywords"
    ).awaitTermination()
    assert collect_sorted_tuples(
        results.read("feed_health"), "documents", "first_seen"
    ) == [(size + 1, size)]
    assert results.read("feed_top_keywords").count() == size
