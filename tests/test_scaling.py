"""Tests for physical plan properties that only matter at scale."""

import json
import re

import pytest
from pyspark.sql import functions as F

from newslake.classifier.model import train_classifier
from newslake.operators import keys, ranking, sizing
from newslake.operators.history import decode_cells, get_undecodable_cells
from newslake.plans import estimates, keywords, reports, views
from newslake.schemas import DELIVERY_TABLES
from newslake.sources.csv_files import split_records
from newslake.sources.deliveries import read_deliveries
from newslake.sources.feed import parse_feed_documents
from newslake.sources.folders import Scratch, materialize
from newslake.sources.store import Store
from newslake.streaming.alerts import start_predictions
from newslake.streaming.daily import start_daily_load
from newslake.streaming.totals import start_articles_by_month
from tests.support import (
    get_final_plan,
    make_df,
    get_metric_values,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with a third of its rows on one key, and lower the AQE thresholds so it counts as skewed."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    return spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) as key", "xxhash64(id) as id"
    )


def test_group_size_uses_skew_join_for_hot_key(skewed):
    assert "skew=true" in get_final_plan(keys.with_group_size(skewed, ["key"], "size"))


def test_article_credits_uses_skew_join_for_hot_author(skewed, store):
    store.replace(
        "article_authors", skewed.selectExpr("key as authorid", "id as articleid")
    )
    store.replace("authors", skewed.selectExpr("key as authorid").distinct())
    assert "skew=true" in get_final_plan(views.article_credits(store))


def test_hot_keyword_uses_skew_join_or_is_preaggregated(
    spark, skewed, store, monkeypatch
):
    store.replace(
        "article_keywords", skewed.selectExpr("key as keyword_id", "id as article_id")
    )
    store.replace(
        "keywords",
        spark.range(5000).selectExpr(
            "id as keyword_id", "1 as keyword_name", "id keyword_value"
        ),
    )
    assert "skew=true" in get_final_plan(views.article_terms(store))

    plans = []
    monkeypatch.setattr(
        estimates,
        "materialize",
        lambda df: plans.append(get_final_plan(df)) or materialize(df),
    )
    assert collect_sorted_tuples(
        estimates.approx_frequent_keywords(spark, store.path)
    ) == [("1", "0", 30_012, 90_000)]
    assert re.search(
        r"Join.*keys=\[keyword_id[^]]*], functions=\[partial_count", plans[0], re.DOTALL
    )


def test_story_groups_prune_term_pairs_with_very_different_frequencies(
    spark, store, monkeypatch
):
    links_df = spark.range(600).selectExpr(
        "id article_id", "explode(array(0, 1 + id % 100, 101 + id % 100)) keyword_id"
    )
    store.replace("article_keywords", links_df)
    store.replace(
        "keywords",
        spark.range(201).selectExpr("id as keyword_id", "id as keyword_value"),
    )
    pair_dfs = []
    original_frequent_pairs = keywords.frequent_pairs

    def spy_frequent_pairs(*args, **kwargs):
        pair_dfs.append(original_frequent_pairs(*args, **kwargs))
        return pair_dfs[-1]

    monkeypatch.setattr(keywords, "frequent_pairs", spy_frequent_pairs)
    assert keywords.keyword_story_groups(spark, store.path).count() == 200
    assert pair_dfs[0].count() == 100


def test_micro_batch_does_not_shuffle_large_store(
    spark, configure, store, results, tmp_path
):
    num_rows = 300_000
    landing_dir = str(tmp_path / "pages")
    columns = ("_id", "authorid", "lastname", "keyword_value")
    stored_df = spark.range(num_rows).selectExpr(
        "id as keyword_id", *(f"md5(string(id)) as {name}" for name in columns)
    )
    for table in ("articles", "authors", "keywords"):
        store.replace(table, stored_df)
    document = {
        "_id": "a",
        "keywords": [{"value": "Rain"}],
        "byline": {"person": [{"lastname": "Lim"}]},
    }
    page = {"poll_id": 1, "body": json.dumps({"response": {"docs": [document]}})}
    model = train_classifier(
        spark.sql(
            "SELECT 'A' section_name, '' abstract, '' lead_paragraph, '' news_desk"
        )
    )
    make_df(spark, DELIVERY_TABLES["daily_pages"], [page]).write.parquet(landing_dir)
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})

    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    streams = [
        (start_predictions, model, store, results),
        (start_articles_by_month, store, results),
    ]
    for start_stream, *args in [*streams, (start_daily_load, store)]:
        query = start_stream(*args, landing_dir, str(tmp_path / start_stream.__name__))
        query.awaitTermination()
        jvm_context.listenerBus().waitUntilEmpty()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(query.runId)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        attempts = map(
            jvm_context.statusStore().lastStageAttempt,
            filter(tracker.getStageInfo, stage_ids),
        )
        assert 0 < max(attempt.shuffleWriteRecords() for attempt in attempts) < 100


def test_groups_are_reduced_before_shuffle(skewed):
    for reduced_df, plan_fragment in (
        (keys.first_per_key(skewed, ["key"], "id"), "partial_min_by"),
        (ranking.top_n_per_group(skewed, ["key"], ["id"], 500), "500, Partial"),
    ):
        assert plan_fragment in get_final_plan(reduced_df).split("Exchange")[-1]


def test_small_batch_does_not_shuffle_large_store(spark, configure):
    stored_df = materialize(
        spark.range(300_000).select(F.md5(F.col("id").cast("string")).alias("_id"))
    )
    batch_df = materialize(stored_df.limit(2).union(spark.sql("SELECT 'new'")))
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    new_df = keys.filter_new_rows(batch_df, stored_df, "_id")
    assert re.search(r"BroadcastHashJoin .* LeftSemi", get_final_plan(new_df))
    assert collect_sorted_tuples(new_df) == [("new",)]


def test_small_batch_key_pushdown_skips_unrelated_files(spark, store):
    store.replace(
        "articles",
        spark.range(200_000, numPartitions=20).selectExpr("md5(string(id)) as _id"),
    )
    batch_df = materialize(
        spark.range(199_999, 200_030, numPartitions=1).selectExpr(
            "md5(string(id)) as _id"
        )
    )
    filtered_df = keys.push_down_batch_filter(store.read("articles"), batch_df, "_id")
    assert len(filtered_df.collect()) == 1
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 20_000
    assert keys.filter_new_rows(batch_df, store.read("articles"), "_id").count() == 30


def test_duplicate_facts_and_links_do_not_cause_join_explosion(spark, tmp_path):
    num_duplicates = 100_000
    data_dir = write_tables(
        tmp_path,
        sections=[{"section_id": 1, "section_name": "World", "news_desk": "Foreign"}],
        authors=[{"authorid": "1", "firstname": "Ada", "lastname": "Lim"}],
        keywords=[{"keyword_id": 1, "keyword_value": "Rain"}],
        article_facts=[{"article_id": "a", "section_id": 1}] * num_duplicates,
        article_authors=[{"articleid": "a", "authorid": "1"}] * num_duplicates,
        article_keywords=[{"article_id": "a", "keyword_id": 1}] * num_duplicates,
    )
    store = Store(spark, data_dir)
    assert collect_sorted_tuples(reports.top_author_per_desk(store)) == [
        ("Foreign", "Ada", "Lim", num_duplicates**2)
    ]
    assert collect_sorted_tuples(reports.section_keywords(store)) == [
        ("World", ["Rain"])
    ]


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (reports.articles_by_month, "pub_date:timestamp"),
        (reports.region_mentions, "abstract:string"),
        (reports.author_stats, "_id:string,word_count:int"),
    ],
    ids=["months", "regions", "authors"],
)
def test_reports_prune_unused_article_columns(spark, sample_dir, report, columns):
    assert f"ReadSchema: struct<{columns}>" in get_final_plan(
        report(Store(spark, sample_dir))
    )


def test_filters_do_not_duplicate_parse_expressions(spark, awkward_dir):
    pages_df, lines_df = (
        read_deliveries(spark, awkward_dir, table)
        for table in ("daily_pages", "export_lines")
    )
    assert (
        get_final_plan(
            parse_feed_documents(pages_df, ["_id"]).where("_id != ''")
        ).count('{"value":')
        == 1
    )
    assert (
        get_final_plan(
            split_records(lines_df, "abcd").where("a != '' and d != ''")
        ).count("regexp_extract_all")
        == 1
    )


def test_history_cells_are_parsed_once_and_only_failures_reach_python_udf(
    spark, sample_dir
):
    plans, udf_row_counts = [], []

    class RecordingScratch(Scratch):
        def save(self, df):
            plans.append(get_final_plan(df))
            udf_row_counts.extend(
                get_metric_values(df, "ArrowEvalPython", "pythonNumRowsReceived")
            )
            return super().save(df)

    history_df = read_deliveries(spark, sample_dir, "archive_rows")
    rejects_df = get_undecodable_cells(
        decode_cells(history_df, ["headline"], RecordingScratch(spark))
    )
    assert "".join([*plans, get_final_plan(rejects_df)]).count('{"value":') == 1
    assert 0 < rejects_df.count() <= sum(udf_row_counts) < 0.05 * history_df.count()


def test_repartitions_only_nontrivial_scans_with_few_files(spark):
    parallelism = spark.sparkContext.defaultParallelism
    texts_df = spark.range(20_000 * parallelism).select(
        F.md5(F.col("id").cast("string")).alias("text")
    )
    single_file_df, multi_file_df, tiny_df = map(
        materialize,
        (texts_df.coalesce(1), texts_df.repartition(parallelism), texts_df.limit(10)),
    )
    assert (
        sizing.repartition_small_scan(single_file_df)
        .groupBy(F.spark_partition_id())
        .count()
        .count()
        == parallelism
    )
    assert sizing.repartition_small_scan(multi_file_df) is multi_file_df
    assert sizing.repartition_small_scan(tiny_df) is tiny_df
