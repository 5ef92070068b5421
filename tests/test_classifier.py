"""Tests for the section classifier: exact counts and metrics, and accuracy on held-out articles."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from random import Random

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, SQLTransformer, StringIndexer

from newslake.classifier import evaluation, model, scoring
from newslake.classifier.evaluation_sql import SECTIONED_ARTICLES
from newslake.jobs.sequences import month_end_run
from newslake.jobs.sequences_sql import MONTH_END_COUNTS
from newslake.plans.reports_sql import TRAINING_ROWS
from newslake.session import run_concurrently
from newslake.sources.folders import materialize
from newslake.sources.store import Store
from newslake.streaming.alerts import stream_predict_sections
from newslake.streaming.alerts_sql import UNSTORED_FEED_ARTICLES
from tests.support import (
    assert_same_rows,
    make_df,
    get_metric_values,
    collect_dicts,
    run_duckdb_sql,
    collect_sorted_tuples,
    write_tables,
)

FEATURES_SCHEMA = (
    "section_name string, abstract string, lead_paragraph string, news_desk string"
)
LABELLED_TRAINING_ROWS = f"SELECT _id, section_name, news_desk FROM ({TRAINING_ROWS}) WHERE section_name NOT NULL"


def count_labels(data_dir: str, condition: str = "true") -> Counter:
    rows = run_duckdb_sql(
        data_dir,
        f"FROM ({SECTIONED_ARTICLES}) WHERE section_name NOT NULL AND {condition}",
    )
    return Counter(row["section_name"] for row in rows)


def count_labels_by_cutoff(data_dir: str) -> list[Counter]:
    return [
        count_labels(data_dir, f"pub_date {op} TIMESTAMPTZ '2023-01-01 00:00:00+00'")
        for op in ("<", ">=")
    ]


@pytest.mark.parametrize("features", [("text",), ("desk",), model.ALL_FEATURES])
def test_training_on_aggregated_counts_matches_mllib_pipeline(
    spark, awkward_dir, features
):
    articles = scoring.get_articles_with_sections(Store(spark, awkward_dir)).where(
        "section_name is not null"
    )
    reference_pipeline = Pipeline(
        stages=[
            SQLTransformer(
                statement=f"SELECT *, {model.tokens_sql(features)} AS tokens FROM __THIS__"
            ),
            CountVectorizer(inputCol="tokens", outputCol="features"),
            StringIndexer(
                inputCol="section_name",
                outputCol="label",
                stringOrderType="alphabetAsc",
            ),
            NaiveBayes(smoothing=model.SMOOTHING),
        ]
    )
    expected = dict(
        reference_pipeline.fit(articles)
        .transform(articles)
        .select("_id", "probability")
        .collect()
    )
    for row in collect_dicts(
        model.predict_section(model.train_classifier(articles, features), articles)
    ):
        assert [prob for _, prob in row["probabilities"]] == pytest.approx(
            list(expected.pop(row["_id"]))
        )
    assert not expected


def test_reloaded_model_scores_edge_case_rows_and_ignores_labels(spark, results):
    train_rows = [
        ("Sports", "late goal", None, ""),
        ("", "new play", "stage", None),
        (None, "goal", "goal", "Metro"),
    ]
    model.save_classifier(
        results, model.train_classifier(make_df(spark, FEATURES_SCHEMA, train_rows))
    )
    test_rows = [("", "GOAL!", None, "New"), ("Unknown", "GOAL!", None, "New")]
    test_rows += [(None, None, None, None), (None, "", "Stage", "")]
    predictions = model.predict_section(
        model.load_classifier(results), make_df(spark, FEATURES_SCHEMA, test_rows)
    )
    scored = collect_dicts(predictions.orderBy("abstract", ascending=False))
    assert [
        row["predicted_section_name"] for row in scored if row["abstract"] is not None
    ] == ["Sports", "Sports", ""]
    assert scored[0]["probabilities"] == scored[1]["probabilities"]
    assert all(
        sum(dict(row["probabilities"]).values()) == pytest.approx(1) for row in scored
    )


def test_single_class_is_always_predicted_and_retraining_overwrites_results(
    spark, results
):
    scoring.retrain_and_score(
        results, make_df(spark, FEATURES_SCHEMA, [("Old", "text", None, None)])
    )
    scoring.retrain_and_score(
        results, make_df(spark, FEATURES_SCHEMA, [('The "Arts"', None, None, None)] * 2)
    )
    assert (
        collect_sorted_tuples(
            results.read(scoring.PREDICTIONS_TABLE),
            "predicted_section_name",
            "probability",
        )
        == [("The Arts", 1.0)] * 2
    )
    assert collect_sorted_tuples(results.read(scoring.METRICS_TABLE)) == [
        ('The "Arts"', 2, 2, 0, 100.0)
    ]


def test_metrics_count_null_predictions_as_incorrect_and_round_half_up(spark):
    rows = (
        [("A", "A"), ("A", "B"), ("A", None)] + [("B", "B")] * 23 + [("B", "A")] * 137
    )
    metrics = scoring.classification_metrics(
        make_df(spark, "section_name string, guess string", rows), "guess"
    )
    assert collect_sorted_tuples(metrics) == [
        ("A", 3, 1, 2, 33.33),
        ("B", 160, 23, 137, 14.38),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_every_training_row_gets_a_consistent_prediction(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    predictions = scoring.predict_sections(spark, data_dir)
    train_rows = run_duckdb_sql(data_dir, LABELLED_TRAINING_ROWS)
    assert train_rows
    assert_same_rows(predictions.select("_id", "section_name", "news_desk"), train_rows)
    sections = {row["section_name"] for row in train_rows}
    for row in collect_dicts(predictions):
        probs = dict(row["probabilities"])
        top_section = max(probs, key=probs.get)
        assert set(probs) == sections and sum(probs.values()) == pytest.approx(
            1, abs=1e-6
        )
        assert row["predicted_section_name"] == top_section.replace('"', "")
        assert row["probability"] == float(
            Decimal(str(probs[top_section])).quantize(Decimal("0.001"), ROUND_HALF_UP)
        )


def test_training_error_is_at_most_half_of_majority_baseline(spark, sample_dir):
    metrics = collect_dicts(scoring.classify_sections(spark, sample_dir))
    label_counts = Counter(
        row["section_name"]
        for row in run_duckdb_sql(sample_dir, LABELLED_TRAINING_ROWS)
    )
    assert {row["group_name"]: row["actual_count"] for row in metrics} == label_counts
    assert (
        sum(row["incorrect_predictions"] for row in metrics)
        <= (label_counts.total() - max(label_counts.values())) / 2
    )
    assert metrics == sorted(metrics, key=lambda row: -row["correct_predictions"])


def test_month_end_run_trains_on_updated_store(
    spark, sample_dir, awkward_dir, empty_dir
):
    data_dirs = [sample_dir, awkward_dir, empty_dir]
    summaries = run_concurrently(
        spark, [partial(month_end_run, spark, data_dir) for data_dir in data_dirs]
    )
    for summary, data_dir in zip(summaries, data_dirs):
        assert_same_rows(
            summary.drop("correct_predictions"),
            run_duckdb_sql(data_dir, MONTH_END_COUNTS),
        )
    train_counts, correct_counts = zip(
        *collect_sorted_tuples(summaries[0], "training_rows", "correct_predictions")
    )
    assert (
        sum(train_counts) - sum(correct_counts)
        <= (sum(train_counts) - max(train_counts)) / 2
    )


def test_temporal_holdout_beats_majority_baseline(spark, sample_dir):
    rows = collect_dicts(evaluation.classifier_holdout(spark, sample_dir))
    train_counts, test_counts = count_labels_by_cutoff(sample_dir)
    assert {
        row["section_name"]: (row["train_count"], row["test_count"]) for row in rows
    } == {
        name: (train_counts[name], test_counts[name])
        for name in train_counts | test_counts
    }
    assert sum(row["predicted_count"] for row in rows) == test_counts.total()
    assert (
        sum(row["correct_count"] for row in rows)
        >= test_counts[max(train_counts, key=train_counts.get)]
        + 0.2 * test_counts.total()
    )
    for row in rows:
        assert row["precision"] == (
            row["correct_count"] / row["predicted_count"]
            if row["predicted_count"]
            else None
        )
        assert row["recall"] == (
            row["correct_count"] / row["test_count"] if row["test_count"] else None
        )


def test_cross_validation_predicts_every_article_once(spark, sample_dir):
    label_counts = count_labels(sample_dir)
    scored_counts = Counter()
    num_correct = 0
    for section, prediction, num_articles, total in collect_sorted_tuples(
        evaluation.classifier_confusion(spark, sample_dir)
    ):
        assert prediction in label_counts and total == label_counts[section]
        scored_counts[section] += num_articles
        num_correct += num_articles * (section == prediction)
    assert scored_counts == label_counts
    assert num_correct >= max(label_counts.values()) + 0.2 * label_counts.total()


def test_cross_validation_has_no_data_leakage(spark, tmp_path):
    """Each article has a unique word and a random section, so only data leakage could beat chance."""
    rng = Random(2)
    data_dir = write_tables(
        tmp_path,
        articles=[{"_id": str(n), "abstract": f"word{n} " * 5} for n in range(400)],
        sections=[{"section_id": n, "section_name": f"S{n}"} for n in range(4)],
        article_facts=[
            {"article_id": str(n), "section_id": rng.randrange(4)} for n in range(400)
        ],
    )
    confusion = collect_sorted_tuples(evaluation.classifier_confusion(spark, data_dir))
    assert (
        sum(
            num_articles
            for section, prediction, num_articles, _ in confusion
            if section == prediction
        )
        < 150
    )


def test_feature_sets_beat_baseline_and_best_model_is_saved(spark, results, sample_dir):
    rows = {
        row["features"]: row
        for row in collect_dicts(
            evaluation.select_best_feature_set(Store(spark, sample_dir), results)
        )
    }
    train_counts, test_counts = count_labels_by_cutoff(sample_dir)
    baseline_accuracy = (
        test_counts[max(train_counts, key=train_counts.get)] / test_counts.total()
    )
    assert {(row["train_count"], row["test_count"]) for row in rows.values()} == {
        (train_counts.total(), test_counts.total())
    }
    assert (
        rows["none"]["accuracy"]
        == baseline_accuracy
        < min(rows["desk"]["accuracy"], rows["text"]["accuracy"])
    )
    assert rows["all"]["accuracy"] >= baseline_accuracy + 0.2
    [chosen] = [row for row in rows.values() if row["chosen"]]
    test_df = scoring.get_articles_with_sections(Store(spark, sample_dir)).where(
        "pub_date >= timestamp '2023-01-01 00:00:00Z'"
    )
    correct_df = model.predict_section(model.load_classifier(results), test_df).where(
        "section_name = predicted_section_name"
    )
    assert (
        correct_df.count() / test_counts.total()
        == chosen["accuracy"]
        == max(row["accuracy"] for row in rows.values())
    )


def test_featureless_model_predicts_majority_class_and_breaks_ties_by_name(spark):
    articles = make_df(
        spark,
        FEATURES_SCHEMA,
        [(name, None, None, None) for name in ["A", *["\U0001f4f0", "\uffee"] * 2]],
    )
    predictions = model.predict_section(
        model.train_classifier(articles, features=()), articles
    )
    assert set(collect_sorted_tuples(predictions, "predicted_section_name")) == {
        ("\uffee",)
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_every_unlabelled_article_gets_a_suggested_section(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    suggestions = scoring.suggest_missing_sections(spark, data_dir)
    reasons_sql = f"SELECT _id, if(has_section, 'blank_name', 'no_section') AS reason FROM ({SECTIONED_ARTICLES})"
    assert_same_rows(
        suggestions.select("_id", "reason"),
        run_duckdb_sql(data_dir, f"{reasons_sql} WHERE section_name IS NULL"),
    )
    known_labels = count_labels(data_dir)
    assert all(
        row["predicted_section_name"] in known_labels and 0 < row["probability"] <= 1
        for row in collect_dicts(suggestions)
    )


def test_stream_scores_each_article_once_and_beats_baseline(spark, sample_dir):
    scored = stream_predict_sections(spark, sample_dir)
    assert_same_rows(
        scored.select("_id", "poll_id", "section_name"),
        run_duckdb_sql(sample_dir, UNSTORED_FEED_ARTICLES),
    )
    [(majority_label, _)] = count_labels(sample_dir).most_common(1)
    pairs = collect_sorted_tuples(scored, "section_name", "predicted_section_name")
    assert sum(label == prediction for label, prediction in pairs) >= sum(
        label == majority_label for label, _ in pairs
    ) + 0.2 * len(pairs)


@pytest.mark.parametrize("word_slots", [model.NUM_WORD_BUCKETS, 100])
def test_top_feature_log_likelihoods_match_model_weights(spark, sample_dir, word_slots):
    classifier = model.train_classifier(
        scoring.get_articles_with_sections(Store(spark, sample_dir)),
        word_slots=word_slots,
    )
    log_floors = dict(zip(classifier.sections, classifier.log_floors))
    weights = {
        (row["section_name"], row["slot"]): row["weight"]
        for row in collect_dicts(classifier.weights)
    }
    top_features = evaluation.classifier_telling_features(
        spark, sample_dir, word_slots=word_slots
    )
    tokens = top_features.selectExpr(
        "*", f"if(feature_kind = 'desk', '{model.DESK_PREFIX}', '') || feature as token"
    )
    rows = collect_dicts(
        tokens.selectExpr("*", f"{model.hash_bucket_sql(word_slots)} as slot")
    )
    assert {row["section_name"] for row in rows} == set(classifier.sections)
    for row in rows:
        expected = (
            log_floors[row["section_name"]] + weights[row["section_name"], row["slot"]]
        )
        assert row["log_likelihood"] == pytest.approx(expected)


def test_rare_words_and_desks_are_retained_with_large_vocabulary(spark):
    words_sql = "array_join(transform(sequence(1, 1000), n -> 'w' || (id % 600 * 1000 + n)), ' ')"
    large_df = spark.range(1200).selectExpr("'Large'", words_sql, "null", "'Metro'")
    small_df = make_df(
        spark,
        FEATURES_SCHEMA,
        [("Small", "quoits skittles boules croquet", None, "Lawn")],
    )
    classifier = model.train_classifier(small_df.union(large_df))
    assert classifier.weights.where("slot < 0").select("slot").distinct().count() == 2
    scored = model.predict_section(classifier, small_df.union(large_df.limit(3)))
    assert collect_sorted_tuples(scored, "section_name", "predicted_section_name") == [
        ("Large",) * 2
    ] * 3 + [("Small",) * 2]


def test_broadcast_limit_does_not_affect_probabilities(spark, awkward_dir):
    articles = materialize(
        scoring.get_articles_with_sections(Store(spark, awkward_dir))
    )
    classifier = model.train_classifier(articles)
    expected, *limited_results = (
        dict(
            model.predict_section(classifier, articles, limit)
            .select("_id", "probabilities")
            .collect()
        )
        for limit in (10**6, 8 * classifier.slots, 0)
    )
    assert len(expected) == articles.count()
    assert all(
        actual[article_id] == pytest.approx(probs)
        for actual in limited_results
        for article_id, probs in expected.items()
    )


def test_large_model_stays_sparse_and_respects_broadcast_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    words_sql = (
        "array_join(transform(sequence(1, 1000), n -> 'w' || (id * 1000 + n)), ' ')"
    )
    articles = make_df(spark, FEATURES_SCHEMA, []).union(
        spark.range(600).selectExpr("'S' || id % 200", words_sql, "'the'", "null")
    )
    classifier = model.train_classifier(articles, word_slots=1 << 30)
    assert (
        len(classifier.sections) == 200
        and classifier.slots > 500_000
        and classifier.weights.count() < 3 * classifier.slots
    )

    correct_df = model.predict_section(classifier, articles, 10_000).where(
        "section_name = predicted_section_name"
    )
    assert len(correct_df.collect()) == 600
    assert (
        0
        < max(get_metric_values(correct_df, "BroadcastExchange", "numOutputRows"))
        <= 10_000
    )


@pytest.mark.parametrize("limit", [10**6, 500])
def test_scoring_does_not_shuffle_per_section_sums(spark, configure, limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    num_articles, num_sections = 3000, 100
    texts = spark.range(num_articles).selectExpr(
        f"'S' || id % {num_sections}", "'the word' || id", "null", "null"
    )
    articles = materialize(make_df(spark, FEATURES_SCHEMA, []).union(texts))
    scored = model.predict_section(
        model.train_classifier(articles, word_slots=1 << 30), articles, limit
    )
    assert (
        sum(row.section_name == row.predicted_section_name for row in scored.collect())
        == num_articles
    )
    assert (
        sum(get_metric_values(scored, "Exchange", "dataSize"))
        < num_articles * num_sections * 8 / 1.5
    )


@pytest.mark.parametrize(
    "query",
    [
        scoring.classify_sections,
        scoring.predict_sections,
        scoring.suggest_missing_sections,
        evaluation.classifier_holdout,
        evaluation.classifier_confusion,
        evaluation.classifier_feature_comparison,
        evaluation.classifier_telling_features,
        stream_predict_sections,
    ],
    ids=lambda query: query.__name__,
)
def test_no_labelled_data_returns_empty_result_with_same_schema(
    spark, tmp_path, awkward_dir, query
):
    result_df = query(
        spark, write_tables(tmp_path, articles=[{"_id": "a", "abstract": "No section"}])
    )
    assert result_df.isEmpty()
    assert result_df.dtypes == query(spark, awkward_dir).dtypes
