"""Evaluate the classifier on held-out articles and report its most informative features."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslake.classifier.model import (
    ALL_FEATURES,
    DESK_PREFIX,
    SMOOTHING,
    NUM_WORD_BUCKETS,
    SectionModel,
    count_tokens,
    fit_from_token_counts,
    is_desk_token,
    predict_section,
    save_classifier,
    count_articles_per_section,
    hash_bucket_sql,
)
from newslake.classifier.scoring import (
    sort_metrics,
    classification_metrics,
    get_articles_with_sections,
)
from newslake.operators.cleaning import empty_dataframe, union_batches
from newslake.operators.ranking import top_n_per_group
from newslake.plans import views
from newslake.session import run_concurrently
from newslake.sources.database import Database
from newslake.sources.folders import Scratch, materialize
from newslake.sources.store import Store

DEFAULT_CUTOFF = datetime(2023, 1, 1, tzinfo=UTC)
FEATURE_SETS = {"none": (), "desk": ("desk",), "text": ("text",), "all": ALL_FEATURES}


def _labeled_articles(store: Store) -> DataFrame:
    return get_articles_with_sections(store).where(F.isnotnull("section_name"))


def _split_by_date(
    articles: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split articles into those published before ``cutoff`` and those on or after it. Null dates are excluded."""
    return articles.where(F.col("pub_date") < cutoff), articles.where(
        F.col("pub_date") >= cutoff
    )


def classifier_holdout(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on articles before ``cutoff`` and return per-section precision and recall on those from ``cutoff`` on."""
    train_df, test_df = _split_by_date(
        _labeled_articles(Store(spark, data_dir)), cutoff
    )
    counts = count_tokens(train_df)
    confusion = (
        predict_section(fit_from_token_counts(counts), test_df)
        .groupBy("section_name", "predicted_section_name")
        .count()
    )
    section_counts = union_batches(
        [
            counts.where(is_desk_token()).selectExpr(
                "section_name", "occurrences as train_count"
            ),
            confusion.selectExpr("section_name", "count as test_count"),
            confusion.selectExpr(
                "predicted_section_name as section_name",
                "count as predicted_count",
                "if(section_name = predicted_section_name, count, 0) as correct_count",
            ),
        ]
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in section_counts.columns[1:]
    )
    return (
        section_counts.groupBy("section_name")
        .agg(*totals)
        .withColumns(
            {
                "precision": F.try_divide("correct_count", "predicted_count"),
                "recall": F.try_divide("correct_count", "test_count"),
            }
        )
    )


def classifier_confusion(
    spark: SparkSession, data_dir: str, folds: int = 3
) -> DataFrame:
    """Compute the confusion matrix using k-fold cross-validation over all labeled articles.

    Folds are assigned by hashing the article id, so they are deterministic across runs.
    """
    labeled = _labeled_articles(Store(spark, data_dir))
    articles = materialize(
        labeled.withColumn("fold", F.pmod(F.xxhash64("_id"), F.lit(folds))).drop("_id")
    )
    counts = count_tokens(articles, by=["fold"])

    def predict_fold(fold: int) -> DataFrame:
        in_fold = F.col("fold") == fold
        return predict_section(
            fit_from_token_counts(counts.where(~in_fold)), articles.where(in_fold)
        )

    return (
        union_batches(
            run_concurrently(
                spark, [partial(predict_fold, fold) for fold in range(folds)]
            )
        )
        .groupBy("section_name", "predicted_section_name")
        .agg(F.count("*").alias("num_articles"))
        .withColumn(
            "section_total",
            F.sum("num_articles").over(Window.partitionBy("section_name")),
        )
    )


def select_best_feature_set(
    store: Store, results: Database, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train one model per feature set on articles before ``cutoff`` and save the one with the best holdout accuracy.

    Returns one row per feature set, or no rows if the training or test set is empty.
    """
    spark = store.spark
    report = empty_dataframe(
        spark,
        "features string, train_count bigint, test_count bigint, accuracy double, chosen boolean",
    )
    with Scratch(spark) as scratch:
        train_df, test_df = _split_by_date(_labeled_articles(store), cutoff)
        counts, test_df = run_concurrently(
            spark, [partial(count_tokens, train_df), partial(scratch.save, test_df)]
        )
        train_count = sum(count_articles_per_section(counts).values())
        test_count = test_df.count()
        if not (train_count and test_count):
            return report

        def run_trial(features: tuple[str, ...]) -> tuple[SectionModel, float]:
            model = fit_from_token_counts(counts, features)
            correct = F.count_if(
                F.col("section_name") == F.col("predicted_section_name")
            )
            return (
                model,
                predict_section(model, test_df).agg(correct).first()[0] / test_count,
            )

        trials = dict(
            zip(
                FEATURE_SETS,
                run_concurrently(
                    spark, [partial(run_trial, f) for f in FEATURE_SETS.values()]
                ),
            )
        )
    best = max(trials, key=lambda name: trials[name][1])
    save_classifier(results, trials[best][0])
    rows = [
        (name, train_count, test_count, accuracy, name == best)
        for name, (_, accuracy) in trials.items()
    ]
    return spark.createDataFrame(rows, report.schema)


def classifier_feature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout accuracy of the majority-class baseline and of models using the desk, the text or both."""
    return select_best_feature_set(Store(spark, data_dir), Database.temporary(spark))


def desk_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for a baseline that predicts each desk's most frequent section."""
    store = Store(spark, data_dir)
    facts = (
        views.facts_with_sections(store)
        .where(F.isnotnull("section_name"))
        .join(views.articles(store), "article_id")
    )
    desk_window = Window.partitionBy("news_desk").orderBy(
        F.desc("count"), "section_name"
    )
    counts = facts.groupBy("news_desk", "section_name").count()
    predictions = counts.withColumn("guess", F.first("section_name").over(desk_window))
    return sort_metrics(classification_metrics(predictions, "guess", F.col("count")))


def classifier_telling_features(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    word_slots: int = NUM_WORD_BUCKETS,
) -> DataFrame:
    """Return the most informative words and desks for each section, computed from all labeled articles.

    ``log_likelihood`` is the model's weight for the feature's hash bucket in the section, and ``log_odds`` is that
    weight minus the bucket's weight in all other sections combined. Features are ranked by ``evidence``, the log
    odds times the feature's own share of the section's tokens. This keeps rare words and hash collisions from
    outranking features that determine many predictions.
    """
    counts = count_tokens(_labeled_articles(Store(spark, data_dir))).withColumn(
        "slot", F.expr(hash_bucket_sql(word_slots))
    )
    total_tokens, num_buckets = counts.agg(
        F.sum("occurrences"), F.count_distinct("slot")
    ).first()
    section_totals = counts.groupBy("section_name").agg(
        F.sum("occurrences").alias("section_tokens")
    )

    section_count = F.sum("occurrences").over(
        Window.partitionBy("slot").orderBy("section_name").rangeBetween(0, 0)
    )
    rest_count = F.sum("occurrences").over(Window.partitionBy("slot")) - section_count
    section_log_prob = F.log(
        (section_count + SMOOTHING)
        / (F.col("section_tokens") + SMOOTHING * num_buckets)
    )
    rest_log_prob = F.log(
        (rest_count + SMOOTHING)
        / (total_tokens - F.col("section_tokens") + SMOOTHING * num_buckets)
    )
    weights = counts.join(section_totals, "section_name").select(
        "section_name",
        F.when(is_desk_token(), "desk").otherwise("word").alias("feature_kind"),
        F.regexp_replace("token", f"^{DESK_PREFIX}", "").alias("feature"),
        "occurrences",
        section_log_prob.alias("log_likelihood"),
        (section_log_prob - rest_log_prob).alias("log_odds"),
        (
            (section_log_prob - rest_log_prob)
            * F.col("occurrences")
            / F.col("section_tokens")
        ).alias("evidence"),
    )
    informative = weights.where(F.col("log_odds") > 0)
    return top_n_per_group(
        informative,
        ["section_name", "feature_kind"],
        [F.desc("evidence"), "feature"],
        limit,
        "feature_place",
    )
