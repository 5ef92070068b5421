"""Jobs that train the classifier, store its predictions and compute per-section metrics."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.classifier.model import (
    SectionModel,
    load_classifier,
    predict_section,
    save_classifier,
    train_classifier,
)
from newslake.functions.text import is_filled
from newslake.operators.sizing import repartition_small_scan
from newslake.plans import views
from newslake.plans.reports import classification_input, training_rows
from newslake.session import run_concurrently
from newslake.sources.database import Database
from newslake.sources.folders import Scratch
from newslake.sources.store import Store

PREDICTIONS_TABLE = "classifications_results"
METRICS_TABLE = "classifications_metrics"


def get_articles_with_sections(store: Store) -> DataFrame:
    """Return one row per stored article with its date, text, section name and desk.

    ``section_name`` is null unless the article is labeled, meaning it has a section with a non-empty name.
    """
    sections = views.article_sections(store).withColumn("has_section", F.lit(True))
    texts = repartition_small_scan(
        views.articles(store, "pub_date", "abstract", "lead_paragraph")
    )
    articles = texts.join(sections, "article_id", "left")
    label = F.when(is_filled("section_name"), F.col("section_name"))
    return (
        articles.withColumn("section_name", label)
        .withColumnRenamed("article_id", "_id")
        .fillna(False)
    )


def format_predictions(scored: DataFrame) -> DataFrame:
    """Format predictions for output: strip double quotes from the name and round the probability to three decimals.

    ``predicted_label`` keeps the original name for comparison with the true label.
    """
    return scored.withColumn(
        "predicted_label", F.col("predicted_section_name")
    ).withColumns(
        {
            "predicted_section_name": F.replace("predicted_label", F.lit('"')),
            "probability": F.round("probability", 3),
        }
    )


def classification_metrics(
    scored: DataFrame, prediction_col: str, rows: Column | None = None
) -> DataFrame:
    """Count correct and incorrect predictions per true section. Null predictions count as incorrect.

    ``rows`` is the number of rows each input row represents. ``accuracy`` is a percentage, rounded half up to two
    decimals using integer arithmetic so that exact halves round correctly.
    """
    rows = F.lit(1) if rows is None else rows
    correct = F.when(F.col("section_name") == F.col(prediction_col), rows).otherwise(0)
    return (
        scored.groupBy(F.col("section_name").alias("group_name"))
        .agg(
            F.sum(rows).alias("actual_count"),
            F.sum(correct).alias("correct_predictions"),
        )
        .selectExpr(
            "*",
            "actual_count - correct_predictions as incorrect_predictions",
            "((20000 * correct_predictions + actual_count) div (2 * actual_count)) / 100 as accuracy",
        )
    )


def sort_metrics(metrics: DataFrame) -> DataFrame:
    """Sort metrics for display, by correct predictions descending and then by group name."""
    return metrics.orderBy(F.desc("correct_predictions"), "group_name")


def retrain(results: Database, train_df: DataFrame) -> SectionModel | None:
    """Train and save a model. If there are no labeled rows, save nothing and return ``None``."""
    model = train_classifier(train_df)
    if model:
        save_classifier(results, model)
    return model


def store_predictions(
    results: Database, model: SectionModel | None, rows: DataFrame
) -> DataFrame:
    """Overwrite the predictions table with the labeled rows and the model's predictions for them."""
    return results.replace(
        PREDICTIONS_TABLE,
        format_predictions(
            predict_section(model, rows.where(F.isnotnull("section_name")))
        ),
    )


def retrain_and_score(results: Database, train_df: DataFrame) -> DataFrame:
    """Retrain, overwrite the saved model, its training-set predictions and their metrics, and return the metrics."""
    model = train_classifier(train_df)
    save_tasks = [partial(save_classifier, results, model)] if model else []
    predictions, *_ = run_concurrently(
        results.spark,
        [partial(store_predictions, results, model, train_df), *save_tasks],
    )
    return results.replace(
        METRICS_TABLE, classification_metrics(predictions, "predicted_label")
    )


def classify_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the training table, score that same table, and return the metrics per section."""
    with Scratch(spark) as scratch:
        train_df = repartition_small_scan(
            scratch.save(classification_input(Store(spark, data_dir)))
        )
        return sort_metrics(retrain_and_score(Database.temporary(spark), train_df))


def predict_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then return each training row with its prediction and per-section probabilities."""
    results = Database.temporary(spark)
    with Scratch(spark) as scratch:
        train_df = repartition_small_scan(
            scratch.save(training_rows(Store(spark, data_dir)))
        )
        saved_model = retrain(results, train_df) and load_classifier(results)
        return store_predictions(results, saved_model, train_df).drop(
            "abstract", "lead_paragraph", "predicted_label"
        )


def suggest_missing_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all labeled articles and predict a section for each article whose section is missing or blank."""
    articles = get_articles_with_sections(Store(spark, data_dir))
    scored = predict_section(
        train_classifier(articles), articles.where(F.isnull("section_name"))
    )
    reason = F.when(F.col("has_section"), "blank_name").otherwise("no_section")
    return scored.select(
        "_id", reason.alias("reason"), "predicted_section_name", "probability"
    )
