"""Incrementally update a classifier of all labeled articles after each load, instead of retraining it.

Naive Bayes counts are additive, so each update subtracts the old counts of the articles affected by a load and adds
their current counts. The saved model is labeled with a watermark of the store data it covers, so an interrupted job
can safely be rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.classifier.model import (
    SectionModel,
    load_classifier,
    revise_classifier,
    train_classifier,
)
from newslake.classifier.scoring import get_articles_with_sections
from newslake.jobs.monthly import load_archive_documents, read_recorded_documents
from newslake.operators.cleaning import empty_dataframe, union_batches
from newslake.operators.deltas import Growth
from newslake.operators.keys import push_down_batch_filter
from newslake.sources.database import Database, folders_added_since, mark_of
from newslake.sources.folders import Scratch
from newslake.sources.store import Store

LIVE_MODEL = "live_section_classifier"
SOURCES = ("articles", "sections", "article_facts")


class _StoreSubset(dict[str, DataFrame]):
    """A subset of rows from the store's tables, exposing the same ``read`` interface for use in views."""

    def read(self, table: str) -> DataFrame:
        return self[table]


def _get_affected_article_ids(
    articles: Growth, sections: Growth, facts: Growth
) -> DataFrame:
    """Return the ``_id`` of each article that is new, has a new fact, or has an existing fact whose section is new."""
    late_section_facts = facts.before.join(sections.added, "section_id", "left_semi")
    fact_article_ids = (
        facts.added.unionByName(late_section_facts)
        .selectExpr("article_id as _id")
        .dropna()
    )
    return articles.added.select("_id").union(fact_article_ids).distinct()


def _apply_increments(
    model: SectionModel, articles: Growth, sections: Growth, facts: Growth
) -> SectionModel | None:
    with Scratch(model.weights.sparkSession) as scratch:
        affected_ids = scratch.save(
            _get_affected_article_ids(articles, sections, facts)
        )
        # Few affected articles predate this load. Find them by id first, so that little or no text has to be read.
        existing_ids = scratch.save(
            articles.before.select("_id").join(affected_ids, "_id", "left_semi")
        )
        articles = articles._replace(
            before=push_down_batch_filter(articles.before, existing_ids, "_id").join(
                existing_ids, "_id", "left_semi"
            )
        )
        facts = facts._replace(
            before=facts.before.join(
                affected_ids.toDF("article_id"), "article_id", "left_semi"
            )
        )
        before = _StoreSubset(
            articles=articles.before,
            sections=sections.before,
            article_facts=facts.before,
        )
        after = _StoreSubset(
            articles=articles.after, sections=sections.after, article_facts=facts.after
        )
        return revise_classifier(
            model,
            forgotten=get_articles_with_sections(before),
            learned=get_articles_with_sections(after),
        )


def update_classifier(store: Store, results: Database) -> SectionModel | None:
    """Apply the loads since the last call to ``live_section_classifier`` and return the updated model.

    The result matches a full retrain on all labeled articles, even when a late-arriving fact or section relabels an
    existing article. The model is trained from scratch on the first call, and after a repair or correction has
    rewritten a table. Nothing is written if there is no new load. If there are no labeled articles, nothing is
    written and ``None`` is returned.
    """
    store.recover()
    folders = {table: store.locations(table) for table in SOURCES}
    watermarks = [
        watermark
        for label in results.batches(LIVE_MODEL)
        for watermark in label.split("-")
    ]
    new_folders = {
        table: folders_added_since(folders[table], watermark)
        for table, watermark in zip(SOURCES, watermarks)
    }
    if not watermarks or None in new_folders.values():
        tables = _StoreSubset(
            {table: store.read_folders(table, folders[table]) for table in SOURCES}
        )
        model = train_classifier(get_articles_with_sections(tables))
    elif any(new_folders.values()):
        increments = (
            store.growth(table, folders[table], new_folders[table]) for table in SOURCES
        )
        model = _apply_increments(load_classifier(results, LIVE_MODEL), *increments)
    else:
        return load_classifier(results, LIVE_MODEL)
    if model:
        results.replace(
            LIVE_MODEL, model.weights, "-".join(map(mark_of, folders.values()))
        )
    return model


def update_section_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the store, load the archive, and incrementally update the model from that load.

    Returns the model's article and word counts per section, before and after the update.
    """
    store = Store(spark, data_dir).working_copy()
    results = Database.temporary(spark)
    before = update_classifier(store, results)
    load_archive_documents(store, read_recorded_documents(spark, data_dir))
    models = {"before": before, "after": update_classifier(store, results)}

    # Every article has exactly one desk token, and only desk tokens hash to negative buckets.
    metric_prefix = F.when(F.col("slot") < 0, "articles_").otherwise("words_")
    weight_dfs = [
        model.weights.withColumn("tally", F.concat(metric_prefix, F.lit(phase)))
        for phase, model in models.items()
        if model
    ]
    combined = union_batches(
        [
            empty_dataframe(
                spark, "section_name string, tally string, occurrences long"
            ),
            *weight_dfs,
        ]
    )
    pivot_values = ["articles_before", "words_before", "articles_after", "words_after"]
    by_section = combined.where(F.isnotnull("section_name")).groupBy("section_name")
    return by_section.pivot("tally", pivot_values).sum("occurrences").fillna(0)
