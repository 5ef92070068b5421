"""Test that an incrementally updated classifier matches one trained from scratch on the same rows."""

import pytest

from newslake.classifier import model, updating
from newslake.classifier.scoring import get_articles_with_sections
from newslake.schemas import STORE_TABLES
from newslake.sources.database import Database
from tests.support import (
    commit_load,
    assert_same_rows,
    list_files,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
)

FEATURES_SCHEMA = (
    "section_name string, abstract string, lead_paragraph string, news_desk string"
)


def make_fact_row(article_id: str | None, section_id: int) -> dict:
    return {"article_id": article_id, "section_id": section_id, "highlight_id": 1}


def assert_same_model(actual, expected) -> None:
    assert_same_rows(actual.weights, collect_dicts(expected.weights))
    assert actual.settings == expected.settings


def stop(*_, **__):
    raise InterruptedError


def test_removing_and_adding_rows_matches_full_retrain(spark):
    retained_rows = [
        ("Sports", "late goal", None, "Desk"),
        ("Sports", "late goal", None, None),
    ]
    removed_rows = [
        retained_rows[0],
        ("Gone", "only here", "goal", None),
        (None, "never learned", None, None),
    ]
    added_rows = [("", None, None, None), ("Arts", "Late", "play", "Desk")]
    settings = {"features": ("text",), "word_slots": 64}
    initial_model = model.train_classifier(
        make_df(spark, FEATURES_SCHEMA, retained_rows + removed_rows), **settings
    )
    updated_model = model.revise_classifier(
        initial_model,
        make_df(spark, FEATURES_SCHEMA, removed_rows),
        make_df(spark, FEATURES_SCHEMA, added_rows),
    )
    training_df = make_df(spark, FEATURES_SCHEMA, retained_rows + added_rows)
    assert_same_model(updated_model, model.train_classifier(training_df, **settings))
    assert (
        model.revise_classifier(updated_model, training_df, training_df.limit(0))
        is None
    )


def test_late_arriving_rows_relabel_and_reprocess_only_affected_articles(
    store, results, monkeypatch
):
    assert updating.update_classifier(store, results) is None
    article_ids = ["settled", "refiled", "unfiled", "waiting"]
    commit_load(
        store,
        articles=[
            {"_id": article_id, "abstract": f"{article_id} story"}
            for article_id in article_ids
        ],
        sections=[
            {"section_id": 5, "section_name": "Sports"},
            {"section_id": 6, "section_name": "Gone"},
        ],
        article_facts=[
            make_fact_row("settled", 5),
            make_fact_row("refiled", 6),
            make_fact_row("waiting", 2),
            make_fact_row("new", 5),
        ],
    )
    assert updating.update_classifier(store, results).sections == ("Gone", "Sports")

    commit_load(
        store,
        sections=[{"section_id": 2, "section_name": "Arts"}],
        articles=[{"_id": "new", "abstract": "goal"}],
    )
    commit_load(
        store,
        article_facts=[
            make_fact_row("refiled", 2),
            make_fact_row("unfiled", 5),
            make_fact_row("unfiled", 5),
            make_fact_row(None, 5),
        ],
    )
    captured_ids = {}

    def capture_ids_and_raise(_, **dfs):
        captured_ids.update(
            {
                name: [article_id for [article_id] in collect_sorted_tuples(df, "_id")]
                for name, df in dfs.items()
            }
        )
        stop()

    monkeypatch.setattr(updating, "train_classifier", stop)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(updating, "revise_classifier", capture_ids_and_raise)
        updating.update_classifier(store, results)
    assert captured_ids == {
        "forgotten": article_ids[1:],
        "learned": ["new", *article_ids[1:]],
    }

    updated_model = updating.update_classifier(
        store, Database(results.spark, results.path)
    )
    assert dict(zip(updated_model.sections, updated_model.articles)) == {
        "Arts": 2,
        "Sports": 3,
    }
    files_before = list_files(results.path)
    assert_same_model(
        updating.update_classifier(store, results),
        model.train_classifier(get_articles_with_sections(store)),
    )
    assert list_files(results.path) == files_before


def test_table_overwrite_triggers_full_retrain(spark, store, results):
    section = {"section_id": 1, "section_name": "Sports"}
    commit_load(
        store,
        articles=[{"_id": "a"}],
        sections=[section],
        article_facts=[make_fact_row("a", 1)],
    )
    updating.update_classifier(store, results)
    store.replace(
        "sections",
        make_df(spark, STORE_TABLES["sections"], [section | {"section_name": "Games"}]),
    )
    updating.update_classifier(store, results)
    assert model.load_classifier(results, updating.LIVE_MODEL).sections == ("Games",)
