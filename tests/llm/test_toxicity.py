"""Tests for the toxicity classifier chain, evaluated on held-out data. The abusive texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from newslake.llm import toxicity
from newslake.llm.logistic import SparseMatrix, fit_lasso, sigmoid
from newslake.llm.queries import toxicity_scores
from newslake.llm.ragged import Ragged
from newslake.llm.tables import CORPUS_TABLES
from newslake.llm.toxicity import (
    fit_classifier_chain,
    score_toxicity,
    sample_training_data,
)
from newslake.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_prose,
    read_table_rows,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import make_df, collect_dicts, collect_sorted_tuples

CATEGORIES = ["insult", "contempt", "threat", "toxic"]


def generate_toxic_text(rng, kind):
    """Generate prose containing the given kind of abuse. Slurs share a stem but have unique suffixes."""
    abuse_by_kind = {
        "insult": " ".join(rng.choices(["Idiot!", "“moron”", "STUPID"], k=2)),
        "contempt": " ".join(rng.choices(["scum,", "trash"], k=2)),
        "slur": " ".join("grävl" + suffix for suffix in generate_words(rng, 2)),
    }
    return f"{generate_prose(rng, rng.randrange(10, 200))} {abuse_by_kind.get(kind, '')} {generate_prose(rng, 10)}"


def make_labelled_documents(spark, seed, count):
    rng = random.Random(seed)
    kinds = rng.choices(["clean", "insult", "contempt", "slur"], [12, 1, 1, 1], k=count)
    rows = [
        (doc_id, *(kind == name for name in CATEGORIES[:-1]), kind != "clean")
        for doc_id, kind in enumerate(kinds)
    ]
    labels = make_df(
        spark,
        "doc_id long, " + ", ".join(f"{name} boolean" for name in CATEGORIES),
        rows,
    )
    return (
        add_conflicting_columns(
            documents(spark, [generate_toxic_text(rng, kind) for kind in kinds]),
            "toxic",
            "fold",
        ),
        labels,
        kinds,
    )


@pytest.fixture(scope="module")
def chain(spark):
    docs, labels, _ = make_labelled_documents(spark, 1, 600)
    return fit_classifier_chain(
        sample_training_data(docs, labels, CATEGORIES), CATEGORIES
    )


def test_classifies_held_out_texts_correctly(spark, chain):
    docs, _, kinds = make_labelled_documents(spark, 2, 600)
    rows = collect_dicts(score_toxicity(docs, chain))
    actual = {
        (
            kinds[row["doc_id"]],
            row["toxic"],
            row["p_insult"] > 0.5,
            row["p_contempt"] > 0.5,
        )
        for row in rows
    }
    assert actual == {
        ("clean", False, False, False),
        ("insult", True, True, False),
        ("contempt", True, False, True),
        ("slur", True, False, False),
    }
    assert (
        chain.weights[-1][-3:-1] > 0
    ).all(), "the last model should rely on the first two"


def test_recovers_latent_categories_from_a_single_label(spark):
    docs, labels, _ = make_labelled_documents(spark, 1, 600)
    model = fit_classifier_chain(sample_training_data(docs, labels), ["toxic"], kinds=3)
    assert model.categories == ("kind_1", "kind_2", "kind_3", "toxic")
    docs, _, kinds = make_labelled_documents(spark, 2, 600)
    rows = collect_sorted_tuples(score_toxicity(docs, model))
    assert [toxic for _, toxic, *_ in rows] == [kind != "clean" for kind in kinds]
    matches = {
        (kinds[doc_id], np.argmax(probabilities[:3]))
        for doc_id, toxic, *probabilities in rows
        if toxic
    }
    assert sorted(kind_index for _, kind_index in matches) == [0, 1, 2]


def test_scores_match_reference_implementation(spark, chain):
    def hash_term(data: bytes) -> int:
        return (
            Words.of(Ragged.of_lengths(np.frombuffer(data, np.uint8), [len(data)]))
            .hashes()
            .view(np.int64)[0]
        )

    rng = random.Random(6)
    texts = [
        generate_toxic_text(rng, kind)
        for kind in ["clean", "insult", "contempt", "slur"] * 2
    ]
    for text, (_, _, *actual) in zip(
        texts,
        collect_sorted_tuples(score_toxicity(documents(spark, texts), chain)),
        strict=True,
    ):
        words = [word.encode() for word in re.findall(r"[^\W_]+", text.lower())]
        counts = Counter(map(hash_term, words))
        counts.update(
            ~hash_term(word[:prefix_len])
            for word in words
            for prefix_len in range(4, min(len(word), 8) + 1)
        )
        inputs = [
            *(math.log2(1 + counts[term]) for term in chain.terms),
            1,
            math.log10(1 + len(words) / 100),
        ]
        for weights in chain.weights:
            inputs.append(
                1
                / (
                    1
                    + math.exp(
                        -sum(
                            x * weight
                            for x, weight in zip(inputs, weights, strict=True)
                        )
                    )
                )
            )
        assert actual == pytest.approx(inputs[-len(CATEGORIES) :])


def test_query_detects_held_out_toxic_documents_in_sample_data(
    spark, sample_dir, tmp_path
):
    labels = read_table_rows(sample_dir, "labels")
    train_labels = [row for i, row in enumerate(labels) if i % 4]
    scored_df = toxicity_scores(
        spark,
        write_corpus(
            tmp_path,
            documents=read_table_rows(sample_dir, "documents"),
            labels=train_labels,
        ),
    )
    rows_by_id = {row["doc_id"]: row for row in collect_dicts(scored_df)}
    confusion = Counter(
        (bool(row["toxic"]), rows_by_id[row["doc_id"]]["toxic"]) for row in labels[::4]
    )
    assert (
        confusion[True, True] >= 3 * confusion[True, False]
        and confusion[False, False] >= 30 * confusion[False, True]
    )
    for name in ("p_kind_1", "p_kind_2", "p_kind_3", "p_toxic"):
        assert (
            min(row[name] for row in rows_by_id.values()) < 0.1
            and max(row[name] for row in rows_by_id.values()) > 0.5
        )


def test_scores_edge_case_duplicate_and_very_long_rows(spark, chain):
    long_text = generate_prose(random.Random(3), 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " idiot scum moron trash stupid",
        "idiot moron",
        "idiot moron",
    ]
    docs = documents(spark, texts, doc_id=[*range(len(texts) - 2), None, None])
    scored_df = score_toxicity(docs, chain)
    assert scored_df.count() == len(texts)
    assert collect_sorted_tuples(scored_df.where("toxic"), "doc_id") == [
        (None,),
        (None,),
        (len(EDGE_CASE_TEXTS) + 1,),
    ]


def test_downstream_models_train_on_out_of_fold_predictions(spark, monkeypatch):
    fit_calls = []
    original_fit_link = toxicity._fit_link

    def spy_fit_link(features, targets, train_mask, penalties):
        fit_calls.append(
            (
                features,
                train_mask,
                original_fit_link(features, targets, train_mask, penalties),
            )
        )
        return fit_calls[-1][-1]

    monkeypatch.setattr(toxicity, "_fit_link", spy_fit_link)
    docs, labels, _ = make_labelled_documents(spark, 4, 200)
    fit_classifier_chain(
        sample_training_data(docs, labels, CATEGORIES), ["insult", "toxic"], folds=3
    )
    downstream_features = fit_calls[-1][0]
    oof_predictions = downstream_features.values[
        downstream_features.columns == downstream_features.shape[1] - 1
    ]
    assert sum(~train_mask for _, train_mask, _ in fit_calls[:3]).tolist() == [1] * 200
    for features, train_mask, weights in fit_calls[:3]:
        assert oof_predictions[~train_mask] == pytest.approx(
            sigmoid(features.times(weights))[~train_mask]
        )


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs = documents(spark, ["b", "a", None, "c", "d"], doc_id=[1, 1, 2, 3, None])
    rows = [(1, 1, 0), (1, 1, 1), (2, None, 0), (3, 1, None), (None, 1, 1), (9, 1, 1)]
    labels = make_df(spark, CORPUS_TABLES["labels"], rows)
    assert collect_sorted_tuples(sample_training_data(docs, labels)) == [
        (1, True, "a"),
        (2, False, ""),
    ]
    assert sample_training_data(docs, labels, max_rows=1).count() == 1


def test_predicts_non_toxic_when_labels_are_empty(spark):
    docs, labels, _ = make_labelled_documents(spark, 5, 30)
    untrained_model = fit_classifier_chain(
        sample_training_data(docs, labels.limit(0)), ["toxic"], kinds=3
    )
    assert untrained_model.categories == ("toxic",)
    assert (
        collect_sorted_tuples(score_toxicity(docs, untrained_model), "toxic")
        == [(False,)] * 30
    )


def test_lasso_selects_informative_features():
    rng = np.random.default_rng(1)
    dense = (rng.random((2000, 300)) < 0.1).astype(float)
    labels = rng.random(2000) < sigmoid(4 * dense[:, 0] - 4 * dense[:, 1])
    features = SparseMatrix(*np.nonzero(dense), dense[dense > 0], dense.shape)
    weights = fit_lasso(features, labels, np.full(300, 25.0))
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert dense.T[:2] @ (labels - sigmoid(dense @ weights)) == pytest.approx(
        [25, -25], abs=0.2
    )
