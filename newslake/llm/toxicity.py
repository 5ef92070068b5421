"""Toxicity scoring with a classifier chain (Read et al., 2011).

Each category has its own logistic regression. The features are a text's words, word prefixes and length, plus the
predicted probabilities of all earlier categories. Training uses out-of-fold predictions for these, so later models
rely on them only as far as they generalize to unseen text. If the labels do not distinguish types of abuse,
subcategories are learned by clustering the toxic texts, regardless of language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.functions.text import any_of
from newslake.llm.clustering import cluster_rows
from newslake.llm.columns import null_to_empty
from newslake.llm.logistic import SparseMatrix, fit_lasso, sigmoid
from newslake.llm.ragged import Ragged, split_batches_by_size
from newslake.llm.tables import stepwise
from newslake.llm.words import Words

# Word prefixes of these lengths approximate stemming, so the model generalizes across forms of a word.
_STEM_BYTES = (4, 5, 6, 7, 8)
_BATCH_BYTES = 2 << 20
_FILTER_BITS = 20
# Subcategories are clustered on the most frequent terms for which at least this share of matching texts is flagged.
_KIND_TERMS = 512
_KIND_TERM_SHARE = 0.75


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain, with per-category ``weights`` for sorted ``terms``, intercept, length and earlier categories."""

    categories: tuple[str, ...]
    terms: np.ndarray
    weights: tuple[np.ndarray, ...]

    def probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        """Predict each category's probability for every text."""
        features = _build_features(texts, self.terms)
        probs = []
        for weights in self.weights:
            probs.append(sigmoid(features.times(weights)))
            features = features.with_column(probs[-1])
        return probs


def _tokenize_lowercase(texts: pa.Array) -> Words:
    """Lowercase texts and split them into alphanumeric tokens.

    Non-ASCII characters count as letters, except for Latin-1 symbols and general punctuation.
    """
    lowered = Ragged.of_binary(pc.utf8_lower(texts))
    data = lowered.values
    is_word_byte = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    is_word_byte[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = False
    return Words.of(lowered, is_word_byte)


def _iter_term_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and 64-bit hashes, first for whole words and then for each prefix length."""
    rows = np.repeat(np.arange(len(words.counts)), words.counts)
    sizes = words.ends - words.starts
    yield rows, words.hashes().view(np.int64)
    for size in _STEM_BYTES:
        eligible = np.flatnonzero(sizes >= size)
        stems = Words(
            words.data,
            words.starts[eligible],
            words.starts[eligible] + size,
            np.searchsorted(eligible, words.offsets),
        )
        yield rows[eligible], ~stems.hashes().view(np.int64)


def _build_features(texts: pa.Array, terms: np.ndarray) -> SparseMatrix:
    """Build the feature matrix: a log-scaled count per term, then an intercept and the log-scaled text length."""
    words, cells = _tokenize_lowercase(texts), []
    term_filter = np.zeros(1 << _FILTER_BITS, bool)
    term_filter[terms & (len(term_filter) - 1)] = True
    for rows, hashes in _iter_term_hashes(words):
        candidates = np.flatnonzero(term_filter[hashes & (len(term_filter) - 1)])
        term_indices = np.searchsorted(terms, hashes[candidates])
        cells.append(
            (rows[candidates] << 32 | term_indices)[
                terms.take(term_indices, mode="clip") == hashes[candidates]
            ]
        )
    cells, counts = np.unique(np.concatenate(cells), return_counts=True)
    term_features = SparseMatrix(
        cells >> 32, cells & 0xFFFFFFFF, np.log2(1 + counts), (len(texts), len(terms))
    )
    return term_features.with_column(np.ones(len(texts))).with_column(
        np.log10(1 + words.counts / 100)
    )


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    columns: Sequence[str] = ("toxic",),
    max_rows: int = 10_000,
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``doc_id``, ``text`` and the label columns.

    Rows with a null id or label, and labels without a matching document, are dropped. Duplicate ids resolve to the
    highest label and the text that sorts first.
    """
    valid_labels = (
        labels.select("doc_id", *columns)
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        *(F.max(name).cast("boolean").alias(name) for name in columns)
    )
    sampled_labels = F.broadcast(
        deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    labelled_df = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    return labelled_df.groupBy("doc_id", *columns).agg(F.min("text").alias("text"))


def _select_terms(
    examples_df: DataFrame, folds: int, min_z_score: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms significantly overrepresented in flagged texts, and a selection mask per held-out fold.

    Significance is measured by z-score. The expected count accounts for flagged texts being longer than others and
    therefore containing more terms overall. The last row of the mask uses all folds.
    """

    def extract_distinct_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            rows, terms = map(
                np.concatenate,
                zip(*_iter_term_hashes(_tokenize_lowercase(batch["text"]))),
            )
            doc_terms = (
                pa.table({"row": rows, "term": terms})
                .group_by(["row", "term"], use_threads=False)
                .aggregate([])
            )
            for part in doc_terms.to_batches():
                yield batch.select(["fold", "flagged"]).take(part["row"]).append_column(
                    "term", part["term"]
                )

    flagged = F.col("flagged")
    text_bytes = F.octet_length("text")
    train_masks = [F.col("fold") != held_out for held_out in range(folds + 1)]

    def flagged_rate(training: Column, weight: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(training & flagged, weight)), F.sum(F.when(training, weight))
        )

    def is_significant(training: Column, base_rate: float) -> Column:
        observed = F.count_if(training & flagged)
        expected = F.count_if(training) * base_rate
        return (observed > 1) & (
            observed - expected - 0.5 > min_z_score * F.sqrt(expected * (1 - base_rate))
        )

    base_rates = [
        F.greatest(
            flagged_rate(mask, F.lit(1)), flagged_rate(mask, text_bytes), F.lit(0)
        )
        for mask in train_masks
    ]
    fold_tests = map(is_significant, train_masks, examples_df.agg(*base_rates).first())
    doc_terms_df = examples_df.mapInArrow(
        extract_distinct_terms, "fold long, flagged boolean, term long"
    )
    significance_df = doc_terms_df.groupBy("term").agg(
        F.array(*fold_tests).alias("passes")
    )
    selected = (
        significance_df.where(F.array_contains("passes", True))
        .toArrow()
        .sort_by("term")
    )
    return (
        selected["term"].to_numpy(),
        Ragged.of_lists(selected["passes"]).values.reshape(-1, folds + 1).T,
    )


def _build_training_matrix(
    examples_df: DataFrame, terms: np.ndarray
) -> tuple[SparseMatrix, pa.Table]:
    """Collect the feature matrix and each example's ``fold`` and ``labels``, both ordered by id."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            features = _build_features(batch["text"], terms)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(features.rows),
                    "column": features.columns,
                    "value": features.values,
                }
            )

    label_table = examples_df.select("id", "fold", "labels").toArrow().sort_by("id")
    cells = examples_df.mapInArrow(
        featurize, "id long, column long, value double"
    ).toArrow()
    ids, columns, values = map(
        np.asarray,
        cells.sort_by([("id", "ascending"), ("column", "ascending")]).columns,
    )
    shape = (len(label_table), len(terms) + 2)
    return (
        SparseMatrix(
            np.searchsorted(label_table["id"].to_numpy(), ids), columns, values, shape
        ),
        label_table,
    )


def _learn_subcategories(
    features: SparseMatrix,
    num_terms: int,
    flagged: np.ndarray,
    count: int,
    min_size: int,
) -> np.ndarray:
    """Cluster the flagged texts into at most ``count`` subcategories and return a row of labels for each.

    Every flagged text belongs to exactly one subcategory, and no subcategory is empty.
    """
    term_features = features.where(features.columns < num_terms)
    flagged_features = term_features.where(flagged[term_features.rows])
    doc_freq, flagged_freq = (
        np.bincount(cells.columns, minlength=num_terms)
        for cells in (term_features, flagged_features)
    )
    selected_terms = np.flatnonzero(flagged_freq >= _KIND_TERM_SHARE * doc_freq)
    selected_terms = np.sort(
        selected_terms[
            np.argsort(-flagged_freq[selected_terms], kind="stable")[:_KIND_TERMS]
        ]
    )
    cells = flagged_features.where(np.isin(flagged_features.columns, selected_terms))
    matrix = np.zeros((len(flagged), len(selected_terms)))
    matrix[cells.rows, np.searchsorted(selected_terms, cells.columns)] = cells.values
    cluster_ids = np.full(len(flagged), -1)
    cluster_ids[flagged] = cluster_rows(matrix[flagged], count, min_size)
    return cluster_ids == np.unique(cluster_ids[flagged])[:, None]


def fit_classifier_chain(
    sample_df: DataFrame,
    categories: Sequence[str],
    kinds: int = 0,
    folds: int = 3,
    penalty: float = 0.5,
    min_z_score: float = 2.5,
) -> ClassifierChain:
    """Train a chain on the output of ``sample_training_data``, with one label column per category, in chain order.

    Up to ``kinds`` subcategories (``kind_1``, ``kind_2``, ...) are learned from the texts with any positive label and
    placed at the start of the chain. Empty subcategories are not created.

    Term counting and feature selection run in Spark, separately for each fold. Only the selected features are
    collected to the driver, where the models are fitted with an L1 ``penalty``. Null labels are treated as negative,
    and a supplied category with no positive examples gets a probability near 0 for every text.
    """
    if folds < 2:
        raise ValueError("out-of-fold predictions need at least two folds")
    labels = [
        F.coalesce(F.col(name).cast("boolean"), F.lit(False)) for name in categories
    ]
    examples_df = sample_df.select(
        F.col("doc_id").cast("long").alias("id"),
        F.make_valid_utf8("text").alias("text"),
        F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(folds)).alias("fold"),
        F.array(*labels).alias("labels"),
        any_of(labels).alias("flagged"),
    )
    with stepwise(sample_df.sparkSession) as scratch:
        examples_df = scratch.save(examples_df)
        terms, term_masks = _select_terms(examples_df, folds, min_z_score)
        features, label_table = _build_training_matrix(examples_df, terms)

    input_labels = (
        Ragged.of_lists(label_table["labels"]).values.reshape(-1, len(categories)).T
    )
    cluster_labels = (
        _learn_subcategories(
            features, len(terms), input_labels.any(axis=0), kinds, folds
        )
        if kinds
        else []
    )
    categories = [
        *(f"kind_{i}" for i in range(1, len(cluster_labels) + 1)),
        *categories,
    ]
    fold_ids = label_table["fold"].to_numpy()
    chain_weights = []
    for target in [*cluster_labels, *input_labels]:
        oof_probs = np.zeros(len(label_table))
        for held_out in range(folds + 1):
            penalties = np.append(
                np.where(term_masks[held_out], penalty, np.inf),
                [0] + [penalty] * (1 + len(chain_weights)),
            )
            weights = _fit_link(features, target, fold_ids != held_out, penalties)
            oof_probs = np.where(
                fold_ids == held_out, sigmoid(features.times(weights)), oof_probs
            )
        chain_weights.append(weights)
        features = features.with_column(oof_probs)

    unused = np.flatnonzero(
        ~np.any([weights[: len(terms)] for weights in chain_weights], axis=0)
    )
    return ClassifierChain(
        tuple(categories),
        np.delete(terms, unused),
        tuple(np.delete(weights, unused) for weights in chain_weights),
    )


def _fit_link(
    features: SparseMatrix,
    truth: np.ndarray,
    training: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    if not truth[training].any():
        return np.where(penalties == 0, -20.0, 0.0)
    return fit_lasso(features.where(training[features.rows]), truth, penalties)


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, a ``toxic`` flag and a ``p_<category>`` probability for every category.

    A text is toxic if the probability of the chain's last category is at least ``threshold``. Null texts are treated
    as empty, and long texts are not truncated. Every row is returned, including duplicates and rows with a null id.
    Empty input produces empty output. Other columns are not read, and no shuffle is needed.
    """
    prob_cols = [f"p_{category}" for category in chain.categories]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            probs = chain.probabilities(batch["text"])
            yield pa.record_batch(
                [batch["doc_id"], probs[-1] >= threshold, *probs],
                ["doc_id", "toxic", *prob_cols],
            )

    texts_df = docs.selectExpr(
        "cast(doc_id as long) as doc_id", "make_valid_utf8(text) as text"
    )
    return texts_df.mapInArrow(
        score,
        ", ".join(
            ["doc_id long, toxic boolean", *(f"`{name}` double" for name in prob_cols)]
        ),
    )
