"""Train, save and apply the section classifier, a multinomial naive Bayes model over words and the news desk.

Naive Bayes needs only the token counts per section, so training scans the text once and any number of models can
then be fitted to those counts. There is no minimum token frequency. The model is a sparse table with one row per
observed pair of hash bucket (``slot``) and section. Articles are scored map-side using a size-limited broadcast of
the most frequent buckets; weights for the remaining buckets are added with a join.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.operators.cleaning import empty_dataframe, union_batches
from newslake.operators.keys import lookup, prefilter_by_batch_keys
from newslake.operators.sizing import find_hot_key_threshold
from newslake.sources.database import Database
from newslake.sources.folders import materialize

MODEL_TABLE = "section_classifier"
ALL_FEATURES = ("text", "desk")
# Words that hash to the same bucket share a weight. Desks use a separate range, large enough to avoid collisions.
NUM_WORD_BUCKETS = 1 << 19
NUM_DESK_BUCKETS = 1 << 22
SMOOTHING = 0.3
# Words never contain a colon, so they cannot be mistaken for desk tokens.
DESK_PREFIX = "desk:"

# The a-z range is redundant, but lets most characters skip the slow Unicode letter check.
WORDS_SQL = r"regexp_extract_all(lower(concat_ws(' ', abstract, lead_paragraph)), r'(?U)[a-z\w]+', 0)"
_PREDICTION_SCHEMA = "predicted_section_name string, probability double, probabilities map<string,double>"
# Scoring sums weights per label. Sections are numbered from 1; this reserved label counts in-vocabulary tokens.
_KNOWN_TOKENS = 0
_LABEL_WEIGHTS_TYPE = "array<struct<label: long, weight: double>>"
MAX_BROADCAST_WEIGHTS = 4_000_000


@dataclass(frozen=True)
class SectionModel:
    """A table of ``size`` weights over ``slots`` hash buckets, plus the sorted ``sections`` and their totals.

    Each row holds the ``occurrences`` of a ``slot`` in a ``section_name``, the ``slot_occurrences`` across all sections,
    and a ``weight``, which is its log likelihood minus the section's ``log_floors`` value. Each bucket also has one
    extra row with a null section.
    """

    weights: DataFrame
    sections: tuple[str, ...]
    articles: tuple[int, ...]
    tokens: tuple[int, ...]
    slots: int
    size: int

    @classmethod
    def of(cls, weights: DataFrame) -> "SectionModel | None":
        """Build a model from a materialized weights table, or return ``None`` if the table is empty."""
        desk_count = F.sum(F.when(F.col("slot") < 0, F.col("occurrences")))
        totals = weights.groupBy("section_name").agg(
            desk_count, F.sum("occurrences"), F.count("*")
        )
        by_section = {name: stats for name, *stats in totals.collect()}
        if not by_section:
            return None
        *_, num_buckets = by_section.pop(None)
        article_counts, token_counts, weight_counts = zip(
            *(by_section[name] for name in sorted(by_section))
        )
        return cls(
            weights,
            tuple(sorted(by_section)),
            article_counts,
            token_counts,
            num_buckets,
            num_buckets + sum(weight_counts),
        )

    @property
    def settings(self) -> dict:
        """The ``features`` and ``word_slots`` used for training, stored in the table's schema metadata."""
        return self.weights.schema["slot"].metadata

    @property
    def log_priors(self) -> list[float]:
        """The smoothed log prior of each section, based on its share of the articles."""
        total = sum(self.articles) + SMOOTHING * len(self.sections)
        return [
            math.log((article_count + SMOOTHING) / total)
            for article_count in self.articles
        ]

    @property
    def log_floors(self) -> list[float]:
        """Each section's smoothed log likelihood for a bucket seen only in other sections."""
        return [
            math.log(SMOOTHING / (token_count + SMOOTHING * self.slots))
            for token_count in self.tokens
        ]


def tokens_sql(features: Sequence[str] = ALL_FEATURES) -> str:
    """Return the SQL expression that tokenizes a row into its words plus exactly one desk token.

    If the desk is not a feature, every row gets the missing-desk token. Every row therefore has at least one token,
    and a model with no features predicts the most frequent section.
    """
    desk = "coalesce(news_desk, '')" if "desk" in features else "''"
    return f"concat({WORDS_SQL if 'text' in features else 'array()'}, array('{DESK_PREFIX}' || {desk}))"


def hash_bucket_sql(word_slots: int = NUM_WORD_BUCKETS) -> str:
    """Return the SQL expression that maps a ``token`` to its hash bucket."""
    desk_bucket = f"-1 - pmod(xxhash64(token), {NUM_DESK_BUCKETS})"
    word_bucket = f"pmod(xxhash64(token), {word_slots})"
    return f"if(startswith(token, '{DESK_PREFIX}'), {desk_bucket}, {word_bucket})"


def is_desk_token() -> Column:
    """Return a condition that is true when the ``token`` column holds a desk rather than a word."""
    return F.col("token").startswith(DESK_PREFIX)


def _explode_labeled_tokens(rows: DataFrame) -> DataFrame:
    return rows.where(F.isnotnull("section_name")).withColumn(
        "token", F.explode(F.expr(tokens_sql()))
    )


def count_tokens(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``occurrences`` of each ``token`` per ``section_name`` and ``by`` columns, and materialize the result.

    Rows with a null section name are skipped.
    """
    tokens = _explode_labeled_tokens(rows).groupBy(*by, "section_name", "token")
    return materialize(tokens.agg(F.count("*").alias("occurrences")))


def count_articles_per_section(counts: DataFrame) -> dict[str, int]:
    """Count the articles per section by summing the desk tokens (one per article) in ``count_tokens`` output."""
    return dict(
        counts.where(is_desk_token())
        .groupBy("section_name")
        .sum("occurrences")
        .collect()
    )


def _hash_token_counts(
    counts: DataFrame, features: Sequence[str], word_slots: int
) -> DataFrame:
    """Restrict token counts to the selected features and replace each token with its hash bucket (``slot``)."""
    if "text" not in features:
        counts = counts.where(is_desk_token())
    if "desk" not in features:
        counts = counts.withColumn(
            "token", F.when(is_desk_token(), DESK_PREFIX).otherwise(F.col("token"))
        )
    return counts.select(
        F.expr(hash_bucket_sql(word_slots)).alias("slot"), "section_name", "occurrences"
    )


def _fit_from_bucket_counts(counts: DataFrame, settings: dict) -> SectionModel | None:
    total = F.sum("occurrences").alias("occurrences")
    pair_counts = (
        counts.groupBy("slot", "section_name").agg(total).where("occurrences > 0")
    )
    section_entry = F.struct(
        "section_name",
        "occurrences",
        F.log1p(F.col("occurrences") / SMOOTHING).alias("weight"),
    )
    vocab_entry = F.struct(
        F.lit(None).cast("string").alias("section_name"),
        total,
        F.lit(1.0).alias("weight"),
    )
    buckets = pair_counts.groupBy("slot").agg(
        F.sum("occurrences").alias("slot_occurrences"),
        F.array_append(F.collect_list(section_entry), vocab_entry).alias("cells"),
    )
    bucket_col = F.col("slot").alias("slot", metadata=settings)
    return SectionModel.of(
        materialize(buckets.select(bucket_col, "slot_occurrences", F.inline("cells")))
    )


def fit_from_token_counts(
    counts: DataFrame,
    features: Sequence[str] = ALL_FEATURES,
    word_slots: int = NUM_WORD_BUCKETS,
) -> SectionModel | None:
    """Fit a model to rows of ``count_tokens`` output, or return ``None`` if there are none."""
    settings = {"features": list(features), "word_slots": word_slots}
    return _fit_from_bucket_counts(_hash_token_counts(counts, **settings), settings)


def train_classifier(
    rows: DataFrame,
    features: Sequence[str] = ALL_FEATURES,
    word_slots: int = NUM_WORD_BUCKETS,
) -> SectionModel | None:
    """Train a model to predict ``section_name`` from the labeled rows, or return ``None`` if there are none."""
    return fit_from_token_counts(
        _explode_labeled_tokens(rows).withColumn("occurrences", F.lit(1)),
        features,
        word_slots,
    )


def revise_classifier(
    model: SectionModel, forgotten: DataFrame, learned: DataFrame
) -> SectionModel | None:
    """Incrementally update a model by subtracting the ``forgotten`` rows and adding the ``learned`` rows.

    The result matches a full retrain. The weights table stores the underlying counts, so no other training rows are
    reread. ``forgotten`` must contain only rows the model was trained on. Buckets and sections with no remaining
    occurrences are dropped; returns ``None`` if none are left.
    """
    signed_rows = forgotten.withColumn("occurrences", F.lit(-1)), learned.withColumn(
        "occurrences", F.lit(1)
    )
    deltas = _hash_token_counts(
        _explode_labeled_tokens(union_batches(signed_rows)), **model.settings
    )
    current_counts = model.weights.where(F.isnotnull("section_name")).select(
        *deltas.columns
    )
    return _fit_from_bucket_counts(current_counts.union(deltas), model.settings)


def save_classifier(results: Database, model: SectionModel) -> None:
    """Replace the saved model with ``model``. The previous model stays in use until the write completes."""
    results.replace(MODEL_TABLE, model.weights)


def load_classifier(results: Database, table: str = MODEL_TABLE) -> SectionModel:
    """Load a saved model."""
    return SectionModel.of(Database(results.spark, results.path).read(table))


def _get_label_weights(model: SectionModel, buckets: DataFrame) -> DataFrame:
    """Return the ``weight`` per ``slot`` and ``label`` needed to score the given buckets."""
    section_index = F.array_position(F.lit(list(model.sections)), F.col("section_name"))
    filtered = prefilter_by_batch_keys(
        model.weights, buckets.select("slot").distinct(), ["slot"]
    )
    return filtered.select(
        "slot",
        "slot_occurrences",
        F.coalesce(section_index, F.lit(_KNOWN_TOKENS)).alias("label"),
        "weight",
    )


def _build_scorer(
    model: SectionModel, common_weights: DataFrame
) -> Callable[[Column, Column], Column]:
    """Build a UDF that maps a row's buckets and its weights not in ``common_weights`` to per-section probabilities.

    The common weights are broadcast in sparse form, so a word seen in only one section takes just two entries.
    """
    collected = (
        common_weights.select("slot", "label", "weight").toArrow().sort_by("label")
    )
    bucket, label, weight = (column.to_numpy() for column in collected.columns)
    unique_buckets, bucket_index = np.unique(bucket, return_inverse=True)
    split_points = np.searchsorted(label, 1 + np.arange(len(model.sections)))
    by_label = list(
        zip(
            np.split(bucket_index.astype(np.int32), split_points),
            np.split(weight, split_points),
        )
    )
    broadcast_weights = common_weights.sparkSession.sparkContext.broadcast(
        (unique_buckets, by_label)
    )
    priors = np.array(model.log_priors)
    floors = np.array(model.log_floors)

    def predict_proba(buckets: pa.Array, rare_weights: pa.Array) -> pa.Array:
        vocab, sparse_columns = broadcast_weights.value
        tokens = buckets.flatten().to_numpy()
        row_indices = buckets.value_parent_indices().to_numpy()
        vocab_indices = np.where(
            np.isin(tokens, vocab), np.searchsorted(vocab, tokens), len(vocab)
        )
        sums = np.empty((len(buckets), len(sparse_columns)))
        for label_index, entries in enumerate(sparse_columns):
            sums[:, label_index] = np.bincount(
                row_indices,
                np.bincount(*entries, len(vocab) + 1)[vocab_indices],
                len(buckets),
            )
        labels, weights = (
            field.to_numpy() for field in rare_weights.flatten().flatten()
        )
        np.add.at(
            sums, (rare_weights.value_parent_indices().to_numpy(), labels), weights
        )

        known_token_counts, weight_sums = np.hsplit(sums, [1])
        scores = weight_sums + priors + known_token_counts * floors
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        offsets = np.arange(0, exp_scores.size + 1, len(priors), dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, (exp_scores / exp_scores.sum(axis=1, keepdims=True)).ravel()
        )

    # Marked nondeterministic so that filters on the prediction are not pushed down, which would score every row twice.
    return F.arrow_udf(predict_proba, "array<double>").asNondeterministic()


def _join_rare_weights(
    rows: DataFrame, buckets: Column, common_weights: DataFrame, rare_weights: DataFrame
) -> DataFrame:
    """Add a ``_rare`` column with the label and weight of every ``rare_weights`` entry matching a row's ``buckets``.

    The join key is a 128-bit hash of the row's features, so rows with identical features share a single list.
    """
    features = F.concat_ws(" ", "abstract", "lead_paragraph"), F.concat_ws(
        " ", "news_desk"
    )
    hashes = {
        f"_features_{seed}": F.xxhash64(F.lit(seed), *features) for seed in range(2)
    }
    keyed = rows.withColumns(hashes)
    join_keys = list(hashes)
    common_buckets = F.broadcast(
        common_weights.where(F.col("label") == _KNOWN_TOKENS).select("slot")
    )
    tokens = keyed.select(
        *join_keys, F.posexplode(buckets).alias("position", "slot")
    ).join(common_buckets, "slot", "left_anti")
    weighted = tokens.distinct().join(rare_weights, "slot")
    weight_lists = weighted.groupBy(*join_keys).agg(
        F.sort_array(F.collect_list(F.struct("label", "weight"))).alias("_rare")
    )
    return lookup(keyed, weight_lists, join_keys, "left")


def predict_section(
    model: SectionModel | None,
    rows: DataFrame,
    max_broadcast_weights: int = MAX_BROADCAST_WEIGHTS,
) -> DataFrame:
    """Predict each row's section. Handles null text and unseen words or desks, and reads ``rows`` more than once.

    Adds per-section ``probabilities``, the most likely section as ``predicted_section_name``, and its ``probability``.
    If ``model`` is ``None``, returns an empty DataFrame that includes those columns.

    Up to ``max_broadcast_weights`` weights of the most frequent buckets are broadcast and summed map-side, so a model
    within that limit never shuffles the input rows. For larger models, rare tokens are shuffle-joined to their weights
    and the rows are shuffled once to join the result. A row's per-section sums are never shuffled.
    """
    if model is None:
        return union_batches(
            [rows.limit(0), empty_dataframe(rows.sparkSession, _PREDICTION_SCHEMA)]
        )
    tokens_expr = tokens_sql(model.settings["features"])
    bucket_expr = hash_bucket_sql(model.settings["word_slots"])
    buckets = F.expr(f"transform({tokens_expr}, token -> {bucket_expr})")
    weights = _get_label_weights(model, rows.select(F.explode(buckets).alias("slot")))
    if model.size <= max_broadcast_weights:
        common_weights = weights
        enriched = rows.withColumn("_rare", F.lit(None).cast(_LABEL_WEIGHTS_TYPE))
    else:
        is_common = F.col("slot_occurrences") >= find_hot_key_threshold(
            weights, "slot_occurrences", max_broadcast_weights
        )
        common_weights = weights.where(is_common)
        enriched = _join_rare_weights(
            rows, buckets, common_weights, weights.where(~is_common)
        )
    sections = F.lit(list(model.sections))
    max_prob = F.array_max("_chances")
    return enriched.withColumn(
        "_chances", _build_scorer(model, common_weights)(buckets, F.col("_rare"))
    ).select(
        *rows.columns,
        F.element_at(
            sections, F.array_position("_chances", max_prob).cast("int")
        ).alias("predicted_section_name"),
        max_prob.alias("probability"),
        F.map_from_arrays(sections, "_chances").alias("probabilities"),
    )
