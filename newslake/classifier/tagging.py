"""Suggest keyword terms for articles using association rules, for a vocabulary of any size.

A *feature* (the ``cue`` column) is one of an article's words, sections or desks, or a constant that all articles share.
A *rule* gives the confidence of a term given a feature, and a term's score is the highest confidence among its matching
rules. An article's top-k terms are therefore always among the top-k terms of its features, so keeping only those rules
gives the same result as ranking the whole vocabulary.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.classifier.model import WORDS_SQL
from newslake.operators.cleaning import drop_incomplete_rows
from newslake.operators.keys import join_with_hot_key_broadcast, lookup
from newslake.operators.ranking import top_n_per_group
from newslake.operators.sizing import repartition_small_scan
from newslake.plans import views
from newslake.schemas import TERM_FIELDS
from newslake.sources.database import Database
from newslake.sources.folders import Scratch, materialize
from newslake.sources.store import Store

RULES_TABLE = "keyword_rules"
PROPOSALS_TABLE = "keyword_proposals"
HITS_TABLE = "keyword_proposal_hits"
DEFAULT_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)
# Constant feature present in every article. Its rules predict the most frequent terms.
BASELINE_FEATURE = 0
# Number of standard errors by which a rule's confidence lies below the observed proportion.
_WILSON_Z = 3.0


def extract_article_features(store: Store) -> DataFrame:
    """Return each stored article's ``article_id``, ``pub_date`` and distinct features (``cues``) as 64-bit hashes."""
    section_hash = F.xxhash64(F.lit(1), "section_name")
    desk_hash = F.xxhash64(F.lit(2), "section_name", F.lit(2), "news_desk")
    facts = views.facts_with_sections(store).groupBy("article_id")
    section_features = facts.agg(
        F.concat(F.collect_set(section_hash), F.collect_set(desk_hash)).alias("places")
    )
    word_hashes = F.expr(f"transform({WORDS_SQL}, word -> xxhash64(word)) as words")
    texts = repartition_small_scan(
        views.articles(store, "pub_date", "abstract", "lead_paragraph")
    )
    features = F.array_distinct(
        F.concat(F.lit([BASELINE_FEATURE]), "words", F.coalesce("places", F.array()))
    )
    articles = texts.select("article_id", "pub_date", word_hashes).join(
        section_features, "article_id", "left"
    )
    return articles.select("article_id", "pub_date", features.alias("cues"))


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Compute the lower bound of the Wilson score interval, so rare features do not outrank well-supported ones."""
    margin = _WILSON_Z * F.sqrt(successes * (1 - successes / trials) + _WILSON_Z**2 / 4)
    return (successes + _WILSON_Z**2 / 2 - margin) / (trials + _WILSON_Z**2)


def learn_rules(articles: DataFrame, terms: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` terms per feature (``cue``), with each term's ``score`` and the feature's article count.

    ``terms`` must hold the distinct terms of each of the ``articles``, at least one per article. Ties are broken by
    the lowest ``term_id``.
    """
    feature = F.explode("cues").alias("cue")
    feature_counts = (
        articles.select(feature).groupBy("cue").agg(F.count("*").alias("articles"))
    )
    cooccurrences = (
        terms.join(articles, "article_id")
        .select("term_id", feature)
        .groupBy("cue", "term_id")
        .count()
    )
    top_terms = top_n_per_group(
        cooccurrences, ["cue"], [F.desc("count"), "term_id"], limit
    ).join(feature_counts, "cue")
    return top_terms.select(
        "cue",
        "articles",
        "term_id",
        _wilson_lower_bound(F.col("count"), F.col("articles")).alias("score"),
    )


def apply_rules(rules: DataFrame, articles: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` terms per ``article_id``, with their ``score`` and ``rank``."""
    features = articles.select("article_id", F.explode("cues").alias("cue"))
    matched_rules = join_with_hot_key_broadcast(
        features, rules, "cue", "articles", rules.count()
    )
    scores = matched_rules.groupBy("article_id", "term_id").agg(
        F.max("score").alias("score")
    )
    return top_n_per_group(
        scores, ["article_id"], [F.desc("score"), "term_id"], limit, "rank"
    )


def _assign_term_ids(store: Store) -> DataFrame:
    """Return keywords that have both term fields, with the term's lowest ``keyword_id`` as ``term_id``."""
    keywords = drop_incomplete_rows(store.read("keywords"), TERM_FIELDS).select(
        "keyword_id", *TERM_FIELDS
    )
    return lookup(
        keywords,
        keywords.groupBy(*TERM_FIELDS).agg(F.min("keyword_id").alias("term_id")),
        TERM_FIELDS,
    )


def _compute_hit_metrics(
    ground_truth: DataFrame, proposals: DataFrame, rules: DataFrame
) -> DataFrame:
    baseline_terms = rules.where(F.col("cue") == BASELINE_FEATURE).select(
        "term_id", "cue"
    )
    return (
        ground_truth.join(proposals, ["article_id", "term_id"], "left")
        .join(F.broadcast(baseline_terms), "term_id", "left")
        .agg(
            F.count_distinct("article_id"),
            F.count("*"),
            F.count("rank"),
            F.count("cue"),
        )
        .toDF("measured_articles", "their_terms", "hits", "commonest_term_hits")
    )


def propose_keywords(
    store: Store, results: Database, cutoff: datetime = DEFAULT_CUTOFF, limit: int = 5
) -> DataFrame:
    """Train on tagged articles published before ``cutoff`` and return the top ``limit`` terms for every other article.

    ``is_hit`` indicates whether the article has the proposed term, and is null for untagged articles. Proposals for
    untagged articles overwrite ``keyword_proposals``. The rest are used for evaluation: ``keyword_proposal_hits``
    compares their hits with a baseline that always proposes the most frequent terms. The model is saved to
    ``keyword_rules``, and the store is not modified.
    """
    with Scratch(store.spark) as scratch:
        keywords = scratch.save(_assign_term_ids(store))
        links = store.read("article_keywords").join(keywords, "keyword_id")
        terms = scratch.save(links.select("article_id", "term_id").distinct())
        tagged = terms.select("article_id", F.lit(True).alias("has_terms")).distinct()
        articles = scratch.save(
            extract_article_features(store).join(tagged, "article_id", "left")
        )
        is_train = (F.col("has_terms") & (F.col("pub_date") < cutoff)).eqNullSafe(True)
        inference_df = articles.where(~is_train)

        rules = results.replace(
            RULES_TABLE,
            learn_rules(articles.where(is_train), repartition_small_scan(terms), limit),
        )
        ground_truth = terms.join(inference_df, "article_id", "left_semi")
        proposals = materialize(
            apply_rules(rules, inference_df, limit)
            .join(inference_df.select("article_id", "has_terms"), "article_id")
            .join(
                ground_truth.withColumn("is_true", F.lit(True)),
                ["article_id", "term_id"],
                "left",
            )
            .join(keywords.where("keyword_id = term_id"), "term_id")
        )
        results.replace(
            HITS_TABLE, _compute_hit_metrics(ground_truth, proposals, rules)
        )
    is_hit = F.when(F.col("has_terms"), F.isnotnull("is_true")).alias("is_hit")
    output_df = proposals.select(
        F.col("article_id").alias("_id"), "rank", *TERM_FIELDS, "score", is_hit
    )
    results.replace(PROPOSALS_TABLE, output_df.where(F.isnull("is_hit")).drop("is_hit"))
    return output_df


def suggest_missing_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five terms for each untagged article, and for each recent tagged article to allow evaluation."""
    return propose_keywords(Store(spark, data_dir), Database.temporary(spark))
