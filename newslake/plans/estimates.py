"""Approximate aggregations using mergeable sketches: each task shuffles a fixed-size summary, not raw values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.dates import utc_year
from newslake.operators.cleaning import union_batches
from newslake.plans import views
from newslake.schemas import TERM_FIELDS, record
from newslake.sources.folders import materialize
from newslake.sources.store import Store

# 2**15 HyperLogLog buckets give distinct counts a standard error of about 0.6%.
_DISTINCT_SKETCH_BITS = 15
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
# Maximum number of partial top-k sketches, so that no single task has to merge sketches from all other tasks.
_SKETCHES = 256


def _approx_distinct(column: str) -> Column:
    """Estimate the distinct count. Non-null values are hashed first because the HLL sketch skips empty strings."""
    hashed = F.when(F.isnotnull(column), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _DISTINCT_SKETCH_BITS))


def approx_section_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact article count and approximate distinct author and term counts per section and year."""
    store = Store(spark, data_dir)
    group_cols = ["section_name", "pub_year"]
    with_year = views.articles(store, "pub_date").withColumn(
        "pub_year", utc_year("pub_date")
    )
    articles = materialize(
        with_year.join(views.article_sections(store), "article_id").select(
            "article_id", *group_cols
        )
    )
    authors = articles.join(
        store.read("article_authors").withColumnRenamed("articleid", "article_id"),
        "article_id",
    )
    terms = articles.join(store.read("article_keywords"), "article_id").join(
        store.read("keywords"), "keyword_id"
    )
    combined = union_batches(
        [
            articles,
            authors.select(*group_cols, "authorid"),
            terms.select(*group_cols, "keyword_value"),
        ]
    )
    return combined.groupBy(*group_cols).agg(
        F.count("article_id").alias("num_articles"),
        _approx_distinct("authorid").alias("approx_authors"),
        _approx_distinct("keyword_value").alias("approx_terms"),
    )


def approx_word_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile word counts per material type."""
    quantiles = F.percentile_approx("word_count", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    articles = Store(spark, data_dir).read("articles").where(F.isnotnull("word_count"))
    return articles.groupBy("type_of_material").agg(
        F.count("*").alias("num_articles"),
        *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
    )


def approx_frequent_keywords(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the heavy-hitter terms among article-keyword links in one pass, using frequent-items sketches.

    Every term with at least ``min_share`` of the links is returned, and none with less than half of that: the
    sketches are sized for a combined error below ``0.25 * min_share``, and the threshold is ``0.75 * min_share``.

    Links are pre-aggregated by keyword id before the join, so a hot key contributes only one row. Only ids with
    a single link go through the sketches, which avoids shuffling their terms. The historical archive has one
    such id per keyword occurrence.
    """
    store = Store(spark, data_dir)
    terms = store.read("keywords").select(
        "keyword_id", F.to_json(F.struct(*TERM_FIELDS)).alias("term")
    )
    sketch_size = int(24 / min_share)
    link_counts = materialize(
        store.read("article_keywords")
        .groupBy("keyword_id")
        .count()
        .join(terms, "keyword_id")
    )
    has_single_link = F.col("count") == 1
    sketches = (
        link_counts.where(has_single_link)
        .withColumn("part", F.spark_partition_id() % _SKETCHES)
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k(term, {sketch_size}, {sketch_size})").alias(
                "frequent"
            )
        )
    )
    return (
        sketches.select(F.inline("frequent"))
        .union(link_counts.where(~has_single_link).select("term", "count"))
        .groupBy("item")
        .agg(F.sum("count").alias("approx_links"))
        .withColumn("total_links", link_counts.select(F.sum("count")).scalar())
        .where(F.col("approx_links") >= 0.75 * min_share * F.col("total_links"))
        .withColumn("term", F.from_json("item", record(TERM_FIELDS)))
        .select("term.*", "approx_links", "total_links")
    )
