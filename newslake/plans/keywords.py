"""Keyword analyses: top and trending terms, term co-occurrence, and related articles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslake.functions.dates import format_month, utc_month
from newslake.operators.graph import connected_components
from newslake.operators.keys import lookup
from newslake.operators.overlaps import frequent_pairs, find_multi_group_pairs
from newslake.operators.ranking import top_n_per_group, top_n_with_ties
from newslake.plans import views
from newslake.schemas import TERM_FIELDS
from newslake.sources.folders import materialize
from newslake.sources.store import Store


def top_keywords_by_articles(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the top terms per category by distinct article count, including ties. Null counts as a term."""
    store = Store(spark, data_dir)
    links = store.read("article_keywords").join(store.read("keywords"), "keyword_id")
    counts = links.groupBy(*TERM_FIELDS).agg(
        F.count_distinct("article_id").alias("num_articles")
    )
    return top_n_with_ties(
        counts, ["keyword_name"], "num_articles", limit, "keyword_place"
    )


def monthly_rising_keywords(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return each month's terms with the largest increase in article count over the previous calendar month."""
    store = Store(spark, data_dir)
    article_months = (
        views.articles(store, "pub_date")
        .dropna()
        .select("article_id", utc_month("pub_date").alias("month"))
    )
    term_window = Window.partitionBy(*TERM_FIELDS).orderBy("month")
    is_consecutive = F.lag("month").over(term_window) == F.add_months("month", -1)
    gains = (
        views.article_terms(store, within=article_months)
        .groupBy("month", *TERM_FIELDS)
        .agg(F.count("*").alias("num_articles"))
        .withColumn(
            "previous_articles",
            F.when(is_consecutive, F.lag("num_articles").over(term_window)).otherwise(
                0
            ),
        )
        .withColumn("gain", F.col("num_articles") - F.col("previous_articles"))
        .where(F.col("gain") > 0)
    )
    rising_terms = top_n_per_group(
        gains, ["month"], [F.desc("gain"), *TERM_FIELDS], limit, "keyword_place"
    )
    month = format_month("month").alias("publication_month")
    return rising_terms.select(
        month,
        "keyword_place",
        *TERM_FIELDS,
        "num_articles",
        "previous_articles",
        "gain"
    )


def section_keyword_profile(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the most frequent terms in each section.

    ``share`` is the fraction of the section's articles that have the term. ``lift`` is the ratio of that
    to the term's share of all articles with a section name.
    """
    store = Store(spark, data_dir)
    population = materialize(views.article_sections(store).drop("news_desk").dropna())
    counts = (
        views.article_terms(store, within=population)
        .groupBy("section_name", *TERM_FIELDS)
        .agg(F.count("*").alias("num_articles"))
        .withColumn(
            "in_all_sections",
            F.sum("num_articles").over(Window.partitionBy(*TERM_FIELDS)),
        )
    )
    top_terms = top_n_per_group(
        counts,
        ["section_name"],
        [F.desc("num_articles"), *TERM_FIELDS],
        limit,
        "keyword_place",
    )
    share = F.col("num_articles") / F.col("count")
    overall_share = F.col("in_all_sections") / population.select(F.count("*")).scalar()
    return (
        top_terms.join(population.groupBy("section_name").count(), "section_name")
        .withColumns({"share": share, "lift": share / overall_share})
        .select(
            "section_name",
            "keyword_place",
            *TERM_FIELDS,
            "num_articles",
            "share",
            "lift"
        )
    )


def _get_terms_and_counts(store: Store) -> tuple[DataFrame, DataFrame]:
    """Return each article's terms, ignoring category, and the article ``count`` per term."""
    terms = materialize(
        views.article_terms(store, ["keyword_value"]).toDF("article_id", "term")
    )
    return terms, terms.groupBy("term").count()


def _count_term_pairs(
    terms: DataFrame, counts: DataFrame, min_articles: int
) -> DataFrame:
    """Return the term pairs that co-occur in at least ``min_articles`` articles, with each term's article count."""
    frequent_terms = materialize(counts.where(F.col("count") >= min_articles))
    return (
        frequent_pairs(
            terms.selectExpr("article_id as group", "term as member"), min_articles
        )
        .selectExpr("a as term_a", "b as term_b", "shared as num_articles")
        .join(frequent_terms.toDF("term_a", "articles_a"), "term_a")
        .join(frequent_terms.toDF("term_b", "articles_b"), "term_b")
        .select("term_a", "term_b", "num_articles", "articles_a", "articles_b")
    )


def keyword_pairs(
    spark: SparkSession, data_dir: str, min_articles: int = 3
) -> DataFrame:
    """Return co-occurring term pairs. ``lift`` is the ratio of their observed count to that expected by chance."""
    terms, counts = _get_terms_and_counts(Store(spark, data_dir))
    total_articles = terms.select(F.count_distinct("article_id")).scalar()
    count_product = F.col("articles_a").cast("double") * F.col("articles_b")
    lift = F.col("num_articles").cast("double") * total_articles / count_product
    return _count_term_pairs(terms, counts, min_articles).withColumn("lift", lift)


def keyword_story_groups(
    spark: SparkSession, data_dir: str, min_articles: int = 3, one_in: int = 5
) -> DataFrame:
    """Group terms into stories: connected components of the co-occurrence graph, labeled by their minimum term.

    Two terms share an edge if they co-occur in at least ``min_articles`` articles with a Jaccard similarity of at
    least ``1 / one_in``. That is impossible if one term has over ``one_in`` times as many articles as the other,
    so such pairs are pruned before counting.
    """
    terms, counts = _get_terms_and_counts(Store(spark, data_dir))
    frequent_terms = lookup(
        terms, counts.where(F.col("count") >= min_articles), ["term"]
    )
    memberships = materialize(
        frequent_terms.selectExpr(
            "article_id as group", "struct(count, term) as member"
        )
    )
    pairs = frequent_pairs(
        memberships, min_articles, wanted=F.col("b.count") <= one_in * F.col("a.count")
    )
    edges = pairs.where(
        F.col("shared") * one_in
        >= F.col("a.count") + F.col("b.count") - F.col("shared")
    )
    stories = connected_components(edges.selectExpr("a.term as a", "b.term as b")).toDF(
        "term", "story"
    )
    term_counts = stories.groupBy("story").agg(F.count("*").alias("story_terms"))
    article_stories = lookup(terms, stories, ["term"])
    article_counts = article_stories.groupBy("story").agg(
        F.count_distinct("article_id").alias("story_articles")
    )
    return lookup(stories, term_counts.join(article_counts, "story"), ["story"])


def related_by_rare_keywords(
    spark: SparkSession, data_dir: str, rare: int = 100, limit: int = 5
) -> DataFrame:
    """Recommend related articles for each article, ranked by the number of shared rare terms (at least two).

    A term is rare if at most ``rare`` articles have it. More common terms are too broad to identify a story.
    """
    terms, counts = _get_terms_and_counts(Store(spark, data_dir))
    rare_terms = materialize(
        lookup(terms, counts.where(F.col("count") > rare), ["term"], "left_anti")
    )
    related_pairs = find_multi_group_pairs(
        rare_terms.selectExpr("term as group", "article_id as member")
    )
    top_related = top_n_per_group(
        related_pairs, ["a"], [F.desc("shared"), "b"], limit, "related_place"
    )
    return top_related.selectExpr(
        "a as article_id", "related_place", "b as related_id", "shared as shared_terms"
    )
