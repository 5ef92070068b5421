"""The nine editorial reports, computed from a store. ``newslake.jobs.refresh`` writes them as tables.

They also accept a published ``Namespace``. Joins on article id come first, since its bucketing avoids their shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.functions.dates import format_month, utc_month
from newslake.functions.text import any_of
from newslake.operators.keys import lookup
from newslake.operators.ranking import repeat_rows, top_n_per_group, top_n_with_ties
from newslake.plans import views
from newslake.schemas import TERM_FIELDS
from newslake.sources.folders import materialize
from newslake.sources.store import Store

# Place names matched for each column of the region report. Note the trailing space in "London ".
REGIONS = {
    "america_count": ("New York", "America"),
    "other_continents_count": (
        "Asia",
        "China",
        "Europe",
        "Africa",
        "Australia",
        "Russia",
        "India",
        "London ",
        "Ukraine",
        "Israel",
    ),
}
FIRST_TRAINING_ROW = 500


def articles_by_month(store: Store) -> DataFrame:
    """Count articles per UTC month, omitting empty months. Undated articles are counted under a null month."""
    monthly_counts = (
        store.read("articles").groupBy(utc_month("pub_date").alias("month")).count()
    )
    return monthly_counts.select(
        format_month("month").alias("publication_month"),
        F.col("count").alias("num_articles"),
    )


def articles_by_type(store: Store) -> DataFrame:
    """Count articles per type of material."""
    return (
        store.read("articles")
        .groupBy("type_of_material")
        .agg(F.count("*").alias("num_articles"))
    )


def articles_by_section(store: Store) -> DataFrame:
    """Count fact rows with a non-null article id per section name, across its desks and subsections."""
    counts_by_id = (
        store.read("article_facts")
        .groupBy("section_id")
        .agg(F.count("article_id").alias("facts"))
    )
    section_counts = counts_by_id.join(store.read("sections"), "section_id")
    return section_counts.groupBy("section_name").agg(
        F.sum("facts").alias("article_count")
    )


def author_stats(store: Store) -> DataFrame:
    """Count links to stored articles and average their word count per author id. Namesakes are not merged."""
    links = store.read("article_authors").withColumnRenamed("articleid", "article_id")
    return (
        links.join(views.articles(store, "word_count"), "article_id")
        .groupBy("authorid")
        .agg(
            F.count("*").alias("num_articles"),
            F.avg("word_count").alias("avg_word_count"),
        )
        .join(store.read("authors"), "authorid")
        .select("firstname", "lastname", "num_articles", "avg_word_count")
    )


def region_mentions(
    store: Store, normal_form: Callable[[Column], Column] = lambda text: text
) -> DataFrame:
    """Return a single row counting, per region, the abstracts that contain one of its place names as a substring.

    ``normal_form`` is applied to both the abstracts and the place names before they are compared.
    """
    abstracts = store.read("articles").select(
        normal_form(F.col("abstract")).alias("abstract")
    )

    def count_mentions(places: tuple[str, ...]) -> Column:
        has_match = any_of(
            F.contains("abstract", normal_form(F.lit(place))) for place in places
        )
        return F.sum(F.when(has_match, 1).otherwise(0))

    return abstracts.agg(
        *(count_mentions(places).alias(region) for region, places in REGIONS.items())
    )


def get_section_terms(store: Store) -> DataFrame:
    """Return distinct ``section_name`` and ``keyword_value`` pairs: ``section_keywords`` in long format."""
    return (
        store.read("article_facts")
        .select("article_id", "section_id")
        .distinct()
        .join(store.read("article_keywords"), "article_id")
        .join(store.read("sections"), "section_id")
        .select("section_name", "keyword_id")
        .distinct()
        .join(store.read("keywords"), "keyword_id")
        .select("section_name", "keyword_value")
        .distinct()
    )


def section_keywords(store: Store) -> DataFrame:
    """Collect each section's distinct terms into a sorted array.

    Terms are deduplicated across the cluster first, so array size scales with the vocabulary, not the link count.
    Use ``get_section_terms`` if even a section's vocabulary is too large for a single value.
    """
    terms_by_section = get_section_terms(store).groupBy("section_name")
    return terms_by_section.agg(
        F.sort_array(F.collect_list("keyword_value")).alias("keyword_names")
    )


def top_keywords(store: Store, limit: int = 5) -> DataFrame:
    """Return the top terms per category by row count in ``keywords``, including ties. Article links are ignored."""
    counts = store.read("keywords").groupBy(*TERM_FIELDS).count()
    return top_n_with_ties(counts, ["keyword_name"], "count", limit).select(
        *TERM_FIELDS
    )


def top_author_per_desk(store: Store) -> DataFrame:
    """Return the author (by first and last name) with the most articles on each desk.

    Duplicate facts and links multiply the count. Facts are aggregated before the join to avoid that fan-out.
    """
    counts = (
        store.read("article_facts")
        .groupBy(F.col("article_id").alias("articleid"), "section_id")
        .agg(F.count("*").alias("num_articles"))
        .join(store.read("article_authors"), "articleid")
        .join(store.read("sections").where(F.isnotnull("news_desk")), "section_id")
        .groupBy("news_desk", "authorid")
        .agg(F.sum("num_articles").alias("num_articles"))
        .join(store.read("authors"), "authorid")
        .groupBy("news_desk", "firstname", "lastname")
        .agg(F.sum("num_articles").alias("num_articles"))
    )
    sort_order = [
        F.desc("num_articles"),
        F.asc_nulls_last("firstname"),
        F.asc_nulls_last("lastname"),
    ]
    return top_n_per_group(counts, ["news_desk"], sort_order, 1).drop("place")


def training_rows(store: Store, first_row: int = FIRST_TRAINING_ROW) -> DataFrame:
    """Return each section's facts with their article text, from position ``first_row`` on when ordered by abstract.

    Sections with fewer rows are dropped. To avoid numbering a whole section in a single task, this finds the
    few rows before the cutoff and removes them with an anti join.
    """
    key_columns = ["article_id", "section_name", "news_desk"]
    sort_order = [
        F.asc_nulls_last(name) for name in ("abstract", "article_id", "news_desk")
    ]
    facts = views.facts_with_sections(store).select(*key_columns)
    fact_counts = (
        facts.groupBy(*key_columns)
        .count()
        .join(views.articles(store, "abstract"), "article_id")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("section_name").orderBy("place")
    )
    before_cutoff = materialize(
        top_n_per_group(fact_counts, ["section_name"], sort_order, first_row)
        .withColumn("past_cut", cumulative_count - (first_row - 1))
        .where(F.col("past_cut") < F.col("count"))
        .select(*key_columns, "past_cut")
    )
    training_facts = lookup(facts, before_cutoff, key_columns, "left_anti").unionByName(
        repeat_rows(before_cutoff, "past_cut")
    )
    return training_facts.join(
        views.articles(store, "abstract", "lead_paragraph"), "article_id"
    ).select(
        F.col("article_id").alias("_id"),
        "abstract",
        "section_name",
        "lead_paragraph",
        "news_desk",
    )


def classification_input(
    store: Store, first_row: int = FIRST_TRAINING_ROW
) -> DataFrame:
    """Return the classifier's training table: ``training_rows`` without the article id."""
    return training_rows(store, first_row).drop("_id")
