"""Joins over the store's tables that are shared by several reports.

Foreign keys are not enforced and facts and links may be duplicated, so each view documents how it handles both.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.operators.cleaning import drop_incomplete_rows
from newslake.operators.keys import lookup
from newslake.schemas import TERM_FIELDS
from newslake.sources.store import Store


def articles(store: Store, *columns: str) -> DataFrame:
    """Select columns from ``articles``, keyed by ``article_id`` to match the facts and keyword links."""
    return store.read("articles").select(F.col("_id").alias("article_id"), *columns)


def facts_with_sections(store: Store) -> DataFrame:
    """Return the facts that match a section, including duplicates, with the section's name and desk."""
    facts = store.read("article_facts").join(store.read("sections"), "section_id")
    return facts.select("article_id", "section_id", "section_name", "news_desk")


def article_sections(store: Store) -> DataFrame:
    """Return one section name and desk per ``article_id``, using the lowest known section id among its facts."""
    facts = facts_with_sections(store).where(F.isnotnull("article_id"))
    min_section_ids = facts.groupBy("article_id").agg(
        F.min("section_id").alias("section_id")
    )
    return min_section_ids.join(store.read("sections"), "section_id").select(
        "article_id", "section_name", "news_desk"
    )


def article_terms(
    store: Store,
    term_columns: Sequence[str] = TERM_FIELDS,
    within: DataFrame | None = None,
    numbers: DataFrame | None = None,
) -> DataFrame:
    """Return each article's terms, deduplicated across keyword ids. Terms with an empty field are dropped.

    ``within`` (one row per ``article_id``) filters the articles and adds its columns. It is joined early, while the
    links are only two id columns. ``numbers`` (one row per term) maps terms to surrogate ids to keep text out of later
    shuffles: its other columns replace the term columns, and those of ``within`` replace ``article_id``.
    """
    links = store.read("article_keywords").select("article_id", "keyword_id")
    if within is not None:
        links = lookup(links, within, ["article_id"])
    keywords = drop_incomplete_rows(store.read("keywords"), term_columns).select(
        "keyword_id", *term_columns
    )
    if numbers is not None:
        links = links.drop("article_id")
        keywords = lookup(keywords, numbers, term_columns).drop(*term_columns)
    return links.join(keywords, "keyword_id").drop("keyword_id").distinct()


def article_credits(store: Store, numbers: DataFrame | None = None) -> DataFrame:
    """Return distinct pairs of ``article_id`` and known ``authorid``, with ``leads`` true if any link ranks first.

    ``numbers`` (one row per ``article_id``) maps articles to surrogate ids: its other columns replace ``article_id``.
    """
    links = store.read("article_authors").withColumnRenamed("articleid", "article_id")
    article_key = ["article_id"]
    if numbers is not None:
        links = lookup(links, numbers, article_key)
        article_key = numbers.drop(*article_key).columns
    distinct_links = links.groupBy(*article_key, "authorid").agg(
        F.bool_or(F.col("ranking").eqNullSafe(1)).alias("leads")
    )
    return distinct_links.join(store.read("authors"), "authorid", "left_semi").select(
        *article_key, "authorid", "leads"
    )
