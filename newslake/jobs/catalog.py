"""The article catalog: the star schema denormalized into one wide row per article, for dashboards and search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.dates import format_month, utc_date
from newslake.plans import views
from newslake.schemas import AUTHOR_NAME_FIELDS
from newslake.sources.database import Database
from newslake.sources.store import Store


def _get_first_facts(store: Store) -> DataFrame:
    """Return the section names and main headline of each article's first fact row."""
    return (
        store.read("article_facts")
        .groupBy("article_id")
        .agg(F.min(F.struct("highlight_id", "section_id")).alias("first"))
        .select("article_id", "first.*")
        .join(
            store.read("sections").select("section_id", "section_name", "news_desk"),
            "section_id",
            "left",
        )
        .join(
            store.read("headlines").select("highlight_id", "main"),
            "highlight_id",
            "left",
        )
    )


def _collect_bylines(store: Store) -> DataFrame:
    """Collect the names of each article's known authors in byline order, with unranked authors last."""
    full_name = F.concat_ws(
        " ", *(F.nullif(name, F.lit("")) for name in AUTHOR_NAME_FIELDS)
    )
    author_struct = F.struct(F.isnull("ranking"), "ranking", "authorid", "name")
    return (
        store.read("article_authors")
        .groupBy(F.col("articleid").alias("article_id"), "authorid")
        .agg(F.min("ranking").alias("ranking"))
        .join(
            store.read("authors").select("authorid", full_name.alias("name")),
            "authorid",
        )
        .groupBy("article_id")
        .agg(F.sort_array(F.collect_list(author_struct))["name"].alias("author_names"))
    )


def _collect_terms(store: Store) -> DataFrame:
    """Collect each article's distinct keyword values in ascending order."""
    links = store.read("article_keywords").join(store.read("keywords"), "keyword_id")
    return links.groupBy("article_id").agg(
        F.sort_array(F.collect_set("keyword_value")).alias("keyword_values")
    )


def publish_catalog(store: Store, results_db: Database) -> DataFrame:
    """Overwrite the ``article_catalog`` table, partitioned by publication month, and return it.

    The rebalance hint splits a large month across many tasks, while a single task writes a small month to one file.
    """
    store.recover()
    catalog = (
        views.articles(store, "pub_date", "word_count")
        .join(_get_first_facts(store), "article_id", "left")
        .join(_collect_bylines(store), "article_id", "left")
        .join(_collect_terms(store), "article_id", "left")
        .select(
            F.col("article_id").alias("_id"),
            "pub_date",
            format_month(utc_date("pub_date")).alias("publication_month"),
            "word_count",
            "section_name",
            "news_desk",
            "main",
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("author_names", "keyword_values")
            ),
        )
    )
    rebalanced = catalog.hint("rebalance", "publication_month")
    return results_db.replace(
        "article_catalog", rebalanced, partition_by=["publication_month"]
    ).select(catalog.columns)


def article_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stored article with its section, headline, authors and keywords."""
    return publish_catalog(Store(spark, data_dir), Database.temporary(spark))
