"""Analyses of the coauthorship graph, built from shared bylines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.operators.graph import label_components, page_rank, build_star_edges
from newslake.operators.keys import lookup
from newslake.operators.overlaps import generate_member_pairs
from newslake.plans import views
from newslake.sources.folders import materialize
from newslake.sources.store import Store


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coauthor pair with the count and date range of their shared stored articles.

    ``overlap`` is the Jaccard similarity of the two authors' article sets.
    """
    store = Store(spark, data_dir)
    credits = materialize(
        views.article_credits(store)
        .drop("leads")
        .join(views.articles(store, "pub_date"), "article_id")
    )
    pairs = (
        generate_member_pairs(
            credits.selectExpr("(article_id, pub_date) as group", "authorid as member")
        )
        .groupBy(F.col("a").alias("author_a"), F.col("b").alias("author_b"))
        .agg(
            F.count("*").alias("shared_articles"),
            F.min("group.pub_date").alias("first_shared"),
            F.max("group.pub_date").alias("last_shared"),
        )
    )
    article_counts = credits.groupBy("authorid").count()
    for side in "ab":
        pairs = lookup(
            pairs,
            article_counts.toDF(f"author_{side}", f"articles_{side}"),
            [f"author_{side}"],
        )
    overlap = F.expr(
        "shared_articles / (articles_a + articles_b - shared_articles)"
    ).alias("overlap")
    return pairs.select(
        "author_a",
        "author_b",
        "shared_articles",
        overlap,
        "first_shared",
        "last_shared",
    )


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each author to a connected component of the coauthorship graph, labeled with its lowest author id."""
    store = Store(spark, data_dir)
    authors = store.read("authors").select("authorid")
    links = (
        store.read("article_authors")
        .select("articleid", "authorid")
        .join(authors, "authorid", "left_semi")
    )
    return label_components(
        authors,
        "authorid",
        build_star_edges(links, ["articleid"], "authorid"),
        "group_id",
    )


def author_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the coauthor count and PageRank, weighted by shared bylines, of each author who has coauthors."""
    bylines = views.article_credits(Store(spark, data_dir)).selectExpr(
        "article_id as group", "authorid as member"
    )
    return page_rank(bylines, iterations, damping).selectExpr(
        "member as authorid", "partners as coauthors", "score"
    )
