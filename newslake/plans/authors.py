"""Author profiles and entity resolution of author ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.text import fold_case_and_accents, is_filled
from newslake.operators.cleaning import drop_incomplete_rows
from newslake.operators.graph import label_components, build_star_edges
from newslake.operators.keys import lookup
from newslake.plans import views
from newslake.schemas import AUTHOR_NAME_FIELDS
from newslake.sources.folders import materialize
from newslake.sources.store import Store


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's total, lead and solo article counts, publication date range and most frequent desk."""
    store = Store(spark, data_dir)
    credits = views.article_credits(store)
    articles = (
        views.articles(store, "pub_date")
        .join(
            credits.groupBy("article_id").agg((F.count("*") == 1).alias("solo")),
            "article_id",
        )
        .join(views.article_sections(store), "article_id", "left")
    )
    desk_stats = (
        lookup(credits, articles, ["article_id"])
        .groupBy("authorid", F.nullif("news_desk", F.lit("")).alias("desk"))
        .agg(
            F.count("*").alias("articles"),
            F.count_if("leads").alias("led"),
            F.count_if("solo").alias("alone"),
            F.min("pub_date").alias("first"),
            F.max("pub_date").alias("last"),
        )
    )
    top_desk = F.min(
        F.when(F.isnotnull("desk"), F.struct(-F.col("articles"), "desk", "articles"))
    )
    return desk_stats.groupBy("authorid").agg(
        F.sum("articles").alias("num_articles"),
        F.sum("led").alias("lead_articles"),
        F.sum("alone").alias("solo_articles"),
        F.min("first").alias("first_published"),
        F.max("last").alias("last_published"),
        top_desk["desk"].alias("home_desk"),
        F.coalesce(top_desk["articles"], F.lit(0)).alias("home_desk_articles"),
    )


def author_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return authors whose first, middle and last names match another author's, ignoring case and accents."""
    store = Store(spark, data_dir)
    name_key = F.transform(
        F.array(*AUTHOR_NAME_FIELDS),
        lambda name: fold_case_and_accents(F.coalesce(name, F.lit(""))),
    )
    authors = store.read("authors").select(
        "authorid", *AUTHOR_NAME_FIELDS, F.to_json(name_key).alias("spelling")
    )
    groups = authors.groupBy("spelling").agg(
        F.min("authorid").alias("group_id"), F.count("*").alias("group_size")
    )
    members = materialize(
        lookup(authors, groups.where(F.col("group_size") > 1), ["spelling"]).drop(
            "spelling"
        )
    )
    article_counts = (
        store.read("article_authors")
        .join(members, "authorid")
        .groupBy("group_id")
        .agg(F.count_distinct("articleid").alias("group_articles"))
    )
    return lookup(members, article_counts, ["group_id"], "left").fillna(
        0, ["group_articles"]
    )


def author_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster author ids that may refer to the same person, labeling each cluster with its lowest id.

    Two authors match if they share a desk and have the same first name, last name and middle initial, ignoring
    case. A missing middle name matches any initial. Each connected component of matches is one person. Pairwise
    matches are never enumerated: within a (name, desk) block, an author with no middle name links the whole
    block. Otherwise, authors are linked by middle initial.
    """
    store = Store(spark, data_dir)
    authors = store.read("authors")
    author_desks = (
        views.facts_with_sections(store)
        .where(is_filled("news_desk"))
        .select(F.col("article_id").alias("articleid"), "news_desk")
        .distinct()
        .join(store.read("article_authors"), "articleid")
        .select("authorid", "news_desk")
        .distinct()
    )
    normalized_names = drop_incomplete_rows(
        authors, ["firstname", "lastname"]
    ).selectExpr(
        "authorid",
        "lower(firstname) as firstname",
        "lower(lastname) as lastname",
        "nullif(left(lower(middlename), 1), '') as initial",
    )
    block_keys = ["firstname", "lastname", "news_desk"]
    candidates = materialize(normalized_names.join(author_desks, "authorid"))
    blocks = candidates.groupBy(*block_keys).agg(
        F.bool_or(F.isnull("initial")).alias("bridged")
    )
    grouped = lookup(candidates, blocks, block_keys).withColumn(
        "initial", F.when(~F.col("bridged"), F.col("initial"))
    )
    edges = build_star_edges(grouped, [*block_keys, "initial"], "authorid")
    return label_components(authors.select("authorid"), "authorid", edges, "person_id")
