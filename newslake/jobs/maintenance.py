"""Deduplication, repair and compaction jobs for a store written by multiple loaders.

Each repair overwrites the child table before its parent. This preserves referential integrity if the job fails
at any point, and rerunning it completes the repair.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.text import all_of
from newslake.operators.cleaning import empty_to_null
from newslake.operators.keys import enforce_primary_key, lookup
from newslake.schemas import (
    AUTHOR_NAME_FIELDS,
    HEADLINE_FIELDS,
    LOOKUP_COLUMNS,
    SECTION_NAME_FIELDS,
    STORE_TABLES,
    TERM_FIELDS,
)
from newslake.sources.folders import Scratch, materialize
from newslake.sources.months import MonthPartitionedTable
from newslake.sources.store import Store


def _with_survivor_id(
    dimension: DataFrame, key: Sequence[str], id_column: str
) -> DataFrame:
    """Add the lowest ID per key as ``survivor`` and the row count per key as ``merged_rows``."""
    groups = dimension.groupBy(*key).agg(
        F.min(id_column).alias("survivor"), F.count("*").alias("merged_rows")
    )
    return materialize(lookup(dimension, groups, key))


def _filter_survivors(dimension: DataFrame, id_column: str) -> DataFrame:
    return dimension.where(F.col(id_column) == F.col("survivor"))


def _remap_foreign_key(
    df: DataFrame, dimension: DataFrame, id_column: str, keep_unknown: bool = True
) -> DataFrame:
    """Replace the foreign key in ``id_column`` with the ID of the surviving dimension row."""
    joined = df.join(
        dimension.select(id_column, "survivor"),
        id_column,
        "left" if keep_unknown else "inner",
    )
    return joined.withColumn(id_column, F.coalesce("survivor", id_column)).drop(
        "survivor"
    )


def merge_authors(store: Store) -> DataFrame:
    """Deduplicate authors by first, middle and last name, treating null as ``''``, and remap their links.

    Links that become duplicates are merged and keep the lowest ranking. Returns the new links, with the number
    of original links merged into each as ``merged_links``.
    """
    store.recover()
    name_keys = {
        f"{name}_key": F.coalesce(name, F.lit("")) for name in AUTHOR_NAME_FIELDS
    }
    authors = _with_survivor_id(
        store.read("authors").withColumns(name_keys), list(name_keys), "authorid"
    )
    links = materialize(
        _remap_foreign_key(store.read("article_authors"), authors, "authorid")
        .groupBy("articleid", "authorid")
        .agg(
            F.min("ranking").alias("ranking"),
            F.min("loaded_at").alias("loaded_at"),
            F.count("*").alias("merged_links"),
        )
    )
    store.replace("article_authors", links)
    store.replace("authors", _filter_survivors(authors, "authorid"))
    return links


def merge_keywords(store: Store) -> DataFrame:
    """Deduplicate keywords by category and term, and remap their links. Links to unknown IDs are dropped.

    Returns the surviving rows, with the number of original rows merged into each as ``merged_rows``.
    """
    store.recover()
    keywords = _with_survivor_id(store.read("keywords"), TERM_FIELDS, "keyword_id")
    links = _remap_foreign_key(
        store.read("article_keywords"), keywords, "keyword_id", keep_unknown=False
    )
    distinct_links = links.groupBy("article_id", "keyword_id").agg(
        F.min("loaded_at").alias("loaded_at")
    )
    store.replace("article_keywords", distinct_links)
    store.replace("keywords", _filter_survivors(keywords, "keyword_id"))
    return _filter_survivors(keywords, "keyword_id")


def merge_sections(store: Store) -> DataFrame:
    """Deduplicate sections by section, subsection and news desk, and remap the facts. No fact is added or removed.

    Returns the surviving rows, with the number of original rows merged into each as ``merged_rows``.
    """
    store.recover()
    sections = _with_survivor_id(
        store.read("sections"), SECTION_NAME_FIELDS, "section_id"
    )
    store.replace(
        "article_facts",
        _remap_foreign_key(store.read("article_facts"), sections, "section_id"),
    )
    store.replace("sections", _filter_survivors(sections, "section_id"))
    return _filter_survivors(sections, "section_id")


def repair_facts(store: Store) -> DataFrame:
    """Keep the first fact per article that has valid article, section and headline foreign keys.

    All other facts are appended to ``rejected_facts`` and returned. The batch label is a hash of the fact table's
    locations, so retrying an interrupted repair does not quarantine the same rows twice.
    """
    store.recover()
    facts = store.read("article_facts")
    batch_label = hashlib.sha256(
        " ".join(store.locations("article_facts")).encode()
    ).hexdigest()[:16]
    foreign_keys = {
        "article_id": "articles",
        "section_id": "sections",
        "highlight_id": "headlines",
    }
    joined = facts
    for column, table in foreign_keys.items():
        parent_keys = (
            store.read(table)
            .withColumnRenamed("_id", "article_id")
            .select(column, F.lit(True).alias(table))
        )
        joined = joined.join(parent_keys, column, "left")
    # The generated ID breaks ties between exact duplicates; materializing keeps it stable across both outputs.
    load_order = F.struct(
        "highlight_id", "section_id", F.monotonically_increasing_id().alias("serial")
    )
    is_valid = all_of(map(F.isnotnull, foreign_keys.values()))
    with Scratch(store.spark) as scratch:
        flagged = scratch.save(
            joined.select(
                *facts.columns, is_valid.alias("sound"), load_order.alias("load_order")
            )
        )
        dedup_result = enforce_primary_key(
            flagged.where("sound"), ["article_id"], "load_order"
        )
        rejected = (
            flagged.where("not sound")
            .select(facts.columns)
            .union(dedup_result.rejected.select(facts.columns))
        )
        if batch_label not in store.batches("rejected_facts"):
            store.append("rejected_facts", rejected, batch_label)
        store.replace("article_facts", dedup_result.kept)
    return store.read("rejected_facts", [batch_label])


def tidy_headlines(store: Store) -> None:
    """Normalize missing headline fields to null and drop orphaned headlines.

    Loaders have written missing values as ``''``, and the backfill as the string ``'None'``. Only backfilled rows
    have an ``article_id``; on other rows ``'None'`` is real text and is preserved. A headline is kept if a fact
    references it, or if it belongs to a stored article that has no fact yet and could still get one.
    """
    store.recover()
    facts = store.read("article_facts")
    referenced_ids = facts.select(
        "highlight_id", F.lit(True).alias("in_fact")
    ).distinct()
    articles = store.read("articles").select(
        F.col("_id").alias("article_id"), F.lit(True).alias("awaits_fact")
    )
    articles_without_fact = articles.join(
        facts.select("article_id").distinct(), "article_id", "left_anti"
    )
    headlines = store.read("headlines").join(referenced_ids, "highlight_id", "left")
    retained = lookup(headlines, articles_without_fact, ["article_id"], "left").where(
        "in_fact or awaits_fact"
    )
    null_sentinel = F.when(F.isnotnull("article_id"), "None")
    normalized = retained.withColumns(
        {name: F.nullif(F.col(name), null_sentinel) for name in HEADLINE_FIELDS}
    )
    store.replace("headlines", empty_to_null(normalized, HEADLINE_FIELDS))


ALL_REPAIRS = (
    merge_authors,
    merge_keywords,
    merge_sections,
    repair_facts,
    tidy_headlines,
)


def compact_batches(store: Store, max_batches: int = 32) -> None:
    """Compact each table with more than ``max_batches`` batch folders into evenly sized files.

    Tables with a lookup column are sorted by it, so that a lookup reads only a few pages of one file.
    Articles that a correction has partitioned by month stay partitioned, and only the months present in the
    load batches are rewritten.
    """
    store.recover()
    for table in STORE_TABLES:
        partitioned_table = MonthPartitionedTable(store, table)
        if len(partitioned_table.undivided()) <= max_batches:
            continue
        if partitioned_table.undivided() != store.locations(table):
            partitioned_table.divide()
        else:
            df = store.read(table)
            sort_column = LOOKUP_COLUMNS.get(table)
            store.replace(
                table, df.orderBy(sort_column) if sort_column else df.hint("rebalance")
            )


def merge_duplicate_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge authors stored under multiple IDs and return the updated article-author links."""
    return merge_authors(Store(spark, data_dir).working_copy()).drop("loaded_at")


def compact_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate keywords to one row per term and return them with their article counts."""
    store = Store(spark, data_dir).working_copy()
    merge_counts = merge_keywords(store).select("keyword_id", "merged_rows")
    article_counts = (
        store.read("article_keywords")
        .groupBy("keyword_id")
        .agg(F.count("*").alias("num_articles"))
    )
    survivors = (
        store.read("keywords")
        .select("keyword_id", *TERM_FIELDS, "major")
        .join(merge_counts, "keyword_id")
    )
    return survivors.join(article_counts, "keyword_id", "left").fillna(
        0, ["num_articles"]
    )


def compact_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sections and return the remaining rows with their fact counts."""
    store = Store(spark, data_dir).working_copy()
    merge_counts = merge_sections(store).select("section_id", "merged_rows")
    fact_counts = (
        store.read("article_facts")
        .groupBy("section_id")
        .agg(F.count("*").alias("num_facts"))
    )
    survivors = (
        store.read("sections")
        .select("section_id", *SECTION_NAME_FIELDS)
        .join(merge_counts, "section_id")
    )
    return survivors.join(fact_counts, "section_id", "left").fillna(0, ["num_facts"])


def repair_repeated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate facts to one per article and return them with the number of facts removed per article."""
    store = Store(spark, data_dir).working_copy()
    removed_counts = (
        repair_facts(store)
        .groupBy("article_id")
        .agg(F.count("*").alias("removed_facts"))
    )
    return (
        store.read("article_facts")
        .join(removed_counts, "article_id", "left")
        .fillna(0, ["removed_facts"])
    )


def clean_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize missing headline fields to null, drop orphaned headlines, and return the remaining rows."""
    store = Store(spark, data_dir).working_copy()
    tidy_headlines(store)
    return store.read("headlines").drop("loaded_at")
