"""Reconcile stored rows with the archive, since the insert-only loads never update existing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.jobs.loader import MONTHLY
from newslake.jobs.monthly import land_recorded_archive, read_recorded_documents
from newslake.operators.cleaning import union_batches
from newslake.operators.dimensions import resolve_authors
from newslake.operators.keys import first_per_key, lookup
from newslake.plans.audits import REVISABLE_FIELDS
from newslake.schemas import AUTHOR_NAME_FIELDS
from newslake.sources.archive import read_archive
from newslake.sources.folders import Scratch, materialize
from newslake.sources.months import MONTH_COLUMN, MonthPartitionedTable
from newslake.sources.store import Store


def correct_articles(
    store: Store, landing_dir: str, multi_line: bool = False
) -> DataFrame:
    """Update the revisable fields of each stored article from its latest version in the archive.

    Incoming nulls also overwrite stored values. Returns the ``_id`` of each changed article, its ``changed_fields``
    count and the latest version's ``doc_seq``. Only the affected month partitions are rewritten, along with any
    loads that are not yet partitioned by month. If no article changed, nothing is rewritten.
    """
    store.recover()
    articles = MonthPartitionedTable(store)
    latest_version = F.max_by(F.struct("doc_seq", *REVISABLE_FIELDS), "arrival").alias(
        "edition"
    )
    latest = materialize(
        read_archive(store.spark, landing_dir, multi_line)
        .groupBy("_id")
        .agg(latest_version)
    )
    num_changed = sum(
        (~F.equal_null(name, f"edition.{name}")).cast("int")
        for name in REVISABLE_FIELDS
    )
    joined = articles.read(articles.months_holding(latest)).join(latest, "_id")
    changes = joined.select(
        "_id", MONTH_COLUMN, "edition", num_changed.alias("changed_fields")
    ).where("changed_fields > 0")
    changes = materialize(changes)
    if months := [
        month for [month] in changes.select(MONTH_COLUMN).distinct().collect()
    ]:
        update_exprs = {
            name: F.expr(f"if(edition is null, {name}, edition.{name})")
            for name in REVISABLE_FIELDS
        }
        articles.revise(
            months, lambda df: df.join(changes, "_id", "left").withColumns(update_exprs)
        )
    return changes.select("_id", "changed_fields", "edition.doc_seq")


def correct_bylines(store: Store, documents: DataFrame) -> DataFrame:
    """Reconcile each stored article's author links with the person list of its first delivery, if it has one.

    Links to unlisted names or unknown authors are deleted, missing links are inserted, and valid links are left
    unchanged. New authors are written first, so an interrupted repair is safe to rerun. Returns the inserted
    links, with ``is_new`` set if their author was created.
    """
    load_label = store.next_load()
    links = store.read("article_authors")
    authors = store.read("authors")
    first_deliveries = first_per_key(
        documents.select("_id", "arrival", "byline"), ["_id"], "arrival"
    )
    join_keys = ["articleid", *AUTHOR_NAME_FIELDS]
    with Scratch(store.spark) as scratch:
        docs_with_persons = first_deliveries.where("byline.person is not null")
        in_scope_docs = scratch.save(
            docs_with_persons.join(store.read("articles"), "_id", "left_semi")
        )
        persons = MONTHLY.credited_persons(in_scope_docs).withColumnRenamed(
            "_id", "articleid"
        )
        expected_links = persons.groupBy(*join_keys).agg(
            MONTHLY.ranking().alias("ranking")
        )

        in_scope_ids = in_scope_docs.selectExpr("_id as articleid")
        author_names = authors.select("authorid", *AUTHOR_NAME_FIELDS).fillna(
            "", AUTHOR_NAME_FIELDS
        )
        existing_links = lookup(
            links.join(in_scope_ids, "articleid", "left_semi"),
            author_names,
            ["authorid"],
        )
        valid_links = scratch.save(
            lookup(
                existing_links,
                expected_links.select(*join_keys),
                join_keys,
                "left_semi",
            )
        )
        missing = scratch.save(
            expected_links.join(
                valid_links.select(*join_keys).distinct(), join_keys, "left_anti"
            )
        )
        resolved_authors = resolve_authors(missing, authors, load_label, scratch)
        added_links = materialize(lookup(missing, resolved_authors, AUTHOR_NAME_FIELDS))

        if not resolved_authors.where("is_new").isEmpty():
            with store.new_load(load_label) as pending_load:
                pending_load.add("authors", resolved_authors.where("is_new"))
        out_of_scope_links = links.join(in_scope_ids, "articleid", "left_anti")
        store.replace(
            "article_authors",
            union_batches([out_of_scope_links, valid_links, added_links]),
        )
    return added_links


def apply_redelivered_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the archive's corrections and return every article with its number of changed fields."""
    store = Store(spark, data_dir).working_copy()
    changes = correct_articles(store, land_recorded_archive(spark, data_dir))
    return (
        store.read("articles")
        .join(changes, "_id", "left")
        .fillna(0, ["changed_fields"])
    )


def repair_byline_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair incorrect author links, then return every link with its author's names and whether it was added."""
    store = Store(spark, data_dir).working_copy()
    added = correct_bylines(store, read_recorded_documents(spark, data_dir)).select(
        "articleid", "authorid", "is_new"
    )
    links = store.read("article_authors").join(added, ["articleid", "authorid"], "left")
    return (
        links.join(store.read("authors"), "authorid", "left")
        .fillna("", AUTHOR_NAME_FIELDS)
        .selectExpr(
            "articleid",
            *AUTHOR_NAME_FIELDS,
            "ranking",
            "if(is_new, null, authorid) as stored_authorid",
            "is_new is not null as is_added",
        )
    )
