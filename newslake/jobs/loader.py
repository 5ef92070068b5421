"""Insert-only loader shared by the monthly archive, daily feed and history backfill jobs."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.operators.cleaning import drop_incomplete_rows
from newslake.operators.dimensions import resolve_authors, resolve_surrogate_keys
from newslake.operators.documents import (
    explode_keywords,
    explode_persons,
    deduplicate_documents,
    flatten_headline,
)
from newslake.operators.keys import lookup, filter_new_rows, push_down_batch_filter
from newslake.operators.numbering import assign_sequential_ids
from newslake.schemas import (
    AUTHOR_NAME_FIELDS,
    HEADLINE_FIELDS,
    KEYWORD_FIELDS,
    SECTION_NAME_FIELDS,
    TERM_FIELDS,
)
from newslake.session import run_concurrently
from newslake.sources.folders import Scratch
from newslake.sources.key_tables import get_key_table
from newslake.sources.store import StagedLoad, Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadConfig:
    """Natural keys and defaults for loading one source.

    Attributes:
        section_key: Natural key columns of a section. Other name columns are left null in new rows.
        keyword_key: Natural key columns of a keyword; ``None`` inserts a new row for every occurrence.
        ranking: Aggregate that picks the byline position of an author who is listed more than once.
        blank_text: Store missing headline and keyword text as ``''``, and match stored nulls as ``''``.
        full_names_only: Drop persons with a missing first or last name.
        backfills: Populate ``headlines.article_id``, which marks a backfilled row. Otherwise only the fact table
            links a headline to its article.
    """

    section_key: tuple[str, ...]
    keyword_key: tuple[str, ...] | None
    ranking: Callable[[], Column]
    blank_text: bool = False
    full_names_only: bool = False
    backfills: bool = False

    def with_defaults(self, df: DataFrame, text_columns: Sequence[str]) -> DataFrame:
        """Fill nulls in ``text_columns`` with ``''`` if ``blank_text`` is set."""
        return df.fillna("", text_columns) if self.blank_text else df

    def credited_persons(
        self, documents: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the byline entries to load as authors, with each document's ``_id`` and ``keep`` columns."""
        persons = explode_persons(documents, ["_id", *keep]).select(
            "_id", *keep, "position", *AUTHOR_NAME_FIELDS, "rank"
        )
        return (
            drop_incomplete_rows(persons, ["firstname", "lastname"])
            if self.full_names_only
            else persons
        )


MONTHLY = LoadConfig(
    ("section_name", "news_desk"),
    TERM_FIELDS,
    lambda: F.min(F.coalesce("rank", F.lit(0))),
)
DAILY = LoadConfig(
    SECTION_NAME_FIELDS, KEYWORD_FIELDS, lambda: F.min("rank"), blank_text=True
)
HISTORY = LoadConfig(
    SECTION_NAME_FIELDS,
    None,
    lambda: F.min_by("rank", "position"),
    full_names_only=True,
    backfills=True,
)


@dataclass(frozen=True)
class Load:
    """Context for an in-progress load: the new documents and the staging area for their rows."""

    store: Store
    route: LoadConfig
    documents: DataFrame
    scratch: Scratch
    pending: StagedLoad
    loaded_at: datetime | None

    def add(self, **tables: DataFrame) -> None:
        """Stage new rows for each named table, adding the ``loaded_at`` timestamp."""
        timestamped = {
            table: df.withColumn("loaded_at", F.lit(self.loaded_at))
            for table, df in tables.items()
        }
        run_concurrently(
            self.store.spark,
            [partial(self.pending.add, table, df) for table, df in timestamped.items()],
        )


def add_articles(load: Load) -> None:
    """Stage one article row per document."""
    load.add(articles=load.documents)


def add_authors(load: Load) -> None:
    """Stage new authors and one link per article-author pair."""
    persons = load.route.credited_persons(load.documents)
    existing = get_key_table(load.store, "authors").candidates(persons)
    authors = resolve_authors(persons, existing, load.pending.label, load.scratch)
    links = persons.groupBy(F.col("_id").alias("articleid"), *AUTHOR_NAME_FIELDS).agg(
        load.route.ranking().alias("ranking")
    )
    load.add(
        authors=authors.where("is_new"),
        article_authors=lookup(links, authors, AUTHOR_NAME_FIELDS),
    )


def add_keywords(load: Load) -> None:
    """Stage new keywords and one link per article-keyword pair."""
    occurrences = explode_keywords(load.documents, ["_id", "arrival"])
    add_keyword_uses(
        load,
        occurrences.selectExpr(
            "_id as article_id", "(arrival, position) as arrival", *KEYWORD_FIELDS
        ),
    )


def add_keyword_uses(load: Load, occurrences: DataFrame) -> None:
    """Stage keywords and links from flattened rows of ``article_id``, ``arrival`` and the keyword fields."""
    key = load.route.keyword_key
    text_columns = (*TERM_FIELDS, "major")
    occurrences = load.route.with_defaults(occurrences, text_columns)
    max_id = load.store.highest_id("keywords", "keyword_id")
    if key is None:
        keywords = links = assign_sequential_ids(
            occurrences, "keyword_id", ["arrival"], load.scratch, max_id
        )
    else:
        candidates = get_key_table(load.store, "keywords").candidates(occurrences)
        existing = load.route.with_defaults(
            push_down_batch_filter(candidates, occurrences, "keyword_value"),
            text_columns,
        )
        incoming = occurrences.select("arrival", *dict.fromkeys((*key, "major")))
        resolved = resolve_surrogate_keys(
            incoming, existing, key, "keyword_id", max_id, load.scratch
        )
        keywords = resolved.where("is_new")
        links = lookup(
            occurrences.select("article_id", *key).distinct(),
            resolved.select(*key, "keyword_id"),
            key,
        )
    load.add(keywords=keywords, article_keywords=links)


def add_facts(load: Load) -> None:
    """Stage new sections, plus one headline row and one fact row per document."""
    key = load.route.section_key

    def resolve_sections() -> DataFrame:
        incoming = load.documents.select("arrival", *key)
        max_id = load.store.highest_id("sections", "section_id")
        return resolve_surrogate_keys(
            incoming,
            load.store.read("sections"),
            key,
            "section_id",
            max_id,
            load.scratch,
        )

    def assign_headline_ids() -> DataFrame:
        flattened = flatten_headline(
            load.documents, ["_id", "arrival", *key]
        ).withColumnRenamed("_id", "article_id")
        max_id = load.store.highest_id("headlines", "highlight_id")
        return assign_sequential_ids(
            flattened, "highlight_id", ["arrival"], load.scratch, max_id
        )

    sections, headlines = run_concurrently(
        load.store.spark, [resolve_sections, assign_headline_ids]
    )
    output_headlines = (
        headlines if load.route.backfills else headlines.drop("article_id")
    )
    load.add(
        sections=sections.where("is_new"),
        headlines=load.route.with_defaults(output_headlines, HEADLINE_FIELDS),
        article_facts=lookup(headlines, sections, key),
    )


ALL_STEPS = (add_articles, add_authors, add_keywords, add_facts)


def load_documents(
    store: Store,
    documents: DataFrame,
    config: LoadConfig,
    loaded_at: datetime | None = None,
    steps: Sequence[Callable[[Load], None]] = ALL_STEPS,
    save: Callable[[Scratch, DataFrame], DataFrame] = Scratch.save,
) -> str | None:
    """Insert new articles, keeping the first delivered version of each. Existing rows are never updated.

    ``documents`` are nested documents with a timestamp ``pub_date`` and an ``arrival`` column that defines
    delivery order. This schema is only required after ``save``, which receives just the documents to be inserted.

    Any interrupted load is completed first, so the same call can be retried after any failure.
    Returns the load label, or ``None`` if there were no new articles and nothing was written.
    """
    label = store.next_load()
    with Scratch(store.spark) as scratch:
        existing = get_key_table(store, "articles").candidates(documents)
        new_documents = save(
            scratch,
            filter_new_rows(
                deduplicate_documents(documents, "arrival"), existing, "_id"
            ),
        )
        if new_documents.isEmpty():
            log.info("no article is new to %s", store.path)
            return None
        with store.new_load(label) as staged_load:
            load = Load(store, config, new_documents, scratch, staged_load, loaded_at)
            run_concurrently(store.spark, [partial(step, load) for step in steps])
    log.info("finished load %s into %s", label, store.path)
    return label
