"""Incremental maintenance of the section, author and top-author reports.

Each update computes per-report deltas from the store's new rows and appends them to a delta log. A delta stays
pending in the log until its section or author has been loaded. Each report then merges its unapplied log batches.
Every write is labelled with a checkpoint of the store data it covers, so the job is safe to rerun after any failure.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.dates import utc_year
from newslake.operators.cleaning import empty_dataframe, union_batches
from newslake.operators.deltas import Growth, inner_join_delta
from newslake.operators.keys import lookup, prefilter_by_batch_keys
from newslake.operators.ranking import top_n_per_group
from newslake.session import run_concurrently
from newslake.sources.database import (
    Database,
    folders_added_since,
    mark_of,
    sequence_label,
)
from newslake.sources.folders import Scratch
from newslake.sources.store import Store

SOURCE_TABLES = ("articles", "sections", "article_facts", "authors", "article_authors")
DELTA_LOG_TABLE = "join_report_gains"
BY_SECTION = "articles_by_section"
BY_AUTHOR = "author_stats"
BY_DESK = "top_author_per_desk"
_KEY_COLUMNS = ("report", "section_id", "authorid")
_SUM_COLUMNS = ("num_articles", "counted_articles", "total_words")
_NAME_COLUMNS = ("firstname", "lastname")


def live_table_name(report: str) -> str:
    """Return the name of the incrementally maintained table for a report."""
    return f"live_{report}"


def _sum_by_keys(
    df: DataFrame, keys: tuple[str, ...], sum_columns: tuple[str, ...]
) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in sum_columns))


def _compute_deltas_by_id(changes: dict[str, Growth]) -> DataFrame:
    facts = changes["article_facts"].select("article_id", "section_id")
    links = changes["article_authors"].select("articleid as article_id", "authorid")
    articles = changes["articles"].select("_id as article_id", "word_count")
    word_exprs = (
        "if(word_count is null, 0, copies) as counted_articles",
        "copies * word_count as total_words",
    )
    deltas = {
        BY_SECTION: facts.added.selectExpr(
            "section_id", "if(article_id is null, 0, 1) as num_articles"
        ),
        BY_AUTHOR: inner_join_delta(links, articles, "article_id").selectExpr(
            "authorid", "copies as num_articles", *word_exprs
        ),
        BY_DESK: inner_join_delta(facts, links, "article_id").selectExpr(
            "section_id", "authorid", "copies as num_articles"
        ),
    }
    return union_batches(
        df.withColumn("report", F.lit(report)) for report, df in deltas.items()
    )


def _join_dimension_names(
    gains: DataFrame, sections: DataFrame, authors: DataFrame
) -> DataFrame:
    """Join the name columns that the reports group by. ``is_waiting`` flags deltas with a missing dimension row."""
    sections = sections.selectExpr(
        "section_id", "section_name", "news_desk", "true as has_section"
    )
    authors = prefilter_by_batch_keys(authors, gains, ["authorid"]).selectExpr(
        "authorid", *_NAME_COLUMNS, "true as has_author"
    )
    enriched = lookup(
        lookup(gains, sections, ["section_id"], "left"), authors, ["authorid"], "left"
    )
    is_unmatched = f"report != '{BY_AUTHOR}' and has_section is null or report != '{BY_SECTION}' and has_author is null"
    return enriched.withColumn("is_waiting", F.expr(is_unmatched)).drop(
        "has_section", "has_author"
    )


def _append_deltas(store: Store, results: Database) -> None:
    """Append deltas for rows added since the last checkpoint. Rebuild the log if a source table was rewritten."""
    batches = results.batches(DELTA_LOG_TABLE)
    checkpoints = (
        dict(zip(SOURCE_TABLES, batches[-1].split("-")[1:])) if batches else {}
    )
    folders = {table: store.locations(table) for table in SOURCE_TABLES}
    new_folders = {
        table: folders_added_since(folders[table], checkpoint)
        for table, checkpoint in checkpoints.items()
    }
    if not batches or None in new_folders.values():
        batches, new_folders = [], folders
    elif not any(new_folders.values()):
        return

    changes = {
        table: store.growth(table, folders[table], new_folders[table])
        for table in SOURCE_TABLES
    }
    pending = [
        results.read(DELTA_LOG_TABLE, [batch])
        .where("is_waiting")
        .select(*_KEY_COLUMNS, *_SUM_COLUMNS)
        for batch in batches[-1:]
    ]
    label = "-".join(
        [sequence_label(len(batches) + 1), *map(mark_of, folders.values())]
    )
    with Scratch(store.spark) as scratch:
        deltas = scratch.save(
            _sum_by_keys(
                union_batches([_compute_deltas_by_id(changes), *pending]),
                _KEY_COLUMNS,
                _SUM_COLUMNS,
            )
        )
        enriched = _join_dimension_names(
            deltas, changes["sections"].after, changes["authors"].after
        )
        (results.append if batches else results.replace)(
            DELTA_LOG_TABLE, enriched, label
        )


def _merge_section_counts(
    earlier: list[DataFrame], gains: DataFrame, _: DataFrame
) -> DataFrame:
    counts = gains.selectExpr("section_name", "num_articles as article_count")
    return _sum_by_keys(
        union_batches([*earlier, counts]), ("section_name",), ("article_count",)
    )


def _merge_author_stats(
    earlier: list[DataFrame], gains: DataFrame, _: DataFrame
) -> DataFrame:
    totals = _sum_by_keys(
        union_batches([*earlier, gains]), ("authorid", *_NAME_COLUMNS), _SUM_COLUMNS
    )
    return totals.withColumn(
        "avg_word_count", F.try_divide("total_words", "counted_articles")
    )


def _merge_desk_leaders(
    earlier: list[DataFrame], gains: DataFrame, log: DataFrame
) -> DataFrame:
    """Update each desk's top author. Counts never decrease, so only rank the current leader and names with new deltas."""
    group_keys = ("news_desk", *_NAME_COLUMNS)
    changed_keys = gains.where("news_desk is not null").select(*group_keys)
    totals = _sum_by_keys(
        lookup(log, changed_keys, group_keys, "left_semi"),
        group_keys,
        ("num_articles",),
    )
    order_by = [F.desc("num_articles"), *map(F.asc_nulls_last, _NAME_COLUMNS)]
    return top_n_per_group(
        union_batches([*earlier, totals]), ["news_desk"], order_by, 1
    ).drop("place")


_MERGE_FUNCTIONS: dict[
    str, Callable[[list[DataFrame], DataFrame, DataFrame], DataFrame]
] = {
    BY_SECTION: _merge_section_counts,
    BY_AUTHOR: _merge_author_stats,
    BY_DESK: _merge_desk_leaders,
}


def _apply_pending_deltas(results: Database, report: str) -> DataFrame:
    table = live_table_name(report)
    batches = results.batches(DELTA_LOG_TABLE)
    num_applied = max(
        (
            batches.index(batch) + 1
            for batch in results.batches(table)
            if batch in batches
        ),
        default=0,
    )
    if num_applied == len(batches):
        return results.read(table)
    is_applicable = (F.col("report") == report) & ~F.col("is_waiting")
    deltas = results.read(DELTA_LOG_TABLE, batches[num_applied:]).where(is_applicable)
    log = results.read(DELTA_LOG_TABLE).where(is_applicable)
    return results.replace(
        table,
        _MERGE_FUNCTIONS[report](
            [results.read(table)] if num_applied else [], deltas, log
        ),
        batches[-1],
    )


def update_join_reports(store: Store, results: Database) -> dict[str, DataFrame]:
    """Apply all loads to any source table since the last call and return the three reports.

    The results match ``plans.reports``, except that ``author_stats`` also includes ``authorid`` and the sums used
    for its average. Nothing is written if there is no new load. If a repair or correction has rewritten a table,
    the reports are fully recomputed.
    """
    store.recover()
    _append_deltas(store, results)
    return dict(
        zip(
            _MERGE_FUNCTIONS,
            run_concurrently(
                store.spark,
                [
                    partial(_apply_pending_deltas, results, report)
                    for report in _MERGE_FUNCTIONS
                ],
            ),
        )
    )


def apply_load(
    store: Store, results: Database, load_number: int, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write ``tables`` as load ``load_number`` unless it is already committed, then update the reports."""
    label = store.next_load()
    if sequence_label(load_number) > label:
        raise ValueError(f"load {load_number} cannot come before load {int(label)}")
    if sequence_label(load_number) == label:
        with store.new_load(label) as staged_load:
            run_concurrently(
                store.spark,
                [partial(staged_load.add, table, df) for table, df in tables.items()],
            )
    return update_join_reports(store, results)


def _with_load_years(store: Store, scratch: Scratch) -> dict[str, DataFrame]:
    """Return the source tables with a ``load_year`` column (0 if unknown). Facts inherit their article's year."""
    load_year = F.coalesce(utc_year("loaded_at"), F.lit(0))
    tables = {
        table: store.read(table).withColumn("load_year", load_year)
        for table in SOURCE_TABLES
        if table != "article_facts"
    }
    article_years = (
        tables["articles"]
        .selectExpr("_id as article_id", "load_year")
        .where("load_year != 0")
    )
    facts = (
        store.read("article_facts")
        .join(article_years, "article_id", "left")
        .fillna(0, ["load_year"])
    )
    return tables | {"article_facts": scratch.save(facts)}


def maintain_join_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the store's loads year by year and return a snapshot of all three reports after each year."""
    replay_store = Store.temporary(spark)
    results = Database.temporary(spark)
    output_columns = {
        BY_SECTION: ["section_name as group_key", "article_count as num_articles"],
        BY_AUTHOR: [
            "authorid as group_key",
            *_NAME_COLUMNS,
            "num_articles",
            "avg_word_count",
        ],
        BY_DESK: ["news_desk as group_key", *_NAME_COLUMNS, "num_articles"],
    }
    string_fields = ", ".join(
        f"{name} string" for name in ("report", "group_key", *_NAME_COLUMNS)
    )
    snapshots = [
        empty_dataframe(
            spark,
            f"load_year int, {string_fields}, num_articles long, avg_word_count double",
        )
    ]
    with Scratch(spark) as scratch:
        tables = _with_load_years(Store(spark, data_dir), scratch)
        years = union_batches(
            df.select("load_year") for df in tables.values()
        ).distinct()
        for load_number, [year] in enumerate(sorted(years.collect()), start=1):
            load = {
                table: df.where(F.col("load_year") == year)
                for table, df in tables.items()
            }
            for report, df in apply_load(
                replay_store, results, load_number, load
            ).items():
                snapshots.append(
                    df.selectExpr(
                        f"{year} as load_year",
                        f"'{report}' as report",
                        *output_columns[report],
                    )
                )
    return union_batches(snapshots)
