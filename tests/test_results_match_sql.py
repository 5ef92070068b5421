"""Compare every query that has a SQL equivalent with DuckDB on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from newslake.classifier import evaluation, evaluation_sql, updating, updating_sql
from newslake.jobs import (
    archive,
    archive_sql,
    backfill,
    backfill_sql,
    catalog,
    catalog_sql,
    corrections,
    corrections_sql,
    discovery,
    discovery_sql,
    drills,
    drills_sql,
    exports,
    exports_sql,
    handover,
    handover_sql,
    incremental,
    incremental_sql,
    join_reports,
    join_reports_sql,
    lookups,
    lookups_sql,
    maintenance,
    maintenance_sql,
    monthly,
    monthly_sql,
    publishing,
    publishing_sql,
    refresh,
    relational,
    relational_sql,
    sequences,
    sequences_sql,
)
from newslake.plans import (
    audits,
    audits_sql,
    authors,
    authors_sql,
    coauthors,
    coauthors_sql,
    dashboards,
    dashboards_sql,
    deliveries,
    deliveries_sql,
    keywords,
    keywords_sql,
    reports_sql,
)
from newslake.streaming import (
    alerts,
    alerts_sql,
    daily,
    daily_sql,
    editions,
    editions_sql,
    totals,
    totals_sql,
)
from tests.support import assert_same_rows, collect_dicts, run_duckdb_sql

SQL_BY_QUERY = {
    alerts.stream_late_articles: alerts_sql.STREAM_LATE_ARTICLES,
    archive.ingest_archive_responses: archive_sql.INGEST_ARCHIVE_RESPONSES,
    archive.sync_article_months: archive_sql.SYNC_ARTICLE_MONTHS,
    audits.byline_link_audit: audits_sql.BYLINE_LINK_AUDIT,
    audits.foreign_key_audit: audits_sql.FOREIGN_KEY_AUDIT,
    audits.key_high_water: audits_sql.KEY_HIGH_WATER,
    audits.primary_key_audit: audits_sql.PRIMARY_KEY_AUDIT,
    audits.redelivery_changes: audits_sql.REDELIVERY_CHANGES,
    audits.source_reconciliation: audits_sql.SOURCE_RECONCILIATION,
    authors.author_identity_groups: authors_sql.AUTHOR_IDENTITY_GROUPS,
    authors.author_profiles: authors_sql.AUTHOR_PROFILES,
    authors.author_spelling_groups: authors_sql.AUTHOR_SPELLING_GROUPS,
    backfill.archive_article_sections: backfill_sql.ARCHIVE_ARTICLE_SECTIONS,
    backfill.complete_archive_rows: backfill_sql.COMPLETE_ARCHIVE_ROWS,
    catalog.article_catalog: catalog_sql.ARTICLE_CATALOG,
    coauthors.author_influence: coauthors_sql.AUTHOR_INFLUENCE,
    coauthors.coauthor_groups: coauthors_sql.COAUTHOR_GROUPS,
    coauthors.coauthor_pairs: coauthors_sql.COAUTHOR_PAIRS,
    corrections.apply_redelivered_corrections: corrections_sql.APPLY_REDELIVERED_CORRECTIONS,
    corrections.repair_byline_links: corrections_sql.REPAIR_BYLINE_LINKS,
    daily.daily_load: daily_sql.DAILY_LOAD,
    dashboards.publishing_volume_cube: dashboards_sql.PUBLISHING_VOLUME_CUBE,
    dashboards.region_mentions_any_case: dashboards_sql.REGION_MENTIONS_ANY_CASE,
    dashboards.region_mentions_by_section: dashboards_sql.REGION_MENTIONS_BY_SECTION,
    dashboards.section_keyword_terms: dashboards_sql.SECTION_KEYWORD_TERMS,
    dashboards.section_month_trend: dashboards_sql.SECTION_MONTH_TREND,
    dashboards.section_sample_keyword: dashboards_sql.SECTION_SAMPLE_KEYWORD,
    deliveries.archive_preview: deliveries_sql.ARCHIVE_PREVIEW,
    deliveries.coerce_archive_numbers: deliveries_sql.COERCE_ARCHIVE_NUMBERS,
    deliveries.explode_bylines: deliveries_sql.EXPLODE_BYLINES,
    deliveries.flatten_daily_feed: deliveries_sql.FLATTEN_DAILY_FEED,
    deliveries.union_article_sources: deliveries_sql.UNION_ARTICLE_SOURCES,
    discovery.discover_feed_fields: discovery_sql.DISCOVER_FEED_FIELDS,
    discovery.infer_archive_types: discovery_sql.INFER_ARCHIVE_TYPES,
    drills.daily_load_restart: drills_sql.DAILY_LOAD_RESTART,
    drills.monthly_load_restart: drills_sql.MONTHLY_LOAD_RESTART,
    editions.stream_article_editions: editions_sql.STREAM_ARTICLE_EDITIONS,
    evaluation.desk_baseline_metrics: evaluation_sql.DESK_BASELINE_METRICS,
    exports.article_export_rejects: exports_sql.ARTICLE_EXPORT_REJECTS,
    exports.import_article_export: exports_sql.IMPORT_ARTICLE_EXPORT,
    exports.import_keyword_export: exports_sql.IMPORT_KEYWORD_EXPORT,
    exports.import_section_export: exports_sql.IMPORT_SECTION_EXPORT,
    exports.keyword_export_rejects: exports_sql.KEYWORD_EXPORT_REJECTS,
    exports.load_exports_into_store: exports_sql.LOAD_EXPORTS_INTO_STORE,
    exports.section_export_rejects: exports_sql.SECTION_EXPORT_REJECTS,
    handover.export_store_files: handover_sql.EXPORT_STORE_FILES,
    incremental.incremental_report_refresh: incremental_sql.INCREMENTAL_REPORT_REFRESH,
    join_reports.maintain_join_reports: join_reports_sql.MAINTAIN_JOIN_REPORTS,
    keywords.keyword_pairs: keywords_sql.KEYWORD_PAIRS,
    keywords.keyword_story_groups: keywords_sql.KEYWORD_STORY_GROUPS,
    keywords.monthly_rising_keywords: keywords_sql.MONTHLY_RISING_KEYWORDS,
    keywords.related_by_rare_keywords: keywords_sql.RELATED_BY_RARE_KEYWORDS,
    keywords.section_keyword_profile: keywords_sql.SECTION_KEYWORD_PROFILE,
    keywords.top_keywords_by_articles: keywords_sql.TOP_KEYWORDS_BY_ARTICLES,
    lookups.feed_store_overlap: lookups_sql.FEED_STORE_OVERLAP,
    lookups.resolve_byline_names: lookups_sql.RESOLVE_BYLINE_NAMES,
    maintenance.clean_headlines: maintenance_sql.CLEAN_HEADLINES,
    maintenance.compact_keywords: maintenance_sql.COMPACT_KEYWORDS,
    maintenance.compact_sections: maintenance_sql.COMPACT_SECTIONS,
    maintenance.merge_duplicate_authors: maintenance_sql.MERGE_DUPLICATE_AUTHORS,
    maintenance.repair_repeated_facts: maintenance_sql.REPAIR_REPEATED_FACTS,
    monthly.monthly_catch_up: monthly_sql.MONTHLY_CATCH_UP,
    monthly.monthly_load: monthly_sql.MONTHLY_LOAD,
    monthly.monthly_load_facts: monthly_sql.MONTHLY_LOAD_FACTS,
    monthly.monthly_load_keywords: monthly_sql.MONTHLY_LOAD_KEYWORDS,
    monthly.monthly_stage_documents: monthly_sql.MONTHLY_STAGE_DOCUMENTS,
    publishing.publish_store_catalog: publishing_sql.PUBLISH_STORE_CATALOG,
    publishing.update_store_catalog: publishing_sql.UPDATE_STORE_CATALOG,
    refresh.articles_by_month: reports_sql.ARTICLES_BY_MONTH,
    refresh.articles_by_section: reports_sql.ARTICLES_BY_SECTION,
    refresh.articles_by_type: reports_sql.ARTICLES_BY_TYPE,
    refresh.author_stats: reports_sql.AUTHOR_STATS,
    refresh.classification_input: reports_sql.CLASSIFICATION_INPUT,
    refresh.refresh_reports: reports_sql.REFRESH_REPORTS,
    refresh.region_mentions: reports_sql.REGION_MENTIONS,
    refresh.section_keywords: reports_sql.SECTION_KEYWORDS,
    refresh.top_author_per_desk: reports_sql.TOP_AUTHOR_PER_DESK,
    refresh.top_keywords: reports_sql.TOP_KEYWORDS,
    relational.database_load_articles: relational_sql.DATABASE_LOAD_ARTICLES,
    sequences.rebuild_store_from_all_routes: sequences_sql.REBUILD_STORE_FROM_ALL_ROUTES,
    totals.stream_articles_by_month: totals_sql.STREAM_ARTICLES_BY_MONTH,
    totals.stream_author_stats: totals_sql.STREAM_AUTHOR_STATS,
    totals.stream_daily_section_counts: totals_sql.STREAM_DAILY_SECTION_COUNTS,
    totals.stream_feed_health: totals_sql.STREAM_FEED_HEALTH,
    totals.stream_top_keywords: totals_sql.STREAM_TOP_KEYWORDS,
    updating.update_section_classifier: updating_sql.UPDATE_SECTION_CLASSIFIER,
}


@pytest.fixture(scope="module")
def started(request, spark, sample_dir, awkward_dir, empty_dir):
    """Yield a future per selected query and dataset. Small queries mostly wait, so they run concurrently."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.function is test_matches_sql
    ]

    def run_query(query, data_dir: str) -> list[dict]:
        return collect_dicts(query(spark, data_dir))

    pool = ThreadPoolExecutor(8)
    data_dirs = (awkward_dir, sample_dir, empty_dir)
    yield {
        query: {
            data_dir: pool.submit(run_query, query, data_dir) for data_dir in data_dirs
        }
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_matches_sql(started, query):
    for data_dir, future in started[query].items():
        assert_same_rows(
            future.result(), run_duckdb_sql(data_dir, SQL_BY_QUERY[query]), data_dir
        )


def test_every_query_returns_rows_on_edge_case_dataset(awkward_dir):
    assert [
        query.__name__
        for query, sql in SQL_BY_QUERY.items()
        if not run_duckdb_sql(awkward_dir, sql)
    ] == []
