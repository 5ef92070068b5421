"""DuckDB reference queries for the ``sequences`` pipelines."""

from newslake.sources.deliveries_sql import (
    FEED_CTE,
    instant,
    leading_date,
    new_archive_documents,
)

# Expected output of ``month_end_run``, excluding ``correct_predictions``.
MONTH_END_COUNTS = f"""
WITH {new_archive_documents("archive_year = 2024 AND archive_month = 4")}, facts AS (
    SELECT article_id, section_name, false AS added FROM article_facts JOIN sections USING (section_id)
    UNION ALL SELECT _id, section_name, true FROM fresh
)
SELECT section_name, count(article_id) AS article_count, count(*) FILTER (added) AS added_articles,
    greatest(count(_id) - 499, 0) AS training_rows
FROM facts LEFT JOIN (SELECT _id FROM articles UNION ALL SELECT _id FROM fresh) ON article_id = _id
WHERE section_name IS NOT NULL GROUP BY section_name
"""

REBUILD_STORE_FROM_ALL_ROUTES = f"""
WITH {FEED_CTE}, delivered AS (
    SELECT [1, row_no] AS turn, _id, 'archive' AS route, nullif(section_name, '') AS section_name,
        nullif(news_desk, '') AS news_desk, timezone('UTC', {leading_date("pub_date")}::TIMESTAMP) AS pub_date
    FROM archive_rows
    UNION ALL SELECT [2, doc_seq], _id, 'monthly', section_name, news_desk, {instant("pub_date")} FROM monthly_docs
    UNION ALL SELECT [3, poll_id, position], _id, 'daily', section_name, news_desk, {instant("pub_date")} FROM fed
)
SELECT DISTINCT ON (_id) * EXCLUDE (turn) FROM delivered WHERE _id <> '' ORDER BY turn
"""
