"""DuckDB SQL equivalents of the ``archive`` jobs."""

from newslake.schemas import ARTICLE_FIELDS, DOCUMENT_FIELDS
from newslake.sources.deliveries_sql import instant, month

INGEST_ARCHIVE_RESPONSES = f"""
SELECT archive_year, archive_month,
    row_number() OVER (PARTITION BY archive_year, archive_month ORDER BY doc_seq) AS position,
    {", ".join(DOCUMENT_FIELDS)}
FROM monthly_docs
"""

_FIELDS = ", ".join(ARTICLE_FIELDS)

SYNC_ARTICLE_MONTHS = f"""
WITH editions AS (
    SELECT -1 AS archive_year, -1 AS archive_month, {_FIELDS} FROM articles
    UNION ALL
    SELECT archive_year, archive_month, {_FIELDS}
    FROM (SELECT * REPLACE ({instant("pub_date")} AS pub_date) FROM monthly_docs WHERE _id <> '')
    QUALIFY row_number() OVER (PARTITION BY archive_year, archive_month, _id ORDER BY doc_seq DESC) = 1
), changes AS (
    SELECT archive_year, archive_month, struct_pack({_FIELDS}) AS new,
        lag(new) OVER (PARTITION BY _id ORDER BY archive_year, archive_month) AS old
    FROM editions QUALIFY new IS DISTINCT FROM old
), moves AS (
    SELECT *, {month("new.pub_date")} AS new_month, {month("old.pub_date")} AS old_month,
        old IS NOT NULL AND new_month IS DISTINCT FROM old_month AS moved
    FROM changes
), events AS (
    SELECT archive_year, archive_month, new_month AS publication_month, 1 AS sign, new.word_count, moved,
        old IS NULL AS added
    FROM moves
    UNION ALL
    SELECT archive_year, archive_month, old_month, -1, old.word_count, moved, false FROM moves WHERE old IS NOT NULL
)
SELECT archive_year, archive_month, publication_month, count(*) FILTER (added) AS added_articles,
    count(*) FILTER (sign < 0 AND NOT moved) AS updated_articles, count(*) FILTER (sign > 0 AND moved) AS moved_in,
    count(*) FILTER (sign < 0 AND moved) AS moved_out, (sum(sum(sign)) OVER so_far)::BIGINT AS num_articles,
    (sum(sum(sign * coalesce(word_count, 0)::BIGINT)) OVER so_far)::BIGINT AS total_words
FROM events GROUP BY archive_year, archive_month, publication_month
WINDOW so_far AS (PARTITION BY publication_month ORDER BY archive_year, archive_month)
QUALIFY archive_year >= 0
"""
