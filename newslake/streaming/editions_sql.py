"""DuckDB reference query for the edition history, evaluated over all polls as a single batch."""

from newslake.sources.deliveries_sql import FEED_CTE

_CONTENT_COLUMNS = "abstract, lead_paragraph, word_count, type_of_material, section_name, headline.main"

STREAM_ARTICLE_EDITIONS = f"""
WITH {FEED_CTE}, compared AS (
    SELECT *, ({_CONTENT_COLUMNS}) IS DISTINCT FROM lag(({_CONTENT_COLUMNS})) OVER in_order AS opens
    FROM fed WHERE _id <> '' WINDOW in_order AS (PARTITION BY _id ORDER BY poll_id, position)
), editions AS (
    SELECT _id, edition_no::INTEGER AS edition_no, {_CONTENT_COLUMNS},
        max(fetched_at) FILTER (opens) AS valid_from, count(*) AS deliveries
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY _id ORDER BY poll_id, position) AS edition_no FROM compared)
    GROUP BY ALL
)
SELECT * EXCLUDE (deliveries), lead(valid_from) OVER (PARTITION BY _id ORDER BY edition_no) AS valid_to,
    deliveries AS num_deliveries
FROM editions
"""
