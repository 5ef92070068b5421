"""DuckDB reference queries for ``lookups``."""

from newslake.schemas import AUTHOR_NAME_FIELDS
from newslake.sources.deliveries_sql import FEED_CTE, month, names

_NAME_PARTS = f"[{', '.join(AUTHOR_NAME_FIELDS)}]"
_NAME_KEYS = f"{_NAME_PARTS} AS spelling, [lower(strip_accents(part)) FOR part IN {_NAME_PARTS}] AS loose"

RESOLVE_BYLINE_NAMES = f"""
WITH {FEED_CTE}, delivered AS (
    SELECT {names("p")}, count(*) AS num_credits
    FROM (SELECT unnest(byline.person) AS p FROM fed) WHERE p IS NOT NULL GROUP BY ALL
), known AS (
    SELECT authorid, {_NAME_KEYS} FROM (SELECT authorid, {names("authors")} FROM authors)
)
SELECT firstname, middlename, lastname, num_credits, count(DISTINCT authorid) AS num_matches,
    count(DISTINCT authorid) FILTER (d.spelling = known.spelling) AS exact_matches, min(authorid) AS authorid,
    count(DISTINCT articleid) AS num_articles
FROM (SELECT *, {_NAME_KEYS} FROM delivered) d LEFT JOIN known USING (loose) LEFT JOIN article_authors USING (authorid)
GROUP BY firstname, middlename, lastname, num_credits
"""

FEED_STORE_OVERLAP = f"""
WITH {FEED_CTE}, documents AS (
    SELECT {month("fetched_at")} AS poll_month, * FROM fed WHERE _id <> ''
), delivered AS (
    SELECT poll_month, 'articles' AS table_name, [_id] AS key FROM documents
    UNION SELECT poll_month, 'authors', {_NAME_PARTS} FROM (
        SELECT poll_month, {names("p")} FROM (SELECT poll_month, unnest(byline.person) AS p FROM documents)
        WHERE p IS NOT NULL
    )
    UNION SELECT poll_month, 'keywords', [coalesce(k.name, ''), coalesce(k.value, '')]
    FROM (SELECT poll_month, unnest(keywords) AS k FROM documents) WHERE k IS NOT NULL
), known AS (
    SELECT 'articles' AS table_name, [_id] AS key, true AS is_stored FROM articles
    UNION SELECT 'authors', {_NAME_PARTS}, true FROM (SELECT {names("authors")} FROM authors)
    UNION SELECT 'keywords', [coalesce(keyword_name, ''), coalesce(keyword_value, '')], true FROM keywords
)
SELECT poll_month, table_name, count(*) AS delivered_keys, count(is_stored) AS stored_keys
FROM delivered LEFT JOIN known USING (table_name, key) GROUP BY ALL
"""
