"""DuckDB reference queries for the final streaming totals, evaluated over all polls as a single batch."""

from newslake.sources.deliveries_sql import (
    ENTRIES_CTE,
    FEED_CTE,
    instant,
    month,
    to_utc,
)

STREAM_ARTICLES_BY_MONTH = f"""
WITH {FEED_CTE}
SELECT {month("pub_date")} AS publication_month, count(*) FILTER (is_stored) AS stored_articles,
    count(*) FILTER (NOT is_stored) AS fed_articles, count(*) AS num_articles
FROM (
    SELECT pub_date, true AS is_stored FROM articles
    UNION ALL SELECT {instant("pub_date")}, false FROM first_fed ANTI JOIN articles USING (_id)
)
GROUP BY ALL
"""

STREAM_DAILY_SECTION_COUNTS = f"""
WITH {FEED_CTE}
SELECT {to_utc(instant("pub_date"))}::DATE AS pub_day, section_name,
    count(*) AS num_articles, sum(word_count)::BIGINT AS total_words
FROM first_fed GROUP BY ALL
"""

STREAM_TOP_KEYWORDS = f"""
WITH {FEED_CTE}, fresh AS (FROM first_fed), {ENTRIES_CTE}
SELECT *, (rank() OVER (PARTITION BY keyword_name ORDER BY num_articles DESC))::INTEGER AS keyword_place FROM (
    SELECT coalesce(name, '') AS keyword_name, coalesce(value, '') AS keyword_value, count(DISTINCT _id) AS num_articles
    FROM uses GROUP BY ALL
)
QUALIFY keyword_place <= 5
"""

STREAM_AUTHOR_STATS = f"""
WITH {FEED_CTE}, fresh AS (FROM first_fed), {ENTRIES_CTE}
SELECT firstname, middlename, lastname, count(*) AS num_articles, avg(word_count) AS avg_word_count,
    max({instant("pub_date")}) AS last_published
FROM (SELECT DISTINCT * EXCLUDE (rank) FROM persons) JOIN fresh USING (_id) GROUP BY ALL
"""

STREAM_FEED_HEALTH = f"""
WITH {FEED_CTE}, pages AS (
    SELECT *, (SELECT count(*) FROM fed WHERE poll_id = polls.poll_id AND coalesce(_id, '') = '') AS missing,
        (SELECT count(*) FROM first_fed WHERE poll_id = polls.poll_id) AS unseen
    FROM polls
)
SELECT {to_utc("fetched_at")}::DATE AS fetch_day, count(*) AS polls, count(*) FILTER (docs IS NULL) AS failed_polls,
    count(*) FILTER (len(docs) = 0) AS empty_polls, coalesce(sum(len(docs)), 0)::BIGINT AS documents,
    sum(missing)::BIGINT AS missing_ids, sum(unseen)::BIGINT AS first_seen
FROM pages GROUP BY ALL
"""
