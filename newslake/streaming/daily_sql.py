"""DuckDB reference query for the articles added by the daily load, evaluated over all polls as a single batch."""

from newslake.sources.deliveries_sql import ENTRIES_CTE, FEED_CTE, instant

DAILY_LOAD = f"""
WITH {FEED_CTE}, fresh AS (FROM first_fed ANTI JOIN articles USING (_id)), {ENTRIES_CTE}
SELECT _id, {instant("pub_date")} AS pub_date, print_page, section_name, subsection_name, news_desk,
    coalesce(headline.main, '') AS main, coalesce(headline.kicker, '') AS kicker,
    (SELECT count(DISTINCT (firstname, middlename, lastname)) FROM persons p WHERE p._id = fresh._id) AS num_authors,
    (
        SELECT count(DISTINCT (coalesce(name, ''), coalesce(value, ''), rank, coalesce(major, '')))
        FROM uses u WHERE u._id = fresh._id
    ) AS num_keywords
FROM fresh
"""
