"""DuckDB SQL equivalents of the flattened delivery views."""

from newslake.sources.deliveries_sql import FEED_CTE, instant, names, rounded_count

UNION_ARTICLE_SOURCES = f"""
WITH {FEED_CTE}
SELECT * REPLACE ({instant("pub_date")} AS pub_date) FROM (
    SELECT 'daily' AS route, poll_id AS source_no, position, _id, section_name, pub_date, word_count, fetched_at
    FROM fed
    UNION ALL BY NAME
    SELECT 'monthly' AS route, doc_seq AS source_no, 1 AS position, _id, section_name, pub_date, word_count,
        archive_year, archive_month
    FROM monthly_docs
    UNION ALL BY NAME
    SELECT 'archive' AS route, row_no AS source_no, 1 AS position, _id, section_name, pub_date,
        {rounded_count("word_count")} AS word_count
    FROM archive_rows
)
"""

FLATTEN_DAILY_FEED = f"""
WITH {FEED_CTE}
SELECT * EXCLUDE (fetched_at, headline, keywords, byline),
    headline.main AS headline_main, headline.kicker AS headline_kicker,
    headline.content_kicker AS headline_content_kicker, headline.print_headline AS headline_print_headline,
    headline.name AS headline_name, headline.seo AS headline_seo, headline.sub AS headline_sub, keywords,
    byline.original AS byline_original, byline.organization AS byline_organization, byline.person AS byline_person
FROM fed
"""

EXPLODE_BYLINES = f"""
SELECT doc_seq, position::INTEGER AS position, _id, {names("p")}, p.qualifier, p.title,
    coalesce(p.role, '') AS role, coalesce(p.organization, '') AS organization, coalesce(p.rank, 0) AS rank,
    coalesce(byline.original, '') AS original, coalesce(byline.organization, '') AS organization_byline
FROM (SELECT *, generate_subscripts(byline.person, 1) AS position, unnest(byline.person) AS p FROM monthly_docs)
WHERE p IS NOT NULL
"""

COERCE_ARCHIVE_NUMBERS = r"""
SELECT row_no, _id, CASE WHEN regexp_full_match(page, '[+-]?\d+') THEN TRY_CAST(page AS INTEGER) END AS print_page,
    CASE WHEN regexp_full_match(words, '[-+.eE\d]+') AND isfinite(TRY_CAST(words AS DOUBLE))
        THEN TRY_CAST(words AS DOUBLE) END AS word_count_number,
    TRY_CAST(trunc(word_count_number) AS INTEGER) AS word_count
FROM (SELECT row_no, _id, trim(print_page, ' ') AS page, trim(word_count, ' ') AS words FROM archive_rows)
"""

ARCHIVE_PREVIEW = """
SELECT row_no, _id, pub_date, section_name, headline, keywords, byline FROM archive_rows ORDER BY row_no LIMIT 5
"""
