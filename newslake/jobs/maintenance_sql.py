"""DuckDB reference queries for the repairs in ``maintenance``."""

MERGE_DUPLICATE_AUTHORS = """
WITH merged AS (
    SELECT authorid, min(authorid) OVER (
        PARTITION BY coalesce(firstname, ''), coalesce(middlename, ''), coalesce(lastname, '')
    ) AS survivor
    FROM authors
)
SELECT articleid, coalesce(survivor, authorid) AS authorid, min(ranking) AS ranking, count(*) AS merged_links
FROM article_authors LEFT JOIN merged USING (authorid) GROUP BY 1, 2
"""

COMPACT_KEYWORDS = """
WITH merged AS (
    SELECT *, min(keyword_id) OVER alike AS survivor, count(*) OVER alike AS merged_rows
    FROM keywords WINDOW alike AS (PARTITION BY keyword_name, keyword_value)
), used AS (
    SELECT survivor AS keyword_id, count(DISTINCT article_id) AS num_articles
    FROM merged LEFT JOIN article_keywords USING (keyword_id) GROUP BY survivor
)
SELECT keyword_id, keyword_name, keyword_value, major, merged_rows, num_articles
FROM merged JOIN used USING (keyword_id)
"""

COMPACT_SECTIONS = """
SELECT min(section_id) AS section_id, section_name, subsection_name, news_desk,
    count(DISTINCT section_id) AS merged_rows, count(highlight_id) AS num_facts
FROM sections LEFT JOIN article_facts USING (section_id) GROUP BY ALL
"""

REPAIR_REPEATED_FACTS = """
SELECT DISTINCT ON (article_id) *
FROM (SELECT *, count(*) OVER (PARTITION BY article_id) - 1 AS removed_facts FROM article_facts)
WHERE article_id IN (SELECT _id FROM articles) AND section_id IN (SELECT section_id FROM sections)
    AND highlight_id IN (SELECT highlight_id FROM headlines)
ORDER BY highlight_id, section_id
"""

CLEAN_HEADLINES = """
SELECT highlight_id,
    nullif(
        nullif(COLUMNS(['main', 'kicker', 'content_kicker', 'print_headline', 'name', 'seo', 'sub']), ''),
        if(article_id IS NULL, NULL, 'None')
    ),
    article_id
FROM headlines
WHERE highlight_id IN (SELECT highlight_id FROM article_facts)
    OR article_id IN (SELECT _id FROM articles EXCEPT SELECT article_id FROM article_facts)
"""
