"""The nine reports in DuckDB SQL."""

from newslake.sources.deliveries_sql import month

ARTICLES_BY_MONTH = f"""
SELECT {month("pub_date")} AS publication_month, count(*) AS num_articles
FROM articles GROUP BY ALL ORDER BY publication_month NULLS LAST
"""

ARTICLES_BY_TYPE = (
    "SELECT type_of_material, count(*) AS num_articles FROM articles GROUP BY ALL"
)

ARTICLES_BY_SECTION = """
SELECT section_name, count(article_id) AS article_count
FROM article_facts JOIN sections USING (section_id) GROUP BY ALL
"""

AUTHOR_STATS = """
SELECT firstname, lastname, count(*) AS num_articles, avg(word_count) AS avg_word_count
FROM article_authors JOIN authors USING (authorid) JOIN articles ON articleid = _id
GROUP BY authorid, firstname, lastname
"""

# Each region's place names as a regex alternation. Note the trailing space in "London ".
AMERICA_PATTERN = "New York|America"
OTHER_REGIONS_PATTERN = (
    "Asia|China|Europe|Africa|Australia|Russia|India|London |Ukraine|Israel"
)

REGION_MENTIONS = f"""
SELECT sum(regexp_matches(coalesce(abstract, ''), '{AMERICA_PATTERN}')::INTEGER)::BIGINT AS america_count,
    sum(regexp_matches(coalesce(abstract, ''), '{OTHER_REGIONS_PATTERN}')::INTEGER)::BIGINT AS other_continents_count
FROM articles
"""

SECTION_KEYWORDS = """
SELECT section_name, list_sort(list_distinct(list(keyword_value))) AS keyword_names
FROM sections JOIN article_facts USING (section_id) JOIN article_keywords USING (article_id)
    JOIN keywords USING (keyword_id)
GROUP BY ALL
"""

TOP_KEYWORDS = """
SELECT keyword_name, keyword_value FROM keywords GROUP BY keyword_name, keyword_value
QUALIFY rank() OVER (PARTITION BY keyword_name ORDER BY count(*) DESC) <= 5
"""

TOP_AUTHOR_PER_DESK = """
SELECT DISTINCT ON (news_desk) news_desk, firstname, lastname, count(*) AS num_articles
FROM sections JOIN article_facts USING (section_id) JOIN article_authors ON article_id = articleid
    JOIN authors USING (authorid)
WHERE news_desk IS NOT NULL
GROUP BY ALL
ORDER BY num_articles DESC, news_desk, firstname NULLS LAST, lastname NULLS LAST
"""

TRAINING_ROWS = """
SELECT _id, abstract, section_name, lead_paragraph, news_desk
FROM article_facts JOIN sections USING (section_id) JOIN articles ON article_id = _id
QUALIFY row_number() OVER (PARTITION BY section_name ORDER BY abstract NULLS LAST, _id, news_desk NULLS LAST) >= 500
"""

CLASSIFICATION_INPUT = f"SELECT * EXCLUDE (_id) FROM ({TRAINING_ROWS})"

REFRESH_REPORTS = f"""
SELECT 'articles_by_month' AS table_name, count(*) AS row_count FROM ({ARTICLES_BY_MONTH})
UNION ALL SELECT 'articles_by_type', count(*) FROM ({ARTICLES_BY_TYPE})
UNION ALL SELECT 'articles_by_section', count(*) FROM ({ARTICLES_BY_SECTION})
UNION ALL SELECT 'author_stats', count(*) FROM ({AUTHOR_STATS})
UNION ALL SELECT 'region_mentions', count(*) FROM ({REGION_MENTIONS})
UNION ALL SELECT 'section_keywords', count(*) FROM ({SECTION_KEYWORDS})
UNION ALL SELECT 'top_keywords', count(*) FROM ({TOP_KEYWORDS})
UNION ALL SELECT 'top_author_per_desk', count(*) FROM ({TOP_AUTHOR_PER_DESK})
UNION ALL SELECT 'classification_input', count(*) FROM ({CLASSIFICATION_INPUT})
"""
