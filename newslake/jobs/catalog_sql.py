"""The article catalog in DuckDB SQL."""

from newslake.sources.deliveries_sql import month

ARTICLE_CATALOG = f"""
WITH firsts AS (SELECT DISTINCT ON (article_id) * FROM article_facts ORDER BY highlight_id, section_id),
credits AS (
    SELECT articleid AS _id, authorid, min(ranking) AS ranking,
        concat_ws(' ', nullif(firstname, ''), nullif(middlename, ''), nullif(lastname, '')) AS full_name
    FROM article_authors JOIN authors USING (authorid) GROUP BY ALL
), bylines AS (SELECT _id, list(full_name ORDER BY ranking NULLS LAST, authorid) AS people FROM credits GROUP BY _id),
tags AS (
    SELECT article_id AS _id, list_sort(list_distinct(list(keyword_value))) AS terms
    FROM article_keywords JOIN keywords USING (keyword_id) GROUP BY ALL
)
SELECT _id, pub_date, {month("pub_date")} AS publication_month, word_count, section_name, news_desk, main,
    coalesce(people, []) AS author_names, coalesce(terms, []) AS keyword_values
FROM articles LEFT JOIN firsts ON firsts.article_id = _id LEFT JOIN sections USING (section_id)
    LEFT JOIN headlines USING (highlight_id) LEFT JOIN bylines USING (_id) LEFT JOIN tags USING (_id)
"""
