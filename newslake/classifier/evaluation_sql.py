"""DuckDB SQL for the parts of the classifier evaluation that require no training."""

from newslake.plans.views_sql import ARTICLE_SECTIONS_CTE

SECTIONED_ARTICLES = f"""
WITH {ARTICLE_SECTIONS_CTE}
SELECT _id, pub_date, abstract, lead_paragraph, nullif(section_name, '') AS section_name, news_desk,
    article_id IS NOT NULL AS has_section
FROM articles LEFT JOIN placed ON article_id = _id
"""

DESK_BASELINE_METRICS = """
WITH facts AS (
    SELECT section_name, news_desk, count(*) OVER (PARTITION BY news_desk, section_name) AS n
    FROM article_facts JOIN sections USING (section_id) JOIN articles ON article_id = _id
    WHERE section_name IS NOT NULL
), guessed AS (
    SELECT section_name, first(section_name) OVER (PARTITION BY news_desk ORDER BY n DESC, section_name) AS guess
    FROM facts
)
SELECT section_name AS group_name, count(*) AS actual_count,
    count(*) FILTER (guess = section_name) AS correct_predictions,
    count(*) FILTER (guess <> section_name) AS incorrect_predictions,
    floor(10000 * correct_predictions / actual_count + 0.5) / 100 AS accuracy
FROM guessed GROUP BY section_name ORDER BY correct_predictions DESC, group_name
"""
