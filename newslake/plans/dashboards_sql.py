"""DuckDB SQL equivalents of the dashboard queries."""

from newslake.plans.reports_sql import (
    AMERICA_PATTERN,
    OTHER_REGIONS_PATTERN,
    SECTION_KEYWORDS,
)
from newslake.plans.views_sql import ARTICLE_SECTIONS_CTE
from newslake.sources.deliveries_sql import to_utc

REGION_MENTIONS_ANY_CASE = f"""
SELECT sum(regexp_matches(plain, '{AMERICA_PATTERN}', 'i')::INTEGER)::BIGINT AS america_count,
    sum(regexp_matches(plain, '{OTHER_REGIONS_PATTERN}', 'i')::INTEGER)::BIGINT AS other_continents_count
FROM (SELECT strip_accents(coalesce(abstract, '')) AS plain FROM articles)
"""

SECTION_SAMPLE_KEYWORD = f"""
SELECT section_name, coalesce(nullif(terms[1], ''), terms[2], terms[1]) AS keyword_names
FROM ({SECTION_KEYWORDS}) AS listed(section_name, terms)
"""

SECTION_KEYWORD_TERMS = f"SELECT section_name, unnest(keyword_names) AS keyword_value FROM ({SECTION_KEYWORDS})"

PUBLISHING_VOLUME_CUBE = f"""
WITH {ARTICLE_SECTIONS_CTE}, dated AS (
    SELECT year({to_utc("pub_date")})::INTEGER AS pub_year, section_name, type_of_material, word_count
    FROM articles LEFT JOIN placed ON article_id = _id
)
SELECT grouping(pub_year, section_name, type_of_material)::INTEGER AS rolled_up,
    pub_year, section_name, type_of_material,
    count(*) AS num_articles, sum(word_count)::BIGINT AS total_words, avg(word_count) AS avg_word_count
FROM dated GROUP BY CUBE (pub_year, section_name, type_of_material) HAVING count(*) > 0
"""

SECTION_MONTH_TREND = f"""
WITH {ARTICLE_SECTIONS_CTE}, counts AS (
    SELECT section_name, date_trunc('month', {to_utc("pub_date")}) AS first_day, count(*) AS n
    FROM articles JOIN placed ON article_id = _id
    WHERE pub_date IS NOT NULL AND section_name IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT section_name, unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM counts GROUP BY section_name
)
SELECT section_name, strftime(first_day, '%Y-%m') AS publication_month, coalesce(n, 0) AS num_articles,
    num_articles - lag(num_articles) OVER months AS month_change,
    (sum(num_articles) OVER (months ROWS 11 PRECEDING))::BIGINT AS trailing_year
FROM calendar LEFT JOIN counts USING (section_name, first_day)
WINDOW months AS (PARTITION BY section_name ORDER BY first_day)
"""

REGION_MENTIONS_BY_SECTION = f"""
WITH {ARTICLE_SECTIONS_CTE}, checked AS (
    SELECT unnest(string_split('{AMERICA_PATTERN}|{OTHER_REGIONS_PATTERN}', '|')) AS place, section_name,
        year({to_utc("pub_date")})::INTEGER AS pub_year, abstract
    FROM articles LEFT JOIN placed ON article_id = _id
)
SELECT place, section_name, pub_year, count(*) FILTER (contains(abstract, place)) AS num_articles,
    num_articles / count(*) AS share
FROM checked GROUP BY place, section_name, pub_year HAVING num_articles > 0
"""
