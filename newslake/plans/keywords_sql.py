"""The keyword analyses in DuckDB SQL."""

from newslake.plans.views_sql import ARTICLE_SECTIONS_CTE, components
from newslake.sources.deliveries_sql import to_utc

_TERMS_CTE = """terms AS (
    SELECT DISTINCT article_id, keyword_name, keyword_value FROM article_keywords JOIN keywords USING (keyword_id)
    WHERE keyword_name <> '' AND keyword_value <> ''
)"""

_TERM_VALUES_CTE = """terms AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS n FROM (
        SELECT DISTINCT article_id, keyword_value AS term FROM article_keywords JOIN keywords USING (keyword_id)
        WHERE keyword_value <> ''
    )
)"""

_PAIRS_CTE = """pairs AS (
    SELECT x.term AS term_a, y.term AS term_b, count(*) AS num_articles, x.n AS articles_a, y.n AS articles_b
    FROM terms x JOIN terms y ON x.article_id = y.article_id AND x.term < y.term
    GROUP BY ALL HAVING count(*) >= 3
)"""

TOP_KEYWORDS_BY_ARTICLES = """
SELECT keyword_name, keyword_value, count(DISTINCT article_id) AS num_articles,
    (rank() OVER (PARTITION BY keyword_name ORDER BY num_articles DESC))::INTEGER AS keyword_place
FROM article_keywords JOIN keywords USING (keyword_id)
GROUP BY keyword_name, keyword_value QUALIFY keyword_place <= 5
"""

MONTHLY_RISING_KEYWORDS = f"""
WITH {_TERMS_CTE}, counts AS (
    SELECT date_trunc('month', {to_utc("pub_date")}) AS first_day, keyword_name, keyword_value, count(*) AS n
    FROM terms JOIN articles ON article_id = _id WHERE pub_date IS NOT NULL GROUP BY ALL
), gains AS (
    SELECT c.first_day, c.keyword_name, c.keyword_value, c.n AS num_articles,
        coalesce(p.n, 0) AS previous_articles, num_articles - previous_articles AS gain
    FROM counts c LEFT JOIN counts p ON p.first_day = c.first_day - INTERVAL 1 MONTH
        AND p.keyword_name = c.keyword_name AND p.keyword_value = c.keyword_value
)
SELECT strftime(first_day, '%Y-%m') AS publication_month,
    (row_number() OVER rising)::INTEGER AS keyword_place, * EXCLUDE (first_day)
FROM gains WHERE gain > 0
WINDOW rising AS (PARTITION BY first_day ORDER BY gain DESC, keyword_name, keyword_value)
QUALIFY keyword_place <= 5
"""

SECTION_KEYWORD_PROFILE = f"""
WITH {ARTICLE_SECTIONS_CTE}, {_TERMS_CTE}, population AS (
    SELECT *, count(*) OVER (PARTITION BY section_name) AS in_section, count(*) OVER () AS overall
    FROM placed WHERE section_name IS NOT NULL
), counts AS (
    SELECT section_name, keyword_name, keyword_value, in_section, overall, count(*) AS num_articles
    FROM population JOIN terms USING (article_id) GROUP BY ALL
)
SELECT section_name, (row_number() OVER commonest)::INTEGER AS keyword_place, keyword_name, keyword_value,
    num_articles, num_articles / in_section AS share,
    share / (sum(num_articles) OVER (PARTITION BY keyword_name, keyword_value) / overall) AS lift
FROM counts
WINDOW commonest AS (PARTITION BY section_name ORDER BY num_articles DESC, keyword_name, keyword_value)
QUALIFY keyword_place <= 5
"""

KEYWORD_PAIRS = f"""
WITH {_TERM_VALUES_CTE}, {_PAIRS_CTE}
SELECT *, num_articles * (SELECT count(DISTINCT article_id) FROM terms) / (articles_a * articles_b) AS lift FROM pairs
"""

KEYWORD_STORY_GROUPS = f"""
WITH RECURSIVE {_TERM_VALUES_CTE}, {_PAIRS_CTE}, ties AS (
    SELECT unnest([term_a, term_b]) AS a, unnest([term_b, term_a]) AS b
    FROM pairs WHERE 5 * num_articles >= articles_a + articles_b - num_articles
), {components("ties")}, stories AS (
    SELECT component, count(DISTINCT node) AS story_terms, count(DISTINCT article_id) AS story_articles
    FROM components JOIN terms ON term = node GROUP BY ALL
)
SELECT node AS term, component AS story, story_terms, story_articles FROM components JOIN stories USING (component)
"""

RELATED_BY_RARE_KEYWORDS = f"""
WITH {_TERM_VALUES_CTE}, rare AS (SELECT * FROM terms WHERE n <= 100), related AS (
    SELECT x.article_id, y.article_id AS related_id, count(*) AS shared_terms
    FROM rare x JOIN rare y ON x.term = y.term AND x.article_id <> y.article_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT article_id, (row_number() OVER closest)::INTEGER AS related_place, related_id, shared_terms
FROM related
WINDOW closest AS (PARTITION BY article_id ORDER BY shared_terms DESC, related_id)
QUALIFY related_place <= 5
"""
