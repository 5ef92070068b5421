"""DuckDB reference SQL that computes from scratch the expected counts for the incremental classifier in ``updating``."""

from newslake.classifier.evaluation_sql import SECTIONED_ARTICLES
from newslake.jobs.monthly_sql import MONTHLY_LOAD_FACTS
from newslake.sources.deliveries_sql import new_archive_documents

_WORD_PATTERN = r"[\pL\pM\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+"
_SECTION_TOTALS = f"""
SELECT section_name, count(*) AS articles,
    sum(len(regexp_extract_all(concat_ws(' ', abstract, lead_paragraph), '{_WORD_PATTERN}')))::BIGINT AS words
FROM ({SECTIONED_ARTICLES}) WHERE section_name IS NOT NULL GROUP BY ALL
"""

UPDATE_SECTION_CLASSIFIER = f"""
WITH {new_archive_documents()}, new_facts AS ({MONTHLY_LOAD_FACTS}),
all_articles AS (FROM articles UNION ALL BY NAME SELECT _id, abstract, lead_paragraph FROM fresh),
all_facts AS (FROM article_facts UNION ALL BY NAME SELECT article_id, section_id, highlight_id FROM new_facts),
all_sections AS (
    FROM sections UNION ALL BY NAME
    SELECT DISTINCT section_id, section_name, news_desk FROM new_facts JOIN fresh ON article_id = _id WHERE new_section
), earlier AS ({_SECTION_TOTALS}), later AS (
    WITH articles AS (FROM all_articles), article_facts AS (FROM all_facts), sections AS (FROM all_sections)
    FROM ({_SECTION_TOTALS})
)
SELECT section_name, coalesce(earlier.articles, 0) AS articles_before, coalesce(earlier.words, 0) AS words_before,
    coalesce(later.articles, 0) AS articles_after, coalesce(later.words, 0) AS words_after
FROM earlier FULL JOIN later USING (section_name)
"""
