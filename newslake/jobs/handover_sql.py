"""The expected records of the exported CSV files in DuckDB SQL."""

from newslake.sources.deliveries_sql import to_utc


def _fields(column_names: str) -> str:
    return (
        "["
        + ", ".join(f"coalesce({name}::VARCHAR, '')" for name in column_names.split())
        + "] AS fields"
    )


_ARTICLE_COLUMNS = """snippet word_count web_url print_section uri section_id record_id source document_type type_of_material
    lead_paragraph published abstract _id print_page"""

EXPORT_STORE_FILES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY _id) AS record_id,
        strftime({to_utc("pub_date")}, '%Y-%m-%d %H:%M:%S+00:00') AS published,
        (SELECT min(section_id) FROM article_facts NATURAL JOIN sections WHERE article_id = _id) AS section_id
    FROM articles
), uses AS (
    SELECT *, row_number() OVER (ORDER BY article_id, keyword_id) AS record_id
    FROM (SELECT DISTINCT article_id, keyword_id FROM article_keywords) JOIN keywords USING (keyword_id)
    WHERE article_id IN (SELECT _id FROM articles)
)
SELECT 'article.csv' AS file_name, record_id, {_fields(_ARTICLE_COLUMNS)} FROM numbered
UNION ALL
SELECT 'section.csv', section_id, {_fields("section_name subsection_name news_desk section_id")} FROM sections
UNION ALL
SELECT 'keywords.csv', record_id, {_fields("record_id keyword_name keyword_value keyword_rank major article_id")}
FROM uses
"""
