"""DuckDB SQL equivalents of the audits."""

from newslake.plans.deliveries_sql import UNION_ARTICLE_SOURCES
from newslake.sources.deliveries_sql import names

PRIMARY_KEY_AUDIT = """
SELECT table_name, article_id, other_id, count(*) AS num_rows,
    count(*) - (article_id IS NOT NULL)::INTEGER AS rejected_rows
FROM (
    SELECT 'article_facts' AS table_name, article_id, NULL AS other_id FROM article_facts
    UNION ALL SELECT 'article_authors', articleid, authorid FROM article_authors
    UNION ALL SELECT 'article_keywords', article_id, keyword_id::VARCHAR FROM article_keywords
)
GROUP BY table_name, article_id, other_id HAVING count(*) > 1 OR article_id IS NULL
"""

FOREIGN_KEY_AUDIT = "UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS missing_value, count(*) AS num_rows
FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {parent}) GROUP BY {column}
"""
    for table, column, parent, key in (
        ("article_facts", "article_id", "articles", "_id"),
        ("headlines", "article_id", "articles", "_id"),
        ("article_authors", "articleid", "articles", "_id"),
        ("article_keywords", "article_id", "articles", "_id"),
        ("article_facts", "section_id", "sections", "section_id"),
        ("article_facts", "highlight_id", "headlines", "highlight_id"),
        ("article_authors", "authorid", "authors", "authorid"),
        ("article_keywords", "keyword_id", "keywords", "keyword_id"),
    )
)

KEY_HIGH_WATER = "UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS row_count, coalesce(max({key}), 0) AS max_id, max_id + 1 AS next_id,
    count(*) FILTER ({key} > (SELECT count(*) FROM {table})) AS ids_above_count
FROM {table}
"""
    for table, key in (
        ("sections", "section_id"),
        ("headlines", "highlight_id"),
        ("keywords", "keyword_id"),
    )
)

SOURCE_RECONCILIATION = f"""
SELECT _id, count(*) FILTER (route = 'monthly') AS monthly_deliveries,
    count(*) FILTER (route = 'daily') AS daily_deliveries, count(*) FILTER (route = 'archive') AS archive_deliveries,
    _id IN (SELECT _id FROM articles) AS is_stored
FROM ({UNION_ARTICLE_SOURCES}) WHERE _id <> '' GROUP BY _id
"""

REDELIVERY_CHANGES = """
WITH latest AS (SELECT DISTINCT ON (_id) * FROM monthly_docs ORDER BY doc_seq DESC)
""" + "UNION ALL".join(
    f"""
SELECT _id, '{field}' AS field_name, a.{field}::VARCHAR AS stored_value, d.{field}::VARCHAR AS delivered_value, doc_seq
FROM articles a JOIN latest d USING (_id) WHERE a.{field} IS DISTINCT FROM d.{field}
"""
    for field in "abstract web_url snippet lead_paragraph source document_type type_of_material word_count".split()
)

BYLINE_LINK_AUDIT = f"""
WITH audited AS (SELECT DISTINCT ON (_id) _id, byline FROM monthly_docs JOIN articles USING (_id) ORDER BY doc_seq),
delivered AS (
    SELECT _id, {names("p")} FROM (SELECT _id, unnest(byline.person) AS p FROM audited) WHERE p IS NOT NULL
), linked AS (
    SELECT _id, {names("authors")} FROM audited JOIN article_authors ON articleid = _id JOIN authors USING (authorid)
)
SELECT *, 'missing' AS problem FROM (FROM delivered EXCEPT FROM linked)
UNION ALL
SELECT *, 'unexpected' FROM (FROM linked EXCEPT FROM delivered)
"""
