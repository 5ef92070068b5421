"""The expected result of each correction job in DuckDB SQL."""

from newslake.sources.deliveries_sql import names

_UPDATABLE_FIELDS = "abstract web_url snippet lead_paragraph source document_type type_of_material word_count".split()
_UPDATED_COLUMNS = ", ".join(
    f"if(d._id IS NULL, a.{field}, d.{field}) AS {field}" for field in _UPDATABLE_FIELDS
)
_CHANGED_FIELD_COUNT = " + ".join(
    f"(a.{field} IS DISTINCT FROM d.{field})::INTEGER" for field in _UPDATABLE_FIELDS
)

APPLY_REDELIVERED_CORRECTIONS = f"""
SELECT a.* REPLACE ({_UPDATED_COLUMNS}), if(d._id IS NULL, 0, {_CHANGED_FIELD_COUNT}) AS changed_fields,
    if(changed_fields > 0, d.doc_seq, NULL) AS doc_seq
FROM articles a LEFT JOIN (SELECT DISTINCT ON (_id) * FROM monthly_docs ORDER BY doc_seq DESC) d ON d._id = a._id
"""

REPAIR_BYLINE_LINKS = f"""
WITH checked AS (
    FROM (SELECT DISTINCT ON (_id) _id AS articleid, byline.person FROM monthly_docs ORDER BY doc_seq)
    WHERE person IS NOT NULL AND articleid IN (SELECT _id FROM articles)
), delivered AS (
    SELECT articleid, {names("p")}, min(coalesce(p.rank, 0)) AS ranking
    FROM (SELECT articleid, unnest(person) AS p FROM checked) WHERE p IS NOT NULL GROUP BY ALL
), linked AS (
    SELECT articleid, {names("a")}, ranking, l.authorid AS stored_authorid, a.authorid IS NOT NULL AS known
    FROM article_authors l LEFT JOIN authors a ON a.authorid = l.authorid
), lowest AS (SELECT {names("authors")}, min(authorid) AS authorid FROM authors GROUP BY ALL)
SELECT * EXCLUDE (known), false AS is_added FROM linked ANTI JOIN checked USING (articleid)
UNION ALL
SELECT * EXCLUDE (known), false
FROM linked SEMI JOIN delivered USING (articleid, firstname, middlename, lastname) WHERE known
UNION ALL
SELECT *, true
FROM delivered ANTI JOIN (FROM linked WHERE known) USING (articleid, firstname, middlename, lastname)
    LEFT JOIN lowest USING (firstname, middlename, lastname)
"""
